"""Tests for storage tables, staging tables and the three warehouse implementations."""

import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom.operators import sizing
from orderloom.operators.frames import create_literal_df
from orderloom.operators.joins import prefilter_by_keys
from orderloom.plans.jobs import load_warehouse_bucketed
from orderloom.plans.load import load_extract
from orderloom.reports.marts import MonthFilteredStar, SalesSummary, publish_order_mart
from orderloom.schema import DIM_TIME, FACT_ORDER
from orderloom.session import overriding
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.catalog import CatalogWarehouse
from orderloom.storage.folder import Folder, StagingTables
from orderloom.storage.scratch import materialize, get_scratch_root
from orderloom.storage.tables import BatchTable, ConcurrentWriteError, KeyedTable
from orderloom.storage.warehouse import ParquetWarehouse
from tests import small_shop
from tests.support import (
    sort_rows,
    get_query_plan,
    read_data_folder,
    stored_id,
    to_tuples,
    write_data_folder,
)

KEY_VALUE_SCHEMA = "key string, value int"


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


def test_batch_write_is_idempotent(spark, folder):
    table = BatchTable(folder, KEY_VALUE_SCHEMA)
    table.write(make_key_value_df(spark, ("a", 1)), 0)
    table.write(make_key_value_df(spark, ("a", 2)), 0)
    table.append(make_key_value_df(spark, ("b", 3)))
    assert sort_rows(table.read()) == [("a", 1, 0), ("b", 3, 1)]


def test_uncommitted_batch_is_ignored_and_overwritten(spark, folder):
    table = BatchTable(folder, KEY_VALUE_SCHEMA)
    no_marker_writer = make_key_value_df(spark, ("half", 1)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet((folder / "batch=0").path)
    assert table.read().isEmpty()
    table.append(make_key_value_df(spark, ("whole", 2)))
    assert to_tuples(table.read()) == [("whole", 2, 0)]


def test_conflicting_append_raises_concurrent_write_error(spark, folder, monkeypatch):
    original_write = Folder.write

    def write_after_concurrent_append(*args):
        monkeypatch.undo()
        BatchTable(folder, KEY_VALUE_SCHEMA).append(
            make_key_value_df(spark, ("fast", 1))
        )
        original_write(*args)

    monkeypatch.setattr(Folder, "write", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        BatchTable(folder, KEY_VALUE_SCHEMA).append(
            make_key_value_df(spark, ("slow", 2))
        )
    assert to_tuples(BatchTable(folder, KEY_VALUE_SCHEMA).read()) == [("fast", 1, 0)]


def test_keyed_table_keeps_the_latest_rows_across_snapshots(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, "key", snapshot_every=2)
    for batch_id, key in enumerate(["a", None, "a", None, "b"]):
        table.upsert(make_key_value_df(spark, (key, batch_id)), batch_id)
    assert sort_rows(table.read()) == [(None, 3), ("a", 2), ("b", 4)]
    assert sort_rows(table.read(before=3)) == [(None, 1), ("a", 2)]
    assert sort_rows(table.read(before=1)) == [("a", 0)]


def test_staging_cleanup_drops_only_its_own_tables(spark, folder):
    StagingTables(folder).write("other", make_key_value_df(spark))
    with StagingTables(folder) as staging:
        staging.write("mine", make_key_value_df(spark))
    assert [path.name for path in Path(folder.path).iterdir()] == ["stage_other"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(make_key_value_df(spark, ("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_join_does_not_shuffle_bucketed_table(spark, data_dir, folder, as_if_huge):
    times_df = Snapshot(spark, data_dir).read(DIM_TIME)
    warehouse = CatalogWarehouse(folder, "bucketed_shop", buckets=8)
    warehouse.create_tables()
    warehouse.insert(DIM_TIME, times_df)
    matched_df = prefilter_by_keys(
        warehouse.read(DIM_TIME), times_df, "order_datetime", match_nulls=True
    )
    assert len(re.findall("Exchange", get_query_plan(matched_df))) == 1
    assert (
        matched_df.count()
        == spark.sql("SELECT * FROM bucketed_shop.dim_time").count()
        == times_df.count()
    )


def test_initial_load_derives_bucket_count_from_extract_size(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MIN_PARTITION_BYTES", 50_000)
    raw_tables = {
        name: rows
        for name, rows in read_data_folder(data_dir).items()
        if name.startswith("raw_")
    }
    assert (
        len(
            load_warehouse_bucketed(
                spark, write_data_folder(tmp_path, raw_tables)
            ).inputFiles()
        )
        == 8
    )


def test_month_filter_is_pushed_down_to_time_scan_and_reduces_fact_rows(
    spark, data_dir
):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        may_star = MonthFilteredStar(Snapshot(spark, data_dir), ["2016-05"])
        pushed_filters = get_query_plan(may_star.read(DIM_TIME)).partition(
            "PushedFilters"
        )[2]
    assert (
        "GreaterThanOrEqual(order_datetime,2016-05-01T00:00), LessThan(order_datetime,2016-06-01T00:00)"
        in pushed_filters
    )
    assert (
        0
        < may_star.read(FACT_ORDER).count()
        < Snapshot(spark, data_dir).read(FACT_ORDER).count() / 10
    )


def test_republishing_a_month_overwrites_only_its_partition(spark, data_dir, folder):
    snapshot = Snapshot(spark, data_dir)
    files_before = set(publish_order_mart(snapshot, folder).inputFiles())
    mart_df = publish_order_mart(snapshot, folder, ["2016-05"])
    assert {
        Path(file).parent.name for file in files_before ^ set(mart_df.inputFiles())
    } == {"month_key=2016-05"}
    assert mart_df.count() == snapshot.read(FACT_ORDER).count()


def test_summary_does_not_double_count_repeated_load(spark, folder):
    warehouse = ParquetWarehouse(folder)
    summary = SalesSummary(folder / "summary")
    for _ in range(2):
        load_extract(small_shop.make_extract(spark, small_shop.sources()), warehouse)
        summary.refresh(warehouse)
    assert to_tuples(
        summary.read().selectExpr(
            "sum(order_count)", "sum(revenue)", "sum(orders_added)"
        )
    ) == [(5, 185, 5)]


def test_summary_regroups_existing_order_for_late_arriving_customer(spark, folder):
    warehouse = ParquetWarehouse(folder)
    summary = SalesSummary(folder / "summary")
    orphan_order = (
        stored_id("old"),
        None,
        Decimal(7),
        *[None] * 5,
        stored_id("c3"),
        None,
        None,
        None,
    )
    warehouse.inserts(FACT_ORDER).write(
        create_literal_df(spark, [orphan_order], FACT_ORDER.schema), 0
    )
    warehouse.create_tables()
    summary.refresh(warehouse)
    assert to_tuples(summary.read()) == [(None, None, 1, 7, 0)]

    load_extract(small_shop.make_extract(spark, small_shop.sources()), warehouse)
    summary.refresh(warehouse)
    assert to_tuples(summary.read().filter("month_start IS NULL")) == [
        (None, "PE", 1, 7, 0)
    ]
