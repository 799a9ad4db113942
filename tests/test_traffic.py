"""Tests for the shuffle and write volume of loads when no table is small enough to broadcast."""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from orderloom.functions.ids import min_id
from orderloom.operators.frames import create_literal_df, packed, unpack_id_columns
from orderloom.operators.joins import SALT_COLUMN, Lookup, enrich_wide
from orderloom.plain_sql import build_job_sql
from orderloom.plans.dimensions import new_products, new_times
from orderloom.plans.fact import normalize_order_keys
from orderloom.plans.load import Load, load_extract
from orderloom.plans.orders import build_detailed_orders
from orderloom.quality.checks import domain_violations, repeated_keys
from orderloom.registry import discover_jobs
from orderloom.schema import DIM_PRODUCT, DIM_TIME, FACT_ORDER
from orderloom.session import overriding
from orderloom.sources.extract import Extract
from orderloom.sources.layout import CUSTOMERS, ORDERS
from orderloom.sources.reviews import documents_from_rows, parse_reviews
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.catalog import CatalogWarehouse
from orderloom.storage.folder import CODEC_SETTING, Folder
from orderloom.storage.warehouse import ParquetWarehouse
from tests.small_shop import make_extract
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    raw_id,
    stored_id,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def written_plans(spark, messy_dir, monkeypatch):
    """Provide a function that runs a job, verifies its output and returns each staging table's last write plan."""
    plans = {}
    original_write = Folder.write
    explain_lock = Lock()

    def spy_write(folder, df, *partition_by, **options):
        if folder.name.startswith("stage_"):
            with explain_lock:
                plans[folder.name] = get_query_plan(df)
        original_write(folder, df, *partition_by, **options)

    def run_job(job_name: str) -> dict[str, str]:
        job = discover_jobs()[job_name]
        assert_matches_sql(job(spark, messy_dir), messy_dir, build_job_sql(job))
        return plans

    monkeypatch.setattr(Folder, "write", spy_write)
    return run_job


@pytest.fixture
def written_shuffles(monkeypatch):
    """Record the `get_shuffle_columns` result for every write, grouped by folder name."""
    shuffles = defaultdict(list)
    original_write = Folder.write

    def spy_write(folder, df, *partition_by, **options):
        shuffles[folder.name].extend(get_shuffle_columns(df))
        original_write(folder, df, *partition_by, **options)

    monkeypatch.setattr(Folder, "write", spy_write)
    return shuffles


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the columns of each shuffle in the DataFrame's physical plan as `name:type` strings."""

    def collect_shuffles(node) -> list[list[str]]:
        children = node.children()
        shuffles = [
            columns
            for i in range(children.size())
            for columns in collect_shuffles(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            shuffles.append(re.findall(r"\w+:\w+", node.schema().catalogString()))
        return shuffles

    plan = df._jdf.queryExecution().executedPlan()
    return collect_shuffles(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def get_string_id_columns(shuffles: list[list[str]]) -> list[str]:
    return [
        column
        for columns in shuffles
        for column in columns
        if column.endswith(("_id:string", "_key:string"))
    ]


def count_shuffles_per_scan(plan: str, columns: Iterable[str]) -> list[int]:
    """Count the shuffles downstream of each scan that reads all the given columns."""
    node_path, counts = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        node_path = [(level, node) for level, node in node_path if level < depth] + [
            (depth, line[depth:])
        ]
        if (scan := re.search(r"FileScan parquet \S*?\[(.*?)\]", line)) and all(
            f"{c}#" in scan[1] for c in columns
        ):
            counts.append(sum(node.startswith("Exchange") for _, node in node_path))
    return counts


def test_id_packing_round_trips_every_format(spark):
    unhyphenated = raw_id("a")
    canonical = stored_id("a")
    # Synthetic malformed IDs, some with the same length as a packed ID.
    malformed_ids = [
        "",
        "x" * 16,
        "é" * 8 + "\0",
        "\0" * 18,
        f"{unhyphenated}\n",
        f"{canonical}\n",
        unhyphenated[:-1],
        f"{{{canonical}}}",
    ]
    id_rows = [
        (text,)
        for text in [
            canonical,
            unhyphenated,
            unhyphenated.upper(),
            canonical.upper(),
            "0" * 32,
            None,
            *malformed_ids,
        ]
    ]
    df = create_literal_df(spark, id_rows, "order_id string")
    packed_ids = [value for (value,) in to_tuples(packed(df))]
    assert [len(value) for value in packed_ids[:2]] == [16, 17]
    assert len(set(packed_ids)) == len(id_rows)
    assert to_tuples(unpack_id_columns(packed(df), df)) == id_rows


def test_tables_use_zstd_unless_session_sets_a_codec(spark, folder):
    def write_and_get_codec(name: str) -> str:
        (folder / name).write(spark.range(10).coalesce(1))
        return (
            pq.read_metadata(next(Path((folder / name).path).glob("*.parquet")))
            .row_group(0)
            .column(0)
            .compression
        )

    with overriding(spark, {CODEC_SETTING: "gzip"}):
        assert write_and_get_codec("named") == "GZIP"
        spark.conf.unset(CODEC_SETTING)
        assert write_and_get_codec("unnamed") == "ZSTD"


def test_full_item_rows_are_shuffled_once_and_staged_once(written_plans):
    plans = written_plans("load_fact_order_item")
    assert [
        count
        for plan in plans.values()
        for count in count_shuffles_per_scan(plan, ["seller_id"])
        if count
    ] == [1]
    assert [name for name, plan in plans.items() if "seller_id" in plan] == [
        "stage_fact_order_item"
    ]


def test_upsert_does_not_shuffle_new_orders_for_change_detection(written_plans):
    plan = written_plans("upsert_fact_order")["stage_fact_order_changes"]
    assert sorted(count_shuffles_per_scan(plan, ["payment_value", "reasons"])) == [0, 1]


def test_staged_orders_omit_derivable_raw_values_and_round_trip(
    spark, messy_dir, folder
):
    extract = Extract.from_parquet(spark, messy_dir)
    with Load(ParquetWarehouse(folder)) as load:
        assert_same_rows(
            load.stage_orders(extract),
            normalize_order_keys(build_detailed_orders(extract)),
        )
        staged_df = (folder / "stage_orders").read()
        assert staged_df.filter("source_key = replace(order_id, '-')").isEmpty()
        assert staged_df.filter(
            "order_purchase_timestamp = string(order_datetime)"
        ).isEmpty()
        assert not staged_df.dropna(subset=["source_key", "order_id"]).isEmpty()


def test_review_collection_is_sorted_with_one_shuffle(spark, written_shuffles):
    sorted_rows = [
        *((f"r{i // 2:03}", f"o{i}", str(5 - i % 2)) for i in range(200)),
        (None, "last", "5"),
    ]
    collection_df = create_literal_df(
        spark, sorted_rows[::-1], "_id string, order_id string, review_score string"
    )
    documents_df = documents_from_rows(collection_df, "_id")
    assert (
        sum(map(len, written_shuffles.values()))
        + len(get_shuffle_columns(documents_df))
        == 1
    )
    rows_by_position = sorted(
        to_tuples(parse_reviews(documents_df).select("file_pos", "order_id"))
    )
    assert list(dict(rows_by_position).values()) == [
        order_id for _, order_id, _ in sorted_rows
    ]


def test_enrich_wide_looks_up_null_keys_only_for_null_safe_joins(spark):
    rows = [(i, i if i % 4 == 0 else None, i or None) for i in range(400)]
    df = create_literal_df(spark, rows, "file_pos long, shop int, shelf int")
    shop_lookup = Lookup(
        create_literal_df(
            spark, [(4, "north"), (None, "nowhere")], "shop int, region string"
        ),
        "shop",
    )
    levels = {8: "top", None: "floor"}
    shelves_df = create_literal_df(
        spark, list(levels.items()), "shelf int, level string"
    )
    enriched_df = enrich_wide(
        df, shop_lookup, Lookup(shelves_df, "shelf", match_nulls=True)
    )
    assert SALT_COLUMN not in get_query_plan(enriched_df)
    assert_same_rows(
        enriched_df,
        [(*row, {4: "north"}.get(row[1]), levels.get(row[2])) for row in rows],
    )


def test_customer_merge_does_not_shuffle_valid_ids_as_strings(
    written_shuffles, written_plans
):
    written_plans("rerun_warehouse_load")
    # Each of the two loads groups the malformed IDs, which have no compact encoding.
    assert (
        get_string_id_columns(written_shuffles["stage_dim_customer"])
        == ["source_key:string"] * 2
    )


def test_null_order_timestamps_do_not_reshuffle_time_dimension(
    spark, folder, written_shuffles
):
    timestamps = [
        *(f"2018-01-01 00:00:{second:02}" for second in range(20)),
        *[None] * 20,
    ]
    orders = [
        (raw_id(f"o{i}"), raw_id("c"), "created", timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    warehouse = ParquetWarehouse(folder)
    sources = defaultdict(
        list, {ORDERS: orders, CUSTOMERS: [(raw_id("c"), "u", "natal", "RN")]}
    )
    load_extract(make_extract(spark, sources), warehouse)
    assert (
        sum(
            "order_time_id:binary" in columns
            for columns in written_shuffles["stage_fact_order"]
        )
        == 1
    )
    joined_df = warehouse.read(FACT_ORDER).join(
        warehouse.read(DIM_TIME), "order_time_id"
    )
    assert_same_rows(
        joined_df.selectExpr("string(order_datetime)"),
        [(timestamp,) for timestamp in timestamps],
    )


def test_min_id_returns_lexicographic_minimum_for_any_format(spark):
    ids = [
        format_id(name)
        for name in "abcdef"
        for format_id in (stored_id, raw_id, str, lambda name: stored_id(name).upper())
    ]
    pairs = list(combinations(ids, 2))
    rows = [(i, text) for i, pair in enumerate(pairs) for text in (*pair, None)]
    min_ids_df = (
        create_literal_df(spark, rows, "pair int, id string")
        .groupBy("pair")
        .agg(min_id("id"))
    )
    assert_same_rows(min_ids_df, list(enumerate(map(min, pairs))))


def test_staged_dimension_rows_omit_derivable_source_keys_and_round_trip(
    spark, messy_dir, folder
):
    products_df = Extract.from_parquet(spark, messy_dir).products
    candidates_df = new_products(
        products_df, create_literal_df(spark, [], DIM_PRODUCT.schema)
    )
    with Load(ParquetWarehouse(folder)) as load:
        assert_same_rows(load.stage(DIM_PRODUCT, candidates_df).rows, candidates_df)
        assert (
            (folder / "stage_dim_product")
            .read()
            .filter("source_key = replace(product_id, '-')")
            .isEmpty()
        )


@pytest.mark.parametrize("check", [repeated_keys, domain_violations])
def test_quality_checks_shuffle_order_customer_ids_as_binary(
    spark, messy_dir, folder, check
):
    extract = Extract.from_parquet(spark, messy_dir)
    shuffles = get_shuffle_columns(
        check(
            folder.save(normalize_order_keys(build_detailed_orders(extract))),
            extract,
            Snapshot(spark, messy_dir),
        )
    )
    assert "order_customer_id:string" not in get_string_id_columns(shuffles)
    assert any("customer_id:binary" in columns for columns in shuffles)


def test_bucketed_insert_shuffles_ids_as_binary_and_adds_one_file_per_bucket(
    spark, messy_dir, folder, monkeypatch
):
    shuffles = []
    original_insert_into = DataFrameWriter.insertInto

    def spy_insert_into(writer, table_name):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_insert_into(writer, table_name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert_into)
    warehouse = CatalogWarehouse(folder, "packed_inserts", 4)
    fact_df = Snapshot(spark, messy_dir).read(FACT_ORDER)
    warehouse.create_tables()
    warehouse.insert(FACT_ORDER, fact_df)
    assert len(shuffles) == 1 and not get_string_id_columns(shuffles)
    assert len(list(Path(folder.path).glob("fact_order/*.parquet"))) == 4
    assert_same_rows(warehouse.read(FACT_ORDER), fact_df)


def test_control_totals_do_not_shuffle_ids_as_strings(spark, messy_dir):
    job = discover_jobs()["reconcile_load_by_month"]
    totals_df = job(spark, messy_dir)
    assert get_shuffle_columns(totals_df) and not get_string_id_columns(
        get_shuffle_columns(totals_df)
    )
    assert_matches_sql(totals_df, messy_dir, build_job_sql(job))


def test_repeated_load_validates_only_orders_not_already_loaded(
    spark, messy_dir, folder, monkeypatch
):
    extract = Extract.from_parquet(spark, messy_dir)
    warehouse = ParquetWarehouse(folder)
    validated_counts = []
    first_result = load_extract(extract, warehouse)

    def spy_enrich_wide(df, *lookups):
        validated_counts.append(df.count())
        return enrich_wide(df, *lookups)

    monkeypatch.setattr("orderloom.plans.fact.enrich_wide", spy_enrich_wide)
    second_result = load_extract(extract, warehouse)
    assert first_result.inserted[FACT_ORDER] and not second_result.inserted.total()
    assert validated_counts == [
        second_result.rejected[FACT_ORDER]
        - extract.orders.filter("order_id IS NULL").count()
    ]


def test_bucketed_tables_use_zstd_when_session_codec_is_unset(spark, messy_dir, folder):
    warehouse = CatalogWarehouse(folder, "compressed_buckets", 2)
    with overriding(spark, {CODEC_SETTING: "gzip"}):
        spark.conf.unset(CODEC_SETTING)
        warehouse.create_tables()
        warehouse.insert(FACT_ORDER, Snapshot(spark, messy_dir).read(FACT_ORDER))
    files = Path(folder.path).glob("fact_order/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_control_totals_shuffle_the_source_orders_once(spark, messy_dir):
    shuffles = get_shuffle_columns(
        discover_jobs()["reconcile_load_by_month"](spark, messy_dir)
    )
    assert sum("order_id:binary" in columns for columns in shuffles) == len(
        ["source", "stored", "inserted"]
    )


def test_staged_time_rows_omit_derivable_ids_and_round_trip(spark, messy_dir, folder):
    orders_df = (folder / "orders").save(
        build_detailed_orders(Extract.from_parquet(spark, messy_dir))
    )
    times_df = new_times(orders_df, create_literal_df(spark, [], DIM_TIME.schema))
    candidates_df = times_df.replace(
        times_df.dropna(subset="order_time_id").first().order_time_id, stored_id("own")
    )
    with Load(ParquetWarehouse(folder)) as load:
        assert_same_rows(load.stage(DIM_TIME, candidates_df).rows, candidates_df)
        assert to_tuples(
            (folder / "stage_dim_time").read().select("order_time_id").dropna()
        ) == [(stored_id("own"),)]
