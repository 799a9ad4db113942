"""Tests that compaction rewrites warehouse files without affecting reads or subsequent loads."""

from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.plans.rollback import roll_back
from orderloom.schema import DIM_PRODUCT
from orderloom.storage.compaction import compact_tables, list_replaced_files
from orderloom.storage.folder import Folder
from orderloom.storage.tables import RewriteError
from orderloom.storage.warehouse import ParquetWarehouse
from tests.support import sort_rows, to_tuples


def products(
    spark,
    start: int,
    stop: int,
    files: int = 2,
    category: str = "if(id % 2 = 0, 'toys', NULL)",
):
    columns = "md5(string(id)) AS product_id", f"{category} AS product_category"
    return spark.range(start, stop, numPartitions=files).selectExpr(*columns)


@pytest.fixture
def warehouse(spark, folder) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(folder)
    for load_index in range(3):
        warehouse.running_load = f"load{load_index}"
        warehouse.insert(
            DIM_PRODUCT, products(spark, 10 * load_index, 10 * load_index + 10)
        )
    return warehouse


def test_deleting_replaced_files_preserves_rows_batches_and_updates(
    spark, warehouse, folder
):
    for category in "'garden'", "'books'":
        warehouse.update(DIM_PRODUCT, products(spark, 0, 4, category=category))
    insert_log = warehouse.inserts(DIM_PRODUCT)
    rows_before = sort_rows(warehouse.read(DIM_PRODUCT)), sort_rows(
        insert_log.read(after=0, before=2)
    )

    assert to_tuples(compact_tables(folder).select("files_before", "files_after")) == [
        (10, 2)
    ]
    for path, _ in to_tuples(list_replaced_files(folder)):
        Path(path.removeprefix("file:")).unlink()

    assert len(list(Path(folder.path).rglob("*.parquet"))) == 2
    assert rows_before == (
        sort_rows(warehouse.read(DIM_PRODUCT)),
        sort_rows(insert_log.read(after=0, before=2)),
    )
    assert insert_log.recorded_schema().jsonValue() == DIM_PRODUCT.schema.jsonValue()


def test_rollback_and_insert_work_after_compaction(spark, warehouse, folder):
    main(["compact", folder.path])
    assert roll_back(warehouse, "load2")[DIM_PRODUCT] == 10
    warehouse.insert(DIM_PRODUCT, products(spark, 20, 25))
    assert to_tuples(compact_tables(folder).select("files_before", "files_after")) == [
        (3, 1)
    ]
    assert sort_rows(warehouse.read(DIM_PRODUCT)) == sort_rows(products(spark, 0, 25))


def test_compaction_approximates_target_size_and_skips_large_compacted_files(
    spark, warehouse, folder
):
    target_bytes = 40_000
    insert_log = warehouse.inserts(DIM_PRODUCT)
    warehouse.insert(DIM_PRODUCT, products(spark, 30, 10_000, files=1))
    report = compact_tables(folder, target_bytes).first()
    assert (
        1 < report.files_after <= 1 + 2 * report.bytes_before / target_bytes
        and report.largest_file_bytes <= 2 * target_bytes
    )

    previous_segments = insert_log.segments()
    warehouse.insert(DIM_PRODUCT, products(spark, 10_000, 10_010, files=5))
    assert (
        compact_tables(folder, target_bytes).first().files_after
        == report.files_after + 1
    )
    compacted_segments = insert_log.segments()
    compact_tables(folder, target_bytes)
    assert (
        compacted_segments[:-1] == previous_segments
        and insert_log.segments() == compacted_segments
    )
    assert sort_rows(warehouse.read(DIM_PRODUCT)) == sort_rows(
        products(spark, 0, 10_010)
    )


def test_rewrite_that_alters_rows_is_not_committed(warehouse, folder, monkeypatch):
    rows_before = sort_rows(warehouse.read(DIM_PRODUCT))
    original_write = Folder.write
    # Simulate a faulty write that replaces nulls with empty strings.
    monkeypatch.setattr(
        Folder,
        "write",
        lambda self, df, **options: original_write(self, df.fillna(""), **options),
    )
    with pytest.raises(RewriteError):
        compact_tables(folder)
    assert (
        sort_rows(warehouse.read(DIM_PRODUCT)) == rows_before
        and list_replaced_files(folder).isEmpty()
    )


def test_compacting_missing_warehouse_raises(folder):
    with pytest.raises(FileNotFoundError):
        compact_tables(folder)
