"""Tests for warehouse loads, using a small dataset with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from orderloom.operators.frames import create_literal_df
from orderloom.plans.backfill import backfill_by_year
from orderloom.plans.flat import denormalize_orders
from orderloom.plans.items import load_items
from orderloom.plans.load import load_extract
from orderloom.plans.orders import deduplicate_orders
from orderloom.plans.retry import retry_quarantine
from orderloom.plans.rollback import roll_back
from orderloom.plans.strict import load_strictly
from orderloom.plans.upsert import upsert_catalogue, upsert_extract
from orderloom.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_ORDER,
    SURROGATE_DIMENSIONS,
    TABLES,
)
from orderloom.session import overriding
from orderloom.sources.extract import Extract
from orderloom.sources.layout import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SOURCES,
)
from orderloom.sources.reviews import documents_from_rows
from orderloom.steps.keys import surrogate_keys
from orderloom.storage.folder import Folder
from orderloom.storage.warehouse import ParquetWarehouse
from tests import small_shop
from tests.small_shop import (
    make_extract,
    item,
    order,
    make_payment_row,
    make_review_row,
)
from tests.support import (
    DST_TIMEZONE_CONF,
    assert_same_rows,
    read_star_tables,
    sort_rows,
    raw_id,
    stored_id,
    to_tuples,
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(Folder(spark, tmp_path_factory.mktemp("loaded")))
    with overriding(spark, DST_TIMEZONE_CONF):
        load_extract(make_extract(spark, small_shop.sources()), warehouse)
    return warehouse


@pytest.fixture
def sources() -> small_shop.SourceRows:
    return small_shop.sources()


def reasons(warehouse, table) -> dict[str, str]:
    return dict(
        to_tuples(warehouse.quarantine.read(table).select("source_key", "reasons"))
    )


def test_fact_table_uses_first_item_payment_and_review_per_order(loaded):
    assert_same_rows(denormalize_orders(loaded), small_shop.denormalized_orders())


def test_dimensions_contain_customers_with_orders_all_products_and_first_statuses(
    loaded,
):
    def get_merge_keys(table) -> set:
        return {key for (key,) in to_tuples(loaded.read(table).select(table.merge_key))}

    assert get_merge_keys(DIM_ORDER_STATUS) == {"canceled", "delivered", "shipped"}
    assert get_merge_keys(DIM_PAYMENT_METHOD) == {
        "Not defined",
        "bank_slip",
        "credit_card",
        "credit_card, voucher",
    }
    assert get_merge_keys(DIM_CUSTOMER) == set(map(stored_id, ("c1", "c2", "c3")))
    assert get_merge_keys(DIM_PRODUCT) == set(map(stored_id, ("p1", "p2", "p3", "p4")))


def test_time_dimension_ignores_dst_transitions(loaded):
    assert_same_rows(
        loaded.read(DIM_TIME).drop("order_time_id"),
        [
            (
                datetime(2016, 2, 29, 12),
                "Monday",
                "February",
                1,
                2016,
                date(2016, 2, 29),
                "12:00:00",
            ),
            (
                datetime(2017, 10, 15, 0, 30),
                "Sunday",
                "October",
                4,
                2017,
                date(2017, 10, 15),
                "00:30:00",
            ),
            (
                datetime(2018, 3, 31, 23, 59, 59),
                "Saturday",
                "March",
                1,
                2018,
                date(2018, 3, 31),
                "23:59:59",
            ),
            (
                datetime(2018, 4, 1),
                "Sunday",
                "April",
                2,
                2018,
                date(2018, 4, 1),
                "00:00:00",
            ),
        ],
    )


def test_clean_load_leaves_only_star_schema_tables(loaded):
    assert {path.name for path in Path(loaded.folder.path).iterdir()} == {
        table.name for table in TABLES
    }


def test_changes_to_existing_orders_add_dimension_rows_without_updating_facts(
    spark, loaded, folder, sources
):
    sources[ORDERS][3] = order("o4", "c1", "lost", "2016-02-29 12:00:00")
    sources[ITEMS][0] = item("o1", 1, "unknown", "100000000", "0")
    sources[REVIEWS] += [
        make_review_row("o3", review_score=2),
        make_review_row("o1", review_score=1),
    ]
    warehouse = ParquetWarehouse.copy_of(loaded, folder)
    report = load_extract(make_extract(spark, sources), warehouse)
    assert +report.inserted == {DIM_ORDER_STATUS: 1}
    assert report.rejected.total() == 0
    assert_same_rows(denormalize_orders(warehouse), small_shop.denormalized_orders())


def test_null_status_and_time_members_are_inserted_once_across_loads(
    spark, loaded, folder, sources
):
    sources[ORDERS] += [order("o6", "c1", None, "NA"), order("o7", "c1", "nan", None)]
    sources[PAYMENTS].append(make_payment_row("o6", 1, None, 2))
    warehouse = ParquetWarehouse.copy_of(loaded, folder)
    first_report, second_report = (
        load_extract(make_extract(spark, sources), warehouse) for _ in range(2)
    )
    assert +first_report.inserted == {DIM_ORDER_STATUS: 1, DIM_TIME: 1, FACT_ORDER: 2}
    assert second_report.inserted.total() == 0
    assert (
        warehouse.read(FACT_ORDER)
        .filter("order_status_id IS NULL OR order_time_id IS NULL")
        .isEmpty()
    )
    assert to_tuples(
        warehouse.read(DIM_TIME).filter("order_datetime IS NULL").drop("order_time_id")
    ) == [(None,) * 7]


def test_rejected_rows_are_quarantined_with_every_reason(spark, folder, sources):
    sources[ORDERS] += [
        ("xyz", None, "s" * 41, "2018-02-30 00:00:00"),
        (raw_id("o5").upper(), raw_id("c1"), "shipped", None),
        ("NA", raw_id("c1"), "shipped", None),
    ]
    sources[ITEMS][0] = item("o1", 1, "p1", "99999999.995", "-1")
    sources[CUSTOMERS].pop(3)
    sources[PRODUCTS][2] = ("p2", "toys")
    warehouse = ParquetWarehouse(folder)
    report = load_extract(make_extract(spark, sources), warehouse)
    assert reasons(warehouse, FACT_ORDER) == {
        raw_id("o1"): "out_of_range",
        raw_id("o2"): "no_product",
        raw_id("o3"): "no_customer",
        "xyz": "bad_order_id,bad_timestamp,no_customer,no_status",
        raw_id("o5").upper(): "repeated_order",
        None: "missing_order_id",
    }
    assert reasons(warehouse, DIM_CUSTOMER) == {
        raw_id("c3"): "customer_state_too_long",
        None: "missing_id",
    }
    assert reasons(warehouse, DIM_PRODUCT) == {"p2": "bad_id"}
    assert (report.inserted[FACT_ORDER], report.rejected[FACT_ORDER]) == (2, 6)


def test_rerun_completes_partially_failed_load(spark, loaded, folder, sources):
    class FailOnProductInsertWarehouse(ParquetWarehouse):
        def insert(self, table, df):
            if table is DIM_PRODUCT:
                raise OSError("storage is away")
            super().insert(table, df)

    with pytest.raises(OSError):
        load_extract(make_extract(spark, sources), FailOnProductInsertWarehouse(folder))
    report = load_extract(make_extract(spark, sources), ParquetWarehouse(folder))
    assert +report.inserted == {DIM_PRODUCT: 4, FACT_ORDER: 5}
    assert read_star_tables(ParquetWarehouse(folder)) == read_star_tables(loaded)


def test_retry_with_late_arriving_products_matches_single_load(
    spark, loaded, folder, sources
):
    sources[ORDERS].append(
        (stored_id("o3"), raw_id("c3"), "canceled", "2018-04-01 00:00:00")
    )
    warehouse = ParquetWarehouse(folder)
    initial_report = load_extract(
        make_extract(spark, sources | {PRODUCTS: []}), warehouse
    )
    retry_report = retry_quarantine(
        warehouse, initial_report.load_id, make_extract(spark, sources).products
    )
    assert (initial_report.inserted[FACT_ORDER], retry_report.inserted[FACT_ORDER]) == (
        1,
        4,
    )
    assert read_star_tables(warehouse) == read_star_tables(loaded)
    assert warehouse.quarantine.open_loads(FACT_ORDER) == [retry_report.load_id]
    assert reasons(warehouse, FACT_ORDER) == {stored_id("o3"): "repeated_order"}


def test_rollback_of_latest_load_reverts_inserts_updates_and_quarantine(
    spark, loaded, folder, sources
):
    sources[ORDERS] += [
        order("o6", "c4", "lost", None),
        order("o7", "nobody", None, None),
    ]
    sources[ITEMS][0] = item("o1", 1, "p1", "1", "1")
    extract = make_extract(spark, sources)
    warehouse = ParquetWarehouse.copy_of(loaded, folder)
    upsert_report = upsert_extract(extract, warehouse)
    items_report, rerun_report = (
        load_items(extract.items, warehouse) for _ in range(2)
    )
    assert (
        items_report.inserted.total(),
        items_report.rejected.total(),
        rerun_report.inserted.total(),
    ) == (6, 1, 0)
    with pytest.raises(ValueError, match="latest"):
        roll_back(warehouse, upsert_report.load_id)

    assert (
        roll_back(ParquetWarehouse(folder), items_report.load_id)
        == items_report.inserted
    )
    assert (
        roll_back(ParquetWarehouse(folder), upsert_report.load_id)
        == upsert_report.inserted
    )
    assert not roll_back(warehouse, upsert_report.load_id) and not reasons(
        warehouse, FACT_ORDER
    )
    assert read_star_tables(warehouse) == read_star_tables(loaded)
    assert load_extract(extract, warehouse).inserted == upsert_report.inserted
    assert warehouse.read(FACT_ORDER).count() == 6


def test_strict_load_commits_a_clean_extract(spark, loaded, folder, sources):
    assert load_strictly(
        make_extract(spark, sources), ParquetWarehouse(folder)
    ).committed
    assert read_star_tables(ParquetWarehouse(folder)) == read_star_tables(loaded)


@pytest.mark.parametrize(
    "failing", [DIM_TIME, FACT_ORDER], ids=lambda table: table.name
)
def test_strict_load_is_atomic_on_write_failure(
    spark, loaded, folder, sources, failing
):
    class FailAfterInsertWarehouse(ParquetWarehouse):
        def insert(self, table, df):
            super().insert(table, df)
            if table is failing:
                raise OSError("storage is away")

    with pytest.raises(OSError):
        load_strictly(make_extract(spark, sources), FailAfterInsertWarehouse(folder))
    assert not any(ParquetWarehouse(folder).row_counts().values())
    load_extract(make_extract(spark, sources), ParquetWarehouse(folder))
    assert read_star_tables(ParquetWarehouse(folder)) == read_star_tables(loaded)


def test_rerun_does_not_duplicate_open_quarantine_rows(spark, messy_dir, folder):
    warehouse = ParquetWarehouse(folder)
    first_report, second_report = (
        load_extract(Extract.from_parquet(spark, messy_dir), warehouse)
        for _ in range(2)
    )
    assert second_report.rejected[FACT_ORDER] > 0
    assert {
        table: warehouse.quarantine.read(table).count() for table in TABLES
    } == dict(first_report.rejected)


def test_malformed_record_is_quarantined_by_default_and_fails_strict_load(
    spark, loaded, tmp_path, folder, sources
):
    sources[PAYMENTS].append((raw_id("o3"), "12x", "voucher", 1, None))
    extract = Extract.from_files(
        spark, small_shop.write_source_files(tmp_path / "files", sources)
    )
    warehouse = ParquetWarehouse(folder)
    assert load_strictly(extract, warehouse).violations["unreadable_records"] == 1
    assert not any(warehouse.row_counts().values())

    quarantined_df = warehouse.quarantine.unreadable_records(
        load_extract(extract, warehouse).load_id
    ).read()
    assert to_tuples(quarantined_df.select("source", "text")) == [
        ("raw_payments", f"{raw_id('o3')},12x,voucher,1,\r")
    ]
    assert read_star_tables(warehouse) == read_star_tables(loaded)


def test_loading_connector_reviews_matches_loading_exported_reviews(
    spark, loaded, folder, sources
):
    rows = [
        ("b", raw_id("o1"), "1"),
        ("a", raw_id("o1"), "5"),
        (None, raw_id("o2"), "2"),
        *[("c", raw_id("o2"), "4")] * 2,
    ]
    connector_df = create_literal_df(
        spark, rows, "_id string, order_id string, review_score string"
    )
    load_extract(
        make_extract(spark, sources).with_reviews(
            documents_from_rows(connector_df, "_id")
        ),
        ParquetWarehouse(folder),
    )
    assert read_star_tables(ParquetWarehouse(folder)) == read_star_tables(loaded)


def test_surrogate_keys_match_ids_stored_by_initial_load(spark, messy_dir, folder):
    warehouse = ParquetWarehouse(folder)
    load_extract(Extract.from_parquet(spark, messy_dir), warehouse)
    stored_keys = [
        row
        for table in SURROGATE_DIMENSIONS
        for row in to_tuples(warehouse.read(table).select(table.primary_key))
    ]
    assert sort_rows(surrogate_keys(spark, messy_dir).select("member_id")) == sort_rows(
        stored_keys
    )


def test_strict_load_rejects_duplicate_review_and_writes_nothing(
    spark, folder, sources
):
    sources[REVIEWS].append(make_review_row("o1", review_score=1))
    warehouse = ParquetWarehouse(folder)
    report = load_strictly(make_extract(spark, sources), warehouse)
    assert report.violations == {
        "check_keys": 1,
        "check_foreign_keys": 0,
        "check_domains": 0,
        "missing_order_id": 0,
    }
    assert to_tuples((report.evidence / "check_keys").read()) == [
        ("fact_order", stored_id("o1"), 2)
    ]
    assert not report.committed and not any(warehouse.row_counts().values())


def test_upsert_is_idempotent_and_leaves_rejected_orders_unchanged(
    spark, loaded, folder, sources
):
    sources[ITEMS][0] = item("o1", 1, "p1", "0.005", "-0.004")
    sources[ITEMS][1] = item("o2", 40_000, "p2", "1", "1")
    sources[ORDERS].append(order("o6", "c1", "shipped", None))
    warehouse = ParquetWarehouse.copy_of(loaded, folder)
    first_report, second_report = (
        upsert_extract(make_extract(spark, sources), warehouse) for _ in range(2)
    )
    assert (
        first_report.updated[FACT_ORDER],
        first_report.inserted[FACT_ORDER],
        first_report.rejected[FACT_ORDER],
    ) == (1, 1, 1)
    assert second_report.updated.total() == second_report.inserted.total() == 0
    prices = dict(
        to_tuples(warehouse.read(FACT_ORDER).select("order_id", "product_price"))
    )
    assert (len(prices), prices[stored_id("o1")], prices[stored_id("o2")]) == (
        6,
        Decimal("0.01"),
        Decimal("20.00"),
    )
    assert read_star_tables(
        ParquetWarehouse.copy_of(warehouse, folder / "compacted")
    ) == read_star_tables(warehouse)


def test_retry_keeps_rejected_update_in_quarantine(spark, loaded, folder, sources):
    sources[ITEMS][0] = item("o1", 1, "unknown", "1", "1")
    warehouse = ParquetWarehouse.copy_of(loaded, folder)
    retry_quarantine(
        warehouse, upsert_extract(make_extract(spark, sources), warehouse).load_id
    )
    assert reasons(warehouse, FACT_ORDER) == {raw_id("o1"): "no_product"}


def test_catalogue_upsert_is_idempotent_and_uses_last_non_null_category(
    spark, loaded, folder, sources
):
    sources[PRODUCTS].append((raw_id("p1"), None))
    warehouse = ParquetWarehouse.copy_of(loaded, folder)
    products_df = make_extract(spark, sources).products
    assert [
        upsert_catalogue(products_df, warehouse).updated[DIM_PRODUCT] for _ in range(2)
    ] == [1, 0]
    assert dict(to_tuples(warehouse.read(DIM_PRODUCT)))[stored_id("p1")] == "garden"


def test_backfill_matches_sequential_yearly_loads(spark, messy_dir, folder):
    extract = Extract.from_parquet(spark, messy_dir)
    backfill_warehouse = ParquetWarehouse(folder / "backfilled")
    sequential_warehouse = ParquetWarehouse(folder / "one_by_one")
    year_by_order = {
        key: purchased_at.year if purchased_at else 0
        for _, key, *_, purchased_at in to_tuples(deduplicate_orders(extract.orders))
    }

    reports = dict(backfill_by_year(extract, backfill_warehouse))

    assert list(reports) == sorted(set(year_by_order.values()))
    source_dfs = {source: extract.raw(source) for source in SOURCES}
    for year, report in reports.items():
        in_batch = extract.raw(ORDERS).order_id.isin(
            [key for key in year_by_order if year_by_order[key] == year]
        )
        batch = Extract.from_frames(
            source_dfs | {ORDERS: extract.raw(ORDERS).filter(in_batch)}
        )
        assert load_extract(batch, sequential_warehouse).inserted == report.inserted
    assert read_star_tables(backfill_warehouse) == read_star_tables(
        sequential_warehouse
    )
