"""Test the data quality jobs against hand-computed results, using `small_shop` data with injected errors."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.quality import jobs
from orderloom.sources.layout import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from tests import small_shop
from tests.small_shop import item, order, make_review_row
from tests.support import (
    assert_same_rows,
    add_file_pos,
    raw_id,
    stored_id,
    write_data_folder,
)


@pytest.fixture
def sources() -> small_shop.SourceRows:
    return small_shop.sources()


@pytest.fixture
def run(spark, tmp_path, sources):
    """Return a function that runs a job on the current `sources` and any given warehouse tables."""

    def run_job(job, **stored_tables: list[tuple]):
        source_tables = {
            source.name: add_file_pos(rows) for source, rows in sources.items()
        }
        return job(
            spark,
            write_data_folder(
                tmp_path,
                source_tables
                | {f"stored_{name}": rows for name, rows in stored_tables.items()},
            ),
        )

    return run_job


def test_multiple_reviews_and_merged_accounts_cause_duplicate_staged_keys(run, sources):
    sources[REVIEWS] += [
        make_review_row("o3"),
        make_review_row("o3"),
        make_review_row("o3"),
    ]
    sources[CUSTOMERS].append((raw_id("c3"), "u9", "olinda", "PE"))
    sources[PRODUCTS] += [(stored_id("p1"), "toys"), (stored_id("p2"), "toys")]
    assert_same_rows(
        run(jobs.check_keys, dim_product=[(stored_id("p2"), None)]),
        [
            ("fact_order", stored_id("o3"), 6),
            ("dim_customer", stored_id("c3"), 2),
            ("dim_product", stored_id("p1"), 2),
        ],
    )


def test_product_foreign_key_checks_first_item_only_and_accepts_stored_products(
    run, sources
):
    sources[ITEMS] = [
        item("o1", 1, "lost", "1", "1"),
        item("o2", 1, "old", "1", "1"),
        item("o2", 2, "lost", "1", "1"),
    ]
    sources[ORDERS][2] = order("o3", "nobody", "s" * 41, None)
    assert_same_rows(
        run(jobs.check_foreign_keys, dim_product=[(stored_id("old"), None)]),
        [
            (raw_id("o1"), "dim_product", raw_id("lost")),
            (raw_id("o3"), "dim_customer", raw_id("nobody")),
            (raw_id("o3"), "dim_order_status", "s" * 41),
        ],
    )


def test_domain_checks_accept_boundary_values_and_flag_invalid_values(run, sources):
    sources[ITEMS] = [
        item("o1", 1, "p1", "99999999.994", None),
        item("o2", 32_768, "p1", "99999999.995", None),
    ]
    sources[PRODUCTS] = [
        (raw_id("p1"), "c" * 80 + "  "),
        (raw_id("p2"), "c" * 81),
        ("NA", None),
        ("p3", None),
    ]
    assert_same_rows(
        run(jobs.check_domains),
        [
            ("order", raw_id("o2"), "product_price", "out_of_range"),
            ("order", raw_id("o2"), "number_of_items", "out_of_range"),
            ("product", raw_id("p2"), "product_category", "too_long"),
            ("product", None, "product_id", "missing"),
            ("product", "p3", "product_id", "malformed"),
        ],
    )


def test_audit_counts_every_row_with_a_duplicate_key(run):
    fact_rows = [
        (key, *[None] * 10, status)
        for key, status in [("a", "s1"), ("a", "gone"), (None, None)]
    ]
    audit_df = run(
        jobs.audit_stored_warehouse,
        fact_order=fact_rows,
        dim_order_status=[("s1", "x"), ("s2", "x"), ("s3", None)],
    )
    assert_same_rows(
        audit_df.filter("findings > 0"),
        [
            ("primary_key", "fact_order", "order_id", 3, 1, 3),
            ("foreign_key", "fact_order", "order_status_id", 3, 1, 1),
            ("unique", "dim_order_status", "order_status", 3, 1, 2),
            ("unused", "dim_order_status", "status_id", 3, 0, 2),
        ],
    )


def test_profile_distinguishes_nulls_from_missing_value_markers(run):
    profile_df = run(jobs.profile_source_columns).filter(
        "column_name IN ('product_category_name', 'freight_value')"
    )
    assert_same_rows(
        profile_df.drop("table_name"),
        [("product_category_name", 5, 1, 1, 3, 6), ("freight_value", 7, 1, 0, 4, None)],
    )


def test_uuid_format_variants_are_counted_under_one_normalized_key(run, sources):
    sources[PRODUCTS] = [
        (key, None)
        for key in (raw_id("p"), raw_id("p"), stored_id("p"), " 1", "NA", None)
    ]
    assert_same_rows(
        run(jobs.normalize_uuid_keys)
        .filter("source_column = 'raw_products.product_id'")
        .drop("source_column"),
        [
            (raw_id("p"), stored_id("p"), "ok", 2, 2),
            (stored_id("p"), stored_id("p"), "ok", 1, 2),
            (" 1", None, "malformed", 1, None),
            (None, None, "missing", 2, None),
        ],
    )


def test_dedup_orders_keeps_first_row_including_nulls(run, sources):
    sources[ORDERS] = [
        ("a", None, "x", "?"),
        ("a", "c", "y", "?"),
        ("a", "NA", "x", "?"),
        ("", "c", None, None),
    ]
    assert_same_rows(
        run(jobs.dedup_orders),
        [("a", 0, None, "x", "?", 3, 2), (None, 30, "c", None, None, 1, 1)],
    )


def test_dedup_payments_includes_payment_type_in_key(run, sources):
    sources[PAYMENTS] = [
        ("a", 1, "NA", None, 1),
        ("a", 1, None, 2, 2),
        ("a", 1, "card", 3, 3),
    ]
    assert_same_rows(
        run(jobs.dedup_payments),
        [(0, "a", 1, None, None, 1, 2), (20, "a", 1, "card", 3, 3, 1)],
    )


def test_join_coverage(run):
    assert_same_rows(
        run(jobs.source_join_coverage),
        [
            ("orders_items", 4, 1, 1, 2, 8),
            ("orders_payments", 4, 1, 0, 3, 9),
            ("orders_reviews", 4, 1, 1, 1, 6),
            ("orders_customers", 3, 0, 1, 2, 9),
            ("items_products", 3, 0, 1, 2, 11),
        ],
    )


def test_exactly_seven_days_is_not_late(run, sources):
    timestamps = (
        "2020-01-08 00:00:01",
        "2020-01-01 00:00:01",
        "2020-01-01 00:00:00",
        "2030-01-01 00:00:00",
    )
    sources[ORDERS] = [
        (f"o{i}", None, None, timestamp) for i, timestamp in enumerate(timestamps)
    ]
    assert_same_rows(
        run(jobs.late_orders),
        [("o2", 20, datetime(2020, 1, 1), datetime(2020, 1, 8, 0, 0, 1), 604_801)],
    )


def test_city_names_standardize_to_most_frequent_spelling_per_state(run, sources):
    locations = [
        ("são  josé", "SP"),
        ("são  josé", "SP"),
        ("SAO JOSE ", "SP"),
        ("sao jose", None),
        ("Sao Jose", None),
    ]
    sources[CUSTOMERS] = [
        (f"c{i}", None, *location) for i, location in enumerate(locations)
    ]
    assert_same_rows(
        run(jobs.standardize_city_names),
        [
            ("SP", "são  josé", "sao jose", "são  josé", 2),
            ("SP", "SAO JOSE ", "sao jose", "são  josé", 1),
            (None, "sao jose", "sao jose", "Sao Jose", 1),
            (None, "Sao Jose", "sao jose", "Sao Jose", 1),
        ],
    )


def test_every_source_order_is_stored_inserted_or_rejected(run, sources):
    sources[ORDERS].append(order("o6", "c1", "shipped", "yesterday"))
    assert_same_rows(
        run(jobs.reconcile_load_by_month, fact_order=[(stored_id("o2"), *[None] * 11)]),
        [
            (date(2016, 2, 1), 1, 0, 1, 0, 30, 30),
            (date(2017, 10, 1), 1, 0, 1, 0, 110, 110),
            (date(2018, 3, 1), 2, 1, 1, 0, 45, 0),
            (date(2018, 4, 1), 1, 0, 1, 0, 0, 0),
            (None, 1, 0, 0, 1, 0, 0),
        ],
    )


def test_reconciles_order_value_with_items_and_payments(run, sources):
    sources[PAYMENTS] = [(raw_id("o2"), 1, "card", 1, amount) for amount in (130, 999)]
    assert_same_rows(
        run(jobs.reconcile_order_value),
        [
            (raw_id("o1"), 110, 110, None, 0, None),
            (
                raw_id("o2"),
                45,
                Decimal("132.5"),
                130,
                Decimal("-87.5"),
                Decimal("-2.5"),
            ),
            (raw_id("o3"), None, None, None, None, None),
            (raw_id("o4"), 30, 20, None, 10, None),
            (raw_id("o5"), None, 50, None, None, None),
        ],
    )


def test_order_value_is_attributed_to_first_item_category(run):
    expected = [
        ("toys", 110, 270, -160),
        ("Not informed", 75, Decimal("42.5"), Decimal("32.5")),
    ]
    assert_same_rows(run(jobs.category_attribution_gap), expected)


def test_changes_to_a_stored_order_are_listed_by_field(run):
    stored_order = (
        stored_id("o1"),
        -1,
        110,
        Decimal("0.5"),
        10,
        3,
        None,
        None,
        None,
        None,
        "m",
        "gone",
    )
    changes_df = run(
        jobs.ignored_order_changes,
        fact_order=[stored_order],
        dim_payment_method=[("m", "credit_card")],
    )
    assert_same_rows(
        changes_df.drop("order_id"),
        [
            ("score", "-1", "5"),
            ("product_price", "0.50", "100.00"),
            ("number_of_items", None, "1"),
            ("order_status", None, "delivered"),
        ],
    )
