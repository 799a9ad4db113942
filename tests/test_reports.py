"""Test the reports against hand-computed results, using small sets of synthetic orders."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from orderloom.reports import jobs
from tests.support import assert_same_rows, add_file_pos, write_data_folder

DEFAULT_ORDER = {
    "at": "2020-01-06 10:00",
    "value": 10,
    "state": "SP",
    "city": "santos",
    "category": "toys",
}
DEFAULT_ORDER |= {"method": "voucher", "status": "delivered"}
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on a warehouse of orders, each given as overrides to `DEFAULT_ORDER`."""

    def run_job(job, *orders: dict, unsold_products: tuple = ()):
        dimensions = {
            name: set()
            for name in (
                "time",
                "customer",
                "product",
                "payment_method",
                "order_status",
            )
        }
        fact_rows = []
        for i, overrides in enumerate(orders):
            order = DEFAULT_ORDER | overrides
            ts = order["at"] and datetime.fromisoformat(order["at"])
            dim_rows = (
                ts
                and (
                    order["at"],
                    ts,
                    f"{ts:%A}",
                    f"{ts:%B}",
                    (ts.month + 2) // 3,
                    ts.year,
                    ts.date(),
                    f"{ts:%T}",
                ),
                (
                    f"{order['city']}/{order['state']}/{order.get('customer')}",
                    order["city"],
                    order["state"],
                ),
                order["category"]
                and (order.get("product", order["category"]), order["category"]),
                order["method"] and (order["method"], order["method"]),
                order["status"] and (order["status"], order["status"]),
            )
            for dimension, row in zip(dimensions.values(), dim_rows):
                dimension.add(row)
            amounts = (
                None if order.get(key) is None else Decimal(order[key])
                for key in ("value", "price", "freight")
            )
            counts = order.get("installments"), order.get("items")
            fact_rows.append(
                (
                    f"o{i}",
                    order.get("score"),
                    *amounts,
                    *counts,
                    *(row and row[0] for row in dim_rows),
                )
            )
        dimensions["product"].update(unsold_products)
        tables = {
            f"stored_dim_{name}": dim_rows - {None}
            for name, dim_rows in dimensions.items()
        }
        return job(
            spark,
            write_data_folder(tmp_path, tables | {"stored_fact_order": fact_rows}),
        )

    return run_job


def test_sales_by_location_ranks_ties_equally_and_keeps_null_state(report):
    orders = [
        {"price": 10, "freight": 1},
        {"price": 30, "customer": 2},
        {"city": "itu", "value": 20},
    ]
    orders += [
        {"city": "Itu"},
        {"state": None, "value": None, "price": 0, "freight": 1},
    ]
    assert_same_rows(
        report(jobs.sales_by_location, *orders),
        [
            ("SP", "santos", 2, 2, 20, 0.1, 0.4, 1),
            ("SP", "itu", 1, 1, 20, None, 0.4, 1),
            ("SP", "Itu", 1, 1, 10, None, 0.2, 3),
            (None, "santos", 1, 1, 0, None, None, 1),
        ],
    )


def test_mixed_payment_is_fully_attributed_to_each_type(report):
    orders = [
        {"method": "card, voucher", "installments": 4},
        {"installments": 1},
        {"installments": -1},
    ]
    usage_df = report(
        jobs.payment_type_usage,
        *orders,
        {"method": None},
        {"at": None, "installments": 0},
    )
    assert_same_rows(
        usage_df,
        [
            (2020, "card", 1, 1, 10, 1, 4.0),
            (2020, "voucher", 3, 1, 30, 1, 2.5),
            (None, "voucher", 1, 0, 10, 0, None),
        ],
    )


def test_cube_distinguishes_null_state_from_grand_total(report):
    cube_df = report(jobs.sales_cube, {}, {"status": "lost"}, {"state": None}).filter(
        "rolled_up IN (7, 15)"
    )
    assert_same_rows(
        cube_df.select(
            "rolled_up", "customer_state", "order_count", "customer_count", "revenue"
        ),
        [(7, "SP", 2, 1, 20), (7, None, 1, 1, 10), (15, None, 3, 2, 30)],
    )


def test_out_of_range_scores_count_as_unrated(report):
    orders = [{"score": score} for score in (1, 4, 4, -1, 6, None)] + [{"status": None}]
    expected = [
        ("delivered", 6, 1, 0, 0, 2, 0, 3, 3.0),
        (None, 1, 0, 0, 0, 0, 0, 1, None),
    ]
    assert_same_rows(report(jobs.review_scores_by_status, *orders), expected)


def test_sample_weights_sum_to_order_count_per_state(report):
    sampled_ids = sorted(
        (f"o{i}" for i in range(250)), key=lambda key: md5(key.encode()).hexdigest()
    )[:100]
    expected = [
        (key, "SP", 10, rank, 2.5) for rank, key in enumerate(sampled_ids, start=1)
    ] + [("o250", None, 10, 1, 1.0)]
    assert_same_rows(
        report(jobs.sample_orders_by_state, *[{}] * 250, {"state": None}), expected
    )


def test_growth_is_null_when_comparison_month_has_no_orders(report):
    revenue_by_month = {
        "2019-02": 40,
        "2019-12": 0,
        "2020-01": 20,
        "2020-02": 30,
        "2020-04": 5,
    }
    orders = [
        {"at": f"{month}-28 23:59", "value": value}
        for month, value in revenue_by_month.items()
    ]
    assert_same_rows(
        report(jobs.monthly_sales_trend, *orders, {"at": None}),
        [
            (date(2019, 2, 1), 1, 40, 40, None, None),
            (date(2019, 12, 1), 1, 0, 40, None, None),
            (JANUARY, 1, 20, 20, None, None),
            (FEBRUARY, 1, 30, 50, 0.5, -0.25),
            (date(2020, 4, 1), 1, 5, 55, None, None),
        ],
    )


def test_rollup_keeps_undated_orders_at_every_level(report):
    dated_metrics = (2, 3, 10, 10.0)
    undated_metrics = (1, 0, 20, 20.0)
    assert_same_rows(
        report(
            jobs.sales_calendar_rollup,
            {"items": 3},
            {"value": None},
            {"at": None, "value": 20},
        ),
        [
            (0, None, None, None, 3, 3, 30, 15.0),
            (1, 2020, None, None, *dated_metrics),
            (2, 2020, 1, None, *dated_metrics),
            (3, 2020, 1, "January", *dated_metrics),
            *((level, None, None, None, *undated_metrics) for level in (1, 2, 3)),
        ],
    )


def test_status_shares_are_per_month(report):
    assert_same_rows(
        report(jobs.order_status_mix, {}, {}, {}, {"status": None}, {"at": None}),
        [
            (JANUARY, "delivered", 3, 30, 0.75),
            (JANUARY, None, 1, 10, 0.25),
            (None, "delivered", 1, 10, 1.0),
        ],
    )


def test_every_hour_of_the_week_has_a_row(report):
    demand_df = report(
        jobs.weekday_hour_demand, {}, {}, {}, {"at": "2020-01-05 23:59"}, {"at": None}
    )
    assert demand_df.count() == 168
    assert_same_rows(
        demand_df.filter("order_share != 0"),
        [(1, 10, "Monday", 3, 30, 0.75), (7, 23, "Sunday", 1, 10, 0.25)],
    )


@pytest.mark.parametrize(
    "orders, flag", [(9, "normal"), (10, "peak"), (1, "normal"), (0, "drop")]
)
def test_flags_anomalies_above_triple_or_below_one_third_of_baseline(
    report, orders, flag
):
    day_offsets = [*range(28)] * 3 + [28] * orders + [29]
    anomalies_df = report(
        jobs.daily_sales_anomalies,
        *({"at": str(JANUARY + timedelta(offset))} for offset in day_offsets),
    )
    assert_same_rows(
        anomalies_df.filter("order_date IN ('2020-01-28', '2020-01-29')"),
        [
            (date(2020, 1, 28), 3, 30, None, None),
            (date(2020, 1, 29), orders, 10 * orders, 3.0, flag),
        ],
    )


def test_top_categories_break_ties_by_name_and_report_share_of_total_revenue(report):
    orders = [{"category": name} for name in "edcbZ"] + [
        {"category": "f", "value": 50},
        {"category": None},
    ]
    tied_rows = [
        ("SP", 2020, rank, name, 1, 10, 0.1)
        for rank, name in enumerate("Zbcd", start=2)
    ]
    assert_same_rows(
        report(jobs.top_categories_per_state, *orders),
        [("SP", 2020, 1, "f", 1, 50, 0.5), *tied_rows],
    )


def test_scorecard_includes_unsold_categories_and_exact_median(report):
    orders = [
        {"value": 1, "score": 5},
        {"value": 2, "score": -1},
        {"value": 3, "score": 2},
        {},
        {"value": None},
    ]
    scorecard_df = report(
        jobs.category_scorecard,
        *orders,
        unsold_products=(("kite", "toys"), ("thing", None)),
    )
    assert_same_rows(
        scorecard_df,
        [("toys", 2, 1, 5, 16, 2.5, 2, 3.5), (None, 1, 1, 0, 0, None, 0, None)],
    )


def test_abc_class_boundaries_are_80_and_95_percent(report):
    revenue_by_product = {"b": 40, "a": 40, "c": 15, "d": 5, "free": 0, "refund": -3}
    assert_same_rows(
        report(
            jobs.product_abc_classes,
            *(
                {"product": name, "value": value}
                for name, value in revenue_by_product.items()
            ),
        ),
        [
            ("a", 1, 40, 1, 0.4, "A"),
            ("b", 1, 40, 2, 0.8, "A"),
            ("c", 1, 15, 3, 0.95, "B"),
            ("d", 1, 5, 4, 1.0, "C"),
        ],
    )


def test_price_at_iqr_threshold_is_not_an_outlier(report):
    prices = ("69.99", 70, 100, 100, 105, 110, 110, 140, "140.01")
    assert_same_rows(
        report(jobs.price_outliers, *({"price": price} for price in prices)),
        [
            ("o0", "toys", Decimal("69.99"), 100, 110, "low"),
            ("o8", "toys", Decimal("140.01"), 100, 110, "high"),
        ],
    )


@pytest.fixture
def buyers_dir(tmp_path) -> str:
    """Write source data where buyer x has two accounts and orders in January and March; y and z order once each."""
    orders = [
        ("o1", "x1", None, "2020-01-31 23:59:59"),
        ("o2", "x2", None, "2020-03-01 00:00:00"),
        ("o3", "y1", None, "2020-01-01 00:00:00"),
        ("o4", "z1", None, "2020-03-01 12:00:00"),
        ("o4", "y1", None, "2021-01-01 00:00:00"),
        ("o5", "y1", None, "soon"),
    ]
    payments = [
        ("o1", 1, "card", 1, 5),
        ("o1", 1, "card", 1, 99),
        ("o1", 2, "bank", 1, 2),
        ("o3", 1, "card", 1, 8),
    ]
    items = [
        ("o1", 1, "p", None, None, Decimal("1.0025"), 0),
        ("o1", 2, "p", None, None, 50, 50),
    ]
    accounts = [
        (account, account[0], None, None) for account in ("x1", "x2", "y1", "z1")
    ]
    tables = {
        "raw_orders": orders,
        "raw_payments": payments,
        "raw_order_items": items,
        "raw_customers": accounts,
    }
    return write_data_folder(
        tmp_path, {name: add_file_pos(rows) for name, rows in tables.items()}
    )


def test_order_value_is_rounded_half_up_once(spark, buyers_dir):
    assert_same_rows(
        jobs.sales_by_payment_method_year(spark, buyers_dir),
        [
            ("bank, card", 2020, 1, 1, Decimal("2.01")),
            ("card", 2020, 1, 0, 0),
            ("Not defined", 2020, 2, 0, 0),
            ("Not defined", None, 1, 0, 0),
        ],
    )


def test_tied_buyers_get_the_same_rfm_score(spark, buyers_dir):
    expected = [
        ("x", 0, 2, 7, 2, 4, 2),
        ("y", 60, 1, 8, 1, 1, 4),
        ("z", 0, 1, 0, 2, 1, 1),
    ]
    assert_same_rows(jobs.buyer_rfm(spark, buyers_dir), expected)


def test_retention_counts_calendar_months(spark, buyers_dir):
    expected = [
        (JANUARY, 0, 2, 2, 2, 1.0),
        (JANUARY, 2, 1, 1, 2, 0.5),
        (date(2020, 3, 1), 0, 1, 1, 1, 1.0),
    ]
    assert_same_rows(jobs.cohort_retention(spark, buyers_dir), expected)
