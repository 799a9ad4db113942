"""Tests comparing sketch estimates with exact results, on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, md5, trunc, upper

from orderloom.functions.ids import canonical_id
from orderloom.plans.flat import join_dimension_attributes
from orderloom.reports import estimates
from orderloom.schema import DIM_CUSTOMER, DIM_PRODUCT, DIM_TIME, FACT_ORDER
from orderloom.sources.extract import Extract
from orderloom.sources.layout import ORDERS, PRODUCTS
from tests.support import to_tuples


def key(id_expr: str):
    return canonical_id(md5(expr(id_expr).cast("string")))


class LargeShopDataset:
    """Synthetic star schema with 400,000 orders, 150,000 customers and some null attributes."""

    def __init__(self, spark):
        self._tables = {
            FACT_ORDER: spark.range(400_000).select(
                key("id").alias("order_id"),
                expr("nullif(pmod(hash(id), 90000) - 100, 7) / 100")
                .cast("decimal(10,2)")
                .alias("payment_value"),
                key("id % 97").alias("order_time_id"),
                key("IF(id % 3 = 0, 0, id % 150001)").alias("order_customer_id"),
                key("id % 50").alias("order_product_id"),
            ),
            DIM_TIME: spark.range(90).select(
                key("id").alias("order_time_id"),
                expr("DATE '2017-01-01' + int(id)").alias("order_date"),
            ),
            DIM_CUSTOMER: spark.range(150_000).select(
                key("id").alias("customer_id"),
                expr("string(nullif(int(log(id + 1)), 4))").alias("customer_state"),
            ),
            DIM_PRODUCT: spark.range(40).select(
                key("id").alias("product_id"),
                expr("string(int(log(id)))").alias("product_category"),
            ),
        }

    def read(self, table):
        return self._tables[table]


@pytest.fixture
def star(spark) -> LargeShopDataset:
    return LargeShopDataset(spark)


def test_distinct_customers_are_within_five_percent_at_every_grain(star, folder):
    orders_df = join_dimension_attributes(star, "customer_state", "order_date").dropna(
        subset=["customer_state", "order_date"]
    )
    cube = orders_df.cube("customer_state", trunc("order_date", "month"))
    exact = {
        row[:2]: row[2:]
        for row in to_tuples(
            cube.agg(F.count("*"), count_distinct("order_customer_id"))
        )
    }
    estimated = to_tuples(
        estimates.estimate_distinct_customers(
            folder.save(estimates.customer_sketches(star))
        )
    )
    assert len(estimated) == len(exact)
    for grain, state, month, order_count, customer_count in estimated:
        assert (state is not None, month is not None) == (
            "state" in grain,
            "month" in grain,
        )
        assert (order_count, customer_count) == (
            exact[state, month][0],
            pytest.approx(exact[state, month][1], 0.05, 3),
        )


def test_quantiles_are_observed_values_within_rank_tolerance(star):
    values = defaultdict(list)
    order_values_df = join_dimension_attributes(star, "product_category").select(
        "product_category", "payment_value"
    )
    for category, value in to_tuples(
        order_values_df.dropna(subset="payment_value").sort("payment_value")
    ):
        values[category].append(value)
    estimated = to_tuples(estimates.estimate_order_value_quantiles(star))
    assert {category: count for category, count, *_ in estimated} == {
        name: len(group) for name, group in values.items()
    }
    for category, count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            positions = range(
                bisect_left(values[category], quantile),
                bisect_right(values[category], quantile),
            )
            assert any(
                abs(position + 1 - probability * count) <= 0.002 * count + 1
                for position in positions
            )


@pytest.mark.parametrize("row_order", ["id", "-id", "hash(id)"])
def test_frequent_products_are_detected_in_long_tail_data(spark, row_order):
    product_expr = (
        "CASE WHEN id < 400000 THEN int(sqrt(id)) WHEN id < 900000 THEN id END"
    )
    items_df = (
        spark.range(950_000)
        .repartitionByRange(3, expr(row_order))
        .sortWithinPartitions(expr(row_order))
    )
    items_df = items_df.selectExpr(f"string({product_expr}) AS product_id")
    exact = dict(
        to_tuples(
            items_df.dropna().groupBy("product_id").count().filter("count >= 450")
        )
    )
    estimated = to_tuples(estimates.estimate_frequent_products(items_df))
    assert (
        {product_id for product_id, units in exact.items() if units >= 900}
        <= {product_id for product_id, *_ in estimated}
        <= set(exact)
    )
    assert all(
        abs(units - exact[product_id]) <= 450 and total == 900_000
        for product_id, units, total in estimated
    )


def test_overlap_is_within_two_percent_and_deduplicates_id_formats(spark, star):
    ids_df = spark.range(300_000, 600_000).select(
        key("id").alias("order_id"), key("id div 3").alias("customer_id")
    )
    orders_df = ids_df.union(ids_df.select(upper("order_id"), lit("malformed")))
    extract = Extract.from_frames(
        {
            ORDERS: orders_df,
            PRODUCTS: spark.range(30, 45).select(key("id").alias("product_id")),
        }
    )
    exact = {
        "order": (400_000, 100_000, 200_000),
        "customer": (150_000, 50_000, 50_000),
        "product": (40, 10, 5),
    }
    for entity, stored_count, source_count, shared_count, new_count in to_tuples(
        estimates.estimate_extract_overlap(extract, star)
    ):
        exact_stored, exact_shared, exact_new = exact.pop(entity)
        assert (stored_count, source_count) == (exact_stored, shared_count + new_count)
        assert (shared_count, new_count) == pytest.approx(
            (exact_shared, exact_new), abs=0.02 * (exact_stored + exact_new)
        )
    assert not exact
