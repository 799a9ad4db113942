"""Steps that generate surrogate keys for dimension members and look them up for orders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.plans.dimensions import new_payment_methods, new_statuses, new_times
from orderloom.plans.fact import lookup_surrogate_keys
from orderloom.plans.orders import deduplicate_orders, build_orders_with_payments
from orderloom.plans.preview import EmptyStar, StarPreview
from orderloom.schema import (
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_TIME,
    SURROGATE_DIMENSIONS,
    Star,
)
from orderloom.sources.extract import Extract
from orderloom.sources.snapshot import Snapshot


def scan_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored `member_id` and its natural key, as a string, from the three surrogate-key dimensions."""
    return _union_dimension_members(Snapshot(spark, data_dir))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct statuses, purchase times and payment methods an initial load would insert, as strings."""
    return surrogate_keys(spark, data_dir).drop("member_id")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that an initial load would assign to each of the `distinct_members`."""
    extract = Extract.from_parquet(spark, data_dir)
    empty_star = EmptyStar(spark)
    new_members = {
        DIM_ORDER_STATUS: new_statuses(
            deduplicate_orders(extract.orders), empty_star.read(DIM_ORDER_STATUS)
        ),
        DIM_TIME: new_times(
            deduplicate_orders(extract.orders), empty_star.read(DIM_TIME)
        ),
        DIM_PAYMENT_METHOD: new_payment_methods(
            build_orders_with_payments(extract), empty_star.read(DIM_PAYMENT_METHOD)
        ),
    }
    return _union_dimension_members(StarPreview(empty_star, new_members))


def lookup_status_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored surrogate key for each order's status."""
    orders = deduplicate_orders(Extract.from_parquet(spark, data_dir).orders)
    return lookup_surrogate_keys(orders, Snapshot(spark, data_dir), [DIM_ORDER_STATUS])


def lookup_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored surrogate key for each order's purchase time."""
    orders = deduplicate_orders(Extract.from_parquet(spark, data_dir).orders)
    return lookup_surrogate_keys(orders, Snapshot(spark, data_dir), [DIM_TIME])


def lookup_payment_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored surrogate key for each order's payment method."""
    orders = build_orders_with_payments(Extract.from_parquet(spark, data_dir))
    return lookup_surrogate_keys(
        orders, Snapshot(spark, data_dir), [DIM_PAYMENT_METHOD]
    )


def _union_dimension_members(star: Star) -> DataFrame:
    members = (
        star.read(table).select(
            lit(table.name), col(table.natural_key).cast("string"), table.primary_key
        )
        for table in SURROGATE_DIMENSIONS
    )
    return reduce(DataFrame.union, members).toDF("table_name", "member", "member_id")
