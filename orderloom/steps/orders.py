"""Pipeline steps that join items, payments, customers and reviews onto orders."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.orders import (
    LOCATION,
    deduplicate_customers,
    deduplicate_orders,
    get_first_review_scores,
    aggregate_items,
    build_orders_with_payments,
    aggregate_payments,
    with_items,
    with_locations,
    with_scores,
)
from orderloom.sources.extract import Extract

FIRST_ITEM_COLUMNS = ("product_id", "product_price", "freight_value")


def max_item_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest item number for each order in the items table."""
    return aggregate_items(Extract.from_parquet(spark, data_dir).items).select(
        "order_id", "number_of_items"
    )


def payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined payment types for each order in the payments table."""
    return aggregate_payments(Extract.from_parquet(spark, data_dir).payments).select(
        "order_id", "payment_method"
    )


def join_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's item count, or null if it has no items."""
    return _build_orders_with_items(Extract.from_parquet(spark, data_dir)).select(
        "order_id", "number_of_items"
    )


def join_item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, price and freight of each order's first item."""
    return _build_orders_with_items(Extract.from_parquet(spark, data_dir)).select(
        "order_id", *FIRST_ITEM_COLUMNS
    )


def payment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment value before rounding to cents."""
    return _build_orders_with_items(Extract.from_parquet(spark, data_dir)).select(
        "order_id", "payment_value"
    )


def join_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment method."""
    return build_orders_with_payments(Extract.from_parquet(spark, data_dir)).select(
        "order_id", "payment_method"
    )


def join_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installment count of each order's first payment."""
    return build_orders_with_payments(Extract.from_parquet(spark, data_dir)).select(
        "order_id", "installments"
    )


def collapse_to_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its first item and first payment."""
    extract = Extract.from_parquet(spark, data_dir)
    return with_items(
        build_orders_with_payments(extract), aggregate_items(extract.items)
    ).select("order_id", *FIRST_ITEM_COLUMNS, "installments")


def join_customer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer ID, city and state."""
    extract = Extract.from_parquet(spark, data_dir)
    joined_df = with_locations(
        deduplicate_orders(extract.orders), deduplicate_customers(extract.customers)
    )
    return joined_df.select("order_id", "customer_id", *LOCATION)


def join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of each order's first review."""
    extract = Extract.from_parquet(spark, data_dir)
    return with_scores(
        deduplicate_orders(extract.orders), get_first_review_scores(extract.reviews)
    ).select("order_id", "score")


def _build_orders_with_items(extract: Extract) -> DataFrame:
    return with_items(
        deduplicate_orders(extract.orders), aggregate_items(extract.items)
    )
