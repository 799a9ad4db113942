"""Steps that read, clean and deduplicate the sources."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.plans.dimensions import SOURCE_KEY, normalize_products
from orderloom.plans.orders import (
    LOCATION,
    build_detailed_orders,
    deduplicate_products,
    build_wide_orders,
)
from orderloom.sources.extract import Extract
from orderloom.sources.layout import ITEMS


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ID and parsed score of each valid review document."""
    return Extract.from_parquet(spark, data_dir).reviews.select(
        POSITION_COLUMN, "order_id", "score"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the order item columns that the warehouse doesn't use."""
    return Extract.from_parquet(spark, data_dir).items.drop(*ITEMS.optional)


def nan_text_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with `nan` and other missing-value markers converted to null."""
    return Extract.from_parquet(spark, data_dir).products


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the product columns to match the product dimension."""
    products = normalize_products(Extract.from_parquet(spark, data_dir).products)
    return products.select(
        POSITION_COLUMN, SOURCE_KEY, "product_id", "product_category"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products, keeping the first row for each."""
    return deduplicate_products(Extract.from_parquet(spark, data_dir).products)


def dedup_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by `customer_id` and `customer_unique_id`, keeping the first row."""
    return keep_first(
        Extract.from_parquet(spark, data_dir).customers,
        "customer_id",
        "customer_unique_id",
    )


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment method (default `Not defined`), city and state (default `Not informed`)."""
    return build_wide_orders(Extract.from_parquet(spark, data_dir)).select(
        "order_id", "payment_method", *LOCATION
    )


def fill_int_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's score and installments, defaulting missing values to -1."""
    return build_detailed_orders(Extract.from_parquet(spark, data_dir)).select(
        "order_id", "score", "installments"
    )
