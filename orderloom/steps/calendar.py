"""Steps that parse each order's purchase timestamp and derive its calendar attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.times import calendar_attributes
from orderloom.plans.orders import deduplicate_orders
from orderloom.sources.extract import Extract


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed purchase timestamps. Missing or malformed values parse to null."""
    return _select_calendar_attributes(
        spark, data_dir, "order_purchase_timestamp", "order_datetime"
    )


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase time as `HH:mm:ss`."""
    return _select_calendar_attributes(spark, data_dir, "order_hour")


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase date."""
    return _select_calendar_attributes(spark, data_dir, "order_date")


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English name of the purchase weekday."""
    return _select_calendar_attributes(spark, data_dir, "order_day")


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English name of the purchase month."""
    return _select_calendar_attributes(spark, data_dir, "order_month")


def order_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase quarter, from 1 to 4."""
    return _select_calendar_attributes(spark, data_dir, "order_trimester")


def order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of the purchase."""
    return _select_calendar_attributes(spark, data_dir, "order_year")


def _select_calendar_attributes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    orders = deduplicate_orders(Extract.from_parquet(spark, data_dir).orders)
    return orders.withColumns(calendar_attributes(col("order_datetime"))).select(
        "order_id", *columns
    )
