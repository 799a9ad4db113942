"""Derive change history from the repeated source rows that keep-first deduplication discards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, struct

from orderloom.functions.ids import canonical_id
from orderloom.functions.numbers import safe_divide
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import with_columns_evaluated_once
from orderloom.operators.windows import lead, rank, find_value_changes
from orderloom.plans.orders import LOCATION
from orderloom.schema import NOT_INFORMED


def build_location_history(customers: DataFrame, stored: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city and state, starting from the stored dimension.

    A version is valid from source position `from_pos` (null for a stored version) up to `to_pos`.
    Returning to an earlier location also starts a new version.
    """
    stored_position = (customers.agg(F.min(POSITION_COLUMN)).first()[0] or 0) - 1
    normalized = with_columns_evaluated_once(
        customers.withColumnRenamed("customer_id", "spelled"),
        customer_id=canonical_id(col("spelled")),
    )
    location_records = (
        stored.select(
            "customer_id",
            *LOCATION,
            lit(stored_position).cast("long").alias(POSITION_COLUMN)
        )
        .union(
            normalized.select("customer_id", *LOCATION, POSITION_COLUMN).dropna(
                subset="customer_id"
            )
        )
        .fillna(NOT_INFORMED, subset=list(LOCATION))
        .select("customer_id", POSITION_COLUMN, struct(*LOCATION).alias("location"))
    )
    versions = find_value_changes(
        location_records,
        "customer_id",
        "location",
        version_no=rank(),
        to_pos=lead(POSITION_COLUMN),
    )
    return versions.select(
        "customer_id",
        col("version_no").cast("int"),
        "location.*",
        nullif(col(POSITION_COLUMN), lit(stored_position)).alias("from_pos"),
        "to_pos",
        col("to_pos").isNull().alias("is_current"),
    )


def count_status_transitions(orders: DataFrame) -> DataFrame:
    """Count order status transitions between exports, with each one's share of the total for its `from_status`."""
    statuses = orders.select(POSITION_COLUMN, "order_id", "order_status").dropna()
    transition_counts = (
        find_value_changes(statuses, "order_id", "order_status")
        .dropna(subset="previous_value")
        .groupBy(
            col("previous_value").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return transition_counts.withColumn(
        "share_of_from", safe_divide(col("transitions"), from_status_total)
    )
