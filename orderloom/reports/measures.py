"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderloom.functions.numbers import REVENUE_TYPE, sum_or_zero

SCORES = range(1, 6)


def sales_aggregates() -> list[Column]:
    """Return the `order_count` and `revenue` aggregates. Revenue is 0 if all order values are null."""
    return [
        count("*").alias("order_count"),
        sum_or_zero("payment_value", REVENUE_TYPE).alias("revenue"),
    ]


def sales_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up `sales_aggregates` results to a coarser grain."""
    return [
        F.sum("order_count").alias("order_count"),
        sum_or_zero("revenue", REVENUE_TYPE).alias("revenue"),
    ]


def rating() -> Column:
    """Return the review score if it is between 1 and 5, or null for any other value, including the -1 sentinel."""
    return when(col("score").between(SCORES[0], SCORES[-1]), col("score"))
