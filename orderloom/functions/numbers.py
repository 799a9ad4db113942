"""Exact monetary arithmetic, totals and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, log1p, try_divide

EXACT_AMOUNT_TYPE = "decimal(38,6)"
REVENUE_TYPE = "decimal(20,2)"


def order_value(item_count: Column, price: Column, freight: Column) -> Column:
    """Compute the unrounded order value, assuming every item has the given price and freight."""
    return (item_count * (price + freight)).cast(EXACT_AMOUNT_TYPE)


def sum_or_zero(value: Column | str, data_type: str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0. Decimal division would lose precision."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def log1p_amount(amount: Column) -> Column:
    """Compute ln(1 + amount), treating null and negative amounts as 0."""
    return log1p(greatest(amount.cast("double"), lit(0.0)))
