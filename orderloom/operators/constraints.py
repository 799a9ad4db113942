"""Database-style insert constraints for file-based tables, which do not enforce any themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from orderloom.functions.text import trim_excess_padding, is_too_long
from orderloom.schema import Field, Table

REASONS_COLUMN = "reasons"


def overflows(field: Field) -> Column:
    """Return whether the value in the field's column exceeds its maximum length or numeric range."""
    value = col(field.name)
    exceeds_limit = (
        is_too_long(value, field.width)
        if field.width
        else value.try_cast(field.data_type).isNull()
    )
    return value.isNotNull() & exceeds_limit


def cast_to_field(field: Field) -> Column:
    """Convert the field's column to its declared type, trimming excess padding or rounding half away from zero."""
    value = col(field.name)
    return (
        trim_excess_padding(value, field.width)
        if field.width
        else value.cast(field.data_type)
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema. Values must already fit their fields."""
    return df.select(
        *(cast_to_field(field).alias(field.name) for field in table.fields)
    )


def with_rejection_reasons(df: DataFrame, **rules: Column) -> DataFrame:
    """Add `reasons`: the comma-separated names of the rules that evaluate to true, in order, or null if none do."""
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.withColumn(REASONS_COLUMN, nullif(reasons, lit("")))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(REASONS_COLUMN).isNull())


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(col(REASONS_COLUMN).isNotNull())
