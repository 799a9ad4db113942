"""Profile source values, keys and join coverage before a load."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    greatest,
    inline,
    length,
    lit,
    nullif,
    struct,
    when,
)

from orderloom.functions.ids import canonical_id
from orderloom.functions.numbers import sum_or_zero
from orderloom.functions.text import folded_name, is_missing_marker, marker_to_null
from orderloom.functions.times import seconds_between
from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.operators.frames import explode_records, create_literal_df
from orderloom.operators.windows import max_before, apply_range_windows
from orderloom.plans.orders import deduplicate_customers, deduplicate_orders
from orderloom.sources.extract import Extract
from orderloom.sources.layout import CSV_SOURCES, Source

WEEK_SECONDS = 7 * 24 * 3600

# Joins between the sources, as (left source, right source, join key).
SOURCE_JOINS = (
    ("orders", "items", "order_id"),
    ("orders", "payments", "order_id"),
    ("orders", "reviews", "order_id"),
    ("orders", "customers", "customer_id"),
    ("items", "products", "product_id"),
)


def profile_columns(extract: Extract) -> DataFrame:
    """Compute null, missing-value marker and exact distinct counts, and maximum text length, per CSV source column."""
    columns = [(source, name) for source in CSV_SOURCES for name in source.columns]

    def unpivot_source(source: Source) -> DataFrame:
        records = (
            {
                "column_no": lit(columns.index((source, name))),
                "value": col(name).cast("string"),
            }
            for name in source.columns
        )
        return extract.raw(source).select(explode_records(*records))

    value, row_count = col("value"), col("count")
    value_counts = (
        reduce(DataFrame.union, map(unpivot_source, CSV_SOURCES))
        .groupBy("column_no", "value")
        .count()
    )
    profiles = value_counts.groupBy("column_no").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count)).alias("null_count"),
        F.sum(when(is_missing_marker(value), row_count)).alias("marker_count"),
        count(marker_to_null(value)).alias("distinct_count"),
        F.max(length(marker_to_null(value))).alias("max_length"),
    )
    column_metadata = [
        (i, source.name, name, source.columns[name] == "string")
        for i, (source, name) in enumerate(columns)
    ]
    schema = "column_no int, table_name string, column_name string, is_text boolean"
    return (
        create_literal_df(value_counts.sparkSession, column_metadata, schema)
        .join(profiles, "column_no", "left")
        .fillna(0, subset=["row_count", "null_count", "marker_count", "distinct_count"])
        .withColumn("max_length", when(col("is_text"), col("max_length")))
        .drop("column_no", "is_text")
    )


def profile_id_variants(id_columns: Mapping[str, DataFrame]) -> DataFrame:
    """Return the canonical form and validation status of each distinct id in the named single-column DataFrames.

    `spellings` counts the column's raw values that normalize to the same key.
    """
    raw_ids = reduce(
        DataFrame.union,
        (
            df.toDF("raw_value").withColumn("source_column", lit(name))
            for name, df in id_columns.items()
        ),
    )
    raw = col("raw_value")
    canonical = col("canonical_id")
    id_counts = raw_ids.groupBy("source_column", raw).agg(count("*").alias("row_count"))
    # Partition malformed ids by their raw value to avoid null-key skew.
    key_window = Window.partitionBy("source_column", coalesce(canonical, raw))
    return id_counts.withColumn("canonical_id", canonical_id(raw)).select(
        "source_column",
        raw,
        canonical,
        when(raw.isNull(), "missing")
        .when(canonical.isNull(), "malformed")
        .otherwise("ok")
        .alias("verdict"),
        "row_count",
        nullif(count(canonical).over(key_window), lit(0)).alias("spellings"),
    )


def profile_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Return the first row per key, with the key's total (`copies`) and distinct (`versions`) row counts."""
    data_columns = [name for name in df.columns if name != POSITION_COLUMN]
    versions = df.groupBy(*data_columns).agg(
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN), count("*").alias("alike")
    )
    return keep_first(versions, *keys, copies=F.sum("alike"), versions=count("*")).drop(
        "alike"
    )


def profile_join_coverage(extract: Extract) -> DataFrame:
    """Report matched and unmatched keys, maximum fan-out and output row count for each source join.

    The joins are not executed. Each source is scanned once, and all metrics are derived from row counts per key.
    """
    keys_by_source: dict[str, set[str]] = {}
    for left, right, key in SOURCE_JOINS:
        for source in (left, right):
            keys_by_source.setdefault(source, set()).add(key)

    def unpivot_join_keys(source: str) -> DataFrame:
        records = (
            {"key": lit(key), "id": col(key)} for key in sorted(keys_by_source[source])
        )
        return getattr(extract, source).select(
            lit(source).alias("source"), explode_records(*records)
        )

    def build_join_metrics(left: str, right: str, key: str) -> Column:
        left_count = when(col("key") == key, col(left))
        right_count = when((col("key") == key) & col("id").isNotNull(), col(right))
        return struct(
            lit(f"{left}_{right}").alias("link_name"),
            count_if((left_count > 0) & (right_count > 0)).alias("matched_keys"),
            count_if((left_count > 0) & (right_count == 0)).alias("left_only_keys"),
            count_if((left_count == 0) & (right_count > 0)).alias("right_only_keys"),
            coalesce(F.max(when(left_count > 0, right_count)), lit(0)).alias(
                "max_right_rows"
            ),
            sum_or_zero(left_count * greatest(right_count, lit(1)), "long").alias(
                "joined_rows"
            ),
        )

    key_counts = (
        reduce(DataFrame.union, map(unpivot_join_keys, keys_by_source))
        .groupBy("key", "id")
        .agg(
            *(
                count_if(col("source") == source).alias(source)
                for source in keys_by_source
            )
        )
    )
    return key_counts.agg(
        array(*(build_join_metrics(*join) for join in SOURCE_JOINS)).alias("links")
    ).select(inline("links"))


def find_late_arrivals(
    orders: DataFrame, tolerance_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Return orders whose purchase time lags the maximum of previously exported orders by more than the tolerance."""
    order_times = (
        deduplicate_orders(orders)
        .select("order_id", POSITION_COLUMN, "order_datetime")
        .dropna()
    )
    return (
        apply_range_windows(
            order_times, [POSITION_COLUMN], newest_seen=max_before("order_datetime")
        )
        .select(*order_times.columns, "newest_seen")
        .withColumn(
            "seconds_late", seconds_between(col("order_datetime"), col("newest_seen"))
        )
        .filter(col("seconds_late") > tolerance_seconds)
    )


def map_city_variants(customers: DataFrame) -> DataFrame:
    """Map each city name to its most frequent variant that differs only in case, accents or spacing.

    Cities with the same name in different states are treated separately.
    """
    variants = (
        deduplicate_customers(customers)
        .dropna(subset="customer_city")
        .groupBy("customer_state", "customer_city")
        .agg(count("*").alias("customers"))
        .withColumn("city_key", folded_name(col("customer_city")))
    )
    frequency_window = Window.partitionBy("customer_state", "city_key").orderBy(
        desc("customers"), "customer_city"
    )
    standard_city = first("customer_city").over(frequency_window).alias("standard_city")
    return variants.select(
        "customer_state", "customer_city", "city_key", standard_city, "customers"
    )
