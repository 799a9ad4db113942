"""Audit the stored star schema against constraints that file storage can't enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from orderloom.functions.numbers import sum_or_zero
from orderloom.operators.frames import explode_records, create_literal_df
from orderloom.schema import DIMENSIONS, FACT_ORDER, TABLES, Star, Table


def audit_star(star: Star) -> DataFrame:
    """Count the findings for each rule: `primary_key`, `unique`, `foreign_key` and `unused` dimension members.

    Each table is scanned once. Key values are counted in their own table (`held`) and as foreign keys (`used`),
    which is enough to evaluate all four rules without joining the fact table.
    """
    occurrences = reduce(
        DataFrame.union, (_get_key_occurrences(star, table) for table in TABLES)
    )
    key_count = col("held")
    ref_count = col("used")
    is_null = col("value").isNull()
    value_counts = occurrences.groupBy("key", "value").agg(
        F.sum(key_count).alias("held"), F.sum(ref_count).alias("used")
    )

    def build_rule_metrics(
        rule_name: str, row_count: Column, is_finding: Column
    ) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            F.sum(row_count).alias("rows_checked"),
            sum_or_zero(when(is_null, row_count), "long").alias("null_rows"),
            sum_or_zero(when(is_finding, row_count), "long").alias("findings"),
        )

    rule_metrics = array(
        build_rule_metrics("primary_key", key_count, is_null | (key_count > 1)),
        build_rule_metrics("unique", key_count, ~is_null & (key_count > 1)),
        build_rule_metrics("foreign_key", ref_count, ~is_null & (key_count == 0)),
        build_rule_metrics("unused", key_count, is_null | (ref_count == 0)),
    )
    results = (
        value_counts.groupBy("key")
        .agg(rule_metrics.alias("results"))
        .select("key", inline("results"))
    )
    return (
        _build_audit_rules(results.sparkSession)
        .join(results, ["rule_name", "key"], "left")
        .drop("key")
        .fillna(0)
    )


def _get_key_occurrences(star: Star, table: Table) -> DataFrame:
    def build_occurrence(key: str, column: str, is_own_key: int) -> dict[str, Column]:
        return {
            "key": lit(key),
            "value": col(column).cast("string"),
            "held": lit(is_own_key),
            "used": lit(1 - is_own_key),
        }

    own_keys = [
        build_occurrence(key, key, 1)
        for key in (table.primary_key, table.natural_key)
        if key
    ]
    foreign_keys = [
        build_occurrence(field.references.primary_key, field.name, 0)
        for field in table.foreign_keys
    ]
    return star.read(table).select(explode_records(*own_keys, *foreign_keys))


def _build_audit_rules(spark: SparkSession) -> DataFrame:
    """Return one row per rule and audited column, with the key used to look up its metrics."""
    rules = [
        *(
            ("primary_key", table.name, table.primary_key, table.primary_key)
            for table in TABLES
        ),
        *(
            ("unique", table.name, table.natural_key, table.natural_key)
            for table in TABLES
            if table.natural_key
        ),
        *(
            ("foreign_key", FACT_ORDER.name, key.name, key.references.primary_key)
            for key in FACT_ORDER.foreign_keys
        ),
        *(
            ("unused", table.name, table.primary_key, table.primary_key)
            for table in DIMENSIONS
        ),
    ]
    return create_literal_df(
        spark,
        rules,
        "rule_name string, table_name string, column_name string, key string",
    )
