"""Denormalize the fact table by joining it to its dimensions, as the basis for every report."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from orderloom.functions.numbers import REVENUE_TYPE
from orderloom.operators.frames import packed
from orderloom.operators.joins import Lookup, enrich_packed
from orderloom.schema import FACT_ORDER, MEASURES, TABLES, Star, Table

FLAT_COLUMNS = (
    "order_id",
    *MEASURES,
    "order_datetime",
    "customer_id",
    "customer_city",
    "customer_state",
    "product_id",
    "product_category",
    "payment_method",
    "order_status",
)


def join_dimension_attributes(
    star: Star,
    *attributes: str,
    fact: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join the named dimension attributes to the fact table, or to `fact` if given.

    Only the dimensions with those attributes are read. A null or orphaned foreign key gives null attributes.
    See `enrich` for `keys_like`.
    """
    lookups = []
    for foreign_key in FACT_ORDER.foreign_keys:
        dimension = foreign_key.references
        if selected_columns := [
            name for name in dimension.columns[1:] if name in attributes
        ]:
            members = star.read(dimension).select(
                col(dimension.primary_key).alias(foreign_key.name), *selected_columns
            )
            lookups.append(Lookup(members, foreign_key.name))
    orders = star.read(FACT_ORDER) if fact is None else fact
    return enrich_packed(orders, *lookups, spread_by="order_id", keys_like=keys_like)


def denormalize_orders(
    star: Star, fact: DataFrame | None = None, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return one denormalized row per order, without surrogate keys. Any extra columns in `fact` come last."""
    orders = join_dimension_attributes(
        star, *FLAT_COLUMNS, fact=fact, keys_like=keys_like
    )
    extra_columns = (
        []
        if fact is None
        else [name for name in fact.columns if name not in FACT_ORDER.columns]
    )
    renamed = orders.withColumnsRenamed(
        {"order_customer_id": "customer_id", "order_product_id": "product_id"}
    )
    return renamed.select(*FLAT_COLUMNS, *extra_columns)


def compute_table_totals(star: Star) -> DataFrame:
    """Compute each table's row count and distinct key count, and the fact table's total payment value."""

    def aggregate_table(table: Table) -> DataFrame:
        total_value = F.sum("payment_value") if table is FACT_ORDER else lit(None)
        return packed(star.read(table)).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.primary_key).alias("distinct_keys"),
            total_value.cast(REVENUE_TYPE).alias("total_value"),
        )

    return reduce(DataFrame.union, map(aggregate_table, TABLES))
