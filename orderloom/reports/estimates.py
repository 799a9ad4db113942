"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from orderloom.functions.ids import canonical_id
from orderloom.functions.times import month_start
from orderloom.operators.frames import (
    explode_records,
    create_literal_df,
    scalar_aggregate,
)
from orderloom.plans.flat import join_dimension_attributes
from orderloom.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, Star
from orderloom.sources.extract import Extract
from orderloom.storage.scratch import checkpoint

# A sketch with 2^n entries has a relative standard error of about 2^(-n/2): 0.8% and 0.3% here.
CUSTOMER_SKETCH_BITS = 14
KEY_SKETCH_BITS = 17
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def customer_sketches(star: Star) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs per state and month."""
    orders = join_dimension_attributes(star, "customer_state", "order_date")
    return (
        orders.dropna(subset=["order_customer_id", "customer_state", "order_date"])
        .groupBy("customer_state", month_start(col("order_date")).alias("month_start"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("order_customer_id", CUSTOMER_SKETCH_BITS).alias(
                "customers"
            ),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by state and month, by state, by month and overall, using only `customer_sketches`."""
    grains = lit(["state_month", "state", "month", "all"])
    estimates = sketches.cube("customer_state", "month_start").agg(
        grains[grouping_id().cast("int")].alias("grain"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )
    return estimates.select(
        "grain", "customer_state", "month_start", "order_count", "customer_estimate"
    )


def estimate_order_value_quantiles(star: Star) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per category, without interpolation."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "payment_value",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        join_dimension_attributes(star, "product_category")
        .dropna(subset="payment_value")
        .groupBy("product_category")
        .agg(
            count("*").alias("order_count"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def estimate_frequent_products(
    items: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return every product with at least 1 / `inverse_support` of the item rows, and none below half that share.

    The frequent-items sketches have enough counters to keep the error under a quarter of the threshold,
    regardless of row order. The cutoff is therefore set at 75% of the threshold.
    """
    num_counters = 24 * inverse_support
    summaries = checkpoint(
        items.dropna(subset="product_id")
        .groupBy(_merge_group())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(product_id, {num_counters}, {num_counters})").alias(
                "frequent"
            ),
        )
    )
    return (
        summaries.select(inline("frequent"))
        .groupBy(col("item").alias("product_id"))
        .agg(F.sum("count").alias("unit_estimate"))
        .withColumn("total_rows", scalar_aggregate(summaries, F.sum("rows")))
        .filter(col("unit_estimate") * inverse_support >= 0.75 * col("total_rows"))
    )


def estimate_extract_overlap(extract: Extract, star: Star) -> DataFrame:
    """Estimate how many of an extract's orders, customers and products are stored or new, using theta sketches."""
    entity_tables = {
        "order": FACT_ORDER,
        "customer": DIM_CUSTOMER,
        "product": DIM_PRODUCT,
    }

    def select_source_ids(df: DataFrame, *entities: str) -> DataFrame:
        id_records = (
            {"entity": lit(entity), "source_id": canonical_id(col(f"{entity}_id"))}
            for entity in entities
        )
        return df.select(explode_records(*id_records))

    id_dfs = [
        select_source_ids(extract.orders, "order", "customer"),
        select_source_ids(extract.products, "product"),
    ]
    for entity, table in entity_tables.items():
        id_dfs.append(
            star.read(table).select(
                lit(entity).alias("entity"), col(table.primary_key).alias("stored_id")
            )
        )
    sketches = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            id_dfs,
        )
        .groupBy("entity", _merge_group())
        .agg(
            count("stored_id").alias("stored_keys"),
            theta_sketch_agg("source_id", KEY_SKETCH_BITS).alias("source"),
            theta_sketch_agg("stored_id", KEY_SKETCH_BITS).alias("stored"),
        )
    )
    source_sketch, stored_sketch = (
        theta_union_agg(column, KEY_SKETCH_BITS) for column in ("source", "stored")
    )
    shared_estimate = theta_sketch_estimate(
        theta_intersection(source_sketch, stored_sketch)
    )
    new_estimate = theta_sketch_estimate(theta_difference(source_sketch, stored_sketch))
    estimates = sketches.groupBy("entity").agg(
        F.sum("stored_keys").alias("stored_keys"),
        (shared_estimate + new_estimate).alias("source_estimate"),
        shared_estimate.alias("shared_estimate"),
        new_estimate.alias("new_estimate"),
    )
    all_entities = create_literal_df(
        estimates.sparkSession, [(entity,) for entity in entity_tables], "entity string"
    )
    return all_entities.join(estimates, "entity", "left").fillna(0)


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
