"""Sales reports by location, payment method and order status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    least,
    lit,
    md5,
    row_number,
    size,
    split,
    struct,
    when,
    year,
)

from orderloom.functions.numbers import safe_divide, sum_or_zero
from orderloom.operators.frames import explode_records
from orderloom.operators.windows import group_sum, apply_range_windows, rank
from orderloom.plans.flat import join_dimension_attributes
from orderloom.plans.orders import (
    aggregate_items,
    build_orders_with_payments,
    with_items,
)
from orderloom.reports.measures import (
    SCORES,
    rating,
    sales_aggregates,
    sales_rollup_aggregates,
)
from orderloom.schema import Star
from orderloom.sources.extract import Extract


def aggregate_extract_sales(extract: Extract) -> DataFrame:
    """Aggregate order count and value by payment method and year directly from an extract, rejecting no orders."""
    rounded_value = col("payment_value").cast("decimal(38,2)")
    return (
        with_items(build_orders_with_payments(extract), aggregate_items(extract.items))
        .groupBy(
            "payment_method",
            year(col("order_datetime").cast("date")).alias("order_year"),
        )
        .agg(
            count("*").alias("order_count"),
            count(rounded_value).alias("valued_orders"),
            sum_or_zero(rounded_value, "decimal(38,2)").alias("revenue"),
        )
    )


def aggregate_city_sales(star: Star) -> DataFrame:
    """Aggregate sales, customers and freight-to-price ratio per city, with its revenue share and rank in its state."""
    price = col("product_price")
    freight = col("freight_value")
    city_sales = (
        join_dimension_attributes(star, "customer_state", "customer_city")
        .groupBy("customer_state", "customer_city")
        .agg(
            *sales_aggregates(),
            count_distinct("order_customer_id").alias("customer_count"),
            safe_divide(
                F.sum(when(price.isNotNull(), freight)),
                F.sum(when(freight.isNotNull(), price)),
            ).alias("freight_ratio"),
        )
    )
    # City names are free text, so their cardinality per state is unbounded.
    ranked = apply_range_windows(
        city_sales,
        [desc("revenue")],
        ["customer_state"],
        place=rank(),
        total=group_sum("revenue"),
    )
    return ranked.select(
        "customer_state",
        "customer_city",
        "order_count",
        "customer_count",
        "revenue",
        "freight_ratio",
        safe_divide(col("revenue"), col("total")).alias("state_share"),
        col("place").cast("int").alias("state_rank"),
    )


def aggregate_payment_types(star: Star) -> DataFrame:
    """Aggregate yearly usage per payment type. An order with multiple types is counted in full under each."""
    installments = col("installments")
    method_totals = (
        join_dimension_attributes(star, "order_year", "payment_method")
        .dropna(subset="payment_method")
        .groupBy("order_year", "payment_method")
        .agg(
            *sales_aggregates(),
            count_if(installments > 1).alias("in_installments"),
            count_if(installments >= 1).alias("with_plan"),
            F.sum(when(installments >= 1, installments)).alias("planned"),
        )
        .withColumn("types", array_distinct(split("payment_method", ", ")))
    )
    order_count, revenue = sales_rollup_aggregates()
    return (
        method_totals.withColumn("payment_type", explode("types"))
        .groupBy("order_year", "payment_type")
        .agg(
            order_count,
            sum_or_zero(when(size("types") > 1, col("order_count")), "long").alias(
                "mixed_orders"
            ),
            revenue,
            F.sum("in_installments").alias("installment_orders"),
            safe_divide(F.sum("planned"), F.sum("with_plan")).alias(
                "mean_installments"
            ),
        )
    )


def build_sales_cube(star: Star) -> DataFrame:
    """Build a cube of sales and distinct customers over state, category, payment method and status.

    `rolled_up` is a bitmask of the dimensions a row aggregates over: 8, 4, 2 and 1, respectively.
    """
    state_dim = "customer_state"
    other_dims = ("product_category", "payment_method", "order_status")
    grouping_sets = [
        [state_dim, *(dim for bit, dim in enumerate(other_dims) if mask >> bit & 1)]
        for mask in range(8)
    ]
    state_sales = (
        join_dimension_attributes(star, state_dim, *other_dims)
        .groupingSets(grouping_sets, state_dim, *other_dims)
        .agg(
            grouping_id().cast("int").alias("level"),
            *sales_aggregates(),
            count_distinct("order_customer_id").alias("customers"),
        )
    )
    # Each customer has one state, so distinct counts are additive across states. This halves the row expansion.
    with_and_without_state = explode_records(
        {"rolled_up": col("level"), state_dim: col(state_dim)},
        {"rolled_up": col("level") + 8, state_dim: lit(None).cast("string")},
    )
    order_count, revenue = sales_rollup_aggregates()
    return (
        state_sales.select(
            with_and_without_state, *other_dims, "order_count", "customers", "revenue"
        )
        .groupBy("rolled_up", state_dim, *other_dims)
        .agg(order_count, F.sum("customers").alias("customer_count"), revenue)
    )


def aggregate_scores_by_status(star: Star) -> DataFrame:
    """Compute the review score distribution, mean score and unrated order count per order status."""
    return (
        join_dimension_attributes(star, "order_status")
        .groupBy("order_status")
        .agg(
            count("*").alias("order_count"),
            *(
                count_if(col("score") == score).alias(f"score_{score}")
                for score in SCORES
            ),
            count_if(rating().isNull()).alias("unrated"),
            avg(rating()).alias("mean_score"),
        )
    )


def state_sample(star: Star, sample_size: int = 100) -> DataFrame:
    """Return a deterministic sample of up to `sample_size` orders per state, weighted by the inverse sampling rate.

    Orders are ranked by the MD5 hash of their ID. Each task shuffles only its first `sample_size` rows per state.
    """
    orders = join_dimension_attributes(star, "customer_state").withColumn(
        "stratum", struct("customer_state")
    )
    sample_rank = row_number().over(
        Window.partitionBy("stratum").orderBy(md5("order_id"), "order_id")
    )
    return (
        orders.withColumn("draw_no", sample_rank)
        .filter(col("draw_no") <= sample_size)
        .join(orders.groupBy("stratum").count(), "stratum")
        .select(
            "order_id",
            "customer_state",
            "payment_value",
            "draw_no",
            (col("count") / least("count", lit(sample_size))).alias("weight"),
        )
    )
