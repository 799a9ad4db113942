"""Reports on products and their categories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from orderloom.functions.numbers import safe_divide
from orderloom.operators.joins import Lookup, enrich
from orderloom.operators.windows import (
    group_sum,
    apply_range_windows,
    rank,
    sum_before,
    compute_order_statistics,
)
from orderloom.plans.flat import join_dimension_attributes
from orderloom.reports.measures import rating, sales_aggregates, sales_rollup_aggregates
from orderloom.schema import DIM_PRODUCT, FACT_ORDER, Star
from orderloom.storage.scratch import materialize

CATEGORY = "product_category"


def find_top_categories(star: Star, top_n: int = 5) -> DataFrame:
    """Return the `top_n` categories by revenue for each state and year, with their share of its total revenue."""
    partition_columns = ("customer_state", "order_year")
    orders = join_dimension_attributes(star, *partition_columns, CATEGORY).dropna(
        subset=[*partition_columns, CATEGORY]
    )
    window = Window.partitionBy(*partition_columns)
    return (
        orders.groupBy(*partition_columns, CATEGORY)
        .agg(*sales_aggregates())
        .select(
            *partition_columns,
            row_number()
            .over(window.orderBy(desc("revenue"), CATEGORY))
            .alias("rank_no"),
            CATEGORY,
            "order_count",
            "revenue",
            safe_divide(col("revenue"), F.sum("revenue").over(window)).alias(
                "revenue_share"
            ),
        )
        .filter(col("rank_no") <= top_n)
    )


def build_category_scorecard(star: Star) -> DataFrame:
    """Compute product counts, sales, exact median order value and mean review score per category, even if unsold."""
    products = star.read(DIM_PRODUCT).select(
        col("product_id").alias("order_product_id"), struct(CATEGORY).alias("category")
    )
    fact = star.read(FACT_ORDER)
    product_sales = fact.groupBy("order_product_id").agg(
        *sales_aggregates(),
        count(rating()).alias("rated"),
        F.sum(rating()).alias("points"),
    )
    category_totals = (
        products.join(product_sales, "order_product_id", "left")
        .fillna(0)
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            count_if(col("order_count") == 0).alias("unsold_products"),
            *sales_rollup_aggregates(),
            F.sum("rated").alias("rated_orders"),
            safe_divide(F.sum("points"), F.sum("rated")).alias("mean_score"),
        )
    )
    orders = enrich(fact, Lookup(products, "order_product_id"), spread_by="order_id")
    median_bounds = compute_order_statistics(
        orders.select("category", "payment_value").dropna(),
        "category",
        "payment_value",
        low=lambda n: _ceil_div(n, 2),
        high=lambda n: _ceil_div(n + 1, 2),
    )
    return category_totals.join(median_bounds, "category", "left").select(
        f"category.{CATEGORY}",
        "product_count",
        "unsold_products",
        "order_count",
        "revenue",
        ((col("low") + col("high")).cast("double") / 2).alias("median_order_value"),
        "rated_orders",
        "mean_score",
    )


def assign_abc_classes(
    star: Star, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank and classify products with positive revenue. By default, A covers the first 80% of revenue and B up to 95%."""
    product_sales = (
        star.read(FACT_ORDER)
        .dropna(subset="order_product_id")
        .groupBy(col("order_product_id").alias("product_id"))
        .agg(*sales_aggregates())
        .filter("revenue > 0")
    )
    ranked = apply_range_windows(
        product_sales,
        [desc("revenue"), "product_id"],
        rank_no=rank(),
        earlier=sum_before("revenue"),
        total=group_sum("revenue"),
    )
    preceding_sum = col("earlier")
    total = col("total")
    abc_class = when(preceding_sum * 100 < total * a_percent, "A").when(
        preceding_sum * 100 < total * b_percent, "B"
    )
    return ranked.select(
        *product_sales.columns,
        "rank_no",
        safe_divide(preceding_sum + col("revenue"), total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def find_price_outliers(star: Star, iqr_factor: int = 3) -> DataFrame:
    """Find orders priced more than `iqr_factor` interquartile ranges outside their category's exact quartiles."""
    price = col("product_price")
    q1 = col("q1")
    q3 = col("q3")
    order_prices = (
        join_dimension_attributes(star, CATEGORY)
        .select("order_id", CATEGORY, price)
        .dropna()
    )
    quartiles = compute_order_statistics(
        order_prices,
        CATEGORY,
        "product_price",
        q1=lambda n: _ceil_div(n, 4),
        q3=lambda n: _ceil_div(3 * n, 4),
    )
    direction = when(price < q1 - iqr_factor * (q3 - q1), "low").when(
        price > q3 + iqr_factor * (q3 - q1), "high"
    )
    return (
        enrich(
            order_prices, Lookup(materialize(quartiles), CATEGORY), spread_by="order_id"
        )
        .select(*order_prices.columns, q1, q3, direction.alias("direction"))
        .dropna(subset="direction")
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))
