"""Buyer reports. These read an extract, as a buyer can have several accounts and the star schema has only accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    expr,
    lit,
    unix_date,
    when,
    year,
)

from orderloom.functions.numbers import EXACT_AMOUNT_TYPE, sum_or_zero
from orderloom.functions.times import month_start
from orderloom.operators.frames import explode_records, scalar_aggregate
from orderloom.operators.windows import group_sum, apply_range_windows, sum_before
from orderloom.plans.orders import (
    map_customers_to_buyers,
    deduplicate_payments,
    deduplicate_orders,
)
from orderloom.sources.extract import Extract
from orderloom.storage.scratch import materialize

RFM_SCORE_LEVELS = 5


def compute_rfm_scores(extract: Extract) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the share of buyers ranked lower."""
    order_payments = (
        deduplicate_payments(extract.payments)
        .groupBy("order_id")
        .agg(F.sum("paid_amount").alias("paid"))
    )
    account_metrics = (
        _get_order_dates(extract)
        .join(order_payments, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_date"),
            count("*").alias("orders"),
            F.sum("paid").alias("paid"),
        )
    )
    buyer_metrics = materialize(
        account_metrics.join(map_customers_to_buyers(extract.customers), "customer_id")
        .groupBy("buyer_id")
        .agg(
            unix_date(F.max("last_date")).alias("last_day"),
            F.sum("orders").alias("order_count"),
            sum_or_zero("paid", EXACT_AMOUNT_TYPE).alias("paid_total"),
        )
    )
    return buyer_metrics.select(
        "buyer_id",
        (scalar_aggregate(buyer_metrics, F.max("last_day")) - col("last_day")).alias(
            "recency_days"
        ),
        "order_count",
        "paid_total",
        *_compute_quantile_scores(
            buyer_metrics,
            r_score="last_day",
            f_score="order_count",
            m_score="paid_total",
        ),
    )


def compute_cohort_retention(extract: Extract) -> DataFrame:
    """Compute monthly active buyers and retention for cohorts defined by first order month."""
    month = month_start(col("order_date")).alias("month")
    # Pre-aggregate to at most one row per account and month, regardless of order volume.
    account_months = _get_order_dates(extract).groupBy("customer_id", month).count()
    buyer_months = (
        account_months.join(map_customers_to_buyers(extract.customers), "customer_id")
        .groupBy("buyer_id", "month")
        .agg(F.sum("count").alias("orders"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
    )
    months_since = _month_number("month") - _month_number("cohort_month")
    return (
        buyer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"), F.sum("orders").alias("order_count"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def _get_order_dates(extract: Extract) -> DataFrame:
    order_date = col("order_datetime").cast("date").alias("order_date")
    return (
        deduplicate_orders(extract.orders)
        .select("order_id", "customer_id", order_date)
        .dropna()
    )


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + F.month(date_column)


def _compute_quantile_scores(df: DataFrame, **columns_by_score: str) -> list[Column]:
    """Score each given column as 1 + floor(5 * rows with a lower value / total rows). Higher is better.

    Only distinct values are ranked, giving the lower bound of each score: at most five thresholds
    per column. Comparing rows with these thresholds avoids a join.
    """
    measures = (
        {"measure": lit(name), "value": col(column).cast(EXACT_AMOUNT_TYPE)}
        for name, column in columns_by_score.items()
    )
    value_counts = (
        df.select(explode_records(*measures)).groupBy("measure", "value").count()
    )
    ranked = apply_range_windows(
        value_counts,
        ["value"],
        ["measure"],
        worse=sum_before("count"),
        everyone=group_sum("count"),
    )
    thresholds = (
        ranked.groupBy(
            "measure",
            expr(f"1 + ({RFM_SCORE_LEVELS} * worse) div everyone").alias("grade"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            when(col(columns_by_score[name]) >= row.lowest, row.grade)
            for row in thresholds
            if row.measure == name
        ]
        return array_max(array(lit(1), *candidate_scores)).alias(name)

    return [build_score_column(name) for name in columns_by_score]
