"""Time-series sales reports. Window functions run on daily or monthly aggregates, not individual orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    date_add,
    datediff,
    explode,
    grouping_id,
    lit,
    sequence,
    when,
    year,
)

from orderloom.functions.numbers import REVENUE_TYPE, safe_divide, sum_or_zero
from orderloom.functions.times import DAY_NAMES, month_start, weekday_number
from orderloom.operators.frames import create_literal_df, scalar_aggregate
from orderloom.plans.flat import join_dimension_attributes
from orderloom.reports.measures import sales_aggregates, sales_rollup_aggregates
from orderloom.schema import Star
from orderloom.storage.scratch import checkpoint


def compute_monthly_trend(star: Star) -> DataFrame:
    """Compute sales, YTD revenue, and month-over-month and year-over-year growth for each month with orders.

    Growth is null if the comparison month had no revenue; it never falls back to an earlier month.
    """
    month = col("month_start")
    dated_orders = join_dimension_attributes(star, "order_date").dropna(
        subset="order_date"
    )
    monthly_sales = checkpoint(
        dated_orders.groupBy(month_start(col("order_date")).alias("month_start")).agg(
            *sales_aggregates()
        )
    )
    ytd_revenue = F.sum("revenue").over(Window.partitionBy(year(month)).orderBy(month))
    trend = monthly_sales.withColumn("ytd_revenue", ytd_revenue.cast(REVENUE_TYPE))
    for growth_column, lag_months in (("month_growth", 1), ("year_growth", 12)):
        prior_revenue = monthly_sales.select(
            add_months(month, lag_months).alias("month_start"),
            col("revenue").alias(growth_column),
        )
        trend = trend.join(prior_revenue, "month_start", "left").withColumn(
            growth_column,
            safe_divide(col("revenue") - col(growth_column), col(growth_column)),
        )
    return trend


def compute_calendar_rollup(star: Star) -> DataFrame:
    """Roll up sales by year, quarter and month, from monthly rows at `depth` 3 to the grand total at depth 0."""
    levels = ("order_year", "order_trimester", "order_month")
    # Pre-aggregate by month, because a rollup replicates its input once per level.
    monthly_sales = (
        join_dimension_attributes(star, *levels)
        .groupBy(*levels)
        .agg(
            *sales_aggregates(),
            F.sum("number_of_items").alias("items"),
            count("payment_value").alias("valued"),
        )
    )
    totals = monthly_sales.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        *sales_rollup_aggregates(),
        sum_or_zero("items", "long").alias("item_count"),
        safe_divide(F.sum("revenue"), F.sum("valued")).alias("mean_order_value"),
    )
    return totals.select(
        "depth", *levels, "order_count", "item_count", "revenue", "mean_order_value"
    )


def compute_status_mix(star: Star) -> DataFrame:
    """Aggregate sales by month and status, with each status's share of the month's orders."""
    return (
        join_dimension_attributes(star, "order_date", "order_status")
        .groupBy(month_start(col("order_date")).alias("month_start"), "order_status")
        .agg(*sales_aggregates())
        .withColumn(
            "order_share",
            col("order_count")
            / F.sum("order_count").over(Window.partitionBy("month_start")),
        )
    )


def compute_sales_by_hour_of_week(star: Star) -> DataFrame:
    """Aggregate sales for all 168 hours of the week, including hours with no orders."""
    order_datetime = col("order_datetime")
    hourly_sales = (
        join_dimension_attributes(star, "order_datetime")
        .dropna(subset="order_datetime")
        .groupBy(
            weekday_number(order_datetime).alias("weekday_no"),
            F.hour(order_datetime).alias("hour_of_day"),
        )
        .agg(*sales_aggregates())
    )
    hour_rows = [
        (weekday_no, hour, day_name)
        for weekday_no, day_name in enumerate(DAY_NAMES, start=1)
        for hour in range(24)
    ]
    hour_spine = create_literal_df(
        hourly_sales.sparkSession,
        hour_rows,
        "weekday_no int, hour_of_day int, day_name string",
    )
    filled_sales = checkpoint(
        hour_spine.join(hourly_sales, ["weekday_no", "hour_of_day"], "left").fillna(0)
    )
    return filled_sales.withColumn(
        "order_share",
        safe_divide(
            col("order_count"), scalar_aggregate(filled_sales, F.sum("order_count"))
        ),
    )


def detect_daily_anomalies(
    star: Star, baseline_days: int = 28, factor: int = 3
) -> DataFrame:
    """Return gap-filled daily sales, flagging order counts more than `factor` times above or below the trailing mean."""
    order_date = col("order_date")
    daily_sales = checkpoint(
        join_dimension_attributes(star, "order_date")
        .dropna(subset="order_date")
        .groupBy(order_date)
        .agg(*sales_aggregates())
    )
    date_spine = daily_sales.agg(
        F.min(order_date).alias("first"), F.max(order_date).alias("last")
    ).select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("day_no")
    )
    # Compute trailing sums by adding each day's order count to the next `baseline_days` days.
    trailing_counts = (
        daily_sales.withColumn(
            "days_later", explode(sequence(lit(1), lit(baseline_days)))
        )
        .groupBy(date_add(order_date, "days_later").alias("order_date"))
        .agg(F.sum("order_count").alias("recent_orders"))
    )
    filled_sales = (
        date_spine.select(date_add("first", "day_no").alias("order_date"), "day_no")
        .join(daily_sales, "order_date", "left")
        .join(trailing_counts, "order_date", "left")
        .fillna(0)
    )
    recent_orders = when(col("day_no") >= baseline_days, col("recent_orders"))
    return filled_sales.select(
        order_date,
        "order_count",
        "revenue",
        (recent_orders / baseline_days).alias("baseline"),
        _classify_anomaly(
            col("order_count") * baseline_days, recent_orders, factor
        ).alias("flag"),
    )


def _classify_anomaly(actual: Column, expected: Column, factor: int) -> Column:
    return (
        when(actual > expected * factor, "peak")
        .when(actual * factor < expected, "drop")
        .when(expected.isNotNull(), "normal")
    )
