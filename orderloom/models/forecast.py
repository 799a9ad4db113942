"""Daily order forecasts per state.

Most states have too few orders to estimate their own trend or weekly seasonality, so both are fitted to
the shop's daily total, and the forecast is allocated top-down by each state's share of orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from orderloom.operators.frames import scalar_aggregate
from orderloom.plans.flat import join_dimension_attributes
from orderloom.schema import Star
from orderloom.storage.scratch import checkpoint

# Half-life of the exponential decay that weights the full history by recency.
HALF_LIFE_DAYS = 180
# Shrink the slope toward 0 with a prior worth this many trendless days, to avoid overfitting a short history.
PRIOR_FLAT_DAYS = 56
# Pseudocount of orders added to each weekday, which smooths the seasonality at low volumes.
PRIOR_ORDERS = 20


def daily_orders(star: Star) -> DataFrame:
    """Count `orders` per state and day, omitting combinations with no orders."""
    orders = (
        join_dimension_attributes(star, "customer_state", "order_date")
        .select("customer_state", "order_date")
        .dropna()
    )
    return orders.groupBy("customer_state", "order_date").agg(
        count("*").alias("orders")
    )


def forecast(daily_df: DataFrame, start: date | None, days: int) -> DataFrame:
    """Return `forecast_orders` for `days` days from `start`, using only earlier orders, for each state that has any."""
    history = daily_df.withColumn("day", _days_since(start)).filter("day < 0")
    daily_totals = checkpoint(_smooth_daily_totals(history))

    def weighted_sum(value: Column) -> Column:
        return F.sum(_recency_weight() * value)

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            weighted_sum(value), weighted_sum(value.isNotNull().cast("int"))
        )

    day = col("day")
    orders = col("orders")
    weeks = weighted_sum(lit(1 / 7))
    sum_of_squares = weighted_sum(F.pow(day, 2)) - weighted_sum(day) * weighted_mean(
        day
    )
    slope = (weighted_sum(day * orders) - weighted_sum(day) * weighted_mean(orders)) / (
        sum_of_squares + PRIOR_FLAT_DAYS**3 / 12
    )
    seasonality = (
        (weighted_mean(when(pmod(day, 7) == weekday, orders)) * weeks + PRIOR_ORDERS)
        / (weighted_mean(orders) * weeks + PRIOR_ORDERS)
        for weekday in range(7)
    )
    model_params = struct(
        (weighted_mean(orders) - slope * weighted_mean(day)).alias("level"),
        slope.alias("slope"),
        array(*seasonality).alias("rhythm"),
    )
    state_weights = history.groupBy("customer_state").agg(
        weighted_sum(orders).alias("weight")
    )
    future_df = state_weights.withColumns(
        {
            "share": try_divide(
                "weight", scalar_aggregate(state_weights, F.sum("weight"))
            ),
            "shop": scalar_aggregate(daily_totals, model_params),
        }
    ).withColumn("day", explode(sequence(lit(0), lit(days - 1))))
    total_forecast = expr(
        "(shop.level + shop.slope * day) * coalesce(shop.rhythm[day % 7], 1)"
    )
    return future_df.select(
        "customer_state",
        date_add(lit(start), "day").alias("order_date"),
        greatest(col("share") * total_forecast, lit(0.0)).alias("forecast_orders"),
    )


def backtest(daily_df: DataFrame, days: int = 28) -> DataFrame:
    """Hold out the last `days` days and return their forecast alongside the actual orders and a baseline.

    The baseline is each state's daily mean over the `days` days before the test period.
    """
    start = daily_df.agg(date_sub(F.max("order_date"), days - 1)).first()[0]
    lookback_df = daily_df.filter(_days_since(start).between(-days, -1))
    baseline = lookback_df.groupBy("customer_state").agg(
        (F.sum("orders") / days).alias("baseline_orders")
    )
    return (
        forecast(daily_df, start, days)
        .join(
            daily_df.withColumnRenamed("orders", "actual_orders"),
            ["customer_state", "order_date"],
            "left",
        )
        .join(baseline, "customer_state", "left")
        .select(
            "customer_state",
            "order_date",
            "actual_orders",
            "forecast_orders",
            "baseline_orders",
        )
        .fillna(0)
    )


def quality(backtest_df: DataFrame) -> DataFrame:
    """Compute the root mean squared error of a backtest's forecast and baseline."""

    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual_orders")) ** 2))

    return backtest_df.agg(
        rmse("forecast_orders").alias("model_rmse"),
        rmse("baseline_orders").alias("baseline_rmse"),
    )


def _smooth_daily_totals(history: DataFrame) -> DataFrame:
    """Return zero-filled daily totals since the first order, clipping outliers such as promotions and outages."""
    calendar = history.agg(sequence(F.min("day"), lit(-1)).alias("days")).select(
        explode("days"), lit(0)
    )
    daily_totals = (
        history.select("day", "orders")
        .union(calendar)
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"))
    )
    quartiles = percentile("orders", [0.25, 0.75], ceil(1e9 * _recency_weight()))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = 1.5 * (q3 - q1 + 2)
    return daily_totals.withColumn(
        "quartiles", scalar_aggregate(daily_totals, quartiles)
    ).select(
        "day", greatest(q1 - margin, least(col("orders"), q3 + margin)).alias("orders")
    )


def _recency_weight() -> Column:
    return F.pow(2.0, col("day") / HALF_LIFE_DAYS)


def _days_since(start: date | None) -> Column:
    return datediff("order_date", lit(start))
