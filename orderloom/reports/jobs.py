"""Report jobs that run on a data folder containing an extract's `raw_` tables and a snapshot's `stored_` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.plans.load import load_extract
from orderloom.reports import buyers, calendar, estimates, marts, products, sales
from orderloom.sources.extract import Extract
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.scratch import new_scratch_folder


def sales_by_payment_method_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and value by payment method and year from the raw sources."""
    return sales.aggregate_extract_sales(Extract.from_parquet(spark, data_dir))


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, customers, revenue and freight-to-price ratio per city, ranked within its state."""
    return sales.aggregate_city_sales(Snapshot(spark, data_dir))


def payment_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly usage of each payment type, including mixed-payment and installment orders."""
    return sales.aggregate_payment_types(Snapshot(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of state, category, payment method and status."""
    return sales.build_sales_cube(Snapshot(spark, data_dir))


def review_scores_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate review scores by order status."""
    return sales.aggregate_scores_by_status(Snapshot(spark, data_dir))


def sample_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 100 orders per state for manual warehouse checks."""
    return sales.state_sample(Snapshot(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales with year-to-date totals and growth."""
    return calendar.compute_monthly_trend(Snapshot(spark, data_dir))


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by year, quarter and month, with subtotals and a grand total."""
    return calendar.compute_calendar_rollup(Snapshot(spark, data_dir))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each status's share of monthly orders, to track cancellations and open orders."""
    return calendar.compute_status_mix(Snapshot(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by weekday and hour of purchase."""
    return calendar.compute_sales_by_hour_of_week(Snapshot(spark, data_dir))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales, flagging peaks and drops that suggest promotions or missed loads."""
    return calendar.detect_daily_anomalies(Snapshot(spark, data_dir))


def top_categories_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue for each state and year."""
    return products.find_top_categories(Snapshot(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product count, sales, median order value and mean review score per category."""
    return products.build_category_scorecard(Snapshot(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return products.assign_abc_classes(Snapshot(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with outlier prices for their category, which are likely data entry errors."""
    return products.find_price_outliers(Snapshot(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) scores for each buyer."""
    return buyers.compute_rfm_scores(Extract.from_parquet(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each month's new buyers order again in later months."""
    return buyers.compute_cohort_retention(Extract.from_parquet(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per state and month, and estimate distinct customers at four grains from them."""
    sketches = new_scratch_folder(spark, "customer-sketches").save(
        estimates.customer_sketches(Snapshot(spark, data_dir))
    )
    return estimates.estimate_distinct_customers(sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per category."""
    return estimates.estimate_order_value_quantiles(Snapshot(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.1% of all units and estimate their counts."""
    return estimates.estimate_frequent_products(
        Extract.from_parquet(spark, data_dir).items
    )


def approx_extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the extract is new before loading it."""
    return estimates.estimate_extract_overlap(
        Extract.from_parquet(spark, data_dir), Snapshot(spark, data_dir)
    )


def export_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish denormalized orders partitioned by month, then republish the latest month as a daily run would."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_scratch_folder(spark, "order-mart")
    mart = marts.publish_order_mart(snapshot, folder)
    latest_month = (
        mart.filter(col("month_key") != marts.UNKNOWN_MONTH)
        .agg(F.max("month_key"))
        .first()[0]
    )
    return (
        marts.publish_order_mart(snapshot, folder, [latest_month])
        if latest_month
        else mart
    )


def refresh_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a copy of the snapshot by month and state, load the extract, then refresh the summary incrementally."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    summary = marts.SalesSummary(warehouse.folder / "sales_summary")
    summary.refresh(warehouse)
    load_extract(Extract.from_parquet(spark, data_dir), warehouse)
    summary.refresh(warehouse)
    return summary.read()
