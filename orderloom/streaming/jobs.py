"""Entry points that replay a data folder's `raw_` tables through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.plans.flat import denormalize_orders
from orderloom.schema import FACT_ORDER
from orderloom.sources.extract import Extract
from orderloom.sources.layout import ORDERS, PAYMENTS, REVIEWS
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.scratch import new_scratch_folder
from orderloom.storage.tables import BATCH
from orderloom.streaming.orders import DailyOrders, LatestStatus, PaymentLabels
from orderloom.streaming.replay import replay
from orderloom.streaming.reviews import LateScores, ReviewedOrders, ReviewIngest
from orderloom.streaming.warehouse import WarehouseStream

OUT_OF_ORDER = (1, 2, 0)


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order stream into a copy of the snapshot and return all orders, flagging the new ones."""
    extract = Extract.from_parquet(spark, data_dir)
    warehouse = Snapshot(spark, data_dir).working_copy()
    replay(WarehouseStream(warehouse, extract), extract.raw(ORDERS))
    return denormalize_orders(warehouse, warehouse.read_marking_new(FACT_ORDER))


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each review exactly once and return the parsed reviews."""
    job = ReviewIngest(new_scratch_folder(spark, "review-ingest"))
    replay(job, Extract.from_parquet(spark, data_dir).raw(REVIEWS))
    return job.reviews.read().drop(BATCH)


def stream_late_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing scores from late-arriving reviews and return each stored order's current and previous score."""
    warehouse = Snapshot(spark, data_dir).working_copy([FACT_ORDER])
    before = warehouse.read(FACT_ORDER).select(
        "order_id", col("score").alias("previous_score")
    )
    job = LateScores(warehouse)
    replay(job, Extract.from_parquet(spark, data_dir).raw(REVIEWS))
    after = warehouse.read(FACT_ORDER).select("order_id", "score")
    return after.join(before, "order_id").join(
        job.applied.read().select("order_id", "review_pos"), "order_id", "left"
    )


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by purchase date and customer state."""
    extract = Extract.from_parquet(spark, data_dir)
    job = DailyOrders(new_scratch_folder(spark, "daily-orders"), extract.customers)
    replay(job, extract.raw(ORDERS))
    return job.table.read()


def stream_payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment method, installments and total paid."""
    job = PaymentLabels(new_scratch_folder(spark, "payment-labels"))
    replay(
        job,
        Extract.from_parquet(spark, data_dir).raw(PAYMENTS),
        arrival_order=OUT_OF_ORDER,
    )
    return job.read()


def stream_latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first and current status."""
    job = LatestStatus(new_scratch_folder(spark, "order-status"))
    replay(
        job,
        Extract.from_parquet(spark, data_dir).raw(ORDERS),
        arrival_order=OUT_OF_ORDER,
    )
    return job.table.read()


def stream_orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with any reviews written within 30 days of purchase, and the time to each review."""
    extract = Extract.from_parquet(spark, data_dir)
    job = ReviewedOrders(new_scratch_folder(spark, "reviewed-orders"))
    replay(job, extract.raw(ORDERS), extract.raw(REVIEWS))
    return job.read()
