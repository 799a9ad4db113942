"""Model jobs that read a data directory containing `raw_` extract tables and `stored_` snapshot tables.

Jobs with a holdout set log their `quality` metrics and write them, with the results, to a new shared scratch folder.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, md5

from orderloom.models import (
    categories,
    forecast,
    freight,
    low_scores,
    recommendations,
    segments,
)
from orderloom.operators.frames import scalar_aggregate
from orderloom.plans.flat import join_dimension_attributes
from orderloom.schema import FACT_ORDER, MEASURES, Star
from orderloom.sources.extract import Extract
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.folder import Folder
from orderloom.storage.scratch import materialize, new_scratch_folder

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 180


def predict_low_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the low-score probability for the last 180 days of orders, using a saved model fit on earlier orders."""
    output = new_scratch_folder(spark, "low-scores")
    orders = _with_recency_flag(Snapshot(spark, data_dir), *low_scores.ATTRIBUTES)
    low_scores.train(orders.filter("NOT is_recent")).save((output / "model").path)
    model = PipelineModel.load((output / "model").path)
    predictions = (output / "predictions").save(
        low_scores.predict(model, orders.filter("is_recent"))
    )
    _save_and_log_metrics(output, low_scores.quality(predictions))
    return predictions


def estimate_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate freight for orders where it is missing and for a holdout set of the last 180 days."""
    output = new_scratch_folder(spark, "freight")
    orders = _with_recency_flag(Snapshot(spark, data_dir), *freight.ATTRIBUTES)
    needs_prediction = expr("is_recent IS TRUE OR freight_value IS NULL")
    train_df = orders.filter(~needs_prediction)
    estimates = (output / "estimates").save(
        freight.FreightModel.train(train_df).predict(orders.filter(needs_prediction))
    )
    _save_and_log_metrics(output, freight.quality(estimates, train_df))
    return estimates


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorised sold product and for a 3/16 holdout sample of the others."""
    output = new_scratch_folder(spark, "categories")
    extract = Extract.from_parquet(spark, data_dir)
    features = categories.build_product_features(extract.products, extract.items)
    needs_prediction = col("known_category").isNull() | (md5("product_id") < "3")
    train_df = features.filter(~needs_prediction)
    predictions = (output / "predictions").save(
        categories.predict(train_df, features.filter(needs_prediction))
    )
    _save_and_log_metrics(output, categories.quality(predictions, train_df))
    return predictions


def forecast_state_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last four stored weeks, returning forecast and actual daily orders per state."""
    output = new_scratch_folder(spark, "forecast")
    daily_orders = materialize(forecast.daily_orders(Snapshot(spark, data_dir)))
    backtest_df = (output / "backtest").save(forecast.backtest(daily_orders))
    _save_and_log_metrics(output, forecast.quality(backtest_df))
    return backtest_df.drop("baseline_orders")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments, and write a table of segment centroids and sizes."""
    output = new_scratch_folder(spark, "segments")
    features = segments.build_customer_features(
        Snapshot(spark, data_dir).read(FACT_ORDER)
    )
    customers = (output / "customers").save(segments.assign_segments(features))
    (output / "centres").save(segments.centres(customers))
    return customers


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products to each buyer, using a model trained on all buyers' purchases."""
    return recommendations.recommend(
        recommendations.purchases(Extract.from_parquet(spark, data_dir))
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate@10 on each buyer's held-out last purchase, for the recommender and a best-seller baseline."""
    return recommendations.hit_rates(
        recommendations.purchases(Extract.from_parquet(spark, data_dir))
    )


def _with_recency_flag(star: Star, *attributes: str) -> DataFrame:
    """Return the orders with an `is_recent` flag, which is null when the order date is missing."""
    orders = join_dimension_attributes(star, "order_date", *attributes)
    orders = materialize(
        orders.select(
            "order_id", "order_product_id", "order_date", *MEASURES, *attributes
        )
    )
    age_days = datediff(scalar_aggregate(orders, F.max("order_date")), "order_date")
    return orders.withColumn("is_recent", age_days < HELD_OUT_DAYS)


def _save_and_log_metrics(output: Folder, metrics: DataFrame) -> None:
    log.info("%s: %s", output.path, (output / "quality").save(metrics).first().asDict())
