"""Segment customers by order count, total spend and item count."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit, stddev_pop, when

from orderloom.functions.numbers import log1p_amount
from orderloom.models.training import prepare_training_set
from orderloom.session import run_concurrently
from orderloom.storage.scratch import materialize

FEATURE_COLUMNS = ("z_orders", "z_value", "z_items")


def build_customer_features(fact: DataFrame) -> DataFrame:
    """Return each customer's order count, total spend and item count, log-transformed and standardised."""
    totals = (count("*"), F.sum("payment_value"), F.sum("number_of_items"))
    customers = materialize(
        fact.dropna(subset="order_customer_id")
        .groupBy(col("order_customer_id").alias("customer_id"))
        .agg(
            *(
                log1p_amount(total).alias(feature)
                for feature, total in zip(FEATURE_COLUMNS, totals)
            )
        )
    )
    # Compare min and max to detect constant features, since rounding can give them a tiny non-zero standard deviation.
    moments = customers.agg(
        *(
            array(
                avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature))
            )
            for feature in FEATURE_COLUMNS
        )
    ).first()

    def standardize(feature: str, mean: float, stddev: float | None) -> Column:
        return (col(feature) - mean) / stddev if stddev else lit(0.0)

    return customers.withColumns(
        {
            feature: standardize(feature, *stats)
            for feature, stats in zip(FEATURE_COLUMNS, moments)
        }
    )


def assign_segments(
    customers: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add each customer's `segment_no`, using the lowest-cost model from several k-means runs.

    Customers with identical features are clustered as one weighted point. Segments are numbered by ascending spend.
    """
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    points, num_points = prepare_training_set(
        customers.groupBy(*FEATURE_COLUMNS).count(), *FEATURE_COLUMNS
    )
    if num_points < 2:
        return customers.withColumn("segment_no", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=30, tol=0.01
        )
        return kmeans.fit(assembler.transform(points))

    models = run_concurrently(
        customers.sparkSession, fit_kmeans, range(num_runs)
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clusters_by_value = np.argsort(
        [
            centroid[FEATURE_COLUMNS.index("z_value")]
            for centroid in best_model.clusterCenters()
        ]
    )
    segment_no = get(lit(clusters_by_value.argsort().tolist()), col("prediction"))
    return best_model.transform(assembler.transform(customers)).select(
        *customers.columns, segment_no.alias("segment_no")
    )


def centres(customers: DataFrame) -> DataFrame:
    """Return each segment's centroid and customer count."""
    means = (avg(feature).alias(feature) for feature in FEATURE_COLUMNS)
    return customers.groupBy("segment_no").agg(*means, count("*").alias("customers"))
