"""Impute missing freight values for orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    percentile_approx,
)

from orderloom.functions.numbers import log1p_amount
from orderloom.models.training import prepare_training_set
from orderloom.operators.frames import scalar_aggregate
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.scratch import materialize

ATTRIBUTES = ("customer_state", "product_category")
NUM_HASH_FEATURES = 1 << 13
# Shrinkage pseudocount: orders with typical freight added to each attribute value and product.
PRIOR_ORDERS = 1.0
# Pseudocount for a product's probability of being charged freight. Higher because one free order is weak evidence.
PRIOR_CHARGES = 5.0


@dataclass(frozen=True)
class _AdditiveModel:
    """A ridge regression on destination, category and price, plus a per-product effect.

    Product cardinality is too high for regression coefficients, so product effects are stored in a table.
    """

    regression: PipelineModel
    product_effects: DataFrame

    @classmethod
    def train(
        cls, orders: DataFrame, label: Column, product_prior: float
    ) -> _AdditiveModel | None:
        feature_cols = [*ATTRIBUTES, "log_price", "no_price"]
        labelled = _with_price_features(orders).select(
            "order_id", "order_product_id", *feature_cols, label.alias("label")
        )
        train_df, row_count = prepare_training_set(labelled, "order_id")
        if not row_count:
            return None
        hasher = FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        ridge = LinearRegression(
            regParam=PRIOR_ORDERS / row_count, standardization=False, maxIter=30
        )
        regression = Pipeline(stages=[hasher, ridge]).fit(train_df)
        effect = F.sum(col("label") - col("prediction")) / (count("*") + product_prior)
        product_effects = (
            regression.transform(train_df)
            .groupBy("order_product_id")
            .agg(effect.alias("product_effect"))
        )
        return cls(regression, materialize(product_effects))

    def with_estimate(self, orders: DataFrame, output_col: str) -> DataFrame:
        with_effects = enrich(
            orders,
            Lookup(self.product_effects, "order_product_id"),
            spread_by="order_id",
        )
        estimate = greatest(
            col("prediction") + coalesce("product_effect", lit(0.0)), lit(0.0)
        )
        return self.regression.transform(_with_price_features(with_effects)).select(
            *orders.columns, estimate.alias(output_col)
        )


@dataclass(frozen=True)
class FreightModel:
    """A two-part (hurdle) model: the probability that freight is charged, times the amount when it is."""

    chance: _AdditiveModel | None
    log_amount: _AdditiveModel | None

    @classmethod
    def train(cls, orders: DataFrame) -> FreightModel:
        """Fit on all fact rows with non-null freight and their `ATTRIBUTES`. Negative freight counts as no charge."""
        freight = col("freight_value")
        return cls(
            _AdditiveModel.train(
                orders.filter(freight.isNotNull()),
                (freight > 0).cast("double"),
                PRIOR_CHARGES,
            ),
            _AdditiveModel.train(
                orders.filter(freight > 0), log1p_amount(freight), PRIOR_ORDERS
            ),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Return each order's `freight_value` and `freight_estimate`, which is 0 if no training order was charged."""
        if self.log_amount is None:
            return orders.select(
                "order_id", "freight_value", lit(0.0).alias("freight_estimate")
            )
        predictions = self.log_amount.with_estimate(
            self.chance.with_estimate(orders, "chance"), "log_amount"
        )
        estimate = least("chance", lit(1.0)) * expm1("log_amount")
        return predictions.select(
            "order_id", "freight_value", estimate.alias("freight_estimate")
        )


def quality(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error on orders with known freight for the model and a training-median baseline."""
    freight = col("freight_value").cast("double")
    errors = predictions.dropna(subset="freight_value").select(
        F.abs(freight - col("freight_estimate")).alias("model"),
        F.abs(
            freight - scalar_aggregate(train_df, percentile_approx(freight, 0.5))
        ).alias("baseline"),
    )
    return errors.agg(
        count("*").alias("held_out_orders"),
        avg("model").alias("model_mae"),
        avg("baseline").alias("baseline_mae"),
    )


def _with_price_features(orders: DataFrame) -> DataFrame:
    price = col("product_price")
    return orders.withColumns(
        {"log_price": log1p_amount(price), "no_price": price.isNull().cast("double")}
    )
