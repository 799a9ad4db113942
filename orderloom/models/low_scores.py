"""Predict which orders are likely to get a low review score."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from orderloom.functions.numbers import log1p_amount, safe_divide
from orderloom.models.training import prepare_training_set
from orderloom.operators.frames import create_literal_df
from orderloom.operators.windows import apply_range_windows, sum_before
from orderloom.reports.measures import rating

ATTRIBUTES = ("order_status", "customer_state", "product_category", "payment_method")
AMOUNTS = ("number_of_items", "product_price", "freight_value", "installments")
# Feature hashing bounds the model size regardless of attribute cardinality, and handles unseen values.
NUM_HASH_FEATURES = 1 << 13
# L2 regularisation strength, expressed in orders, so the penalty weakens as the training set grows.
PRIOR_ORDERS = 3.0


def is_low() -> Column:
    """True for a score of 1 or 2, false for 3 to 5, and null for an unrated order."""
    return rating() <= 2


def train(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the rated orders. Expects fact rows joined with their `ATTRIBUTES`."""
    input_cols = [*ATTRIBUTES, *_amount_features()]
    labelled = orders.withColumns(
        {**_amount_features(), "label": is_low().cast("double")}
    )
    rated = labelled.select("order_id", *input_cols, "label").dropna(subset="label")
    # One example with null features per class keeps the odds finite when a class is absent.
    prior = create_literal_df(orders.sparkSession, [(0.0,), (1.0,)], "label double")
    train_df, row_count = prepare_training_set(
        rated.unionByName(prior, allowMissingColumns=True), "order_id", "label"
    )
    regression = LogisticRegression(
        regParam=PRIOR_ORDERS / row_count, standardization=False, maxIter=40
    )
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order's predicted `low_probability`, with the actual `is_low` label for rated orders."""
    scored = model.transform(orders.withColumns(_amount_features()))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "order_id", is_low().alias("is_low"), probability.alias("low_probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return the number of rated orders and the exact area under the ROC curve of their predictions."""
    low_count = col("low")
    high_count = col("high")
    class_counts = predictions.groupBy("low_probability").agg(
        count_if(col("is_low")).alias("low"), count_if(~col("is_low")).alias("high")
    )
    ranked = apply_range_windows(
        class_counts, ["low_probability"], high_below=sum_before("high")
    )
    concordant_pairs = F.sum(low_count * (col("high_below") + high_count / 2))
    return ranked.agg(
        F.sum(low_count + high_count).alias("rated_orders"),
        safe_divide(
            concordant_pairs, F.sum(low_count).cast("double") * F.sum(high_count)
        ).alias("area_under_roc"),
    )


def _amount_features() -> dict[str, Column]:
    log_features = {f"log_{name}": log1p_amount(col(name)) for name in AMOUNTS}
    return log_features | {
        f"no_{name}": col(name).isNull().cast("double") for name in AMOUNTS
    }
