"""Predict missing product categories with naive Bayes on seller, price and freight features.

Seller cardinality grows with the data, so the model is a sparse table of (feature, category) weights that is
joined to the products, rather than a matrix that would have to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from orderloom.functions.numbers import safe_divide
from orderloom.operators.frames import scalar_aggregate
from orderloom.operators.joins import Lookup, enrich, matches
from orderloom.plans.orders import deduplicate_products
from orderloom.storage.scratch import materialize

# Price and freight bin widths on a natural log scale. Bins overlap, so similar values share most of their bins.
BIN_WIDTHS = {"price": 1.0, "freight_value": 0.4}
OVERLAPPING_BINS = 4
# Smoothing pseudocount: products added to each feature, following the overall category distribution.
PRIOR_PRODUCTS = 1
# Decimal sums are order-independent, which keeps near-ties deterministic.
WEIGHT_TYPE = "decimal(18,9)"


def build_product_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per sold product and seller, with `known_category` and the price and freight bins (`bands`).

    `clue` is the seller feature, and `strength` is that seller's share of the product's units. A product with
    no seller has a single row in which both are null.
    """

    def build_bins(amount_col: str) -> list[Column]:
        scaled_log_mean = (
            avg(log(when(col(amount_col) > 0, col(amount_col))).cast(WEIGHT_TYPE))
            / BIN_WIDTHS[amount_col]
        )
        return [
            concat_ws(
                ":",
                lit(f"{amount_col}:{shift}"),
                floor(scaled_log_mean + shift / OVERLAPPING_BINS),
            )
            for shift in range(OVERLAPPING_BINS)
        ]

    product_stats = items.groupBy("product_id").agg(
        count("seller_id").alias("units"),
        array(*build_bins("price"), *build_bins("freight_value")).alias("bands"),
    )
    sold_products = materialize(
        deduplicate_products(products)
        .toDF("product_id", "known_category")
        .join(product_stats, "product_id")
    )
    seller_counts = items.groupBy("product_id", "seller_id").count()
    seller_feature = concat(lit("seller:"), "seller_id")
    seller_share = try_divide("count", "units").cast(WEIGHT_TYPE)
    return materialize(
        enrich(
            seller_counts, Lookup(sold_products, "product_id"), spread_by="seller_id"
        )
        .filter(col("seller_id").isNotNull() == (col("units") > 0))
        .select(
            "product_id",
            "known_category",
            "bands",
            seller_feature.alias("clue"),
            seller_share.alias("strength"),
        )
    )


def predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit on the features in `train_df` and return a `predicted_category` for each product in `inference_df`.

    A bin matches many categories, so each distinct set of bins is scored only once. Seller features only increase a
    score, so the best category is either the best by bins alone or one that a seller of the product has sold.
    Products with no features seen in training fall back to the most common category.
    """
    category_counts = materialize(_count_products_by_category(train_df))
    feature_weights = materialize(_compute_feature_weights(train_df, category_counts))
    products = inference_df.select("product_id", "known_category", "bands").distinct()

    def score_categories(features: DataFrame, *keys: str) -> DataFrame:
        score = F.sum((col("strength") * col("weight")).cast(WEIGHT_TYPE)).alias(
            "evidence"
        )
        return (
            matches(features, feature_weights, "clue", spread_by=keys[0])
            .groupBy(*keys, "category", "share")
            .agg(score)
        )

    def argmax_posterior(score: Column) -> Column:
        return F.max(struct((score + log("share")).alias("log_odds"), "category"))

    bin_scores = materialize(
        score_categories(
            _explode_bin_features(products.select("bands").distinct()), "bands"
        )
    )
    best_by_bins = bin_scores.groupBy("bands").agg(
        argmax_posterior(col("evidence")).alias("by_bands")
    )
    bin_score_lookup = Lookup(
        bin_scores.select("bands", "category", col("evidence").alias("more")),
        "bands",
        "category",
    )
    best_by_sellers = (
        enrich(
            materialize(score_categories(inference_df, "product_id", "bands")),
            bin_score_lookup,
            spread_by="product_id",
        )
        .groupBy("product_id")
        .agg(
            argmax_posterior(col("evidence") + coalesce("more", lit(0))).alias(
                "by_sellers"
            )
        )
    )
    best_category = coalesce(
        greatest("by_bands", "by_sellers")["category"],
        _most_common_category(category_counts),
    )
    return (
        enrich(products, Lookup(best_by_bins, "bands"), spread_by="product_id")
        .join(best_by_sellers, "product_id", "left")
        .select(
            "product_id", "known_category", best_category.alias("predicted_category")
        )
    )


def quality(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute accuracy on labelled products for the model and a majority-class baseline from `train_df`."""
    labelled = predictions.dropna(subset="known_category").withColumn(
        "guess", _most_common_category(_count_products_by_category(train_df))
    )

    def accuracy(column: str) -> Column:
        return safe_divide(count_if(col(column) == col("known_category")), count("*"))

    return labelled.agg(
        count("*").alias("held_out_products"),
        accuracy("predicted_category").alias("model_accuracy"),
        accuracy("guess").alias("baseline_accuracy"),
    )


def _compute_feature_weights(
    train_df: DataFrame, category_counts: DataFrame
) -> DataFrame:
    """Return the `weight` and category prior (`share`) for each observed pair of feature (`clue`) and `category`.

    The weight is log(P(category | feature) / P(category)), up to a term that is constant across categories.
    """
    priors = category_counts.select(
        "known_category",
        (col("products") / scalar_aggregate(category_counts, F.sum("products"))).alias(
            "share"
        ),
    )
    bin_features = _explode_bin_features(
        train_df.select("product_id", "known_category", "bands").distinct()
    )
    grouped_features = (
        train_df.dropna(subset="clue")
        .unionByName(bin_features)
        .groupBy("clue", "known_category")
    )
    weight = log1p(col("products") / (PRIOR_PRODUCTS * col("share")))
    feature_counts = materialize(
        grouped_features.agg(F.sum("strength").alias("products"))
    )
    return enrich(
        feature_counts, Lookup(priors, "known_category"), spread_by="clue"
    ).select(
        "clue", col("known_category").alias("category"), "share", weight.alias("weight")
    )


def _explode_bin_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "clue": explode("bands"),
            "strength": lit(1 / OVERLAPPING_BINS).cast(WEIGHT_TYPE),
        }
    )


def _count_products_by_category(features: DataFrame) -> DataFrame:
    return features.groupBy("known_category").agg(
        count_distinct("product_id").alias("products")
    )


def _most_common_category(category_counts: DataFrame) -> Column:
    return scalar_aggregate(
        category_counts, F.max(struct("products", "known_category"))["known_category"]
    )
