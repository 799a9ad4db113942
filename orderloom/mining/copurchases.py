"""Co-purchase analysis on order items. Orders of any size are included, and a product counts once per order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    size,
    sort_array,
    when,
)

from orderloom.operators.baskets import (
    build_basket_members,
    page_rank,
    count_cooccurring_items,
    find_frequent_pairs,
)
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import create_literal_df, scalar_aggregate
from orderloom.operators.joins import Lookup, enrich, membership_lookup
from orderloom.plans.orders import deduplicate_products
from orderloom.session import shuffle_partitions
from orderloom.storage.scratch import materialize


def find_product_pairs(items: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    members = build_basket_members(items, "order_id", "product_id")
    pairs = find_frequent_pairs(members).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    total_orders = scalar_aggregate(members, count_distinct("basket"))
    return pairs.withColumn(
        "lift", col("pair_orders") / col("orders_a") * total_orders / col("orders_b")
    )


def compute_product_centrality(items: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the neighbour count and weighted PageRank of each product that was bought with another."""
    members = build_basket_members(items, "order_id", "product_id")
    centrality = count_cooccurring_items(members).join(
        page_rank(members, iterations), "item"
    )
    return centrality.toDF("product_id", "neighbour_count", "centrality")


def mine_category_itemsets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    support_denominator: int = 1000,
) -> DataFrame:
    """Use FP-growth to find category itemsets in at least `min_orders` orders, with support >= 1 / `support_denominator`."""
    category_lookup = Lookup(
        deduplicate_products(products).toDF("product_id", "category"), "product_id"
    )
    categorised_items = enrich(items, category_lookup, spread_by=POSITION_COLUMN)
    order_categories = materialize(
        categorised_items.select("order_id", "category").dropna().distinct()
    )
    total_orders = order_categories.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(Fraction(total_orders, support_denominator)))
    if total_orders < min_count:
        schema = (
            "categories array<string>, set_size int, order_count long, support double"
        )
        return create_literal_df(items.sparkSession, [], schema)

    # Prune infrequent categories, which can't be in a frequent itemset. This keeps baskets small even for huge orders.
    frequent_categories = (
        order_categories.groupBy("category")
        .count()
        .filter(col("count") >= min_count)
        .select("category")
    )
    baskets = materialize(
        enrich(
            order_categories,
            membership_lookup(frequent_categories, "category", "is_frequent"),
            spread_by="order_id",
        )
        .groupBy("order_id")
        .agg(collect_list(when(col("is_frequent"), col("category"))).alias("items"))
        .select("items")
    )
    # FPGrowth rounds minSupport * total_orders up, so subtracting 0.5 gives a threshold of exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total_orders,
        numPartitions=shuffle_partitions(items.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / total_orders).alias("support"),
    )
