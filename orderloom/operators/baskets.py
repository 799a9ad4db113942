"""Exact item co-occurrence statistics that avoid enumerating every pair in a large basket.

A single basket may contain nearly all items, in which case its pairs would outnumber all other data
combined. The statistics functions all take the output of `build_basket_members`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    first,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.joins import (
    SALT_COLUMN,
    Lookup,
    replicate_for_salts,
    add_salt,
    enrich,
)
from orderloom.storage.scratch import materialize

# Target number of items per block when enumerating a basket's members. Blocks are processed in parallel.
BLOCK_ITEMS = 256
# `count_cooccurring_items` treats up to this many of an item's largest baskets as one anchor set and
# enumerates the rest. Each distinct set costs as much as its largest basket, so baskets that are at
# least ANCHOR_SIZE_RATIO times smaller are excluded from it.
ANCHORS = 8
ANCHOR_SIZE_RATIO = 16
# Target number of rows per salt for a hot item or basket in the PageRank joins.
PART_ROWS = 20_000


def build_basket_members(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Return the distinct non-null (`basket`, `item`) pairs with their first `file_pos` and the basket `size`.

    Each basket is keyed by its first position, which is unique and much cheaper to shuffle than an id.
    """
    basket_items = (
        df.select(basket, item, POSITION_COLUMN)
        .toDF("name", "item", POSITION_COLUMN)
        .dropna()
    )
    members = materialize(
        basket_items.groupBy("name", "item").agg(
            F.min(POSITION_COLUMN).alias(POSITION_COLUMN)
        )
    )
    baskets = members.groupBy("name").agg(
        F.min(POSITION_COLUMN).alias("basket"), count("*").alias("size")
    )
    return materialize(
        enrich(members, Lookup(baskets, "name"), spread_by=POSITION_COLUMN).drop("name")
    )


def find_frequent_pairs(members: DataFrame) -> DataFrame:
    """Return pairs `item_a` < `item_b` sharing at least two baskets, with counts `shared`, `baskets_a` and `baskets_b`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). The smaller of two shared baskets
    cannot be either item's largest, so candidate generation can skip each item's largest basket. This
    misses at most one shared basket per pair, the smaller of the two largest, which is looked up separately.
    """
    multi_item_members = members.filter("size > 1").drop(POSITION_COLUMN)
    size_sort_key = struct("size", "basket")
    items = members.groupBy("item").agg(
        F.max(size_sort_key).alias("largest"), count("*").alias("baskets")
    )
    prefix = materialize(
        enrich(multi_item_members, Lookup(items, "item"), spread_by="basket").filter(
            size_sort_key != col("largest")
        )
    )
    side_a, side_b = (
        prefix.withColumnsRenamed({name: f"{name}_{side}" for name in items.columns})
        for side in "ab"
    )

    excluded_basket = least("largest_a", "largest_b")["basket"].alias("basket")
    contains_item_a = (col("largest_a") <= col("largest_b")).alias("holds_a")
    candidates = materialize(
        _join_basket_members(side_a, side_b, "item_b")
        .filter("item_a < item_b")
        .groupBy(
            "item_a",
            "item_b",
            "baskets_a",
            "baskets_b",
            excluded_basket,
            contains_item_a,
        )
        .count()
    ).withColumns(
        {
            "item": expr("IF(holds_a, item_b, item_a)"),
            "pair": xxhash64("item_a", "item_b"),
        }
    )
    other_item_lookup = Lookup(
        multi_item_members.select("basket", "item", lit(1).alias("one_more")),
        "basket",
        "item",
    )
    return (
        enrich(candidates, other_item_lookup, spread_by="pair")
        .withColumn("shared", col("count") + coalesce("one_more", lit(0)))
        .filter("shared > 1")
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def count_cooccurring_items(members: DataFrame) -> DataFrame:
    """Return the exact number of distinct co-occurring items (`partners`) for each `item` that has any.

    Items with the same set of very large baskets (anchors) have the same partners in those baskets, so
    these are counted once per anchor set. Only partners from an item's other baskets are enumerated.
    """
    multi_item_members = members.filter("size > 1").drop(POSITION_COLUMN)
    partners = multi_item_members.withColumnRenamed("item", "partner")
    item_anchors = materialize(_select_anchor_baskets(members))
    anchor_sets = (
        item_anchors.select("anchors").distinct().select("anchors", inline("anchors"))
    )
    anchor_partners = materialize(
        _join_basket_members(anchor_sets, partners, "partner")
        .select("anchors", "partner")
        .distinct()
    )
    counts_by_anchor_set = anchor_partners.groupBy("anchors").agg(
        (count("*") - 1).alias("partners")
    )
    anchor_partner_counts = enrich(
        item_anchors, Lookup(counts_by_anchor_set, "anchors"), spread_by="item"
    ).drop("anchors")

    is_anchor = coalesce(array_contains("anchors.basket", col("basket")), lit(False))
    non_anchor_members = enrich(
        multi_item_members, Lookup(item_anchors, "item"), spread_by="basket"
    ).filter(~is_anchor)
    non_anchor_pairs = _join_basket_members(
        non_anchor_members, partners, "partner"
    ).filter("item != partner")
    # Sampling for hot keys would generate the pairs twice, so leave skew handling to adaptive query execution.
    other_partner_counts = (
        non_anchor_pairs.join(anchor_partners, ["anchors", "partner"], "left_anti")
        .groupBy("item")
        .agg(count_distinct("partner").alias("partners"))
    )
    return (
        anchor_partner_counts.unionByName(other_partner_counts)
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
    )


def page_rank(
    members: DataFrame, iterations: int, damping: float = 0.85, save_every: int = 5
) -> DataFrame:
    """Compute the PageRank (`rank`) of each `item`, weighting edges by the number of baskets two items share.

    The edge list is never built. Each item contributes an equal share of its rank to a per-basket sum
    (`pool`), then receives the pools of all its baskets minus its own contributions.
    """
    multi_item_members = members.filter("size > 1")
    items = materialize(
        multi_item_members.groupBy("item")
        .agg(
            F.min(POSITION_COLUMN).alias("node"),
            count("*").alias("baskets"),
            F.sum(col("size") - 1).alias("weight"),
        )
        .withColumn("node_parts", _num_partitions("baskets", PART_ROWS))
    )
    initial_rank = 1 / max(1, items.count())
    # There are no nulls, but the explicit filter gives every iteration the same scan, so Spark reuses its shuffle.
    multiplicities = materialize(
        _compute_pool_multiplicities(multi_item_members, items)
    )
    multiplicities = multiplicities.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in multiplicities.columns)
    )
    salted_by_node = add_salt(multiplicities, col("node_parts"), "basket").select(
        "node", SALT_COLUMN, "basket", "is_own", "basket_parts"
    )
    salted_by_basket = add_salt(multiplicities, col("basket_parts"), "node").drop(
        "basket_parts"
    )

    ranks = items.select(
        "node", "node_parts", "weight", lit(initial_rank).alias("rank")
    )
    for iteration in range(1, iterations + 1):
        pools = (
            salted_by_node.join(
                replicate_for_salts(ranks, col("node_parts")), ["node", SALT_COLUMN]
            )
            .groupBy("basket", "is_own", "basket_parts")
            .agg(F.sum(col("rank") / col("weight")).alias("pool"))
        )
        ranks = (
            salted_by_basket.join(
                replicate_for_salts(pools, col("basket_parts")),
                ["basket", "is_own", SALT_COLUMN],
            )
            .groupBy("node", "node_parts", "weight")
            .agg(
                (
                    (1 - damping) * initial_rank
                    + damping * F.sum(col("times") * col("pool"))
                ).alias("rank")
            )
        )
        if iteration % save_every == 0:
            ranks = materialize(ranks)
    return items.join(ranks, "node").select("item", "rank")


def _select_anchor_baskets(members: DataFrame) -> DataFrame:
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    return (
        members.filter(col("size") > BLOCK_ITEMS)
        .withColumn("place", row_number().over(largest_first))
        .filter(col("place") <= ANCHORS)
        .withColumn("largest", first("size").over(largest_first))
        .filter(col("size") * ANCHOR_SIZE_RATIO > col("largest"))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("basket", "size"))).alias("anchors"))
    )


def _compute_pool_multiplicities(
    multi_item_members: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the multiplier (`times`) that each item applies to each of its pools.

    Each item also gets a single-item pool with a negative multiplier, which subtracts its own contributions.
    """
    basket_pools = enrich(
        multi_item_members, Lookup(items, "item"), spread_by="basket"
    ).withColumns({"is_own": lit(False), "times": lit(1)})
    self_pools = items.withColumns(
        {
            "basket": col("node"),
            "size": lit(1),
            "is_own": lit(True),
            "times": -col("baskets"),
        }
    )
    return basket_pools.unionByName(self_pools, allowMissingColumns=True).select(
        "node",
        "node_parts",
        "weight",
        "basket",
        "is_own",
        _num_partitions("size", PART_ROWS).alias("basket_parts"),
        "times",
    )


def _join_basket_members(
    df: DataFrame, members: DataFrame, member_col: str
) -> DataFrame:
    """Join each row to the members of its basket, salting the join to split large baskets into blocks."""
    num_blocks = _num_partitions("size", BLOCK_ITEMS)
    return (
        replicate_for_salts(df, num_blocks)
        .join(
            add_salt(members, num_blocks, member_col), ["basket", "size", SALT_COLUMN]
        )
        .drop(SALT_COLUMN)
    )


def _num_partitions(row_count_col: str, rows_per_partition: int) -> Column:
    return ceil(col(row_count_col) / rows_per_partition).cast("int")
