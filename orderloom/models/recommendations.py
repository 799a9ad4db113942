"""Recommend products to each buyer using latent factors and product-to-product transition probabilities.

Implicit-feedback factorisation (Hu, Koren and Volinsky, 2008) learns latent factors from all purchases, ignoring order.
A Markov term, as in Rendle, Freudenthaler and Schmidt-Thieme (2010), adds what a low-rank model can't capture:
transitions between specific pairs of products.

The top-N search is exact but avoids scoring every buyer-product pair. The first block of the product index gives each
buyer a threshold that their top N scores are guaranteed to reach. Transitions and further blocks are then fetched as
that threshold requires: a product is pruned only if an upper bound on its score is below it. Transitions are shuffled
as arrays and blocks are scored as matrices, so only the few remaining candidates are exploded into rows.
"""

import math
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_max,
    array_repeat,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    log2,
    nth_value,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.ids import canonical_id
from orderloom.functions.numbers import safe_divide
from orderloom.models import screening
from orderloom.models.screening import (
    SCORE_TOLERANCE,
    POPULARITY_WEIGHT,
    SUCCESSION_WEIGHT,
)
from orderloom.models.training import prepare_training_set
from orderloom.operators.dedup import POSITION_COLUMN, keep_last
from orderloom.operators.frames import explode_records
from orderloom.operators.joins import (
    SALT_COLUMN,
    Lookup,
    replicate_for_salts,
    add_salt,
    enrich,
    enrich_packed,
    matches,
)
from orderloom.operators.windows import (
    apply_range_windows,
    rank,
    row_number,
    find_value_changes,
)
from orderloom.plans.orders import map_customers_to_buyers, deduplicate_orders
from orderloom.session import shuffle_partitions, run_concurrently
from orderloom.sources.extract import Extract
from orderloom.storage.scratch import materialize

NUM_LATENT_FACTORS = 32
MIN_BLOCKS = 4
# Smoothing term added to the source product's buyer count, which discounts coincidental transitions.
PRIOR_BUYERS = 20
# Unfetched transitions may add up to this fraction of a buyer's threshold to a score. Results don't depend on it.
SLACK_FRACTION = 0.25
# Products per index block (highest score potential first), and approximate buyers per group scored against a block.
BOX_PRODUCTS, GROUP_BUYERS = 4096, 16384
# A buyer with more purchases and fetched transitions than this is split across several rows.
ROW_ENTRIES = 32768
# Sentinel transition probability that excludes a product the buyer has already purchased.
ALREADY_PURCHASED_SCORE = -math.inf


class _RecommenderModel(NamedTuple):
    buyers: DataFrame
    """Each `buyer_id` with its number of `purchases` and its latent factors (`tastes`)."""
    products: DataFrame
    """Each `product_id` with its `popularity` and its latent factors (`appeal`)."""
    successors: DataFrame
    """The transition probability (`chance`) from a `product_id` to a `successor`."""
    sought: DataFrame | None = None
    """Each `buyer_id` with its holdout product's score (`sought_score`), if only that product's rank is needed."""


class _ProductIndex(NamedTuple):
    products: DataFrame
    """Each product with its `item` index and its block number (`box`)."""
    front: pa.Table
    """The products in block 0, which are sent to every task."""
    boxes: pa.Table
    """The maximum factor norm (`longest`) and maximum popularity (`most_popular`) of each block."""


def purchases(extract: Extract) -> DataFrame:
    """Return the distinct (`buyer_id`, `product_id`) pairs, each with the `file_pos` of its first item row.

    Product ids are normalised to their most frequent variant, so a purchase is never recommended under another id.
    """
    buyer_lookup = Lookup(map_customers_to_buyers(extract.customers), "customer_id")
    orders = enrich(
        deduplicate_orders(extract.orders),
        buyer_lookup,
        spread_by=POSITION_COLUMN,
        keys_like=extract.orders,
    )
    order_lookup = Lookup(
        materialize(orders.select("order_id", "buyer_id")), "order_id"
    )
    return (
        enrich(
            extract.items,
            order_lookup,
            Lookup(_canonical_product_ids(extract.items), "product_id"),
            spread_by=POSITION_COLUMN,
        )
        .dropna(subset=["buyer_id", "usual_id"])
        .groupBy("buyer_id", col("usual_id").alias("product_id"))
        .agg(F.min(POSITION_COLUMN).alias(POSITION_COLUMN))
    )


def recommend(bought: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top `count` unpurchased products, with their `rank_no` and `score`."""
    bought = materialize(bought)
    id_mappings = _build_id_mappings(bought)
    encoded = _encode_ids(bought, id_mappings)
    top_n = _best(encoded, _train(encoded, id_mappings), count)
    id_lookups = (
        Lookup(mapping.select(key, col("name").alias(f"named_{key}")), key)
        for key, mapping in id_mappings.items()
    )
    decoded = enrich(top_n, *id_lookups, spread_by="buyer_id", keys_like=encoded)
    return decoded.withColumns(
        {key: col(f"named_{key}") for key in id_mappings}
    ).select(*top_n.columns)


def hit_rates(bought: DataFrame, count: int = 10) -> DataFrame:
    """Compute the leave-last-out hit rate at `count` for the personalised model and a popularity baseline.

    Only buyers with more than one product can be evaluated.
    """
    bought = materialize(bought)
    last_purchases = keep_last(bought, "buyer_id", products=F.count("*"))
    holdout_df = materialize(
        last_purchases.filter("products > 1").select(
            "buyer_id", "product_id", POSITION_COLUMN
        )
    )
    train_df = materialize(
        bought.join(holdout_df, ["buyer_id", "product_id"], "left_anti")
    )
    id_mappings = _build_id_mappings(train_df)
    train_df, holdout_df = _encode_ids(train_df, id_mappings), _encode_ids(
        holdout_df, id_mappings
    ).drop(POSITION_COLUMN)
    model = _train(train_df, id_mappings)
    rankers = {"personal": _personalized_ranks, "popularity": _best_seller_ranks}

    def evaluate(name: str) -> DataFrame:
        return rankers[name](holdout_df, train_df, model, count).agg(
            lit(name).alias("model"),
            F.count("*").alias("tested_buyers"),
            safe_divide(F.count("rank_no"), F.count("*")).alias("hit_rate"),
        )

    personalized_metrics, baseline_metrics = run_concurrently(
        bought.sparkSession, evaluate, rankers
    ).values()
    return personalized_metrics.union(baseline_metrics)


def _personalized_ranks(
    hidden: DataFrame, known: DataFrame, model: _RecommenderModel, count: int
) -> DataFrame:
    """Return each holdout purchase with its `rank_no` if recommended. The model also covers buyers with no holdout."""
    test_buyers = materialize(_with_holdout_scores(hidden, known, model))
    model = model._replace(
        buyers=test_buyers.drop("sought_score"),
        sought=test_buyers.select("buyer_id", "sought_score"),
    )
    return hidden.join(_best(known, model, count), hidden.columns, "left")


def _with_holdout_scores(
    hidden: DataFrame, known: DataFrame, model: _RecommenderModel
) -> DataFrame:
    """Return the test buyers with their holdout product's `sought_score`, which is null if unseen in training."""
    holdout_lookup = Lookup(
        hidden.withColumnRenamed("product_id", "successor"), "buyer_id"
    )
    pairs = enrich(known, holdout_lookup, spread_by=POSITION_COLUMN).dropna(
        subset="successor"
    )
    transitions = enrich(
        materialize(pairs),
        Lookup(model.successors, "product_id", "successor"),
        spread_by=POSITION_COLUMN,
    )
    probability_sums = (
        transitions.dropna(subset="chance")
        .groupBy("buyer_id")
        .agg(F.sum("chance").alias("chance"))
    )
    holdout_products = enrich(
        hidden, Lookup(model.products, "product_id"), spread_by="buyer_id"
    )
    score = _affinity_score() + SUCCESSION_WEIGHT * coalesce("chance", lit(0.0))
    scored = holdout_products.join(model.buyers, "buyer_id").join(
        probability_sums, "buyer_id", "left"
    )
    return scored.select(*model.buyers.columns, score.alias("sought_score"))


def _best_seller_ranks(
    hidden: DataFrame, known: DataFrame, model: _RecommenderModel, count: int
) -> DataFrame:
    """Return each holdout purchase with its `rank_no` if it is in the buyer's top `count` unpurchased best-sellers.

    A product's rank is its global popularity rank minus the number of higher-ranked products the buyer has purchased.
    """
    popularity = model.products.select("product_id", "popularity")
    ranking = apply_range_windows(
        popularity, [desc("popularity"), "product_id"], place=row_number()
    )
    rank_lookup = Lookup(materialize(ranking.drop("popularity")), "product_id")
    all_purchases = known.unionByName(
        hidden.withColumn("is_hidden", lit(True)), allowMissingColumns=True
    )
    with_ranks = materialize(enrich(all_purchases, rank_lookup, spread_by="buyer_id"))
    holdout_ranks = with_ranks.filter("is_hidden").select(
        "buyer_id", col("place").alias("sought_place")
    )
    purchased = enrich(
        with_ranks.filter("is_hidden IS NULL"),
        Lookup(holdout_ranks, "buyer_id"),
        spread_by=POSITION_COLUMN,
    )
    rank_offsets = (
        purchased.filter("place < sought_place")
        .groupBy("buyer_id")
        .agg(F.count("*").alias("passed"))
    )
    rank_no = col("place") - coalesce("passed", lit(0))
    ranked = with_ranks.filter("is_hidden").join(rank_offsets, "buyer_id", "left")
    return ranked.select(
        *hidden.columns, when(rank_no <= count, rank_no).alias("rank_no")
    )


def _build_id_mappings(bought: DataFrame) -> dict[str, DataFrame]:
    """Map each original buyer and product id (`name`) to an order-preserving integer and its `purchases` count."""

    def build_mapping(key: str) -> DataFrame:
        counts = materialize(
            bought.groupBy(col(key).alias("name")).agg(F.count("*").alias("purchases"))
        )
        return materialize(
            apply_range_windows(counts, ["name"], **{key: rank()}).withColumn(
                key, col(key).cast("int")
            )
        )

    return run_concurrently(
        bought.sparkSession, build_mapping, ["buyer_id", "product_id"]
    )


def _encode_ids(bought: DataFrame, id_mappings: dict[str, DataFrame]) -> DataFrame:
    """Encode buyer and product ids as integers, which are much cheaper to shuffle. Unmapped ids become null."""
    lookups = (
        Lookup(mapping.select("name", key).toDF(key, f"numbered_{key}"), key)
        for key, mapping in id_mappings.items()
    )
    encoded = enrich_packed(bought, *lookups, spread_by=POSITION_COLUMN)
    return materialize(
        encoded.select(
            *(col(f"numbered_{key}").alias(key) for key in id_mappings), POSITION_COLUMN
        )
    )


def _train(bought: DataFrame, id_mappings: dict[str, DataFrame]) -> _RecommenderModel:
    buyers, products = (mapping.drop("name") for mapping in id_mappings.values())
    pairs = bought.select("buyer_id", "product_id").toDF("user", "item")
    tasks = partial(_fit_latent_factors, pairs), partial(
        _compute_transitions, bought, products
    )
    (user_factors, item_factors), transitions = run_concurrently(
        bought.sparkSession, lambda task: task(), tasks
    ).values()
    popularity = (col("purchases") / max(1, buyers.count())).alias("popularity")
    return _RecommenderModel(
        materialize(buyers.join(user_factors.toDF("buyer_id", "tastes"), "buyer_id")),
        materialize(
            products.select("product_id", popularity).join(
                item_factors.toDF("product_id", "appeal"), "product_id"
            )
        ),
        transitions,
    )


def _fit_latent_factors(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit implicit-feedback ALS and return the user factors and item factors, each with their ids."""
    pairs, row_count = prepare_training_set(
        pairs.withColumn("rating", lit(1.0)), "user", "item"
    )
    if not row_count:
        empty_factors = pairs.select("user", array().cast("array<float>"))
        return empty_factors, empty_factors
    als = ALS(
        rank=NUM_LATENT_FACTORS,
        maxIter=5,
        regParam=1.0,
        alpha=10.0,
        implicitPrefs=True,
        seed=0,
    )
    model = als.setNumBlocks(max(pairs.rdd.getNumPartitions(), MIN_BLOCKS)).fit(pairs)
    return model.userFactors, model.itemFactors


def _compute_transitions(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Compute smoothed transition probabilities, counting consecutive purchases in both directions."""
    previous = col("previous_value")
    current = col("product_id")
    pairs = explode_records(
        {"product_id": previous, "successor": current},
        {"product_id": current, "successor": previous},
    )
    transitions = (
        find_value_changes(bought, "buyer_id", "product_id").select(pairs).dropna()
    )
    counts = materialize(transitions.groupBy("product_id", "successor").count())
    probability = (col("count") / (col("purchases") + PRIOR_BUYERS)).alias("chance")
    with_totals = enrich(counts, Lookup(products, "product_id"), spread_by="successor")
    return materialize(with_totals.select("product_id", "successor", probability))


def _best(bought: DataFrame, model: _RecommenderModel, count: int) -> DataFrame:
    """Return each buyer's top `count` products. `slack` bounds what unfetched transitions can add to any one score.

    If `model.sought` is set, a ranking is valid only down to the holdout product, and a buyer is dropped once that
    product can't reach the top `count`.
    """
    product_index = _build_product_index(model.products)
    cutoff_rank = max(1, count)
    item_lookup = Lookup(
        product_index.products.select("product_id", "item"), "product_id"
    )
    bought = materialize(enrich(bought, item_lookup, spread_by=POSITION_COLUMN))
    tiers = _build_transition_tiers(model.successors, product_index)
    purchased = _with_fetch_depths(
        bought,
        tiers,
        _compute_score_thresholds(bought, model, product_index, cutoff_rank),
    )
    buyer_stats = purchased.groupBy("buyer_id").agg(
        F.max("bar").alias("bar"),
        (SUCCESSION_WEIGHT * F.sum("rest")).alias("slack"),
        (F.sum("entries") > ROW_ENTRIES).alias("is_split"),
    )
    buyer_stats = materialize(buyer_stats)
    screened = _prune_candidates(
        _with_candidate_lists(
            model.buyers, buyer_stats, purchased, tiers, product_index
        ),
        product_index,
        cutoff_rank,
    )
    if model.sought is not None:
        # Each part of a split buyer has its own threshold, but the parts must be kept or dropped together.
        unsplit_holdouts = model.sought.join(
            buyer_stats.filter("NOT is_split"), "buyer_id", "left_semi"
        )
        is_below_threshold = coalesce(_is_holdout_below_threshold(), lit(False))
        screened = (
            screened.join(unsplit_holdouts, "buyer_id", "left")
            .filter(~is_below_threshold)
            .drop("sought_score")
        )
    screened = materialize(screened)

    exploded = inline(arrays_zip("items", "chances", "likings")).alias(
        "item", "chance", "liking"
    )
    candidates = screened.select("buyer_id", exploded)
    product_ids = broadcast(
        product_index.products.filter("box = 0").select("item", "product_id")
    )
    first_block = (
        candidates.dropna(subset="liking")
        .join(product_ids, "item")
        .select("buyer_id", "product_id", "chance", "liking")
    )
    affinity_candidates = _liked_enough(screened, product_index).join(
        bought, ["buyer_id", "item"], "left_anti"
    )
    later_blocks = _with_affinity_scores(
        candidates.filter("liking IS NULL"),
        affinity_candidates,
        model.buyers,
        product_index,
    )
    scored = first_block.unionByName(later_blocks).withColumn(
        "score", col("liking") + SUCCESSION_WEIGHT * col("chance")
    )

    full_window = _ranking_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    final_candidates = materialize(
        scored.join(buyer_stats, "buyer_id")
        .withColumn(
            "bar",
            greatest(
                "bar",
                nth_value("score", cutoff_rank).over(full_window) - SCORE_TOLERANCE,
            ),
        )
        .filter("score + slack >= bar")
        .select("buyer_id", "product_id", "score")
    )
    top_n = _top_n_per_buyer(
        _finalize_scores(final_candidates, purchased, model.successors), count
    )
    return top_n.select("buyer_id", "rank_no", "product_id", "score")


def _build_product_index(products: DataFrame) -> _ProductIndex:
    sort_key = col("length") + POPULARITY_WEIGHT * col("popularity")
    with_norms = products.withColumn("length", _length("appeal"))
    ranked = apply_range_windows(
        with_norms, [sort_key.desc(), "product_id"], item=row_number()
    )
    indexed = ranked.withColumn("item", (col("item") - 1).cast("int"))
    with_blocks = materialize(
        indexed.withColumn("box", floor(col("item") / BOX_PRODUCTS))
    )
    block_bounds = with_blocks.groupBy("box").agg(
        (F.max("length") * (1 + SCORE_TOLERANCE)).alias("longest"),
        F.max("popularity").alias("most_popular"),
    )
    first_block = with_blocks.filter("box = 0").select("item", "popularity", "appeal")
    return _ProductIndex(
        with_blocks,
        first_block.toArrow().sort_by("item"),
        block_bounds.toArrow().sort_by("box"),
    )


def _build_transition_tiers(transitions: DataFrame, stock: _ProductIndex) -> DataFrame:
    """Group transitions by probability tier into `items` and `chances` arrays.

    A product's probabilities sum to less than 2, which determines how many rows a tier needs to keep each row within
    the block size.
    """
    item_lookup = Lookup(
        stock.products.select(col("product_id").alias("successor"), "item"), "successor"
    )
    num_buckets = ceil(F.pow(2, 1 - col("tier.power")) / BOX_PRODUCTS)
    return materialize(
        enrich(transitions, item_lookup, spread_by="product_id")
        .select(_probability_tier("chance"), "item", "chance")
        .groupBy("tier", pmod("item", num_buckets))
        .agg(sort_array(collect_list(struct("chance", "item"))).alias("links"))
        .select(
            "tier",
            col("links.item").alias("items"),
            col("links.chance").alias("chances"),
        )
    )


def _compute_score_thresholds(
    bought: DataFrame, model: _RecommenderModel, stock: _ProductIndex, count: int
) -> DataFrame:
    """Compute a lower bound (`bar`) on each buyer's top `count` scores, and a transition probability cutoff (`faint`).

    The threshold is their `count`-th highest affinity in the first block. Omitting transitions can only lower it.
    A higher holdout score replaces it. If the holdout score is lower, the buyer needs no search and is dropped.
    """
    buyers = model.buyers
    purchased = (
        bought.filter(col("item") < BOX_PRODUCTS)
        .groupBy("buyer_id")
        .agg(collect_list("item").alias("items"))
    )
    items = coalesce("items", array())
    scoring_input = (
        _repartition_for_scoring(buyers, "buyer_id")
        .join(purchased, "buyer_id", "left")
        .withColumns(
            {
                "part": lit(0).cast("long"),
                "items": items,
                "chances": array_repeat(lit(ALREADY_PURCHASED_SCORE), size(items)),
                "bar": lit(-math.inf),
                "slack": lit(0.0),
            }
        )
    )
    thresholds = _prune_candidates(scoring_input, stock, count).join(
        buyers.select("buyer_id", "purchases"), "buyer_id"
    )
    if model.sought is not None:
        eligible = thresholds.join(model.sought, "buyer_id").filter(
            ~_is_holdout_below_threshold()
        )
        thresholds = eligible.withColumn(
            "bar", greatest("bar", col("sought_score") - SCORE_TOLERANCE)
        )
    probability_cutoff = (
        SLACK_FRACTION * col("bar") / (SUCCESSION_WEIGHT * col("purchases"))
    )
    return materialize(
        thresholds.select("buyer_id", "bar", probability_cutoff.alias("faint"))
    )


def _with_fetch_depths(
    bought: DataFrame, tiers: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Add to each purchase the maximum probability of each tier to fetch (`peaks`) and of all other tiers (`rest`).

    `entries` counts the purchase itself plus its fetched transitions.
    """
    tier_stats = tiers.groupBy("tier").agg(
        F.max(array_max("chances")).alias("peak"), F.sum(size("items")).alias("size")
    )
    product_tiers = tier_stats.groupBy("tier.product_id").agg(
        collect_list(struct("peak", "size")).alias("tiers")
    )
    purchased = enrich(
        bought,
        Lookup(thresholds, "buyer_id"),
        Lookup(materialize(product_tiers), "product_id"),
        spread_by=POSITION_COLUMN,
    )
    fetched = F.filter("tiers", lambda tier: tier["peak"] > col("faint"))
    depth_cols = {
        "peaks": fetched["peak"],
        "rest": coalesce(
            array_max(array_except("tiers.peak", fetched["peak"])), lit(0.0)
        ),
        "entries": coalesce(
            aggregate(fetched["size"], lit(1).cast("long"), lambda acc, x: acc + x),
            lit(1),
        ),
    }
    return materialize(
        purchased.dropna(subset="bar").withColumns(depth_cols).drop("tiers", "faint")
    )


def _with_candidate_lists(
    buyers: DataFrame,
    buyer_stats: DataFrame,
    purchased: DataFrame,
    tiers: DataFrame,
    stock: _ProductIndex,
) -> DataFrame:
    """Return each buyer with `items` and `chances` arrays covering their purchases and fetched transitions.

    Buyers flagged `is_split` have too many entries for one row. Their probabilities are pre-aggregated per item, and
    they get one row (`part`) per block.
    """
    split_buyers = materialize(buyer_stats.filter("is_split"))
    purchased = enrich(
        purchased,
        Lookup(split_buyers.select("buyer_id", "is_split"), "buyer_id"),
        spread_by=POSITION_COLUMN,
    )

    def build_lists(purchases_df: DataFrame) -> DataFrame:
        tier_keys = purchases_df.withColumn("peak", explode("peaks")).select(
            "buyer_id", POSITION_COLUMN, _probability_tier("peak")
        )
        transitions = matches(
            tier_keys, tiers, "tier", spread_by=POSITION_COLUMN
        ).select("buyer_id", "items", "chances")
        # Adding item 0 with zero probability leaves its score unchanged but ensures every buyer has a part 0.
        return transitions.union(
            purchases_df.select(
                "buyer_id", array("item", lit(0)), lit([ALREADY_PURCHASED_SCORE, 0.0])
            )
        )

    unsplit_lists = (
        _repartition_for_scoring(
            build_lists(purchased.filter("is_split IS NULL")), "buyer_id"
        )
        .groupBy("buyer_id")
        .agg(collect_list(struct("items", "chances")).alias("lists"))
        .selectExpr(
            "buyer_id",
            "0L AS part",
            "flatten(lists.items) AS items",
            "flatten(lists.chances) AS chances",
        )
    )
    split_lists = (
        build_lists(purchased.filter("is_split"))
        .select(
            "buyer_id", inline(arrays_zip("items", "chances")).alias("item", "chance")
        )
        .groupBy("buyer_id", "item")
        .agg(F.sum("chance").alias("chance"))
        .groupBy("buyer_id", floor(col("item") / BOX_PRODUCTS).alias("part"))
        .agg(collect_list(struct("item", "chance")).alias("links"))
        .selectExpr(
            "buyer_id", "part", "links.item AS items", "links.chance AS chances"
        )
    )
    part_ids = explode(sequence(lit(0), lit(len(stock.boxes) - 1).cast("long")))
    split_rows = split_lists.join(
        split_buyers.join(buyers, "buyer_id").withColumn("part", part_ids),
        ["buyer_id", "part"],
    )
    return (
        unsplit_lists.join(buyer_stats, "buyer_id")
        .join(buyers, "buyer_id")
        .unionByName(split_rows)
    )


def _prune_candidates(df: DataFrame, stock: _ProductIndex, count: int) -> DataFrame:
    first_block = stock.front
    block_bounds = stock.boxes
    block_size = BOX_PRODUCTS

    def prune_batches(batches):
        return (
            screening.prune_candidate_batches(
                batches, first_block, block_bounds, block_size, count
            )
            if len(first_block)
            else iter(())
        )

    input_df = df.select(*screening.PASSTHROUGH_COLUMNS, "bar", "items", "chances")
    return input_df.mapInArrow(
        prune_batches,
        f"{_fields(df, *screening.PASSTHROUGH_COLUMNS)}, {screening.CANDIDATE_SCHEMA}",
    )


def _liked_enough(screened: DataFrame, stock: _ProductIndex) -> DataFrame:
    """Return the (`buyer_id`, `item`) pairs outside the first block whose affinity is at least `bar - slack`.

    A dot product is at most the product of the two vector norms, which prunes whole blocks without scoring them
    (Teflioudi, Gemulla and Mykytiuk, 2015). A block's remaining buyers are salted, and the block is replicated per salt.
    """
    queries = screened.filter("part = 0").withColumns(
        {"length": _length("tastes"), "needed": expr("bar - slack")}
    )
    block_bounds = broadcast(
        screened.sparkSession.createDataFrame(stock.boxes).filter("box > 0")
    )
    upper_bound = col("length") * col("longest") + POPULARITY_WEIGHT * col(
        "most_popular"
    )
    buyer_blocks = materialize(
        queries.join(block_bounds, upper_bound >= col("needed")).select(
            "box", "buyer_id", "tastes", "needed"
        )
    )

    salt_counts = broadcast(
        buyer_blocks.groupBy("box").agg(
            ceil(F.count("*") / GROUP_BUYERS).alias("groups")
        )
    )
    salted = add_salt(buyer_blocks.join(salt_counts, "box"), col("groups"), "buyer_id")
    replicated = replicate_for_salts(
        stock.products.drop("product_id").join(salt_counts, "box"),
        col("groups").cast("int"),
    )
    buyer_groups, product_groups = (
        _repartition_for_scoring(side.drop("groups"), "box", SALT_COLUMN).groupBy(
            "box", SALT_COLUMN
        )
        for side in (salted, replicated)
    )
    return buyer_groups.cogroup(product_groups).applyInArrow(
        screening.liked_enough, f"{_fields(buyer_blocks, 'buyer_id')}, item int"
    )


def _with_affinity_scores(
    transition_candidates: DataFrame,
    affinity_candidates: DataFrame,
    buyers: DataFrame,
    stock: _ProductIndex,
) -> DataFrame:
    """Return the deduplicated candidates outside the first block, with their `chance` and affinity (`liking`)."""
    candidates = materialize(
        transition_candidates.select("buyer_id", "item", "chance")
        .union(affinity_candidates.select("buyer_id", "item", lit(0.0)))
        .groupBy("buyer_id", "item")
        .agg(F.sum("chance").alias("chance"))
    ).withColumn("pair", xxhash64("buyer_id", "item"))
    with_factors = enrich(
        candidates,
        Lookup(stock.products, "item"),
        Lookup(buyers, "buyer_id"),
        spread_by="pair",
    )
    return with_factors.select(
        "buyer_id", "product_id", "chance", _affinity_score().alias("liking")
    )


def _finalize_scores(
    candidates: DataFrame, purchased: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Look up the unfetched transitions and add their weighted probabilities to each candidate's `score`."""
    partially_fetched = purchased.filter("rest > 0").select(
        "buyer_id", "product_id", POSITION_COLUMN, "rest"
    )
    candidate_keys = candidates.select("buyer_id", col("product_id").alias("successor"))
    score_deltas = (
        matches(
            partially_fetched, candidate_keys, "buyer_id", spread_by=POSITION_COLUMN
        )
        .join(transitions, ["product_id", "successor"])
        .filter("chance <= rest")
        .select("buyer_id", "successor", SUCCESSION_WEIGHT * col("chance"))
    )
    return (
        candidates.union(score_deltas)
        .groupBy("buyer_id", "product_id")
        .agg(F.sum("score").alias("score"))
    )


def _is_holdout_below_threshold() -> Column:
    return col("sought_score") + SCORE_TOLERANCE < col("bar")


def _top_n_per_buyer(scored: DataFrame, count: int) -> DataFrame:
    return scored.withColumn("rank_no", F.row_number().over(_ranking_window())).filter(
        col("rank_no") <= count
    )


def _repartition_for_scoring(df: DataFrame, *key: str) -> DataFrame:
    """Set the partition count explicitly: buyer rows are small but costly to score, so Spark would use too few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *key)


def _fields(df: DataFrame, *columns: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.select(*columns).dtypes)


def _affinity_score() -> Column:
    dot_product = expr(
        " + ".join(f"tastes[{i}] * appeal[{i}]" for i in range(NUM_LATENT_FACTORS))
    )
    return dot_product + POPULARITY_WEIGHT * col("popularity")


def _length(vector_col: str) -> Column:
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _probability_tier(probability_col: str) -> Column:
    """Return the tier key, which buckets a product's transitions by the floor of their log2 probability."""
    return struct("product_id", floor(log2(probability_col)).alias("power")).alias(
        "tier"
    )


def _ranking_window() -> WindowSpec:
    return Window.partitionBy("buyer_id").orderBy(desc("score"), "product_id")


def _canonical_product_ids(items: DataFrame) -> DataFrame:
    product_key = coalesce(canonical_id(col("product_id")), "product_id")
    most_frequent_id = first("product_id").over(
        Window.partitionBy(product_key).orderBy(desc("count"), "product_id")
    )
    return (
        items.groupBy("product_id")
        .count()
        .select("product_id", most_frequent_id.alias("usual_id"))
    )
