"""Compare the skew-resistant operators with brute-force results when a hot key holds a third of the rows."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from orderloom.operators import baskets
from orderloom.operators.components import connected_components
from orderloom.operators.dedup import keep_first
from orderloom.operators.frames import create_literal_df
from orderloom.operators.joins import Lookup, enrich, find_missing_values
from orderloom.operators.windows import (
    lead,
    group_sum,
    max_before,
    apply_range_windows,
    rank,
    sum_before,
    find_value_changes,
)
from orderloom.session import overriding
from orderloom.storage.scratch import materialize
from tests.support import assert_same_rows, sort_rows, get_query_plan, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 1000) END AS key"
    return materialize(
        spark.range(6000).selectExpr(
            "id * 7 AS file_pos", key_expr, "pmod(hash(id), 3) AS value"
        )
    )


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition for partition, *_ in to_tuples(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


def test_keep_first_preserves_entire_row_including_nulls(spark):
    schema = "file_pos int, key string, value int"
    df = create_literal_df(
        spark, [(2, "a", 5), (1, "a", None), (4, None, 1), (3, None, 2)], schema
    )
    assert sort_rows(keep_first(df, "key", top=F.max("value"))) == [
        (1, "a", None, 5),
        (3, None, 2, 2),
    ]


@pytest.mark.parametrize("match_nulls", [False, True])
def test_enrich_salts_hot_keys_and_matches_left_join(spark, skewed, match_nulls):
    labels = {"hot": "h", None: "n"} | {str(i): "c" for i in range(900)}
    lookup_df = create_literal_df(
        spark, list(labels.items()), "key string, label string"
    )
    enriched_df = enrich(
        skewed, Lookup(lookup_df, "key", match_nulls=match_nulls), spread_by="file_pos"
    )
    expected = [
        (pos, labels.get(key) if key or match_nulls else None)
        for pos, key, _ in to_tuples(skewed)
    ]
    assert_same_rows(enriched_df.select("file_pos", "label"), expected)
    with overriding(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            max_partition_fraction(
                enrich(
                    skewed,
                    Lookup(lookup_df, "key", match_nulls=match_nulls),
                    spread_by="file_pos",
                )
            )
            < 0.15
        )


def test_enrich_rejects_mismatched_join_key_types_when_salting(spark, skewed):
    with pytest.raises(TypeError):
        enrich(
            skewed, Lookup(spark.range(3).toDF("value"), "value"), spread_by="file_pos"
        )


def test_find_missing_values_uses_broadcast_semi_join_for_small_batch(spark, skewed):
    batch_df = create_literal_df(
        spark,
        [("hot", 1), ("new", 3), ("new", 2), (None, 4)],
        "key string, file_pos long",
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        missing_df = find_missing_values(batch_df, skewed, "key")
        assert "LeftSemi, BuildRight" in get_query_plan(missing_df)
        assert to_tuples(missing_df) == [("new", 2)]


@pytest.mark.parametrize("partition_by", [[], ["key"]], ids=["whole", "grouped"])
def test_range_partitioned_windows_match_native_windows(skewed, partition_by):
    order_by = [desc("value"), "file_pos"]
    group_window = Window.partitionBy(*partition_by)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    functions = {
        "a": rank(),
        "b": sum_before("value"),
        "c": max_before("file_pos"),
        "d": group_sum("value"),
    }
    expected_df = skewed.select(
        "*",
        F.rank().over(group_window.orderBy(*order_by)),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("file_pos").over(preceding_window),
        F.sum("value").over(group_window),
    )
    assert_same_rows(
        apply_range_windows(skewed, order_by, partition_by, **functions), expected_df
    )


def test_ties_share_a_rank(skewed):
    counts = sorted(Counter(value for *_, value in to_tuples(skewed)).items())
    ranks = accumulate((count for _, count in counts), initial=1)
    ranked_df = (
        apply_range_windows(skewed, ["value"], place=rank())
        .select("value", "place")
        .distinct()
    )
    assert sort_rows(ranked_df) == [
        (value, rank_no) for (value, _), rank_no in zip(counts, ranks)
    ]


def test_value_changes_are_tracked_across_partitions_of_a_hot_key(skewed):
    window = Window.partitionBy("key").orderBy("file_pos")
    expected_df = (
        skewed.withColumn("previous_value", lag("value").over(window))
        .filter("NOT value <=> previous_value")
        .withColumns(
            {
                "number": row_number().over(window),
                "until": F.lead("file_pos").over(window),
            }
        )
    )
    changes_df = find_value_changes(
        skewed, "key", "value", number=rank(), until=lead("file_pos")
    )
    assert_same_rows(changes_df.select(*expected_df.columns), expected_df)


def test_connected_components_handles_chain_star_cycle_and_self_loop(spark):
    nodes = Random(0).sample(range(10_000), 600)
    chain = nodes[:400]
    star = nodes[400:596]
    triangle = nodes[596:599]
    self_loop = nodes[599:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *permutations(triangle, 2),
        (self_loop[0], self_loop[0]),
    ]
    components = defaultdict(list)
    for node, component in to_tuples(
        connected_components(create_literal_df(spark, edges, "x int, y int"))
    ):
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, triangle, self_loop))
    )


def get_basket_members(df):
    return baskets.build_basket_members(
        materialize(df.withColumn("file_pos", monotonically_increasing_id())), "b", "i"
    )


class TestBaskets:
    @pytest.fixture
    def contents(self) -> list[set[int]]:
        rng = Random(0)
        sizes = [150, 40, 40, 30, 20, *rng.choices(range(1, 5), k=150)]
        return [
            {0 if rng.random() < 0.3 else rng.randrange(200) for _ in range(size)}
            for size in sizes
        ]

    @pytest.fixture
    def members(self, spark, contents, monkeypatch):
        """Build basket members with low limits so the input splits into blocks and parts and exceeds `ANCHORS`."""
        for name, limit in {"BLOCK_ITEMS": 8, "ANCHORS": 2, "PART_ROWS": 20}.items():
            monkeypatch.setattr(baskets, name, limit)
        rows = [
            (basket_id, item)
            for basket_id, items in enumerate(contents)
            for item in (*items, *items, None)
        ]
        return get_basket_members(
            create_literal_df(spark, [*rows, (None, 1)], "b int, i int")
        )

    def test_frequent_pairs_match_brute_force(self, contents, members):
        item_counts = Counter(item for items in contents for item in items)
        pair_counts = Counter(
            pair for items in contents for pair in combinations(sorted(items), 2)
        )
        expected = [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ]
        assert_same_rows(baskets.find_frequent_pairs(members), expected)

    def test_cooccurring_item_counts_match_brute_force(self, contents, members):
        edges = {pair for items in contents for pair in permutations(items, 2)}
        assert_same_rows(
            baskets.count_cooccurring_items(members),
            Counter(item for item, _ in edges).items(),
        )

    def test_page_rank_matches_brute_force(self, contents, members):
        edges = [pair for items in contents for pair in permutations(items, 2)]
        out_degrees = Counter(item for item, _ in edges)
        ranks = dict.fromkeys(out_degrees, 1 / len(out_degrees))
        for _ in range(3):
            previous_ranks = ranks
            ranks = dict.fromkeys(out_degrees, 0.15 / len(out_degrees))
            for src, dst in edges:
                ranks[dst] += 0.85 * previous_ranks[src] / out_degrees[src]
        assert_same_rows(
            baskets.page_rank(members, iterations=3, save_every=2), ranks.items()
        )

    def test_huge_basket_is_not_expanded_into_all_pairs(self, spark):
        huge_basket_df = spark.range(200_000).selectExpr("-1L AS b", "id AS i")
        members_df = get_basket_members(
            huge_basket_df.union(spark.range(100).selectExpr("id div 2", "id"))
        )
        assert baskets.find_frequent_pairs(members_df).count() == 50
        assert to_tuples(
            baskets.count_cooccurring_items(members_df).groupBy("partners").count()
        ) == [(199_999, 200_000)]

    def test_huge_basket_is_not_expanded_per_combination_of_large_baskets(self, spark):
        huge_basket_df = spark.range(200_000).selectExpr("-1L AS b", "id AS i")
        overlapping_df = spark.range(12_000).selectExpr(
            "id div 300", "pmod(xxhash64(id), 3000)"
        )
        members_df = get_basket_members(huge_basket_df.union(overlapping_df))
        assert to_tuples(
            baskets.count_cooccurring_items(members_df).groupBy("partners").count()
        ) == [(199_999, 200_000)]
