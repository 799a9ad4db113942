"""Exact top-k inner product search with term-at-a-time scoring.

Queries are partitioned into blocks and candidates into shards, and each (block, shard) pair is handled by one task.
The task builds an inverted index of the shard, accumulates its postings into dense score arrays, and selects the
top k per query. The partial results are then merged. Neither side is broadcast, and a task's memory usage depends
only on the block and shard sizes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from orderloom.llm.arrays import run_starts

QUERIES_PER_BLOCK = 16_384
ROWS_PER_SHARD = 65_536
# Shards are searched in tiles of this many rows and queries, so the score matrix fits in the CPU cache.
TILE_ROWS, TILE_QUERIES = 512, 256
INT64_INFO = np.iinfo(np.int64)


def quantize_vectors(
    vectors: DataFrame,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to sparse `vec_id`, `terms` and `weights`, quantizing each component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may differ in
    length; missing components are treated as zero. Weights are clamped to the int64 range.
    """
    components = col(vector_col).cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    quantized = transform(
        components,
        lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight")),
    )
    entries = F.filter(quantized, lambda entry: entry.weight != 0)
    return (
        vectors.filter(col(id_col).isNotNull() & is_finite)
        .select(col(id_col).cast("long").alias("vec_id"), entries.alias("entries"))
        .select(
            "vec_id",
            col("entries.term").alias("terms"),
            col("entries.weight").alias("weights"),
        )
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return the `rank`, `vec_id` and `score` of up to k highest-scoring candidates for each `query_id`.

    Both inputs must be in the sparse format produced by `quantize_vectors`; other columns are ignored. Self-matches
    (candidates with the query's id) are excluded. Candidates with no shared terms score 0, and ties go to the
    smaller id. Duplicate rows count as separate candidates, and queries with the same id share one ranking. Scores
    are clamped to the int64 range. If either input is empty, the result is empty.
    """
    num_blocks = max(1, -(-queries.count() // queries_per_block))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        -(-parallelism // num_blocks), -(-candidates.count() // rows_per_shard)
    )

    def assign_bucket(num_buckets: int) -> Column:
        return pmod(F.hash("vec_id", "weights"), num_buckets)

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    columns = "vec_id", "terms", "weights"
    query_blocks = queries.select(
        *columns,
        assign_bucket(num_blocks).alias("block"),
        explode_buckets(num_shards).alias("shard"),
    )
    candidate_shards = candidates.select(
        *columns,
        explode_buckets(num_blocks).alias("block"),
        assign_bucket(num_shards).alias("shard"),
    )
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


@dataclass(frozen=True)
class _Postings:
    """Inverted index mapping each term to the rows that contain it and their weights."""

    ids: np.ndarray
    by_term: dict[int, tuple[np.ndarray, np.ndarray]]
    largest_norm: float

    @classmethod
    def tiles(cls, table: pa.Table, tile_size: int) -> Iterator["_Postings"]:
        for tile in table.sort_by("vec_id").to_batches(tile_size):
            terms = tile["terms"].flatten().to_numpy()
            order = terms.argsort(kind="stable")
            rows = pc.list_parent_indices(tile["terms"]).to_numpy()[order]
            terms = terms[order]
            weights = tile["weights"].flatten().to_numpy()[order]
            starts = run_starts(terms)
            by_term = dict(
                zip(
                    terms[starts].tolist(),
                    zip(np.split(rows, starts[1:]), np.split(weights, starts[1:])),
                )
            )
            max_norm = np.sqrt(
                np.bincount(rows, np.square(weights, dtype=float)).max(initial=0)
            )
            yield cls(tile["vec_id"].to_numpy(), by_term, float(max_norm))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    tiles = list(_Postings.tiles(shard, TILE_ROWS))
    results = [np.zeros((3, 0), np.int64)]
    for queries in _Postings.tiles(block, TILE_QUERIES):
        top_k = np.zeros((3, 0), np.int64)
        thresholds = None
        for candidates in tiles:
            scores = _compute_score_matrix(queries, candidates)
            is_not_self = candidates.ids[:, None] != queries.ids
            if thresholds is None:
                cutoff_idx = max(0, len(scores) - k)
                passes_threshold = (
                    scores
                    >= np.partition(
                        np.where(is_not_self, scores, INT64_INFO.min),
                        cutoff_idx,
                        axis=0,
                    )[cutoff_idx]
                )
            else:
                # Candidates are sorted by id and ties go to the smaller id, so require a strictly higher score.
                passes_threshold = scores > thresholds
            row_idx, query_idx = np.nonzero(passes_threshold & is_not_self)
            top_k = _top_k_per_query(
                np.append(
                    top_k,
                    [query_idx, candidates.ids[row_idx], scores[row_idx, query_idx]],
                    axis=1,
                ),
                k,
            )
            thresholds = (
                top_k[2, k - 1 :: k] if top_k.shape[1] == k * len(queries.ids) else None
            )
        results.append(np.array([queries.ids[top_k[0]], top_k[1], top_k[2]]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _compute_score_matrix(queries: _Postings, candidates: _Postings) -> np.ndarray:
    """Score candidates (rows) against queries (columns), accumulating in the narrowest dtype that can't overflow."""
    score_bound = queries.largest_norm * candidates.largest_norm
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((len(candidates.ids), len(queries.ids)), dtype)
    for term in queries.by_term.keys() & candidates.by_term.keys():
        (query_idx, query_weights), (row_idx, weights) = (
            queries.by_term[term],
            candidates.by_term[term],
        )
        dense_query_weights = np.zeros(len(queries.ids), dtype)
        dense_query_weights[query_idx] = query_weights
        scores[row_idx] += weights.astype(dtype)[:, None] * dense_query_weights
    return (
        scores.clip(INT64_INFO.min, INT64_INFO.max) if dtype is object else scores
    ).astype(np.int64)


def _top_k_per_query(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top k matches per query in rank order. Each column of `matches` is (query, id, score)."""
    matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
    return matches[
        :, np.arange(matches.shape[1]) - matches[0].searchsorted(matches[0]) < k
    ]
