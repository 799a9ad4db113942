"""Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m parts and assign each a threshold of at least -1, so that the thresholds sum to
`distance - m + 1`. Any fingerprint within the distance is then within the threshold on at least one part. Thresholds
are chosen per fingerprint by dynamic programming over estimated candidate counts, which avoids probing parts where
its value is common. Grouping correlated bits makes the parts differ in selectivity, so this choice saves more work.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    broadcast,
    col,
    collect_list,
    when,
)

from orderloom.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from orderloom.operators.frames import create_literal_df
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.scratch import materialize

FINGERPRINT_BITS = 64
# Candidate counts are estimated from exact histograms that each cover at most this many bits.
HISTOGRAM_BITS = 11
# Shuffling one more probe costs about as much as verifying this many candidates.
PROBE_COST = 50
MAX_BUCKET_ROWS = 4096
PAIRS_PER_BATCH = 1 << 20
BUCKET_KEY = ["mask", "signature"]
BUCKET_SCHEMA = (
    "mask long, signature long, fingerprint long, indexed boolean, probes boolean"
)


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return a sparse edge list (`a`, `b`) with the same connected components as all pairs within `distance`.

    `fingerprints` must have a `fingerprint` column of distinct longs. It is read several times, so it should be
    materialized first.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 4:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}")
    fingerprints = fingerprints.select("fingerprint")
    plan = ProbePlan.fit(fingerprints, distance)
    entries = fingerprints.mapInArrow(plan.rows, BUCKET_SCHEMA)
    buckets = (
        _split_oversized_buckets(entries, distance, max_bucket_rows)
        .groupBy(*BUCKET_KEY)
        .agg(
            *(
                collect_list(when(col(role), col("fingerprint"))).alias(role)
                for role in ("indexed", "probes")
            )
        )
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(
                    _verify_candidate_pairs(batch["probes"], batch["indexed"], distance)
                ),
                ["a", "b"],
            )

    # A match can be found from either side, so only check pairs where the probe is the larger fingerprint.
    candidate_buckets = buckets.filter(array_max("probes") > array_min("indexed"))
    return candidate_buckets.select("probes", "indexed").mapInArrow(
        verify_batches, "a long, b long"
    )


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group correlated bits into parts of nearly equal width.

    Each part starts from the most correlated unassigned bit and adds the bits most correlated with the part so far.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), num_parts)):
        group = []
        for _ in range(width):
            group.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds per part and query, where threshold t costs `costs[part, t + 1, query]`."""
    num_parts, num_budgets, num_queries = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, num_parts):
        options = [
            np.stack(
                [
                    min_costs[budget - units] + costs[part, units]
                    for units in range(budget + 1)
                ]
            )
            for budget in range(num_budgets)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        choices.append(np.stack([option.argmin(axis=0) for option in options]))

    remaining = np.full(num_queries, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_queries)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    distance: int
    count: int
    parts: list[list[int]]
    shares: list[list[tuple[list[int], np.ndarray]]]
    """Per part and histogram: its bit positions, and the fraction of fingerprints at each distance from each value."""

    @classmethod
    def fit(cls, fingerprints: DataFrame, distance: int) -> "ProbePlan":
        """Compute bit correlations and histograms in two full passes, each collecting a fixed-size result."""

        def count_co_occurrences(values: np.ndarray) -> np.ndarray:
            bits = np.column_stack([_to_bit_matrix(values), np.ones(len(values))])
            return (bits.T @ bits).ravel()

        co_occurrences = _summed(
            fingerprints, count_co_occurrences, (FINGERPRINT_BITS + 1) ** 2
        ).reshape(FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
        count = int(co_occurrences[FINGERPRINT_BITS, FINGERPRINT_BITS])
        joint_probs = co_occurrences[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
            1, count
        )
        covariance = joint_probs - np.outer(
            joint_probs.diagonal(), joint_probs.diagonal()
        )
        std_devs = np.sqrt(covariance.diagonal()) + 1e-9
        parts = group_bits(
            covariance / np.outer(std_devs, std_devs), _part_count(count, distance)
        )

        spans = [
            [
                span.tolist()
                for span in np.array_split(part, -(-len(part) // HISTOGRAM_BITS))
            ]
            for part in parts
        ]
        all_spans = [span for part in spans for span in part]

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            bits = _to_bit_matrix(values)
            return np.concatenate(
                [
                    np.bincount(_pack_bits(bits, span), minlength=1 << len(span))
                    for span in all_spans
                ]
            )

        offsets = lengths_to_offsets([1 << len(span) for span in all_spans])
        frequencies = iter(
            np.split(
                _summed(fingerprints, compute_histograms, offsets[-1]) / max(1, count),
                offsets[1:-1],
            )
        )
        shares = [
            [
                (span, _frequencies_by_distance(next(frequencies), distance))
                for span in part
            ]
            for part in spans
        ]
        return cls(distance, count, parts, shares)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the maximum number of bit flips to probe per part and fingerprint, or -1 to skip that part."""
        bits = _to_bit_matrix(fingerprints)
        distances = range(self.distance + 1)
        costs = np.zeros((len(self.parts), self.distance + 2, len(fingerprints)))
        for cost, part, histograms in zip(costs, self.parts, self.shares):
            # A part's distance is the sum over its spans. Convolve their distributions, assuming independence.
            probs = [float(dist == 0) for dist in distances]
            for span, by_distance in histograms:
                span_probs = by_distance[:, _pack_bits(bits, span)]
                probs = [
                    sum(probs[dist - k] * span_probs[k] for k in range(dist + 1))
                    for dist in distances
                ]
            extra_probes = (
                np.cumsum(
                    [math.comb(len(part), flips) for flips in distances], dtype=float
                )
                - 1
            )
            cost[1:] = (
                self.count * np.cumsum(probs, axis=0)
                + PROBE_COST * extra_probes[:, None]
            )
        return allocate_thresholds(costs)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and probes for every part. Exact-match probes reuse the index row."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, thresholds in zip(self.parts, self.thresholds(fingerprints)):
                mask = _to_bitmask(part)
                yield _build_bucket_batch(mask, 0, fingerprints, thresholds >= 0)
                for flips in range(1, thresholds.max(initial=0) + 1):
                    queries = fingerprints[thresholds >= flips]
                    for flipped_bits in combinations(part, flips):
                        yield _build_bucket_batch(
                            mask,
                            _to_bitmask(flipped_bits),
                            queries,
                            np.ones(len(queries), bool),
                        )


def _part_count(count: int, distance: int) -> int:
    """Return the lowest-cost number of parts for `count` uniform fingerprints. Larger corpora need wider parts."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        num_probes = sum(
            math.comb(width, unit // num_parts) for unit in range(distance + 1)
        )
        return num_probes * (PROBE_COST + count / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def _split_oversized_buckets(df: DataFrame, distance: int, max_rows: int) -> DataFrame:
    """Split buckets with more than `max_rows` rows into smaller ones without losing any matching pair.

    A matching pair differs in at most `distance` bits outside its bucket's mask. If those bits are split into
    `distance + 1` parts, the pair must agree on at least one. Each row is therefore replicated to one sub-bucket per
    part, repeating until every bucket is small enough or has too few bits left to split.
    """
    completed_dfs = []
    while True:
        df = materialize(df)
        can_split = FINGERPRINT_BITS - bit_count("mask") > distance
        oversized = (
            df.filter(can_split)
            .groupBy(*BUCKET_KEY)
            .count()
            .filter(col("count") > max_rows)
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            for completed_df in completed_dfs:
                df = df.unionByName(completed_df)
            return df
        flagged_df = enrich(
            df, Lookup(materialize(oversized), *BUCKET_KEY), spread_by="fingerprint"
        )
        completed_dfs.append(flagged_df.filter(col("count").isNull()).drop("count"))

        free_bits = {
            mask: [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
            for mask in masks
        }
        splits = [
            (mask, _to_bitmask(bits[n :: distance + 1]))
            for mask, bits in free_bits.items()
            for n in range(distance + 1)
        ]
        extra_mask = col("extra")
        df = (
            flagged_df.filter(col("count").isNotNull())
            .join(
                broadcast(
                    create_literal_df(df.sparkSession, splits, "mask long, extra long")
                ),
                "mask",
            )
            .withColumn(
                "signature",
                col("signature").bitwiseOR(extra_mask.bitwiseAND(col("fingerprint"))),
            )
            .withColumn("mask", extra_mask.bitwiseOR(col("mask")))
            .select(*df.columns)
        )


def _verify_candidate_pairs(
    probes: pa.ListArray, indexed: pa.ListArray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each bucket's probes with its index entries and return a spanning forest of the matching pairs."""
    bucket_idx = pc.list_parent_indices(probes).to_numpy()
    queries = probes.flatten().to_numpy()
    sizes = indexed.value_lengths().to_numpy()
    entries = indexed.flatten().to_numpy()
    starts = lengths_to_offsets(sizes)[bucket_idx]
    sizes = sizes[bucket_idx]
    forest = queries[:0], queries[:0]
    for batch in bounded_slices(lengths_to_offsets(sizes), PAIRS_PER_BATCH):
        a = np.repeat(queries[batch], sizes[batch])
        b = entries[concat_ranges(starts[batch], sizes[batch])]
        is_match = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
        forest = _spanning_forest(
            np.append(forest[0], a[is_match]), np.append(forest[1], b[is_match])
        )
    return forest


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[children], nodes[root[children]]


def _summed(
    fingerprints: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `measure` to each batch of fingerprints and sum the resulting count vectors of length `size`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (measure(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals != 0]}
        )

    cells = (
        fingerprints.mapInArrow(sum_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), size)


def _frequencies_by_distance(frequencies: np.ndarray, distance: int) -> np.ndarray:
    """For each value, sum the frequencies of the values at each Hamming distance from 0 to `distance`."""
    values = np.arange(len(frequencies))
    masks_by_distance = (
        values[np.bitwise_count(values) == dist] for dist in range(distance + 1)
    )
    return np.stack(
        [
            frequencies[values ^ masks[:, None]].sum(axis=0)
            for masks in masks_by_distance
        ]
    )


def _build_bucket_batch(
    mask: int, flip_mask: int, fingerprints: np.ndarray, probes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "mask": np.full(len(fingerprints), mask, np.int64),
            "signature": fingerprints & mask ^ flip_mask,
            "fingerprint": fingerprints,
            "indexed": np.full(len(fingerprints), not flip_mask),
            "probes": probes,
        }
    )


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _pack_bits(bit_matrix: np.ndarray, bits: list[int]) -> np.ndarray:
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))


def _to_bitmask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
