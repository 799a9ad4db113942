"""Vectorised scoring for the recommender: each matrix product scores a batch of buyers against a block of products."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Bounds are widened by this much so that floating-point error can't prune a valid candidate.
SCORE_TOLERANCE = 1e-5
# A score is the latent factor dot product plus weighted popularity (share of buyers) and transition probabilities.
POPULARITY_WEIGHT, SUCCESSION_WEIGHT = 2.0, 6.0
BUYERS_PER_BATCH = 128
# The initial threshold is derived from the maximum scores of this many product groups per rank.
GROUPS_PER_RANK = 16

PASSTHROUGH_COLUMNS = ("buyer_id", "part", "tastes", "slack")
CANDIDATE_SCHEMA = (
    "bar double, items array<int>, chances array<double>, likings array<double>"
)


def prune_candidate_batches(
    batches: Iterable[pa.RecordBatch],
    first_block: pa.Table,
    block_bounds: pa.Table,
    block_size: int,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Tighten each row's score threshold (`bar`) and keep the candidates within `slack` of it.

    A buyer's part 0 is scored against every product in `first_block`. Other products are considered only if listed in
    the row's `items`. They are pruned using their block's bounds and returned with a null affinity in `likings`.
    """
    item_factors = _to_matrix(first_block["appeal"])
    popularity = POPULARITY_WEIGHT * first_block["popularity"].to_numpy()
    weights = np.column_stack([item_factors, popularity]).T
    max_norm = block_bounds["longest"].to_numpy()
    max_popularity = POPULARITY_WEIGHT * block_bounds["most_popular"].to_numpy()
    for batch in _split_batches(batches):
        user_factors = _to_matrix(batch["tastes"])
        slack = batch["slack"].to_numpy()
        row, item, probs = _sum_probabilities(batch)
        in_first_block = item < len(first_block)
        scores = np.column_stack([user_factors, np.ones(len(batch))]) @ weights
        scores[batch["part"].to_numpy() > 0] = -np.inf
        scores[row[in_first_block], item[in_first_block]] += (
            SUCCESSION_WEIGHT * probs[in_first_block]
        )
        first_block_cells = (
            row[in_first_block] * len(first_block) + item[in_first_block]
        )
        first_block_probs = probs[in_first_block]

        row = row[~in_first_block]
        item = item[~in_first_block]
        probs = probs[~in_first_block]
        dot_bound = (
            np.linalg.norm(user_factors.astype(float), axis=1)[row]
            * max_norm[item // block_size]
        )
        lower_bound = SUCCESSION_WEIGHT * probs - dot_bound
        upper_bound = (
            SUCCESSION_WEIGHT * probs + dot_bound + max_popularity[item // block_size]
        )

        # A finite threshold excludes already purchased products, which score negative infinity.
        threshold = np.maximum(batch["bar"].to_numpy(), -1e30)
        if len(first_block) >= count:
            threshold = np.maximum(
                threshold, _top_n_lower_bound(scores, count) - SCORE_TOLERANCE
            )
        cells = np.flatnonzero(scores >= (threshold - slack)[:, None])
        score_idx = np.divmod(cells, len(first_block))
        later_block_mask = upper_bound >= (threshold - slack)[row]
        row = np.r_[score_idx[0], row[later_block_mask]]
        item = np.r_[score_idx[1], item[later_block_mask]]
        probs = np.r_[
            _lookup_or_zero(cells, first_block_cells, first_block_probs),
            probs[later_block_mask],
        ]
        threshold = np.maximum(
            threshold,
            _nth_largest_per_row(
                row,
                np.r_[scores[score_idx], lower_bound[later_block_mask]],
                count,
                len(batch),
            )
            - SCORE_TOLERANCE,
        )
        keep_idx = np.flatnonzero(
            np.r_[scores[score_idx], upper_bound[later_block_mask]]
            >= (threshold - slack)[row]
        )
        keep_idx = keep_idx[np.argsort(row[keep_idx], kind="stable")]
        row = row[keep_idx]
        item = item[keep_idx]
        probs = probs[keep_idx]

        # Sum sequentially in single precision so the dot product matches Spark's result exactly.
        in_first_block = item < len(first_block)
        affinity = np.zeros(len(keep_idx))
        affinity[in_first_block] = (
            np.cumsum(
                user_factors[row[in_first_block]] * item_factors[item[in_first_block]],
                axis=1,
            )[:, -1]
            + popularity[item[in_first_block]]
        )
        offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        list_cols = {
            "items": item.astype(np.int32),
            "chances": probs,
            "likings": pa.array(affinity, mask=~in_first_block),
        }
        yield pa.record_batch(
            {name: batch[name] for name in PASSTHROUGH_COLUMNS}
            | {"bar": threshold}
            | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in list_cols.items()
            }
        )


def liked_enough(wanting: pa.Table, box: pa.Table) -> pa.Table:
    """Return the (`buyer_id`, `item`) pairs in one product block whose affinity meets the buyer's minimum (`needed`)."""
    item_factors = _to_matrix(box["appeal"]).T.astype(float)
    popularity = POPULARITY_WEIGHT * box["popularity"].to_numpy()
    results = [pa.table({"buyer_id": wanting["buyer_id"][:0], "item": box["item"][:0]})]
    for batch in _split_batches(wanting.to_batches()):
        affinity = _to_matrix(batch["tastes"]) @ item_factors + popularity
        row, column = np.nonzero(affinity >= batch["needed"].to_numpy()[:, None])
        results.append(
            pa.table(
                {
                    "buyer_id": batch["buyer_id"].take(row),
                    "item": box["item"].take(column),
                }
            )
        )
    return pa.concat_tables(results)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BUYERS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), BUYERS_PER_BATCH)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _sum_probabilities(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, item) pairs with their summed transition probabilities."""
    row_idx = np.repeat(np.arange(len(batch)), batch["items"].value_lengths())
    packed_keys, inverse = np.unique(
        row_idx << 32 | batch["items"].flatten().to_numpy(), return_inverse=True
    )
    return (
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        np.bincount(inverse, batch["chances"].flatten().to_numpy()),
    )


def _lookup_or_zero(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing. `keys` must be sorted."""
    idx = np.searchsorted(keys, query_keys)
    return np.where(np.r_[keys, -1][idx] == query_keys, np.r_[values, 0.0][idx], 0.0)


def _top_n_lower_bound(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a lower bound on each row's nth largest score, without sorting the full row."""
    num_groups = min(GROUPS_PER_RANK * n, scores.shape[1])
    group_maxima = (
        scores[:, : scores.shape[1] // num_groups * num_groups]
        .reshape(len(scores), -1, num_groups)
        .max(axis=1)
    )
    return np.partition(group_maxima, -n)[:, -n]


def _nth_largest_per_row(
    row_idx: np.ndarray, values: np.ndarray, n: int, num_rows: int
) -> np.ndarray:
    """Return each row's nth largest value, or negative infinity if it has fewer than n values."""
    order = np.lexsort((-values, row_idx))
    sizes = np.bincount(row_idx, minlength=num_rows)
    nth_largest = np.full(num_rows, -np.inf)
    nth_largest[sizes >= n] = values[
        order[(np.cumsum(sizes) - sizes)[sizes >= n] + n - 1]
    ]
    return nth_largest


# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
