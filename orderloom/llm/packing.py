"""Pack documents into fixed-length training sequences with bulk-synchronous best-fit bin packing.

A piece is a chunk of a document, and a gap is the remaining capacity of a sequence. Each piece longer than half the
capacity starts a new sequence. The remaining pieces are assigned in parallel over a few iterations:

1. Add empty sequences, using a lower bound on the number that the pending pieces require.
2. Range-sort gaps and pending pieces together by descending size. A gap provides one slot for each copy it could
   hold of the largest pending piece that fits in it.
3. Scan in that order, pushing slots onto a stack and popping one for each piece, which gives it the tightest slot
   not taken by a larger piece. The stack height is computed as a distributed running sum. It ranks the pieces
   competing for a gap, so a piece and its slot are adjacent within the small window partition for that height.
4. Subtract the assigned lengths from the gaps. Pieces that got no slot stay pending for the next iteration.

Only counts per length are collected to the driver. Common lengths span many range partitions, which avoids skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from orderloom.llm.arrays import from_byte_buffers, lengths_to_offsets, concat_ranges
from orderloom.llm.bpe import BpeTokenizer, map_tokens
from orderloom.llm.columns import row_struct
from orderloom.operators.windows import apply_range_windows, sum_before
from orderloom.storage.scratch import materialize

SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Each output row has `doc_id`, the `piece` index, its `start` offset in the document, its `length`, and its token
    `ids` as little-endian 32-bit integers. Documents that fit are not split. A null or empty text produces one piece
    containing only `end_id`. Null ids and duplicate rows are processed normally, and other columns are ignored.
    """

    def chunk_tokens(
        other_columns: list[pa.Array], token_lists: pa.ListArray, _: BpeTokenizer
    ) -> list[pa.Array]:
        offsets = token_lists.offsets.to_numpy()
        ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4"
        )
        sizes = np.diff(offsets) + 1
        counts = -(-sizes // capacity)
        row_idx = np.repeat(np.arange(len(sizes)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(capacity, sizes[row_idx] - piece_idx * capacity)
        columns = piece_idx.astype(np.int32), piece_idx * capacity, lengths
        return [
            other_columns[0].take(row_idx),
            *map(pa.array, columns),
            from_byte_buffers(ids, 4 * lengths_to_offsets(lengths)),
        ]

    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    return map_tokens(
        texts,
        tokenizer,
        "text",
        "piece int, start long, length long, ids binary",
        chunk_tokens,
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, length: str = "length"
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Each sequence holds at most `capacity` tokens and is filled contiguously from offset 0. Rows of equal length,
    including duplicates, are interchangeable and each get their own position. Rows whose length is null or outside
    1 to `capacity` get nulls in both columns. Empty input returns an empty DataFrame.
    """
    indexed_df = materialize(
        pieces.select(
            row_struct(),
            monotonically_increasing_id().alias("id"),
            col(length).alias("size"),
        )
    )
    valid_df = indexed_df.filter(col("size").between(1, capacity)).select(
        "id", col("size").cast("int")
    )
    # Avoid id collisions: sequences started by a large piece get even ids, and those added empty get odd ids.
    large_df = valid_df.filter(2 * col("size") > capacity).withColumn(
        "sequence_id", 2 * col("id")
    )
    assigned_df = large_df.select(
        "id", "sequence_id", lit(0).cast("long").alias("offset")
    )
    state = _to_packing_entries(
        valid_df.filter(2 * col("size") <= capacity), "id", col("size"), is_gap=False
    ).union(
        _to_packing_entries(
            large_df, "sequence_id", capacity - col("size"), is_gap=True
        )
    )

    num_added = 0
    while (counts := _Counts.of(state, capacity)).pieces.any():
        num_needed = counts.lacking_sequences()
        new_sequences = pieces.sparkSession.range(
            2 * num_added + 1, 2 * (num_added + num_needed), 2
        )
        counts.gaps[capacity] += num_needed
        num_added += num_needed

        step_df = materialize(
            _run_packing_step(
                state.union(
                    _to_packing_entries(new_sequences, "id", lit(capacity), is_gap=True)
                ),
                counts,
            )
        )
        assigned_df = assigned_df.union(
            step_df.filter(col("offset").isNotNull()).select(
                "id", "sequence_id", "offset"
            )
        )
        state = step_df.filter(col("offset").isNull()).select("id", "size", "is_gap")

    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed_df.join(assigned_df, "id", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Merge packed `tokenize_and_chunk` pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


@dataclass
class _Counts:
    """Counts of pending pieces and gaps, indexed by size."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Counts":
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
            counts[int(is_gap), size] = count
        return cls(*counts)

    def lacking_sequences(self) -> int:
        """Return a lower bound on the number of new sequences that the pending pieces require.

        For each size, compare the pieces of at least that size with the gaps, by total length and by count, and
        take the largest shortfall.
        """
        sizes = np.arange(len(self.gaps))
        capacity = len(self.gaps) - 1
        num_needed = 0
        for size in np.flatnonzero(self.pieces).tolist():
            excess_tokens = sizes[size:] @ (self.pieces[size:] - self.gaps[size:])
            excess_pieces = self.pieces[size:].sum() - (sizes // size) @ self.gaps
            num_needed = max(
                num_needed,
                -(-excess_tokens // capacity),
                -(-excess_pieces // (capacity // size)),
            )
        return int(num_needed)

    def slots(self) -> np.ndarray:
        """Return how many copies of its largest fitting piece a gap of each size can hold, or 0 if no piece fits."""
        sizes = np.arange(len(self.gaps))
        largest_fitting = np.maximum.accumulate(np.where(self.pieces > 0, sizes, 0))
        return np.where(largest_fitting > 0, sizes // np.maximum(largest_fitting, 1), 0)

    def lowest_heights(self) -> np.ndarray:
        """Return the minimum stack height reached after pushing the gaps of each size. Slots up to it stay unused."""
        return np.minimum.accumulate(
            np.cumsum((self.gaps * self.slots() - self.pieces)[::-1])[::-1]
        )


def _to_packing_entries(
    df: DataFrame, id_col: str, size: Column, is_gap: bool
) -> DataFrame:
    return df.select(
        col(id_col).alias("id"), size.alias("size"), lit(is_gap).alias("is_gap")
    )


def _run_packing_step(state: DataFrame, counts: _Counts) -> DataFrame:
    """Run one packing iteration.

    Return the pieces, with `sequence_id` and `offset` set if assigned, and the usable gaps with their updated sizes.
    """
    is_gap = col("is_gap")
    size = col("size")
    height = col("height")
    deltas = state.withColumn(
        "rise", when(is_gap, _lookup_by_size(counts.slots())).otherwise(-1)
    ).filter("rise != 0")
    heights = apply_range_windows(
        deltas, [size.desc(), is_gap.desc(), "id"], height=sum_before("rise")
    )

    top = height + greatest("rise", lit(0))
    bottom = least(top, greatest(height, _lookup_by_size(counts.lowest_heights())) + 1)
    levels = heights.select(
        "id", "size", "is_gap", posexplode(sequence(top, bottom)).alias("slot", "level")
    )
    # Window partitions stay small: the stack crosses each level at most twice per size, with one push and one pop.
    level_window = Window.partitionBy("level").orderBy(size.desc(), is_gap.desc())
    prev_gap_id = lag(when(is_gap, col("id"))).over(level_window)
    matched = levels.withColumn(
        "sequence_id", when(is_gap, col("id")).otherwise(prev_gap_id)
    ).filter("slot = 0")

    # The gap sorts last, so its running sum covers all assigned pieces. Each pending piece gets its own partition.
    sequence_window = Window.partitionBy(
        coalesce("sequence_id", -1 - col("id"))
    ).orderBy(is_gap, size.desc(), "id")
    used_size = F.sum(when(is_gap, 0).otherwise(size)).over(sequence_window)
    gap_size = F.max(when(is_gap, size)).over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return matched.select(
        "id",
        when(is_gap, size - used_size).otherwise(size).cast("int").alias("size"),
        "is_gap",
        "sequence_id",
        when(~is_gap, len(counts.gaps) - 1 - gap_size + used_size - size).alias(
            "offset"
        ),
    )


def _lookup_by_size(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<long>")[col("size")]
