"""Window functions over groups that are too large for a single task.

A standard window sends each group, or the whole table if unpartitioned, to a single task. This module
splits the ordered rows into slices and aggregates each slice to one summary row. A window over the
summaries computes the value carried into each slice, and the slices are then processed in parallel.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.sizing import estimate_salt_counts
from orderloom.session import shuffle_partitions
from orderloom.storage.scratch import checkpoint

GROUP = "_group"
SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into three steps so that slices can be processed in parallel."""

    summary: Column
    """Aggregate expression that summarises one slice."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry value from the summaries, using a window over the group's slices."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes the final result from the carry value, using a window over the slice's rows."""


def rank() -> SlicedWindowFunction:
    """Rank each row as 1 plus the number of rows that sort strictly before it."""
    return SlicedWindowFunction(
        count("*"),
        lambda counts, summary_window: F.sum(counts).over(
            _preceding_rows(summary_window)
        ),
        lambda carry, row_window: coalesce(carry, lit(0)) + F.rank().over(row_window),
    )


def row_number() -> SlicedWindowFunction:
    """Like `rank`, but tied rows get consecutive numbers."""
    return replace(
        rank(),
        finish=lambda carry, row_window: coalesce(carry, lit(0))
        + F.row_number().over(row_window),
    )


def sum_before(value_col: str) -> SlicedWindowFunction:
    """Compute the running sum over the preceding rows, or 0 for the first row."""
    return SlicedWindowFunction(
        F.sum(value_col),
        lambda sums, summary_window: F.sum(sums).over(_preceding_rows(summary_window)),
        lambda carry, row_window: coalesce(carry, lit(0))
        + coalesce(F.sum(value_col).over(_preceding_rows(row_window)), lit(0)),
    )


def max_before(value_col: str) -> SlicedWindowFunction:
    """Compute the running maximum over the preceding rows, or null for the first row."""
    return SlicedWindowFunction(
        F.max(value_col),
        lambda maxima, summary_window: F.max(maxima).over(
            _preceding_rows(summary_window)
        ),
        lambda carry, row_window: greatest(
            carry, F.max(value_col).over(_preceding_rows(row_window))
        ),
    )


def group_sum(value_col: str) -> SlicedWindowFunction:
    """Compute the sum over the row's entire group."""
    return SlicedWindowFunction(
        F.sum(value_col),
        lambda sums, summary_window: F.sum(sums).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        lambda carry, row_window: carry,
    )


def lag(value_col: str) -> SlicedWindowFunction:
    """Get `value_col` from the previous row. Requires non-null values and rows ordered by position."""
    return SlicedWindowFunction(
        max_by(value_col, POSITION_COLUMN),
        lambda last_values, summary_window: F.lag(last_values).over(summary_window),
        lambda carry, row_window: coalesce(F.lag(value_col).over(row_window), carry),
    )


def lead(value_col: str) -> SlicedWindowFunction:
    """Get `value_col` from the next row. Requires non-null values and rows ordered by position."""
    return SlicedWindowFunction(
        min_by(value_col, POSITION_COLUMN),
        lambda first_values, summary_window: F.lead(first_values).over(summary_window),
        lambda carry, row_window: coalesce(F.lead(value_col).over(row_window), carry),
    )


def apply_range_windows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    **functions: SlicedWindowFunction
) -> DataFrame:
    """Add window columns for any ordering by range-partitioning the rows into slices of roughly equal size."""
    range_partitioned = df.repartitionByRange(*partition_by, *order_by).withColumn(
        SLICE, spark_partition_id()
    )
    # Range boundaries vary between evaluations, so checkpoint the slices before reading them twice.
    sliced = checkpoint(_with_group_key(range_partitioned, partition_by))
    # With as many slices as tasks, hash partitioning would give some tasks several slices and leave others idle.
    num_partitions = shuffle_partitions(df.sparkSession)
    carries = _compute_slice_carries(sliced, functions).repartitionById(
        num_partitions, SLICE
    )
    return _apply_slice_carries(
        sliced.repartitionById(num_partitions, SLICE), carries, order_by, functions
    ).drop(GROUP, SLICE)


def apply_sliced_windows(
    sliced: DataFrame,
    key: str,
    is_split: Column | None = None,
    **functions: SlicedWindowFunction
) -> DataFrame:
    """Add window columns partitioned by `key` and ordered by position. `SLICE` must not decrease with position.

    If given, `is_split` identifies the keys with multiple slices, and only those are summarised. The
    result keeps the `GROUP` and `SLICE` columns, so subsequent windows over them avoid another shuffle.
    """
    sliced = sliced if GROUP in sliced.columns else _with_group_key(sliced, [key])
    carries = _compute_slice_carries(
        sliced if is_split is None else sliced.filter(is_split), functions
    )
    return _apply_slice_carries(sliced, carries, [POSITION_COLUMN], functions)


def find_value_changes(
    df: DataFrame, key: str, value_col: str, **functions: SlicedWindowFunction
) -> DataFrame:
    """Return each key's first row and every row where `value_col` changes, with a `previous_value` column.

    `value_col` must not contain nulls. Any `functions` are computed over the returned rows, per key in position order.
    Hot keys are split into slices about as wide as the square root of the position range. Positions are
    unique, so this bounds both the rows per slice and the number of slices.
    """
    is_hot = estimate_salt_counts(df, [(key,)]).get((key,), lit(1)) > 1
    position_range = (
        df.agg(F.max(POSITION_COLUMN) - F.min(POSITION_COLUMN)).first()[0] or 0
    )
    slice_bits = math.isqrt(position_range).bit_length()
    sliced = df.withColumn(
        SLICE, when(is_hot, shiftright(POSITION_COLUMN, slice_bits)).otherwise(0)
    )
    with_previous = apply_sliced_windows(
        sliced, key, is_hot, previous_value=lag(value_col)
    )
    changes = with_previous.filter(~col(value_col).eqNullSafe(col("previous_value")))
    if functions:
        changes = apply_sliced_windows(changes, key, is_hot, **functions)
    return changes.drop(GROUP, SLICE)


def compute_order_statistics(
    df: DataFrame,
    group_col: str,
    value_col: str,
    **rank_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Compute exact order statistics of a non-null column per group, sorting only its distinct values.

    Each of `rank_funcs` maps the group's row count to the 1-based rank of the value to return.
    """
    counts = df.groupBy(group_col, value_col).count()
    cumulative_counts = apply_range_windows(
        counts,
        [value_col],
        [group_col],
        below=sum_before("count"),
        size=group_sum("count"),
    )

    def get_value_at_rank(target_rank: Column) -> Column:
        return F.max(
            when(
                target_rank.between(col("below") + 1, col("below") + col("count")),
                col(value_col),
            )
        )

    return cumulative_counts.groupBy(group_col).agg(
        *(
            get_value_at_rank(rank_func(col("size"))).alias(name)
            for name, rank_func in rank_funcs.items()
        )
    )


def _with_group_key(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add the `GROUP` key as a struct. Null struct fields compare as equal, so joins on it are null-safe."""
    return df.withColumn(GROUP, struct(*partition_by) if partition_by else lit(0))


def _compute_slice_carries(
    sliced: DataFrame, functions: Mapping[str, SlicedWindowFunction]
) -> DataFrame:
    summary_window = Window.partitionBy(GROUP).orderBy(SLICE)
    return (
        sliced.groupBy(GROUP, SLICE)
        .agg(*(function.summary.alias(name) for name, function in functions.items()))
        .withColumns(
            {
                name: function.carry(col(name), summary_window)
                for name, function in functions.items()
            }
        )
    )


def _apply_slice_carries(
    sliced: DataFrame,
    carries: DataFrame,
    order_by: Sequence[Column | str],
    functions: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    row_window = Window.partitionBy(GROUP, SLICE).orderBy(*order_by)
    results = {
        name: function.finish(col(name), row_window)
        for name, function in functions.items()
    }
    return sliced.join(carries, [GROUP, SLICE], "left").withColumns(results)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
