"""Deterministic deduplication. `dropDuplicates` keeps an arbitrary row; these keep a chosen one, whole."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by

POSITION_COLUMN = "file_pos"


def keep_first(
    rows: DataFrame, *keys: str, by: str = POSITION_COLUMN, **aggregates: Column
) -> DataFrame:
    """Per key, the row with the lowest `by`, plus any aggregates over all the key's rows.

    `by` must be unique within a key, and null keys equal each other. As an aggregation, this reduces a
    hot key before the shuffle.
    """
    return _deduplicate_by_key(min_by, rows, keys, by, aggregates)


def keep_last(
    rows: DataFrame, *keys: str, by: str = POSITION_COLUMN, **aggregates: Column
) -> DataFrame:
    """Like `keep_first`, for the row with the highest `by`."""
    return _deduplicate_by_key(max_by, rows, keys, by, aggregates)


def _deduplicate_by_key(
    pick: Callable[[str, str], Column],
    rows: DataFrame,
    keys: tuple[str, ...],
    by: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    # Picked one by one and not as a struct, the columns that nothing uses later are never even read.
    picked = {name: pick(name, by) for name in rows.columns if name not in keys}
    kept = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in (picked | aggregates).items())
    )
    return kept.select(*rows.columns, *aggregates)
