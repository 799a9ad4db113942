"""Many-to-one joins that choose between a broadcast and a salted shuffle based on estimated size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import packed, unpack_id_columns
from orderloom.operators.sizing import (
    estimate_salt_counts,
    is_broadcastable,
    size_in_bytes,
)

SALT_COLUMN = "_salt"
# Column metadata key indicating that the table is bucketed by that column.
BUCKETED = "bucketed"
# Prefiltering is only worthwhile if the table is more than this many times the size of the key set.
MIN_PREFILTER_RATIO = 4


class Lookup:
    """A lookup table with at most one row per join key. Key columns must have the same names on both sides."""

    def __init__(self, table: DataFrame, *key: str, match_nulls: bool = False):
        self.table = table
        self.key = key
        self.match_nulls = match_nulls


_LookupsByKey = dict[tuple[str, ...], list[Lookup]]


def membership_lookup(keys_df: DataFrame, key: str, flag_col: str) -> Lookup:
    """Build a lookup from a single column of unique keys that sets `flag_col` to true on a match and null otherwise."""
    return Lookup(keys_df.toDF(key).withColumn(flag_col, lit(True)), key)


def enrich(
    df: DataFrame, *lookups: Lookup, spread_by: str, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left-join each lookup to `df` without dropping or duplicating rows.

    - Small lookups are broadcast.
    - Large lookups are prefiltered to the keys in `df` where possible, to avoid shuffling the full table.
    - If `df` is also large, hot keys are salted using `spread_by`, a column that varies within a key,
      and the matching lookup row is replicated for every salt.

    Detecting hot keys executes the plan of `df`. If that is expensive, pass its source table as `keys_like`.
    """
    large_lookups, small_lookups = _split_lookups_by_size(df, lookups)
    salt_counts = (
        estimate_salt_counts(
            df if keys_like is None else keys_like, list(large_lookups)
        )
        if large_lookups and not is_broadcastable(df)
        else {}
    )
    return _join_small_lookups(
        _join_large_lookups(df, large_lookups, salt_counts, spread_by), small_lookups
    )


def enrich_packed(
    df: DataFrame, *lookups: Lookup, spread_by: str, keys_like: DataFrame | None = None
) -> DataFrame:
    """Like `enrich`, but shuffle ids in their `packed` binary form. Intended for rows that are mostly ids."""
    large_lookups, small_lookups = _split_lookups_by_size(df, lookups)
    if not large_lookups:
        return _join_small_lookups(df, small_lookups)
    salt_counts = (
        {}
        if is_broadcastable(df)
        else estimate_salt_counts(
            packed(df if keys_like is None else keys_like), list(large_lookups)
        )
    )
    enriched = _join_large_lookups(
        packed(df), _pack_lookups(large_lookups), salt_counts, spread_by
    )
    return _join_small_lookups(
        unpack_id_columns(enriched, df, *(lookup.table for lookup in lookups)),
        small_lookups,
    )


def enrich_wide(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Like `enrich_packed`, but shuffle a wide, materialized DataFrame only once, regardless of the number of join keys.

    Each lookup join carries only the join key and the unique `file_pos`, which is used to join the results back.
    Null keys that can't match and all-null results are dropped before they are shuffled.
    """
    large_lookups, small_lookups = _split_lookups_by_size(df, lookups)
    if len(large_lookups) < 2:
        return enrich_packed(df, *lookups, spread_by=POSITION_COLUMN)
    enriched = packed_df = packed(df)
    null_rejecting_keys = [
        key
        for key, key_lookups in large_lookups.items()
        if not any(lookup.match_nulls for lookup in key_lookups)
    ]
    salt_counts = (
        {}
        if is_broadcastable(df)
        else estimate_salt_counts(packed_df, list(large_lookups), null_rejecting_keys)
    )
    for key, key_lookups in _pack_lookups(large_lookups).items():
        probe_df = df.dropna(subset=key) if key in null_rejecting_keys else df
        results = _join_large_lookups(
            packed(probe_df.select(POSITION_COLUMN, *key)),
            {key: key_lookups},
            salt_counts,
            POSITION_COLUMN,
        ).drop(*key)
        enriched = enriched.join(
            results.dropna("all", subset=results.drop(POSITION_COLUMN).columns),
            POSITION_COLUMN,
            "left",
        )
    return _join_small_lookups(
        unpack_id_columns(enriched, df, *(lookup.table for lookup in lookups)),
        small_lookups,
    )


def matches(df: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner-join `df` to `table`, which may have multiple rows per key. Hot keys are salted as in `enrich`."""
    num_salts = (
        None
        if is_broadcastable(table)
        else estimate_salt_counts(df, [(key,)]).get((key,))
    )
    if num_salts is None:
        return df.join(table, key)
    _require_same_types(table, df, [key])
    return (
        add_salt(df, num_salts, spread_by)
        .join(replicate_for_salts(table, num_salts), [key, SALT_COLUMN])
        .drop(SALT_COLUMN)
    )


def prefilter_by_keys(
    table: DataFrame, df: DataFrame, *key: str, match_nulls: bool = False
) -> DataFrame:
    """Filter a large `table` to the keys in `df` if possible without shuffling it; otherwise return it unchanged.

    This requires the keys to be small enough to broadcast, or the table to be bucketed by the join key.
    It allows a batch to be joined to a much larger table at the cost of a single scan.
    """
    if is_broadcastable(table):
        return table
    distinct_keys = df.select(*key).distinct()
    if is_broadcastable(distinct_keys) and size_in_bytes(
        table
    ) > MIN_PREFILTER_RATIO * size_in_bytes(distinct_keys):
        return _join(table, broadcast(distinct_keys), key, "left_semi", match_nulls)
    if len(key) == 1 and BUCKETED in table.schema[key[0]].metadata:
        # A null-safe comparison would prevent a bucketed join, so select null keys separately.
        matched = table.join(distinct_keys, key[0], "left_semi")
        return (
            matched.unionByName(table.filter(col(key[0]).isNull()))
            if match_nulls
            else matched
        )
    return table


def anti_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `table`. Assumes the key is not skewed on either side."""
    return df.join(prefilter_by_keys(table.select(key), df, key), key, "left_anti")


def find_missing_values(df: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of `column` that are in `df` but not in `table`, each with its first `file_pos`.

    Nulls are treated as equal. This uses an aggregation rather than a join, so duplicates on both sides are safe.
    """
    existing_values = prefilter_by_keys(
        table.select(column), df, column, match_nulls=True
    )
    return (
        df.select(column, POSITION_COLUMN)
        .unionByName(existing_values, allowMissingColumns=True)
        .groupBy(column)
        .agg(
            when(count(POSITION_COLUMN) == count("*"), F.min(POSITION_COLUMN)).alias(
                POSITION_COLUMN
            )
        )
        .dropna(subset=POSITION_COLUMN)
    )


def add_salt(df: DataFrame, num_salts: Column, spread_by: str) -> DataFrame:
    """Add a salt in [0, `num_salts`) by hashing `spread_by`. The salt is deterministic across task retries."""
    return df.withColumn(SALT_COLUMN, pmod(xxhash64(spread_by), num_salts).cast("int"))


def replicate_for_salts(table: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once for every salt that `add_salt` can assign to its key."""
    return table.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_salts - 1)))


def _split_lookups_by_size(
    df: DataFrame, lookups: Sequence[Lookup]
) -> tuple[_LookupsByKey, list[Lookup]]:
    """Split lookups into large ones, prefiltered and grouped by join key, and small, broadcastable ones."""
    large_lookups, small_lookups = {}, []
    for lookup in lookups:
        if is_broadcastable(lookup.table):
            small_lookups.append(lookup)
        else:
            table = prefilter_by_keys(
                lookup.table, df, *lookup.key, match_nulls=lookup.match_nulls
            )
            large_lookups.setdefault(lookup.key, []).append(
                Lookup(table, *lookup.key, match_nulls=lookup.match_nulls)
            )
    return large_lookups, small_lookups


def _pack_lookups(large_lookups: _LookupsByKey) -> _LookupsByKey:
    return {
        key: [
            Lookup(packed(lookup.table), *key, match_nulls=lookup.match_nulls)
            for lookup in lookups
        ]
        for key, lookups in large_lookups.items()
    }


def _join_large_lookups(
    df: DataFrame,
    large_lookups: _LookupsByKey,
    salt_counts: Mapping[tuple[str, ...], Column],
    spread_by: str,
) -> DataFrame:
    for key, lookups in large_lookups.items():
        # Lookups with the same join key share a salt, so `df` is shuffled once for all of them.
        df = add_salt(df, salt_counts[key], spread_by) if key in salt_counts else df
        for lookup in lookups:
            if key in salt_counts:
                _require_same_types(lookup.table, df, key)
                df = _join(
                    df,
                    replicate_for_salts(lookup.table, salt_counts[key]),
                    [*key, SALT_COLUMN],
                    "left",
                    lookup.match_nulls,
                )
            else:
                df = _join(df, lookup.table, key, "left", lookup.match_nulls)
        df = df.drop(SALT_COLUMN)
    return df


def _join_small_lookups(df: DataFrame, small_lookups: Sequence[Lookup]) -> DataFrame:
    for lookup in small_lookups:
        df = _join(df, broadcast(lookup.table), lookup.key, "left", lookup.match_nulls)
    return df


def _require_same_types(table: DataFrame, df: DataFrame, key: Sequence[str]) -> None:
    """Raise `TypeError` if the join key types differ, because hot keys are identified by a type-dependent hash."""
    if table.select(*key).dtypes != df.select(*key).dtypes:
        raise TypeError(f"The key {key} must have the same types on both sides")


def _join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, list(key), how)
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
