"""DataFrame size estimation and key skew detection, used to choose an execution strategy.

These estimates only affect how work is distributed, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode, xxhash64

from orderloom.operators.frames import scalar_aggregate
from orderloom.session import shuffle_partitions

# Minimum compressed input size that justifies a separate partition.
MIN_PARTITION_BYTES = 512 << 10
# Skew detection samples this many bytes or this fraction of the rows, whichever is larger.
SAMPLE_BYTES = 4 << 20
MIN_SAMPLE_FRACTION = 0.001
# Values that occur fewer times than this in the sample may be sampling noise.
MIN_SAMPLE_OCCURRENCES = 3
# Keep salted groups smaller than a partition, so a few hashing to the same partition don't cause skew.
SALTS_PER_PARTITION = 4
STATS_CACHE_SIZE = 256
# Spark's hash skips nulls, so a null key hashes to the seed.
NULL_HASH = 42


def size_in_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame: its input file size, scaled to the selected columns.

    It tends to overestimate, since filters and aggregations don't reduce it and joins multiply their input sizes.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    return size_in_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def partitions_for(*frames: DataFrame) -> int:
    """Return a size-based partition count, capped at the session's shuffle partitions, for use where AQE can't adjust it."""
    return min(
        shuffle_partitions(frames[0].sparkSession),
        sum(map(size_in_bytes, frames)) // MIN_PARTITION_BYTES + 1,
    )


def estimate_salt_counts(
    rows: DataFrame,
    keys: Sequence[tuple[str, ...]],
    null_rejecting_keys: Collection[tuple[str, ...]] = (),
) -> dict[tuple[str, ...], Column]:
    """Map each skewed key to an expression giving the number of salts for each of its values.

    Regular values get 1 salt. Hot values get enough that each salted group fills only a fraction of a shuffle
    partition. Null counts as a value, except for `null_rejecting_keys`, whose nulls are dropped before the shuffle.
    All keys are sampled in one pass, and each key's statistics are cached by query plan and input size.
    """
    total_salts = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    key_dfs = {key: rows.select(*key) for key in keys}
    stats_by_key = {
        key: _get_cached_stats(
            key_df.semanticHash(), size_in_bytes(key_df), total_salts
        )
        for key, key_df in key_dfs.items()
    }
    if uncached_keys := [key for key in keys if stats_by_key[key].hot_values is None]:
        for key, hot_values in zip(
            uncached_keys, _find_hot_values(rows, uncached_keys, total_salts)
        ):
            stats_by_key[key].hot_values = hot_values
    hot_values_by_key = {key: stats.hot_values for key, stats in stats_by_key.items()}
    hot_values_by_key |= {
        key: _drop_null_hash(hot_values_by_key[key]) for key in null_rejecting_keys
    }
    return {
        key: _build_salt_count_expression(key, values)
        for key, values in hot_values_by_key.items()
        if values
    }


@dataclass
class _SkewStats:
    hot_values: dict[int, list[int]] | None = None


@lru_cache(maxsize=STATS_CACHE_SIZE)
def _get_cached_stats(*identity: int) -> _SkewStats:
    return _SkewStats()


def _find_hot_values(
    rows: DataFrame, keys: Sequence[tuple[str, ...]], total_salts: int
) -> list[dict[int, list[int]]]:
    """Return the hashes of each key's hot values, grouped by salt count.

    The data collected to the driver is bounded, since fewer than n values can each account for more than 1/n of the rows.
    """
    sample_fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(1, size_in_bytes(rows)))
    )
    counts = (
        rows.sample(sample_fraction, seed=0)
        .select(
            posexplode(array(*(xxhash64(*key) for key in keys))).alias(
                "key_no", "value"
            )
        )
        .groupBy("key_no", "value")
        .count()
    )
    num_salts = (
        col("count")
        * total_salts
        * len(keys)
        / scalar_aggregate(counts, F.sum("count"))
    )
    hot_values = (
        counts.filter(col("count") >= MIN_SAMPLE_OCCURRENCES)
        .withColumn("parts", num_salts)
        .filter("parts > 1")
    )
    salt_tiers = [defaultdict(list) for _ in keys]
    for row in hot_values.collect():
        salt_tiers[row.key_no][2 ** math.ceil(math.log2(row.parts))].append(row.value)
    return salt_tiers


def _drop_null_hash(hashes_by_salt_count: dict[int, list[int]]) -> dict[int, list[int]]:
    non_null_hashes = {
        num_salts: [key_hash for key_hash in hashes if key_hash != NULL_HASH]
        for num_salts, hashes in hashes_by_salt_count.items()
    }
    return {
        num_salts: hashes for num_salts, hashes in non_null_hashes.items() if hashes
    }


def _build_salt_count_expression(
    key: tuple[str, ...], hashes_by_salt_count: dict[int, list[int]]
) -> Column:
    """Build a CASE expression that maps a key's hash to its salt count.

    Salt counts are powers of two, so it needs only a few set lookups regardless of the number of hot values.
    """
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    cases = (
        f"WHEN {hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)}) THEN {num_salts}"
        for num_salts, hashes in sorted(hashes_by_salt_count.items(), reverse=True)
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")
