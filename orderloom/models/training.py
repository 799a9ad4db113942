"""Prepare training data for MLlib's iterative algorithms."""

from pyspark.sql import DataFrame

from orderloom.session import shuffle_partitions
from orderloom.storage.scratch import checkpoint

MIN_PARTITION_ROWS = 50_000


def prepare_training_set(df: DataFrame, *key_cols: str) -> tuple[DataFrame, int]:
    """Repartition and sort by a unique key, then return the checkpointed DataFrame and its row count.

    This makes training deterministic regardless of the input's row order or file layout.
    """
    row_count = df.count()
    num_partitions = min(
        shuffle_partitions(df.sparkSession), row_count // MIN_PARTITION_ROWS + 1
    )
    return (
        checkpoint(
            df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
        ),
        row_count,
    )
