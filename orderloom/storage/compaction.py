"""Compact the small files that accumulate in a Parquet warehouse over many loads.

Rows and their batch numbers are preserved, so later loads, rollbacks, summaries and streams are unaffected.
New reads skip the replaced files, but they aren't deleted here because an in-flight report may still need them.
`list_replaced_files` lists them for the retention job.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split_part

from orderloom.operators.frames import create_literal_df
from orderloom.schema import FACT_ORDER_ITEM, TABLES, Table
from orderloom.session import run_concurrently
from orderloom.storage.folder import Folder
from orderloom.storage.tables import BatchTable, Segment
from orderloom.storage.warehouse import ParquetWarehouse

TARGET_FILE_BYTES = 128 << 20


class FileSizes(NamedTuple):
    files: int = 0
    total_bytes: int = 0
    largest_bytes: int = 0

    @classmethod
    def combined(cls, sizes: Iterable["FileSizes"]) -> "FileSizes":
        file_counts, total_bytes, largest_bytes = zip(cls(), *sizes)
        return cls(sum(file_counts), sum(total_bytes), max(largest_bytes))

    def suit(self, target_bytes: int, spare_files: int = 0) -> bool:
        """Return whether the files average at least half the target size and none exceeds twice the target.

        `spare_files` is subtracted from the file count when computing the average.
        """
        meets_min_average = (
            self.files - spare_files
        ) * target_bytes <= 2 * self.total_bytes
        return meets_min_average and self.largest_bytes <= 2 * target_bytes


def compact_tables(
    location: Folder, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact every table in the warehouse and return before and after statistics for its active data files.

    Like a load, compaction must be the only writer. If interrupted, each table is fully compacted or unchanged.
    """
    if target_bytes < 1:
        raise ValueError("The target size of a file must be positive")
    logs = _get_table_logs(location)

    def compact_table(table: Table) -> tuple:
        log_sizes = [
            _compact(log, table.key_columns, target_bytes) for log in logs[table]
        ]
        before, after = map(FileSizes.combined, zip(*log_sizes))
        return (
            table.name,
            before.files,
            before.total_bytes,
            after.files,
            after.largest_bytes,
        )

    return create_literal_df(
        location.spark,
        list(run_concurrently(location.spark, compact_table, logs).values()),
        "table_name string, files_before long, bytes_before long, files_after long, largest_file_bytes long",
    )


def list_replaced_files(location: Folder) -> DataFrame:
    """Return the `path` and `length` of data files replaced by compaction. Adjacent marker files must not be deleted."""
    folders = [
        folder
        for logs in _get_table_logs(location).values()
        for log in logs
        for folder in log.replaced_folders()
    ]
    return _list_data_files(location.spark, folders)


def _get_table_logs(location: Folder) -> dict[Table, tuple[BatchTable, BatchTable]]:
    warehouse = ParquetWarehouse(location)
    tables = [table for table in (*TABLES, FACT_ORDER_ITEM) if warehouse.exists(table)]
    if not tables:
        raise FileNotFoundError(f"{location.path} holds no warehouse")
    return {
        table: (warehouse.inserts(table), warehouse.updates(table)) for table in tables
    }


def _compact(
    log: BatchTable, key_columns: Sequence[str], target_bytes: int
) -> tuple[FileSizes, FileSizes]:
    """Compact a log and return its file sizes before and after.

    Leading segments that are already well sized are skipped, so the cost scales with the recent loads.
    """
    sizes = _get_segment_sizes(log)
    before = FileSizes.combined(sizes.values())
    candidate_segments = list(
        dropwhile(lambda segment: sizes[segment].suit(target_bytes), sizes)
    )
    candidate_sizes = FileSizes.combined(
        sizes[segment] for segment in candidate_segments
    )
    if candidate_sizes.suit(target_bytes, spare_files=1):
        return before, before
    log.merge(
        candidate_segments,
        math.ceil(candidate_sizes.total_bytes / target_bytes),
        key_columns,
    )
    return before, FileSizes.combined(_get_segment_sizes(log).values())


def _get_segment_sizes(log: BatchTable) -> dict[Segment, FileSizes]:
    """Return the file sizes of each active segment, oldest first. Only one row per segment is collected."""
    if not (segments := log.segments()):
        return {}
    files_df = _list_data_files(
        log.folder.spark, [segment.folder for segment in segments]
    )
    by_folder = files_df.groupBy(split_part("path", lit("/"), lit(-2)))
    folder_stats = by_folder.agg(count("*"), F.sum("length"), F.max("length")).collect()
    sizes = {name: FileSizes(*stats) for name, *stats in folder_stats}
    return {
        segment: sizes.get(segment.folder.name, FileSizes()) for segment in segments
    }


def _list_data_files(spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
    if not folders:
        return create_literal_df(spark, [], "path string, length long")
    return (
        spark.read.format("binaryFile")
        .load([folder.path for folder in folders])
        .select("path", "length")
    )
