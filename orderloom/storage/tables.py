"""Parquet tables written as immutable, numbered batches.

Each batch is a `batch=<n>` partition that becomes visible only once marked complete. A failed job therefore
loses no existing rows, and writing a given batch is idempotent. Each table supports one writer at a time.

Consecutive batches can be compacted into one `_merged/version=<n>` folder, which is then read instead of their files.
"""

import math
import time
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from orderloom.operators.dedup import keep_last
from orderloom.operators.frames import create_literal_df
from orderloom.storage.folder import SUCCESS_MARKER, Folder

BATCH = "batch"
NO_BATCH = -1
# Suffixed with a commit name. The batch is complete once a commit file with that name exists.
AWAITS_MARKER = "_AWAITS_"
WRITTEN_MARKER = "_WRITTEN_"
WITHDRAWN_MARKER = "_WITHDRAWN"
MERGED, VERSION = "_merged", "version"
# Suffixed with the first and last batch numbers in a compacted folder.
HOLDS_MARKER = "_HOLDS_"


class BatchWrite(NamedTuple):
    nanoseconds: int
    author: str
    batch: int


class Segment(NamedTuple):
    """A folder containing a single batch or a compacted range of batches."""

    folder: Folder
    batches: range


class RewriteError(RuntimeError):
    """Raised when compacted files don't contain the same rows as the original files."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer changes the table while a write is in progress."""


class BatchTable:
    """An append-only table. Tables that share a commits folder can commit their batches together atomically."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        commits_folder: Folder | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._commits = commits_folder

    def batches(self) -> list[int]:
        markers = self.folder.markers(
            BATCH, f"{{{SUCCESS_MARKER},{AWAITS_MARKER}*,{WITHDRAWN_MARKER}}}"
        )
        complete_batches = {
            int(batch)
            for batch, marker in markers
            if marker == SUCCESS_MARKER or self._is_committed(marker)
        }
        return sorted(
            complete_batches
            - {int(batch) for batch, marker in markers if marker == WITHDRAWN_MARKER}
        )

    def writes(self) -> list[BatchWrite]:
        """Return the write timestamp and author of each visible batch added by `append`."""
        markers = self.folder.markers(BATCH, f"{WRITTEN_MARKER}*")
        batches = set(self.batches())
        parsed_markers = (
            (*marker.removeprefix(WRITTEN_MARKER).split("_", 1), int(batch))
            for batch, marker in markers
        )
        return [
            BatchWrite(int(timestamp_ns), author, batch)
            for timestamp_ns, author, batch in parsed_markers
            if batch in batches
        ]

    def withdraw(self, batch: int) -> None:
        """Permanently hide a batch with a tombstone marker. Its number is never reused."""
        self._batch_folder(batch).mark(WITHDRAWN_MARKER)

    def last_batch(self, before: float = math.inf) -> int:
        return max(
            (batch for batch in self.batches() if batch < before), default=NO_BATCH
        )

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write the batch unless it is already complete, and return its stored rows."""
        target = self._batch_folder(batch)
        if not target.is_complete():
            target.save(df.to(self.schema), replace=True)
        return target.read(self.schema)

    def append(
        self, df: DataFrame, commit_name: str | None = None, author: str = ""
    ) -> int:
        """Append the next batch and return its number. With `commit_name`, it stays hidden until committed.

        Rows are written to a temporary folder and then moved into place. If another writer added the batch first,
        the temporary folder is left behind and ConcurrentWriteError is raised.
        """
        batch = (
            max(
                [
                    self.last_batch(),
                    *map(int, self.folder.partitions(BATCH, WITHDRAWN_MARKER)),
                ]
            )
            + 1
        )
        temp_folder = self.folder / f"_attempt-{uuid4().hex}"
        target = self._batch_folder(batch)
        temp_folder.write(df.to(self.schema))
        temp_folder.mark(f"{WRITTEN_MARKER}{time.time_ns()}_{author}")
        if commit_name:
            (temp_folder / SUCCESS_MARKER).move_to(
                temp_folder / f"{AWAITS_MARKER}{commit_name}"
            )
        if self.last_batch() >= batch:
            raise ConcurrentWriteError(
                f"Another writer added batch {batch} to {self.folder.path}"
            )
        if target.exists():
            target.move_to(self.folder / f"_unfinished-{uuid4().hex}")
        temp_folder.move_to(target)
        return batch

    def read(self, after: int = NO_BATCH, before: float = math.inf) -> DataFrame:
        """Read the batches between `after` and `before` (both exclusive), including the `batch` column."""
        return self.read_batches(
            batch for batch in self.batches() if after < batch < before
        )

    def read_batches(self, batches: Iterable[int]) -> DataFrame:
        """Read the given complete batches, including the `batch` column."""
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        spark = self.folder.spark
        batches = list(batches)
        dfs = []
        compacted, uncompacted = self._locate(batches)
        if compacted:
            compacted_df = spark.read.schema(schema).parquet(
                *(segment.folder.path for segment in compacted)
            )
            dfs.append(
                compacted_df.filter(f"{BATCH} IN ({', '.join(map(str, batches))})")
            )
        if uncompacted:
            reader = spark.read.schema(schema).option("basePath", self.folder.path)
            dfs.append(
                reader.parquet(*(segment.folder.path for segment in uncompacted))
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_literal_df(spark, [], schema)
        )

    def recorded_schema(self) -> StructType:
        """Return the schema stored in the Parquet files, including constraint metadata."""
        compacted, _ = self._locate(self.batches())
        return (
            (compacted[0].folder if compacted else self.folder)
            .read()
            .drop(BATCH)
            .schema
        )

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest batches first."""
        compacted, uncompacted = self._locate(self.batches())
        return sorted(
            compacted + uncompacted, key=lambda segment: segment.batches.start
        )

    def merge(
        self, segments: Sequence[Segment], num_files: int, key: Sequence[str]
    ) -> None:
        """Compact consecutive `segments` into `num_files` files, sorted by batch and `key` (unique within a batch).

        Files are written to a temporary folder and published in a single rename, only if the row checksums match.
        """
        first_batch = segments[0].batches[0]
        last_batch = segments[-1].batches[-1]
        source_df = self.read(first_batch - 1, last_batch + 1)
        target = self.folder / MERGED / f"{VERSION}={len(self._merges())}"
        temp_folder = self.folder / MERGED / f"attempt-{uuid4().hex}"
        compacted_df = temp_folder.save(
            source_df.repartitionByRange(num_files, BATCH, *key).sortWithinPartitions(
                BATCH, *key
            )
        )
        if _checksum(compacted_df) != _checksum(source_df):
            raise RewriteError(
                f"{temp_folder.path} differs from the batches {first_batch} to {last_batch}, and isn't used"
            )
        if target.exists():
            raise ConcurrentWriteError(
                f"Another writer merged batches of {self.folder.path}"
            )
        temp_folder.mark(f"{HOLDS_MARKER}{first_batch}_{last_batch}")
        temp_folder.move_to(target)

    def replaced_folders(self) -> list[Folder]:
        """Return the folders whose data files have been replaced by compaction."""
        folders = [
            *map(self._batch_folder, self.batches()),
            *(segment.folder for segment in self._merges()),
        ]
        # List active segments last, so a folder written between the two listings isn't reported as replaced.
        active_paths = {segment.folder.path for segment in self.segments()}
        return [folder for folder in folders if folder.path not in active_paths]

    def _locate(self, batches: Sequence[int]) -> tuple[list[Segment], list[Segment]]:
        """Return the newest compacted segments containing any of `batches`, and single-batch segments for the rest."""
        compacted, remaining = [], list(batches)
        for segment in reversed(self._merges() if batches else []):
            if any(batch in segment.batches for batch in remaining):
                compacted.append(segment)
                remaining = [
                    batch for batch in remaining if batch not in segment.batches
                ]
        return compacted, [
            Segment(self._batch_folder(batch), range(batch, batch + 1))
            for batch in remaining
        ]

    def _merges(self) -> list[Segment]:
        """Return the segments of all completed compactions, oldest first."""
        parent, segments = self.folder / MERGED, []
        for version, marker in sorted(
            parent.markers(VERSION, f"{HOLDS_MARKER}*"), key=lambda entry: int(entry[0])
        ):
            first_batch, last_batch = map(
                int, marker.removeprefix(HOLDS_MARKER).split("_")
            )
            segments.append(
                Segment(
                    parent / f"{VERSION}={version}", range(first_batch, last_batch + 1)
                )
            )
        return segments

    def _batch_folder(self, batch: int) -> Folder:
        return self.folder / f"{BATCH}={batch}"

    def _is_committed(self, marker: str) -> bool:
        return (
            self._commits is not None
            and (self._commits / marker.removeprefix(AWAITS_MARKER)).exists()
        )


class KeyedTable:
    """A table with one current row per key. Each batch writes only the changed rows.

    A full snapshot is written every `snapshot_every` batches, so reads don't slow down as batches
    accumulate. Data older than the last two snapshots is never read again.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        *key: str,
        snapshot_every: int = 100,
    ):
        self._changes = BatchTable(folder / "changes", schema)
        self._snapshots = BatchTable(folder / "snapshots", self._changes.schema)
        self._key = key
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert `df`, which must have unique keys, unless the batch has already been written."""
        self._changes.write(df, batch)
        if batch - self._snapshots.last_batch() >= self._snapshot_every:
            self._snapshots.write(self.read(before=batch + 1), batch)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state just before batch `before`."""
        snapshot_batch = self._snapshots.last_batch(before)
        return self._merged(
            self._snapshots.read(snapshot_batch - 1, before),
            self._changes.read(snapshot_batch, before),
        )

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(struct(*self._key).alias("changed_key"))
        unchanged_df = snapshot_df.join(
            changed_keys_df, struct(*self._key) == col("changed_key"), "left_anti"
        )
        return unchanged_df.union(keep_last(changes_df, *self._key, by=BATCH)).drop(
            BATCH
        )


class AggregateTable(KeyedTable):
    """A keyed table whose updates are deltas aggregated on read, so writers never need to read the current row.

    `aggregations` maps each non-key column to the aggregate expression that combines its values.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        *key: str,
        **aggregations: Column,
    ):
        super().__init__(folder, schema, *key)
        self._totals = [agg_expr.alias(name) for name, agg_expr in aggregations.items()]

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return snapshot_df.union(changes_df).groupBy(*self._key).agg(*self._totals)


def _checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes. Spark's hash skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())
