"""The warehouse interface that loads write to, and its default Parquet implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.operators.dedup import keep_last
from orderloom.operators.frames import create_literal_df, packed, unpack_id_columns
from orderloom.operators.sizing import is_broadcastable
from orderloom.schema import DIMENSIONS, FACT_ORDER, TABLES, Star, Table
from orderloom.session import run_concurrently
from orderloom.storage.folder import Folder
from orderloom.storage.quarantine import Quarantine
from orderloom.storage.tables import BATCH, BatchTable


class Warehouse(ABC):
    """The six star schema tables, plus a folder for staging tables and the quarantine. Run only one load at a time."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.quarantine = Quarantine(folder / "quarantine")
        self.running_load = ""

    @abstractmethod
    def exists(self, table: Table) -> bool: ...

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create an empty table with its column types, maximum lengths and keys."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame: ...

    @abstractmethod
    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert `df`, which must match the table's schema and contain only new keys."""

    @contextmanager
    def all_or_nothing(self, commit_name: str) -> Iterator[None]:
        """Commit up to one insert per table atomically when the block exits, if the warehouse supports it.

        Otherwise each insert commits immediately, and a partially failed load is completed by rerunning it.
        """
        yield

    def create_tables(self) -> None:
        """Create any missing tables, dimensions before the fact table. Existing tables are unchanged."""
        for tables in (DIMENSIONS, [FACT_ORDER]):
            run_concurrently(
                self.spark,
                self.create,
                [table for table in tables if not self.exists(table)],
            )

    def create_views(self) -> None:
        """Register the current state of each table as a temporary view under its unqualified name."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def row_counts(self) -> dict[Table, int]:
        return run_concurrently(
            self.spark, lambda table: self.read(table).count(), TABLES
        )


class ParquetWarehouse(Warehouse):
    """A warehouse backed by immutable Parquet files.

    Batch 0 holds a table's initial rows, and each insert appends a batch. Updates are appended to a
    separate table, `updates/<name>`, and merged on read. Writes are therefore atomic, and their cost
    scales with the rows changed. The `compaction` module compacts the resulting small files.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._commits = folder / "commits"
        self._open_commit: str | None = None

    @classmethod
    def copy_of(
        cls, source: Star, folder: Folder, tables: Sequence[Table] = TABLES
    ) -> ParquetWarehouse:
        """Create a warehouse seeded with the rows of `source`. Tables already in `folder` are kept."""
        warehouse = cls(folder)
        run_concurrently(
            folder.spark,
            lambda table: warehouse.inserts(table).write(source.read(table), 0),
            tables,
        )
        return warehouse

    def inserts(self, table: Table) -> BatchTable:
        return BatchTable(self.folder / table.name, table.schema, self._commits)

    def updates(self, table: Table) -> BatchTable:
        return BatchTable(self.folder / "updates" / table.name, table.schema)

    def exists(self, table: Table) -> bool:
        return bool(self.inserts(table).batches())

    def create(self, table: Table) -> None:
        self.inserts(table).write(create_literal_df(self.spark, [], table.schema), 0)

    def read(self, table: Table) -> DataFrame:
        if not self.exists(table):
            raise FileNotFoundError(f"{self.folder.path} has no table {table.name}")
        inserts_df = self.inserts(table).read()
        update_log = self.updates(table)
        return (
            apply_updates(inserts_df, update_log.read(), table)
            if update_log.batches()
            else inserts_df
        ).drop(BATCH)

    def read_marking_new(self, table: Table) -> DataFrame:
        """Read the inserted rows without applying updates. `is_new` flags rows added after the initial batch."""
        return (
            self.inserts(table)
            .read()
            .select(*table.columns, (col(BATCH) > 0).alias("is_new"))
        )

    def insert(self, table: Table, df: DataFrame) -> None:
        self.inserts(table).append(df, self._open_commit, self.running_load)

    @contextmanager
    def all_or_nothing(self, commit_name: str) -> Iterator[None]:
        self._open_commit = commit_name
        try:
            yield
            self._commits.mark(commit_name)
        finally:
            self._open_commit = None

    def update(self, table: Table, df: DataFrame) -> int:
        """Replace the existing rows that match `df` on the primary key, and return the update's batch number."""
        return self.updates(table).append(df, author=self.running_load)

    def describe(self) -> DataFrame:
        """Return one row per column with the type, maximum length and primary key flag stored in the table's files."""
        schemas = run_concurrently(
            self.spark, lambda table: self.inserts(table).recorded_schema(), TABLES
        )
        columns = [
            (
                table.name,
                column.name,
                ordinal,
                column.dataType.simpleString(),
                column.metadata.get("max_length"),
                column.metadata.get("primary_key", False),
                row_count,
            )
            for table, row_count in self.row_counts().items()
            for ordinal, column in enumerate(schemas[table], start=1)
        ]
        return create_literal_df(
            self.spark,
            columns,
            "table_name string, column_name string, ordinal int, data_type string, "
            "max_length int, is_primary_key boolean, table_rows long",
        )


def apply_updates(
    inserts_df: DataFrame, updates_df: DataFrame, table: Table
) -> DataFrame:
    """Replace each inserted row with its latest update, if any, matching on the primary key."""
    key = table.primary_key
    changed_keys_df = updates_df.select(key)
    if is_broadcastable(changed_keys_df):
        unchanged_df = inserts_df.join(changed_keys_df, key, "left_anti")
    else:
        unchanged_df = unpack_id_columns(
            packed(inserts_df).join(packed(changed_keys_df), key, "left_anti"),
            inserts_df,
        ).to(inserts_df.schema)
    return unchanged_df.unionByName(keep_last(updates_df, key, by=BATCH))
