"""Quarantine storage for rejected rows, with their source values and rejection reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import create_literal_df
from orderloom.schema import Table
from orderloom.storage.folder import Folder

LOAD_ID = "load_id"
REPLAYED_MARKER = "_REPLAYED"
COMMON_COLUMNS = "file_pos long, source_key string, reasons string"


class Quarantine:
    """Stores one Parquet partition, `<table>/load_id=<id>`, for each table and load with rejected rows."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def write(self, table: Table, load_id: str, rejected_df: DataFrame) -> None:
        """Write a load's rejected rows, unless an earlier attempt of that load already completed the write."""
        partition = self._partition(table, load_id)
        if not partition.is_complete():
            partition.save(rejected_df, replace=True)

    def not_yet_open(self, table: Table, rejected_df: DataFrame) -> DataFrame:
        """Return the rejected rows not already pending replay, matching on values and reasons but not position."""
        if not self.open_loads(table):
            return rejected_df
        join_key = struct(*rejected_df.drop(POSITION_COLUMN).columns)
        pending_df = (
            self.read(table, schema=rejected_df.schema.toDDL())
            .select(join_key.alias("waiting"))
            .distinct()
        )
        return rejected_df.join(pending_df, join_key == col("waiting"), "left_anti")

    def unreadable_records(self, load_id: str) -> Folder:
        """Return the folder where a load stores its malformed source records, if any."""
        return self._folder / "unreadable_records" / f"{LOAD_ID}={load_id}"

    def loads(self, table: Table) -> list[str]:
        """Return the IDs of all loads that have rejected rows for the table."""
        return (self._folder / table.name).partitions(LOAD_ID)

    def open_loads(self, table: Table) -> list[str]:
        """Return the IDs of loads whose rejected rows are still pending replay."""
        replayed_ids = set(
            (self._folder / table.name).partitions(LOAD_ID, REPLAYED_MARKER)
        )
        return [load_id for load_id in self.loads(table) if load_id not in replayed_ids]

    def read(
        self,
        table: Table,
        load_ids: Sequence[str] | None = None,
        schema: str | None = None,
    ) -> DataFrame:
        """Read the rejected rows of `load_ids` (default: all open loads), limited to the columns of `schema` if given."""
        spark = self._folder.spark
        load_ids = self.open_loads(table) if load_ids is None else load_ids
        if not load_ids:
            return create_literal_df(spark, [], schema or COMMON_COLUMNS)
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(
            *(self._partition(table, load_id).path for load_id in load_ids)
        )

    def close(self, table: Table, load_id: str) -> None:
        """Mark a load's rows as replayed. Call this once every row has been inserted or quarantined again."""
        self._partition(table, load_id).mark(REPLAYED_MARKER)

    def _partition(self, table: Table, load_id: str) -> Folder:
        return self._folder / table.name / f"{LOAD_ID}={load_id}"
