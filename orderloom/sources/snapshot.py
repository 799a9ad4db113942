"""A point-in-time export of the star schema, for reports and dry-run loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import TABLES, Star, Table
from orderloom.session import run_concurrently
from orderloom.storage.folder import Folder
from orderloom.storage.scratch import new_scratch_folder
from orderloom.storage.warehouse import ParquetWarehouse


class Snapshot:
    """The six star schema tables, stored as `<folder>/stored_<table name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)

    def read(self, table: Table) -> DataFrame:
        return self._table_folder(table).read(table.schema)

    def take(self, star: Star) -> None:
        """Write the current tables of `star` to the snapshot folder, which must not already hold a snapshot."""
        run_concurrently(
            self._folder.spark,
            lambda table: self._table_folder(table).save(star.read(table)),
            TABLES,
        )

    def working_copy(self, tables: Sequence[Table] = TABLES) -> ParquetWarehouse:
        """Copy `tables` to a new, writable warehouse in the session's shared scratch folder."""
        return ParquetWarehouse.copy_of(
            self, new_scratch_folder(self._folder.spark, "warehouse"), tables
        )

    def _table_folder(self, table: Table) -> Folder:
        return self._folder / f"stored_{table.name}.parquet"
