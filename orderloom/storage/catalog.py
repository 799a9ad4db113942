"""The star schema as bucketed tables in Spark's catalog, for a warehouse much larger than its extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from orderloom.operators.frames import packed, unpack_id_columns
from orderloom.operators.joins import BUCKETED
from orderloom.schema import Field, Table
from orderloom.storage.folder import SUCCESS_MARKER, Folder
from orderloom.storage.warehouse import Warehouse


class CatalogWarehouse(Warehouse):
    """A warehouse stored in `folder` and queryable through `spark.sql` as `<database>.<table>`.

    Each table is bucketed by its merge key, so looking up existing rows shuffles only the extract's keys,
    never the warehouse. `buckets` applies only to a new folder; an existing one keeps its bucket count.
    Spark enforces maximum lengths through VARCHAR types, and keys are recorded as table properties.
    """

    def __init__(self, folder: Folder, database: str, buckets: int):
        super().__init__(folder)
        self._database = database
        self._layout = folder / "layout"
        stored_bucket_counts = self._layout.partitions("buckets")
        self._buckets = (
            int(stored_bucket_counts[0]) if stored_bucket_counts else buckets
        )

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def create_tables(self) -> None:
        (self._layout / f"buckets={self._buckets}").mark(SUCCESS_MARKER)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION {{path}}",
            path=self.folder.uri,
        )
        super().create_tables()

    def create(self, table: Table) -> None:
        properties = {"primary_key": table.primary_key, "merge_key": table.merge_key}
        properties |= {
            f"references.{field.name}": field.references.name
            for field in table.foreign_keys
        }
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name(table)} ({", ".join(map(_column_ddl, table.fields))})
            USING parquet OPTIONS (compression {self.folder.codec!r})
            CLUSTERED BY ({table.merge_key}) SORTED BY ({table.merge_key}) INTO {self._buckets} BUCKETS
            LOCATION {{path}}
            TBLPROPERTIES ({", ".join(f"{name!r} = {value!r}" for name, value in properties.items())})""",
            path=(self.folder / table.name).create().uri,
        )

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self._name(table)).withMetadata(
            table.merge_key, {BUCKETED: True}
        )

    def insert(self, table: Table, df: DataFrame) -> None:
        # Repartition by bucket ID to write one file per bucket rather than one per task per bucket.
        with_bucket_df = df.withColumn(
            "_bucket", pmod(F.hash(table.merge_key), lit(self._buckets))
        )
        repartitioned_df = packed(with_bucket_df).repartitionById(
            self._buckets, "_bucket"
        )
        unpack_id_columns(repartitioned_df.drop("_bucket"), df).write.insertInto(
            self._name(table)
        )

    def _name(self, table: Table) -> str:
        return f"`{self._database}`.{table.name}"


def _column_ddl(field: Field) -> str:
    return (
        f"{field.name} VARCHAR({field.width})"
        if field.width
        else f"{field.name} {field.data_type.simpleString()}"
    )
