"""Folder and staging table helpers for any file system that Spark supports."""

from __future__ import annotations

from dataclasses import dataclass
from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
# Pin Spark's defaults in case the cluster overrides them: write success markers and overwrite the whole folder.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "STATIC",
}
# The data is mostly hex IDs, which zstd nearly halves and Spark's default codec barely compresses.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class Folder:
    """A path or URI bound to the SparkSession that reads and writes it. The folder may not exist yet."""

    spark: SparkSession
    location: str | PathLike

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def path(self) -> str:
        return fspath(self.location).rstrip("/")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    @property
    def codec(self) -> str:
        """The Parquet compression codec configured on the session, defaulting to zstd."""
        return self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the folder's Parquet files. Passing `schema` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer that compresses with `codec`."""
        return df.write.format("parquet").options(
            **WRITE_OPTIONS, compression=self.codec
        )

    def write(self, df: DataFrame, *partition_by: str, replace: bool = False) -> None:
        writer = self.writer(df).partitionBy(*partition_by)
        writer.parquet(self.path, mode="overwrite" if replace else "errorifexists")

    def save(
        self, df: DataFrame, *partition_by: str, replace: bool = False
    ) -> DataFrame:
        """Write `df` as Parquet and read it back, truncating its lineage."""
        self.write(df, *partition_by, replace=replace)
        return self.read(df.schema)

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_complete(self) -> bool:
        """Return whether the folder has the success marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def partitions(self, column: str, marker: str = SUCCESS_MARKER) -> list[str]:
        """Return the sorted values of the `column=value` partitions that contain the marker file."""
        return sorted(value for value, _ in self.markers(column, marker))

    def markers(self, column: str, pattern: str) -> list[tuple[str, str]]:
        """Return (partition value, file name) for each file matching the glob in a `column=value` partition."""
        file_system, glob = (self / f"{column}=*" / pattern)._hadoop()
        paths = (
            status.getPath().toString().split("/")
            for status in file_system.globStatus(glob) or []
        )
        return [(subfolder.partition("=")[2], name) for *_, subfolder, name in paths]

    def create(self) -> Folder:
        file_system, path = self._hadoop()
        file_system.mkdirs(path)
        return self

    def mark(self, marker: str) -> None:
        file_system, path = (self / marker)._hadoop()
        file_system.create(path).close()

    def move_to(self, target: Folder) -> None:
        file_system, path = self._hadoop()
        if not file_system.rename(path, target._hadoop()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _hadoop(self):
        sc = self.spark.sparkContext
        # With dotted access, Py4J would search the whole classpath for each part of the name.
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class StagingTables:
    """The staging tables of one run. Only tables written by this instance are dropped."""

    def __init__(self, parent: Folder):
        self._parent = parent
        self._written: list[Folder] = []

    def __enter__(self) -> StagingTables:
        return self

    def __exit__(self, *exc_info) -> None:
        self.drop()

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` to the named staging table, overwriting any existing one, and read it back."""
        staging_folder = self._parent / f"stage_{name}"
        staged_df = staging_folder.save(df, *partition_by, replace=True)
        self._written.append(staging_folder)
        return staged_df

    def write_counting(
        self, name: str, df: DataFrame, **conditions: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like `write`, but also return the row count for each condition, observed during the write."""
        observation = Observation()
        staged_df = self.write(
            name,
            df.observe(
                observation,
                *(
                    count_if(condition).alias(metric)
                    for metric, condition in conditions.items()
                ),
            ),
        )
        return staged_df, observation.get

    def drop(self) -> None:
        while self._written:
            file_system, path = self._written.pop()._hadoop()
            file_system.delete(path, True)

    def drop_at_exit(self) -> None:
        """Defer cleanup until the application exits, so lazy DataFrames can still read the staging tables."""
        while self._written:
            file_system, path = self._written.pop()._hadoop()
            file_system.deleteOnExit(path)
