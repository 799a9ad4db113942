"""Materialize DataFrames bucketed by a join key, so later joins on that key don't shuffle them."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.sizing import partitions_for
from orderloom.storage.folder import Folder

BUCKETS = "buckets"


def materialize_bucketed(df: DataFrame, bucket_key: str, folder: Folder) -> DataFrame:
    """Write `df` as a bucketed table in `folder` and read it back. Skip the write if an earlier run completed it."""
    spark = folder.spark
    if not folder.partitions(BUCKETS):
        num_buckets = partitions_for(df)
        temp_folder = folder / f"attempt-{uuid4().hex}"
        with _temporary_external_table(spark) as table_name:
            temp_folder.writer(df.repartition(num_buckets, bucket_key)).bucketBy(
                num_buckets, bucket_key
            ).saveAsTable(table_name, path=temp_folder.uri)
        temp_folder.move_to(folder / f"{BUCKETS}={num_buckets}")
    num_buckets = folder.partitions(BUCKETS)[0]
    with _temporary_external_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)})
            USING parquet CLUSTERED BY (`{bucket_key}`) INTO {num_buckets} BUCKETS LOCATION {{path}}""",
            path=(folder / f"{BUCKETS}={num_buckets}").uri,
        )
        return spark.table(table_name)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"bucketed_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
