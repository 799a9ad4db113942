"""Shared streaming job infrastructure: checkpointing, idempotent batch writes and stateful deduplication."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.dedup import keep_first
from orderloom.session import SHUFFLE_PARTITIONS, overriding, shuffle_partitions
from orderloom.storage.folder import Folder, StagingTables
from orderloom.storage.tables import BatchTable

# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs. The checkpoint and tables share a folder, so any process can stop and restart a job."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw source streams into the rows that each micro-batch writes."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark retries the batch after a failure."""

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. `trigger` takes Spark's trigger options, such as `availableNow=True`.

        `state_partitions` is fixed on the first start and defaults to the session's shuffle partition count.
        """
        spark = self.folder.spark
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._stage_and_write)
            .option("checkpointLocation", (self.folder / "progress").path)
        )
        # A query copies the session config on startup, so start queries one at a time.
        with _start_lock:
            settings = {
                name: spark.conf.get(name, default)
                for name, default in STATE_SETTINGS.items()
            }
            settings[SHUFFLE_PARTITIONS] = str(
                state_partitions or shuffle_partitions(spark)
            )
            with overriding(spark, settings):
                return (writer.trigger(**trigger) if trigger else writer).start()

    def stored_once(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a static DataFrame once for reuse across batches and restarts."""
        return BatchTable(self.folder / name, df.schema).write(df, 0)

    def _stage_and_write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging executes the stateful plan exactly once and provides size statistics for downstream joins.
        with StagingTables(self.folder) as staging:
            self.write_batch(staging.write("batch", batch_df), batch_id)


class BatchTimeLog:
    """A log of rows partitioned by the `batch_time` at which they arrived.

    The streaming state tracks when each key was seen, so a batch can look up a key's earlier rows without
    scanning unrelated batches.
    """

    def __init__(self, folder: Folder, schema: str):
        self._table = BatchTable(folder, schema)

    def file(self, df: DataFrame, timestamp: int) -> None:
        self._table.write(df, timestamp)

    def filed_at(self, timestamps: DataFrame) -> DataFrame:
        """Read the batches listed in a single-column DataFrame of timestamps, with the timestamp as `batch`."""
        requested = {timestamp for (timestamp,) in timestamps.distinct().collect()}
        return self._table.read_batches(
            sorted(requested and requested.intersection(self._table.batches()))
        )


def batch_time() -> Column:
    """Return the timestamp that identifies a micro-batch. It is constant within the batch and across retries."""
    return unix_millis(current_timestamp())


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit the first row for each key exactly once. Batches must arrive in `file_pos` order.

    Uses a stateful aggregation because `dropDuplicates` would keep an arbitrary row within a batch and shuffle
    every duplicate of a hot key. A key is new if and only if it was first and last seen in the same batch.
    """
    timestamped = stream.dropna(subset=key).withColumn("now", batch_time())
    first_rows = keep_first(
        timestamped, key, first_seen=F.min("now"), last_seen=F.max("now")
    )
    return first_rows.filter("first_seen = last_seen").select(*stream.columns)
