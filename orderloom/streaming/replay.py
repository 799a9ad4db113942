"""Replay stored source rows through a streaming job to rebuild its tables or test its recovery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.sizing import partitions_for
from orderloom.storage.folder import Folder
from orderloom.streaming.job import StreamJob


def replay(
    job: StreamJob, *sources: DataFrame, arrival_order: Sequence[int] = (0, 1, 2)
) -> None:
    """Split the sources into `file_pos` ranges and stream them to a new job in `arrival_order`.

    The job processes each range as one batch and then stops, so the next range restarts it from its checkpoint.
    """
    feeds = [
        _ReplayFeed(df, job.folder / f"replay_{index}", len(arrival_order))
        for index, df in enumerate(sources)
    ]
    num_partitions = max(map(partitions_for, sources))
    for part_id in arrival_order:
        for feed in feeds:
            feed.deliver(part_id)
        streams = [feed.stream() for feed in feeds]
        job.start(
            *streams, state_partitions=num_partitions, availableNow=True
        ).awaitTermination()


class _ReplayFeed:
    """Splits a source into parts and moves them one at a time into a file stream's input folder."""

    def __init__(self, df: DataFrame, folder: Folder, num_parts: int):
        self._schema = df.schema
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        boundaries = df.approxQuantile(
            POSITION_COLUMN, [index / num_parts for index in range(1, num_parts)], 0.01
        )
        part_id = sum(
            (
                (col(POSITION_COLUMN) > int(boundary)).cast("int")
                for boundary in boundaries
            ),
            lit(0),
        )
        self._waiting.save(df.withColumn("part", part_id), "part")
        self._inbox.create()

    def deliver(self, part_id: int) -> None:
        part_folder = self._waiting / f"part={part_id}"
        if part_folder.exists():
            part_folder.move_to(self._inbox / f"part-{part_id}")

    def stream(self) -> DataFrame:
        return self._inbox.spark.readStream.schema(self._schema).parquet(
            self._inbox.path, recursiveFileLookup=True
        )
