"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A *window* is a substring of `length` bytes within one document. A single suffix array over the whole corpus would
have to be built in one task, so the corpus is sharded such that identical windows are always co-located:

1. Assign each window an anchor (`anchors`). Windows with a unique anchor can't be duplicates and are filtered out.
2. Assign each remaining anchor a partition key (`home`). Anchors of a duplicated passage share a key, so the
   passage is shuffled in one piece.
3. Deduplicate identical passages and partition the rest into shards by that key.
4. Build each shard's suffix and longest common prefix (LCP) arrays by external induced sorting (`induced_sort`).
   Identical windows are adjacent in the suffix array, and the earliest is reported as the first occurrence.
5. Mark all other candidate windows as duplicates.

Hashes are used only for partitioning. Windows are compared for equality byte by byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from orderloom.llm.anchors import iter_anchor_runs
from orderloom.llm.arrays import to_byte_buffers, concat_ranges, split_text_batches
from orderloom.llm.columns import DOCUMENT_KEY, document_key, utf8_bytes, row_struct
from orderloom.llm.external import AppendOnlyArray, Workspace
from orderloom.llm.induced_sort import sort_suffixes
from orderloom.llm.shared_files import to_local_path
from orderloom.operators.frames import explode_records
from orderloom.operators.joins import Lookup, enrich
from orderloom.session import overriding
from orderloom.storage.folder import StagingTables
from orderloom.storage.scratch import materialize, new_scratch_folder

MIN_LENGTH = 100
# Maximum windows per passage. Bounds row size and lets long duplicates of slightly different length share most rows.
PASSAGE_WINDOWS = 2048
# A partition key (`home`) corresponds to one 2^16-byte range of one document.
ANCHOR_BUCKET_BITS = 16
# Each step is materialized, so its shuffle files can be deleted afterwards.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
RANGE_SCHEMA = "document long, version long, start int, stop int"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and spill settings. These do not affect the results."""

    shard_bytes: int = 4 << 20
    """Target average shard size."""
    common_anchor: int = 256
    """Anchors above this count get their own partition key, to avoid skew from large groups of near duplicates."""
    crowded_home_bytes: int = 256 << 20
    """Partition keys with more distinct text than this are treated as skewed and repartitioned by window."""
    spill_folder: str | None = None
    """Mounted folder for shard data that spills to disk. Defaults to the shared folder, if that is
    mounted. If neither is available, shards are sorted in memory."""


def find_duplicate_spans(
    docs: DataFrame,
    length: int = MIN_LENGTH,
    sharding: ShardingConfig = ShardingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the duplicate `spans` as byte ranges, and the `kept` bytes for each row.

    A byte is removed if a window covering it also occurs earlier, either in a document with a smaller id or at a
    lower offset in the same document. Windows may overlap and are matched against the original input. Null text
    is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows with
    the same id and text count as one document and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    spans_df = _with_spans(
        docs, col(id_col).alias("doc_id"), length, sharding, id_col, text_col
    )
    return spans_df.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _bytes_outside_spans(col("spans")),
    )


def drop_duplicate_spans(
    docs: DataFrame,
    length: int = MIN_LENGTH,
    sharding: ShardingConfig = ShardingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each row's text, preserving all columns.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Rows whose entire text is
    removed are dropped. Null and empty texts are left unchanged.
    """

    def is_continuation_byte(offset: Column) -> Column:
        return substring("text", offset + 1, 1).between(b"\x80", b"\xbf")

    def find_char_boundary(offset: Column, direction: int) -> Column:
        offsets = [offset + direction * step for step in range(4)]
        return coalesce(
            *(when(~is_continuation_byte(pos), pos) for pos in offsets), offset
        )

    def trim_to_char_boundaries(span: Column) -> Column:
        return struct(
            find_char_boundary(span.start, 1).alias("start"),
            find_char_boundary(span.stop, -1).alias("stop"),
        )

    spans = F.filter(
        transform("spans", trim_to_char_boundaries), lambda span: span.start < span.stop
    )
    spans_df = _with_spans(docs, row_struct(), length, sharding, id_col, text_col)
    remaining_df = spans_df.filter(
        ~exists("spans", lambda span: span.stop - span.start == F.length("text"))
    )
    deduplicated_df = remaining_df.withColumn("spans", spans).select(
        "row", _bytes_outside_spans(col("spans"))
    )
    deduplicated_text = when(
        col("row")[text_col].isNotNull(), col("kept").cast("string")
    )
    return deduplicated_df.select(
        col("row").withField(text_col, deduplicated_text).alias("row")
    ).select("row.*")


def _with_spans(
    docs: DataFrame,
    passthrough: Column,
    length: int,
    sharding: ShardingConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if length < 1:
        raise ValueError("A window must be at least one byte long")
    texts = docs.select(
        passthrough, *document_key(id_col, text_col), utf8_bytes(text_col).alias("text")
    )
    spans = _compute_duplicate_spans(
        texts.select(*DOCUMENT_KEY, "text"), length, sharding
    )
    return texts.join(spans, DOCUMENT_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _bytes_outside_spans(spans: Column) -> Column:
    """Concatenate the bytes of `text` that are not covered by any span."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length("text"))
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substring("text", start + 1, stop - start).cast("string"),
    )
    return array_join(parts, "").cast("binary").alias("kept")


def _compute_duplicate_spans(
    texts: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    spark = texts.sparkSession
    folder = new_scratch_folder(spark, "repeats").create()
    workspace = Workspace(sharding.spill_folder or to_local_path(folder.uri))

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _Shard(batches, length, workspace).first_occurrences()

    with StagingTables(folder) as staging, overriding(spark, SHUFFLE_CLEANUP_CONF):
        with StagingTables(folder) as anchor_staging:
            routes = staging.write(
                "routes", _route_passages(texts, length, sharding, anchor_staging)
            )
        routed_df = texts.join(routes, DOCUMENT_KEY).select(
            *DOCUMENT_KEY, "text", inline("passages")
        )
        start = col("start")
        size = col("stop") - col("start") + length - 1
        passages = staging.write(
            "passages",
            _deduplicate_passages(
                routed_df.withColumn("text", substring("text", start + 1, size))
            ),
        )
        first_occurrences = _shard_passages(passages, length, sharding).mapInArrow(
            find_first_occurrences, RANGE_SCHEMA
        )
        return materialize(
            _build_removal_spans(
                routes.select(*DOCUMENT_KEY, inline("passages")),
                first_occurrences,
                length,
            )
        )


def _route_passages(
    texts: DataFrame, length: int, sharding: ShardingConfig, staging: StagingTables
) -> DataFrame:
    """Return each document's candidate duplicate `passages`, as ranges of window starts with a partition key."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            if blocks := list(
                iter_anchor_runs(*to_byte_buffers(batch["text"]), length)
            ):
                row, start, stop, anchor, count = map(np.concatenate, zip(*blocks))
                columns = start.astype(np.int32), stop.astype(np.int32), anchor, count
                keys = batch.select(DOCUMENT_KEY).take(row).columns
                yield pa.record_batch(
                    [*keys, *columns],
                    [*DOCUMENT_KEY, "start", "stop", "anchor", "count"],
                )

    anchors = staging.write(
        "anchors",
        texts.mapInArrow(find_anchors, f"{RANGE_SCHEMA}, anchor long, count long"),
    )
    bucket = F.hash("document", shiftright("start", ANCHOR_BUCKET_BITS))
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("count").alias("count"), F.min(bucket).alias("home")
    )
    partition_key = when(
        col("count") > sharding.common_anchor, F.hash("anchor")
    ).otherwise(col("home"))
    partition_lookup = staging.write(
        "homes",
        anchor_counts.filter("count > 1").select("anchor", partition_key.alias("home")),
    )

    runs = enrich(
        anchors, Lookup(partition_lookup, "anchor"), spread_by="document"
    ).dropna(subset="home")
    merged_runs = _merge_ranges(
        runs.select(*DOCUMENT_KEY, "start", "stop", "home").distinct(), "home"
    )
    chunks = merged_runs.withColumn(
        "start", explode(sequence("start", col("stop") - 1, lit(PASSAGE_WINDOWS)))
    )
    passage = struct(
        "start", least("stop", col("start") + PASSAGE_WINDOWS).alias("stop"), "home"
    )
    return chunks.groupBy(*DOCUMENT_KEY).agg(collect_list(passage).alias("passages"))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the earliest copy of each passage, since later copies cannot contain a first occurrence."""
    origin = F.min(struct(*DOCUMENT_KEY, "start")).alias("origin")
    return (
        passages.groupBy("home", "text").agg(origin).select("home", "text", "origin.*")
    )


def _shard_passages(
    passages: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Repartition passages into one shard per partition, sorted by document key and offset."""
    sizes = passages.groupBy("home").agg(F.sum(F.length("text")).alias("bytes"))
    is_skewed = col("bytes") > sharding.crowded_home_bytes
    total_bytes, skewed_bytes = (
        n or 0
        for n in sizes.agg(F.sum("bytes"), F.sum(when(is_skewed, col("bytes")))).first()
    )
    if skewed_bytes:
        flagged_df = enrich(
            passages,
            Lookup(materialize(sizes.filter(is_skewed)), "home"),
            spread_by="document",
        )
        windows = (
            flagged_df.filter(is_skewed)
            .withColumn("skip", explode(sequence(lit(0), F.length("text") - length)))
            .withColumns(
                {
                    "start": expr("start + skip"),
                    "text": substring("text", col("skip") + 1, length),
                }
            )
            .withColumn("home", F.hash("text"))
        )
        passages = (
            flagged_df.filter(col("bytes").isNull())
            .drop("bytes")
            .unionByName(materialize(_deduplicate_passages(windows)))
        )
        total_bytes = passages.agg(F.sum(F.length("text"))).first()[0]
    num_shards = max(
        passages.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // sharding.shard_bytes),
    )
    return passages.repartition(num_shards, "home").sortWithinPartitions(
        *DOCUMENT_KEY, "start"
    )


class _Shard:
    """Passages concatenated in corpus order, so the leftmost copy of a window is its first occurrence."""

    def __init__(
        self, batches: Iterator[pa.RecordBatch], length: int, workspace: Workspace
    ):
        self._length, self._workspace = length, workspace
        text = AppendOnlyArray(workspace, np.uint8)
        is_window = AppendOnlyArray(workspace, bool)
        origins = {
            name: AppendOnlyArray(workspace, np.int64)
            for name in (*DOCUMENT_KEY, "start", "position")
        }
        for batch in split_text_batches(batches):
            data, offsets = to_byte_buffers(batch["text"])
            # Delimit passages with a separator byte that is never a window start.
            data = np.insert(data, offsets[1:], 255)
            positions = offsets[:-1] + np.arange(len(batch))
            flags = np.zeros(len(data), bool)
            flags[concat_ranges(positions, np.diff(offsets) - length + 1)] = True
            for name, buffer in origins.items():
                buffer.append(
                    len(text) + positions
                    if name == "position"
                    else batch[name].to_numpy()
                )
            text.append(data)
            is_window.append(flags)
        self._text = text.values()
        self._is_window = is_window.values()
        self._origins = {name: buffer.values() for name, buffer in origins.items()}

    def first_occurrences(self) -> Iterator[pa.RecordBatch]:
        """Yield the start offsets of first-occurrence windows, as ranges within their source documents."""
        is_first = self._leftmost_windows()
        for block in self._workspace.blocks(len(self._text)):
            boundaries = (
                np.flatnonzero(np.diff(is_first[block], prepend=False, append=False))
                + block.start
            )
            passage_idx = (
                self._origins["position"].searchsorted(boundaries[::2], "right") - 1
            )
            document, version, start, position = (
                column[passage_idx] for column in self._origins.values()
            )
            starts, stops = (boundaries.reshape(-1, 2).T + start - position).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "document": document,
                    "version": version,
                    "start": starts,
                    "stop": stops,
                }
            )

    def _leftmost_windows(self) -> np.ndarray:
        """Scan the suffix array for runs of identical windows and flag the leftmost position in each run."""
        sentinel = len(self._text)
        suffixes = sort_suffixes(self._text, 256, self._length, self._workspace)
        is_first = self._workspace.zeros(sentinel + 1, bool)
        open_run_min = sentinel
        for block in self._workspace.blocks(sentinel):
            positions = suffixes.positions[block]
            positions = np.append(
                open_run_min, np.where(self._is_window[positions], positions, sentinel)
            )
            run_offsets = np.append(
                0, np.flatnonzero(suffixes.common[block] < self._length) + 1
            )
            leftmost = np.minimum.reduceat(positions, run_offsets)
            is_first[leftmost[:-1]], open_run_min = True, leftmost[-1]
        is_first[open_run_min] = True
        return is_first


def _build_removal_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return each document's `spans`: the byte ranges covered by candidate windows that aren't first occurrences."""

    def to_boundary_events(ranges: DataFrame, depth_col: str) -> DataFrame:
        events = explode_records(
            {"start": col("start"), depth_col: lit(1)},
            {"start": col("stop"), depth_col: lit(-1)},
        )
        return ranges.select(*DOCUMENT_KEY, events)

    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    intervals = (
        to_boundary_events(candidates, "travelled")
        .unionByName(
            to_boundary_events(first_occurrences, "first"), allowMissingColumns=True
        )
        .fillna(0)
        .withColumns(
            {
                depth_col: F.sum(depth_col).over(window_spec)
                for depth_col in ("travelled", "first")
            }
        )
        .withColumn("stop", lead("start").over(window_spec))
    )
    duplicates = intervals.filter("travelled > 0 AND first = 0 AND start < stop")
    spans = _merge_ranges(duplicates.withColumn("stop", col("stop") + length - 1))
    return spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping ranges that share a document key and `group_cols`."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        *group_cols, "start", "stop"
    )
    has_gap = (col("start") > lag("stop").over(window_spec)).cast("int")
    return (
        ranges.withColumn("is_apart", coalesce(has_gap, lit(0)))
        .withColumn(
            "island",
            F.sum("is_apart").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOCUMENT_KEY, *group_cols, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
