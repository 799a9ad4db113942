"""Distributed reading and writing of plain and gzipped WARC archives. Each archive is read by many tasks in parallel.

A task that starts in the middle of a file can't distinguish a real record from one embedded in a payload, so record
boundaries are verified as a chain. Each task lists the candidate records in its split with their successors' offsets.
Pointer jumping then follows these links from the start of the file, first within each split and then across splits.
Only records on that chain are read.
"""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import iter_text_bytes
from orderloom.llm.columns import utf8_bytes
from orderloom.llm.shared_files import resolve_filesystem
from orderloom.llm.warc_format import BLANK_LINE, GZIP_WINDOW_BITS, Split, open_split
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.folder import SUCCESS_MARKER, Folder
from orderloom.storage.scratch import materialize

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 8 << 20
SPLITS_PER_TASK = 16
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "file string, offset long, headers map<string, string>, payload binary"
RECORD_KEY = ["file", "offset"]


class DamagedArchiveError(ValueError):
    """Raised when an archive's record chain breaks before the end of the file."""


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    compress: bool = False,
) -> None:
    """Write one record per row to a new folder, one archive per task, using `html_col` (string or binary) as payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: all rows with the smallest id are written as
    responses, and the rest as revisits that refer to them. A null id counts as the smallest only if there is no
    other. A null payload is written as empty, a null id or URL omits its header field, and line breaks in a URL are
    percent-encoded. Other columns are ignored, and empty input produces no records.

    With `compress`, the archives are `.warc.gz` files in which each record is compressed separately.
    """
    pages = pages.select(
        col(page_id_col).alias("page_id"),
        col(url_col).alias("url"),
        utf8_bytes(html_col).alias("payload"),
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    duplicate_digests = materialize(
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = enrich(
        pages, Lookup(duplicate_digests, "digest"), spread_by="page_id"
    ).select(_format_record(captured_at))
    if compress:
        _write_compressed(records, folder)
    else:
        # The text writer appends the two CRLFs that terminate a record, and commits only output of successful tasks.
        lines = records.select(col("record").cast("string"))
        lines.write.text(folder.path, compression="none", lineSep=BLANK_LINE.decode())


def read_records(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the records in a file, folder or glob as `file`, `offset`, `headers` (with lowercase keys) and `payload`.

    Files may be plain or gzipped per record, regardless of extension. If a file is truncated, gzipped as a whole or
    otherwise malformed, DamagedArchiveError is raised. With `strict=False`, the records before the corruption are
    returned instead. Records may be of any size, and empty files are skipped.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    files = materialize(
        files.select(col("_metadata.file_path").alias("file"), "length")
    )
    splits_per_file = ceil(col("length") / split_bytes)
    total_splits, max_splits = (
        count or 0
        for count in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_splits // SPLITS_PER_TASK
    )

    def list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, _, split in _open_splits(batches, split_bytes):
            links = [(frame.offset, frame.successor) for frame in split.candidates()]
            offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
            targets = _find_chain_ends(offsets, successors)
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(offsets)),
                    "offset": offsets,
                    "target": targets,
                }
            )

    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, entry_offset, split in _open_splits(batches, split_bytes):
            for records in _iter_record_batches(file, split, entry_offset):
                yield pa.record_batch(list(zip(*records)), schema)

    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select("file", explode(split_offsets).alias("offset")).repartition(
        num_partitions
    )
    candidates = materialize(
        splits.mapInArrow(list_candidates, "file string, offset long, target long")
    )
    entry_points = _filter_reachable_candidates(candidates, max_splits)
    if strict:
        _validate_archives_complete(files, entry_points)
    return (
        entry_points.select(*RECORD_KEY)
        .repartition(num_partitions)
        .mapInArrow(read_splits, RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url` per response or revisit.

    Size and SHA-256 are computed from the response payloads. A revisit inherits them from the response it references,
    whose page id is `refers_to`; all three are null if that response is missing from `records`.
    """
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    record_metadata = materialize(
        records.where(headers["warc-type"].isin("response", "revisit")).select(
            headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            headers["warc-target-uri"].alias("url"),
        )
    )
    responses = record_metadata.where(~is_revisit)
    original = F.min(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("original")
    originals = (
        responses.groupBy("response_id")
        .agg(original)
        .select("response_id", "original.*")
    )
    revisits = record_metadata.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = enrich(
        revisits, Lookup(originals, "response_id"), spread_by="page_id"
    )
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _format_record(captured_at: datetime) -> Column:
    """Serialize a page as a WARC record, without the terminating CRLFs."""

    def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        lines = (
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    def build_record_id(page_id_col: str) -> Column:
        id_hash = md5(concat_ws(":", page_id_col, "digest"))
        return regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = col("copies").isNotNull() & ~col("page_id").eqNullSafe(col("first_id"))
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("first_id")),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(format_header("WARC/1.1", fields), http_header, body).alias("record")


def _write_compressed(records: DataFrame, folder: Folder) -> None:
    """Write each gzipped archive to a hidden file, then rename it by partition id so that retries are idempotent."""
    if folder.exists():
        raise FileExistsError(folder.path)
    uri = folder.create().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_filesystem(uri)
        temp_path = f"{path}/_attempt-{uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SPLIT_BYTES
        ) as archive:
            for batch in batches:
                for record in iter_text_bytes(batch["record"]):
                    archive.write(
                        zlib.compress(record + BLANK_LINE, wbits=GZIP_WINDOW_BITS)
                    )
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"archive": [file_name]})

    records.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "overwrite"
    ).save()
    folder.mark(SUCCESS_MARKER)


def _iter_record_batches(
    file: str, split: Split, entry_offset: int
) -> Iterator[list[tuple]]:
    """Yield a split's records in batches of about `SPLIT_BYTES`, regardless of the split's decompressed size."""
    records, batch_bytes = [], 0
    for frame in split.chain(entry_offset):
        payload = frame.payload()
        records.append((file, frame.offset, frame.fields, payload))
        if (batch_bytes := batch_bytes + len(payload)) >= SPLIT_BYTES:
            yield records
            records, batch_bytes = [], 0
    if records:
        yield records


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, Split]]:
    """Yield each row's file and offset, with a Split from that offset to the next split boundary."""
    for batch in batches:
        for file, offset in zip(batch["file"].to_pylist(), batch["offset"].to_pylist()):
            file_system, path = resolve_filesystem(unquote(file))
            with file_system.open_input_file(path) as input_file:
                yield file, offset, open_split(
                    input_file, offset, split_bytes - offset % split_bytes
                )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find the offset at which each candidate's chain exits its split or breaks."""
    pointers = offsets.searchsorted(successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[pointers] == successors, pointers, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _filter_reachable_candidates(
    candidates: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return each split's first candidate that is reachable from offset 0. Each iteration doubles the jump length."""

    def select_targets(nodes: DataFrame) -> DataFrame:
        return nodes.select("file", col("target").alias("offset")).distinct()

    entry_candidates = candidates.where("offset = 0").union(
        candidates.join(select_targets(candidates), RECORD_KEY, "left_semi")
    )
    nodes = entry_candidates.withColumn("reached", col("offset") == 0)
    for _ in range(max(0, max_chain_length - 1).bit_length()):
        nodes = materialize(nodes)
        jumps = nodes.select(
            "file", col("offset").alias("target"), col("target").alias("beyond")
        )
        nodes = (
            nodes.join(
                select_targets(nodes.where("reached")).withColumn("hit", lit(True)),
                RECORD_KEY,
                "left",
            )
            .join(jumps, ["file", "target"], "left")
            .selectExpr(
                *RECORD_KEY,
                "coalesce(beyond, target) AS target",
                "coalesce(hit, reached) AS reached",
            )
        )
    return materialize(nodes.where("reached"))


def _validate_archives_complete(files: DataFrame, entry_points: DataFrame) -> None:
    chain_ends = files.join(
        entry_points.groupBy("file").agg(F.max("target").alias("end")), "file", "left"
    ).fillna(0)
    if damaged := chain_ends.where("end != length").first():
        raise DamagedArchiveError(
            f"No record starts at byte {damaged.end} of {damaged.file}"
        )
