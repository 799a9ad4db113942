"""Tests for reading and writing WARC files. All archives, including the corrupt ones, are synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from orderloom.llm.warc import (
    DamagedArchiveError,
    index_pages,
    read_records,
    write_archives,
)
from orderloom.llm.warc_format import open_split
from orderloom.operators.frames import create_literal_df
from tests.support import sort_rows

NOON = datetime(2020, 1, 2, 12, tzinfo=UTC)


def record(payload: bytes, length: int | None = None, more: bytes = b"") -> bytes:
    content_length = len(payload) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (more, content_length, payload)
    )


@pytest.mark.parametrize("split_bytes", [37, 400, 1 << 20])
def test_reads_only_top_level_records_for_any_split_size(spark, tmp_path, split_bytes):
    payloads = [
        b"",
        record(b"quoted") * 30,
        b"WARC/1.0\r\n" * 50,
        b"ends where its host does: " + record(b"quoted")[:-4],
        record(b"", length=10**15),
        bytes(range(256)) * 4,
    ]
    records = [record(payload) for payload in payloads] + [
        record(b"last", more=b"Note: " + b"x" * 5000 + b"\r\n y\r\n")
    ]
    (tmp_path / "a [1] %20.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc").write_bytes(record(b"alone"))
    (tmp_path / "empty.warc").touch()

    actual_df = read_records(spark, str(tmp_path), split_bytes).selectExpr(
        "offset", "payload", "length(headers.note)"
    )
    offsets = [sum(map(len, records[:i])) for i in range(len(records))]
    expected = [
        (0, b"alone", None),
        *zip(offsets, payloads, [None] * 6),
        (offsets[-1], b"last", 5002),
    ]
    assert sort_rows(actual_df) == sort_rows(expected)


def test_truncated_record_raises_in_strict_mode_and_stops_reading_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"quoted") + b"and more")[:-9]
    )
    with pytest.raises(
        DamagedArchiveError, match=f"byte {len(record(b'whole'))} of .*cut.warc"
    ):
        read_records(spark, str(tmp_path))
    assert sort_rows(
        read_records(spark, str(tmp_path), strict=False).select("payload")
    ) == [(b"whole",)]


def test_round_trip_deduplicates_payloads(spark, folder, as_if_huge):
    payload = record(b"\xff\x00" * 60)
    rows = [
        (2, "http://a/\r\nContent-Length: 0", payload),
        (1, None, payload),
        (None, "http://é/", payload),
        (3, "", None),
    ]
    pages_df = create_literal_df(spark, rows, "page_id long, url string, html binary")
    write_archives(pages_df.selectExpr("*", "0 AS digest"), folder, NOON)

    archive_bytes = b"".join(
        file.read_bytes() for file in Path(folder.path).glob("part-*")
    )
    assert (
        archive_bytes.count(payload) == 1
        and archive_bytes.count(b"WARC-Date: 2020-01-02T12:00:00Z\r\n") == 4
    )
    records_df = read_records(spark, folder.path)
    assert sort_rows(records_df.select("payload")) == [
        (b"",),
        (b"",),
        (b"",),
        (payload,),
    ]
    assert sort_rows(index_pages(records_df).drop("payload_digest")) == [
        (None, len(payload), "revisit", 1, "http://é/"),
        (1, len(payload), "response", None, None),
        (2, len(payload), "revisit", 1, "http://a/%0D%0AContent-Length: 0"),
        (3, 0, "response", None, ""),
    ]


@pytest.mark.parametrize("split_bytes", [20_000, 1 << 20])
def test_reads_only_top_level_gzip_members(spark, tmp_path, split_bytes):
    nested_gzip = (
        gzip.compress(record(b"quoted")) * 400
        + gzip.compress(b"no record at all")
        + b"\x1f\x8b\x08" * 9
    )
    payloads = [
        b"",
        nested_gzip,
        Random(0).randbytes(40_000),
        b"x" * (9 << 20),
        b"last",
    ]
    members = [
        gzip.compress(record(payload), compresslevel=0 if payload is nested_gzip else 6)
        for payload in payloads
    ]
    assert nested_gzip in members[1]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "plain.warc").write_bytes(record(members[0]))

    actual_df = read_records(spark, str(tmp_path), split_bytes).select(
        "offset", "payload"
    )
    offsets = [sum(map(len, members[:i])) for i in range(len(members))]
    assert sort_rows(actual_df) == sort_rows([(0, members[0]), *zip(offsets, payloads)])


@pytest.mark.parametrize(
    "member",
    [
        gzip.compress(record(b"cut short"))[:-1],
        gzip.compress(record(b"altered"), compresslevel=0).replace(
            b"altered", b"ALTERED"
        ),
        gzip.compress(record(b"one") + record(b"two")),
        gzip.compress(record(b"too little", length=99)),
        gzip.compress(b""),
    ],
    ids=["cut_short", "bad_checksum", "two_records", "part_of_a_record", "empty"],
)
def test_gzip_member_must_contain_exactly_one_valid_record(member):
    valid_member = gzip.compress(record(b"whole"))
    split = open_split(pa.BufferReader(valid_member + member), 0, 1000)
    assert [(frame.successor, frame.payload()) for frame in split.candidates()] == [
        (len(valid_member), b"whole")
    ]


def test_gzip_member_belongs_to_one_split_for_any_split_size():
    member = gzip.compress(record(b"whole"))
    file = pa.BufferReader(member * 3)
    for split_bytes in range(1, file.size()):
        splits = (
            open_split(file, start, split_bytes)
            for start in range(0, file.size(), split_bytes)
        )
        assert [frame.offset for split in splits for frame in split.candidates()] == [
            0,
            len(member),
            2 * len(member),
        ]


def test_compressed_archives_match_uncompressed_content(spark, folder):
    rows = [(1, "http://a/", "é" * 5000), (2, None, "é" * 5000), (3, "", None)]
    pages_df = create_literal_df(spark, rows, "page_id long, url string, html string")
    write_archives(pages_df, folder / "plain", NOON)
    write_archives(pages_df, folder / "small", NOON, compress=True)

    uncompressed, compressed = (
        b"".join(file.read_bytes() for file in sorted(Path(folder.path).glob(pattern)))
        for pattern in ("plain/part-*", "small/part-*.warc.gz")
    )
    assert (
        gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 5
    )
    index_df = index_pages(read_records(spark, (folder / "small").path)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert sort_rows(index_df) == [(1, 10_000, None), (2, 10_000, 1), (3, 0, None)]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, folder / "small", NOON, compress=True)
