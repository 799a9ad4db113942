"""Parsing of WARC records (ISO 28500): a header, a blank line, a block of Content-Length bytes, and two CRLFs.

In a compressed archive, each record is a separate gzip member.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyarrow import BufferReader, NativeFile

MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
MAGIC_BYTES = 10
GZIP_MAGIC = b"\x1f\x8b\x08"
# Tells zlib to read or write the gzip header and checksum.
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
# Matches the version line and the `Name: value` and continuation lines after it. Those never match another version line.
HEADER_LINES_PATTERN = re.compile(
    MAGIC.pattern + rb"(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+"
)
HEADER_FIELD_PATTERN = re.compile(
    r"^([\w-]+):[ \t]*(.*(?:\n[ \t].*)*)\r$", re.MULTILINE
)
FIRST_READ_BYTES = 1024
FIRST_INFLATE_BYTES = 16 << 10


@dataclass(frozen=True)
class RecordFrame:
    """The byte range of a well-formed candidate record, and its header fields keyed by lowercase name."""

    offset: int
    successor: int
    fields: dict[str, str]
    read_block: Callable[[], bytes]

    def payload(self) -> bytes:
        """Return the record's content block, stripping the HTTP header if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return (
            self.read_block().partition(BLANK_LINE)[2] if is_http else self.read_block()
        )


class Split:
    """A byte range of an archive, buffered in a single read. Record bytes beyond the range are fetched on demand."""

    magic = MAGIC

    def __init__(self, file: NativeFile, start: int, size: int):
        self._file, self._file_size = file, file.size()
        self._start, self._stop = start, min(start + size, self._file_size)
        self._data = file.read_at(
            min(size + MAGIC_BYTES - 1, self._file_size - start), start
        )

    def candidates(self) -> Iterator[RecordFrame]:
        """Iterate over all well-formed records that start in this split, including those embedded in a payload."""
        offsets = (
            self._start + match.start() for match in self.magic.finditer(self._data)
        )
        return filter(
            None, (self.frame_at(offset) for offset in offsets if offset < self._stop)
        )

    def chain(self, offset: int) -> Iterator[RecordFrame]:
        """Yield the consecutive records that start in this split, beginning at a verified record boundary."""
        while offset < self._stop and (frame := self.frame_at(offset)):
            yield frame
            offset = frame.successor

    def frame_at(self, offset: int) -> RecordFrame | None:
        header = self._header_at(offset)
        raw_fields = HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
        fields = {name.lower(): value.replace("\r\n", "") for name, value in raw_fields}
        length = fields.get("content-length", "").strip()
        if not re.fullmatch("[0-9]{1,18}", length):
            return None
        block_start = offset + len(header)
        block_stop = block_start + int(length)
        if self._read(block_stop, len(BLANK_LINE)) != BLANK_LINE:
            return None
        return RecordFrame(
            offset,
            block_stop + len(BLANK_LINE),
            fields,
            lambda: self._read(block_start, int(length)),
        )

    def _header_at(self, offset: int) -> bytes:
        """Return the header at `offset` with its trailing blank line, or empty bytes if there is no valid header."""
        size = FIRST_READ_BYTES
        while match := HEADER_LINES_PATTERN.match(data := self._read(offset, size)):
            if data.startswith(b"\r\n", match.end()):
                return data[: match.end() + 2]
            if len(data) < size or data.find(b"\n", match.end()) >= 0:
                break
            size *= 4
        return b""

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._file_size - offset)
        pos = offset - self._start
        if size <= 0:
            return b""
        return (
            self._data[pos : pos + size]
            if pos + size <= len(self._data)
            else self._file.read_at(size, offset)
        )


class CompressedSplit(Split):
    """A byte range of a compressed archive. Offsets refer to gzip members.

    gzip stores incompressible data verbatim, so a nested archive can expose members that aren't records of this file.
    """

    magic = re.compile(GZIP_MAGIC)

    def frame_at(self, offset: int) -> RecordFrame | None:
        """Parse the gzip member at `offset`. Stop and return None as soon as it can't be exactly one record."""
        decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
        record = b""
        bytes_consumed = 0
        while data := self._read(
            offset + bytes_consumed, max(bytes_consumed, FIRST_INFLATE_BYTES)
        ):
            try:
                record += decompressor.decompress(data)
            except zlib.error:
                return None
            bytes_consumed += len(data) - len(decompressor.unused_data)
            frame = Split(BufferReader(record), 0, FIRST_READ_BYTES).frame_at(0)
            if decompressor.eof and frame and frame.successor == len(record):
                return replace(frame, offset=offset, successor=offset + bytes_consumed)
            has_invalid_magic = len(record) >= MAGIC_BYTES and not MAGIC.match(record)
            if (
                decompressor.eof
                or has_invalid_magic
                or (frame and frame.successor < len(record))
            ):
                return None
        return None


def open_split(file: NativeFile, start: int, size: int) -> Split:
    """Open a byte range of an archive, detecting compression from the file's magic bytes."""
    is_compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
    return (CompressedSplit if is_compressed else Split)(file, start, size)
