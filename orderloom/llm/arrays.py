"""Ragged numpy and Arrow arrays, as tasks see their batches of rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# How much text a task works on at once. Its scratch arrays are a small multiple of this.
SLICE_BYTES = 6 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches begins, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indices at which any of the columns differs from the row before, the first row included."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def bounded_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive slices of stretches that total at most `size`. A larger stretch is a slice of its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, not copied, and the offsets of its values in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    bounds = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str | int = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches again, cut between rows so that each holds about `SLICE_BYTES` of text."""
    for batch in batches:
        for rows in bounded_slices(
            to_byte_buffers(batch.column(column))[1], SLICE_BYTES
        ):
            yield batch[rows]


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The values of a string or binary array without nulls, copied one at a time."""
    data, offsets = to_byte_buffers(texts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:stop].tobytes()
