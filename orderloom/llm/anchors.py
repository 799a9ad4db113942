"""Anchor hashes for sliding text windows. Identical windows always share an anchor, and adjacent ones usually do.

A window's anchor is the hash of a short substring starting at its minimizer (the word with the lowest hash). It
depends only on the window's content, so if an anchor is unique in the corpus, its window is too.
"""

from collections.abc import Iterator

import numpy as np

from orderloom.llm.arrays import run_starts

ANCHOR_BYTES = 32
WINDOWS_PER_BATCH = 1 << 16
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of consecutive windows that share an anchor, covering every window of every text.

    Each batch of runs is a tuple of five arrays: the text index, the first window offset, the exclusive end
    window offset, the anchor, and the number of occurrences of the anchor in the run.
    """
    anchor_bytes = min(ANCHOR_BYTES, max(1, window_size // 3))
    # Exclusive upper bound on the window start positions in each text.
    ends = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    bounds = np.column_stack([offsets[:-1], ends]).ravel()
    for batch_start in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
        words = _sliding_words(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + window_size - 1],
            min(8, anchor_bytes),
        )
        minimizers = _minimizer_positions(
            words[: len(words) - anchor_bytes + 1], window_size - anchor_bytes + 1
        )

        batch_bounds = bounds[
            bounds.searchsorted(batch_start) : bounds.searchsorted(
                batch_start + len(minimizers)
            )
        ]
        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_start[batch_bounds - batch_start] = True
        starts = np.flatnonzero(is_start) + batch_start
        stops = np.append(starts[1:], batch_start + len(minimizers))
        text_idx = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts < ends[text_idx]
        starts = starts[in_bounds]
        stops = stops[in_bounds]
        text_idx = text_idx[in_bounds]

        anchors = np.zeros(len(starts), np.uint64)
        positions = minimizers[starts - batch_start]
        for step in range(0, max(1, anchor_bytes - 7), 8):
            anchors = (
                anchors ^ anchors >> 29 ^ words[positions + step]
            ) * HASH_MULTIPLIER
        # Periodic text selects the same anchor repeatedly, so merge those adjacent runs.
        runs = run_starts(text_idx, anchors)
        counts = np.diff(runs, append=len(starts))
        text_idx = text_idx[runs]
        starts = starts[runs] - offsets[text_idx]
        stops = stops[runs + counts - 1] - offsets[text_idx]
        yield text_idx, starts, stops, anchors[runs].view(np.int64), counts


def _sliding_words(data: np.ndarray, word_size: int) -> np.ndarray:
    """Read the `word_size` bytes at each offset as a little-endian integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(
        2 ** (8 * word_size) - 1
    )


def _minimizer_positions(words: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of `width` words."""
    minima = words * HASH_MULTIPLIER & ~LOW_32_BITS_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & LOW_32_BITS_MASK).view(np.int64)
