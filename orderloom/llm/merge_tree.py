"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree stores `rank * width + i` for the pair starting at symbol i, and each internal node stores
the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. Each merge
updates three leaves, so a word of n symbols takes O(n log n) time in the worst case.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from orderloom.llm.arrays import concat_ranges

MERGED_SENTINEL = -1
# Total number of leaves per batch of trees, sized to fit in the CPU cache.
MAX_BATCH_SYMBOLS = 1 << 17
# Below this many words, the overhead of vectorisation outweighs the speedup.
MIN_BATCH_WORDS = 16


class MergeRules:
    """A vocabulary's merge rules: the rank of each pair of token ids, and the merged token id for each rank."""

    def __init__(self, ranks: Mapping[tuple[int, int], int], merged_ids: list[int]):
        self.results = np.array(merged_ids, np.int64)
        self.no_rank = len(merged_ids)
        self._pairs = np.array([left << 32 | right for left, right in ranks], np.int64)
        self._ranks = np.array([*ranks.values(), self.no_rank], np.int64)
        self._index = pd.Index(self._pairs)
        self._by_pair = dict(zip(self._pairs.tolist(), ranks.values()))

    def rank(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 32 | right, self.no_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._index.get_indexer(left << 32 | right)]


def merge_words(symbols: np.ndarray, offsets: np.ndarray, merges: MergeRules) -> None:
    """Apply BPE merges in place to each word `symbols[offsets[i]:offsets[i + 1]]`.

    Symbols removed by a merge are set to `MERGED_SENTINEL`.
    """
    lengths = np.diff(offsets)
    # Each tree has more leaves than its word has symbols, so the last leaf serves as a "no neighbour" sentinel.
    depths = np.frexp(lengths)[1]
    for depth in np.unique(depths[lengths > 1]).tolist():
        words = np.flatnonzero(depths == depth)
        width = 1 << depth
        for batch in np.array_split(
            words, min(len(words), -(-len(words) * width // MAX_BATCH_SYMBOLS))
        ):
            positions = concat_ranges(offsets[batch], lengths[batch])
            is_symbol = np.arange(width) < lengths[batch, None]
            padded = np.full(is_symbol.shape, MERGED_SENTINEL, np.int64)
            padded[is_symbol] = symbols[positions]
            if len(batch) < MIN_BATCH_WORDS:
                padded = np.array(
                    [_merge_word(word, merges) for word in padded.tolist()]
                )
            else:
                _merge_word_batch(padded, merges)
            symbols[positions] = padded[is_symbol]


def _merge_word(symbols: list[int], merges: MergeRules) -> list[int]:
    width = len(symbols)
    next_pos = [*range(1, width), width - 1]
    prev_pos = [width - 1, *range(width - 1)]

    def compute_leaf_key(pos: int) -> int:
        return merges.rank(symbols[pos], symbols[next_pos[pos]]) * width + pos

    tree = [0] * width + [compute_leaf_key(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < merges.no_rank * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        symbols[left], symbols[right] = int(merges.results[rank]), MERGED_SENTINEL
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in prev_pos[left], left, right:
            node = width + pos
            tree[node] = compute_leaf_key(pos)
            while node > 1 and tree[node >> 1] != (
                min_key := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_key
    return symbols


def _merge_word_batch(words: np.ndarray, merges: MergeRules) -> None:
    """Vectorised `_merge_word` over the rows of a matrix. Each step applies one merge to every unfinished word."""
    num_words, width = words.shape
    depth = width.bit_length() - 1
    symbols = words.reshape(-1)
    positions = np.arange(words.size)
    next_pos = np.minimum(positions + 1, positions | width - 1)
    prev_pos = positions - 1
    prev_pos[::width] += width

    def compute_leaf_keys(pos: np.ndarray) -> np.ndarray:
        return (
            merges.ranks(symbols[pos], symbols[next_pos[pos]]) << depth
            | pos & width - 1
        )

    trees = np.full((num_words, 2 * width), merges.no_rank << depth)
    pair_starts = np.flatnonzero(symbols[next_pos] != MERGED_SENTINEL)
    nodes = trees.reshape(-1)
    nodes[pair_starts + (pair_starts & -width) + width] = compute_leaf_keys(pair_starts)
    for level_size in (width >> height for height in range(1, depth + 1)):
        children = trees[:, 2 * level_size : 4 * level_size]
        trees[:, level_size : 2 * level_size] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    starts = positions[::width]
    while len(starts := starts[nodes[2 * starts + 1] >> depth < merges.no_rank]):
        roots = nodes[2 * starts + 1]
        left = starts + (roots & width - 1)
        right = next_pos[left]
        symbols[left], symbols[right] = merges.results[roots >> depth], MERGED_SENTINEL
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left

        changed = np.concatenate([prev_pos[left], left, right])
        word_offsets = np.tile(starts, 3)
        node = changed + word_offsets + width
        min_keys = compute_leaf_keys(changed)
        nodes[node] = min_keys
        for _ in range(depth):
            np.minimum(min_keys, nodes[node ^ 1], out=min_keys)
            node = (node >> 1) + word_offsets
            nodes[node] = min_keys
