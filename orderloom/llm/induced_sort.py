"""Suffix and LCP array construction by external-memory induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it is smaller than the next suffix, and *L-type* otherwise. An S-type suffix that follows
an L-type suffix is *leftmost S-type (LMS)*. Once the LMS suffixes are sorted, an ascending pass induces the order
of the L-type suffixes, and a descending pass that of the S-type suffixes. The LMS suffixes are sorted by ranking
the LMS substrings and recursively sorting the suffixes of the reduced string, which is at most half as long.

Each pass keeps its pending suffixes in a disk-backed priority queue, as tuples of first symbol, rank of the inducing
suffix, position and longest common prefix (LCP) with the bucket's previous suffix. Strings and results are allocated
from the workspace and processed in blocks, so memory allocation does not grow with the text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import run_starts
from orderloom.llm.external import (
    PriorityQueue,
    AppendOnlyArray,
    Workspace,
    sorted_distinct,
)

NO_BUCKET = np.iinfo(np.int64).max
# Maximum factor by which a block may grow when it induces suffixes into its own range.
MAX_BLOCK_GROWTH = 16


@dataclass(frozen=True)
class SortedSuffixes:
    positions: np.ndarray
    common: np.ndarray
    """LCP array, one entry longer than `positions`. Entry i is the LCP length of suffixes i - 1 and i."""

    def reversed(self) -> "SortedSuffixes":
        return SortedSuffixes(self.positions[::-1], self.common[::-1])


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
) -> SortedSuffixes:
    """Build the suffix and LCP arrays for symbols below `alphabet_size`, capping LCP values at `max_lcp`."""
    text = _EncodedText(symbols, alphabet_size, max_lcp, workspace)
    l_positions = AppendOnlyArray(workspace, text.index_type)
    lcp = AppendOnlyArray(workspace, np.min_scalar_type(max_lcp))
    for block in _InductionPass(text, _sort_lms_suffixes(text), descending=False):
        induced = np.flatnonzero(block.buckets & 1 == 0)
        l_positions.append(block.positions[induced])
        lcp.append(block.common[induced])
    lcp.append(np.zeros(1, np.uint8))

    result = text.new_order(len(symbols)).reversed()
    offset = 0
    for block in _InductionPass(
        text,
        SortedSuffixes(l_positions.values(), lcp.values()).reversed(),
        descending=True,
    ):
        stop = offset + len(block.positions)
        result.positions[offset:stop], result.common[offset:stop] = (
            block.positions,
            block.common,
        )
        offset = stop
    return result.reversed()


class _EncodedText:
    """The string at one recursion level. Each code is 2 * (symbol + 1), plus 1 if the suffix is S-type."""

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        max_lcp: int,
        workspace: Workspace,
    ):
        self.length = len(symbols)
        self.max_common = max_lcp
        self.workspace = workspace
        self.code_bits, self.rank_bits = (2 * alphabet_size + 1).bit_length(), (
            self.length + 1
        ).bit_length()
        if max(self.code_bits, max_lcp.bit_length()) + self.rank_bits > 63:
            raise ValueError(
                f"The suffixes of {self.length} symbols out of {alphabet_size} don't fit 64-bit tuples"
            )
        self.index_type = np.int32 if self.rank_bits < 32 else np.int64
        # The trailing 0 is an end-of-string sentinel that sorts before all other codes.
        self.codes = workspace.zeros(
            self.length + 1, np.min_scalar_type(-(1 << self.code_bits))
        )
        for block in reversed(list(workspace.blocks(self.length))):
            codes = 2 * symbols[block].astype(self.codes.dtype) + 2
            next_code = self.codes[block.stop]
            # Adjacent equal symbols share a suffix type, so each run takes the type of its last symbol.
            starts = run_starts(codes)
            is_s_type = codes[starts] < np.append(codes[starts[1:]], next_code)
            self.codes[block] = codes + np.repeat(
                is_s_type, np.diff(starts, append=len(codes))
            )

    def new_order(self, length: int) -> SortedSuffixes:
        lcp = self.workspace.zeros(length + 1, np.min_scalar_type(self.max_common))
        return SortedSuffixes(self.workspace.zeros(length, self.index_type), lcp)

    def valleys(self) -> np.ndarray:
        """Return the LMS positions, followed by the end-of-string position."""
        lms_positions = AppendOnlyArray(self.workspace, self.index_type)
        for block in self.workspace.blocks(self.length):
            is_s_type = self.codes[block.start : block.stop + 1] & 1
            lms_positions.append(
                np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + block.start + 1
            )
        lms_positions.append(np.array([self.length]))
        return lms_positions.values()

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP length of each pair of distinct suffixes by direct comparison, capped at `limit`."""
        limit = np.broadcast_to(limit, len(left))
        lcp, active_pairs, offset = (
            np.zeros(len(left), np.int64),
            np.flatnonzero(limit > 0),
            0,
        )
        while len(active_pairs):
            width = max(1, min(offset, 4 * self.workspace.block // len(active_pairs)))
            steps = np.arange(offset, offset + width)[:, None]
            a, b = (
                self.codes.take(side[active_pairs] + steps, mode="clip")
                for side in (left, right)
            )
            offset += width
            lcp[active_pairs] = match_lengths = np.where(a ^ b > 1, steps, offset).min(
                axis=0
            )
            active_pairs = active_pairs[
                (match_lengths == offset) & (limit[active_pairs] > offset)
            ]
        return np.minimum(lcp, limit)


def _sort_lms_suffixes(text: _EncodedText) -> SortedSuffixes:
    lms_positions = text.valleys()
    count = len(lms_positions) - 1
    ranks, alphabet_size = _rank_lms_substrings(text, lms_positions)
    if alphabet_size < count:
        # Each rank represents at least two symbols, so the LCP cap can be halved.
        result = sort_suffixes(
            ranks, alphabet_size, (text.max_common + 1) // 2, text.workspace
        )
    else:
        result = text.new_order(count)
        for block in text.workspace.blocks(count):
            result.positions[ranks[block]] = np.arange(block.start, block.stop)
    lcp = text.workspace.zeros(count + 1, np.min_scalar_type(text.max_common))

    # Equal ranks mean identical LMS substrings, so only the first differing substring needs to be compared.
    for block in text.workspace.blocks(count):
        indices = result.positions[block]
        positions = lms_positions[indices].astype(np.int64)
        min_lcp = np.minimum(
            lms_positions[indices + result.common[block]] - positions, text.max_common
        )
        previous = np.append(
            result.positions[block.start - 1] if block.start else text.length,
            positions[:-1],
        )
        lcp[block] = min_lcp + text.common_prefix(
            previous + min_lcp, positions + min_lcp, text.max_common - min_lcp
        )
        result.positions[block] = positions
    return SortedSuffixes(result.positions, lcp)


def _rank_lms_substrings(
    text: _EncodedText, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct substrings.

    An LMS substring runs from one LMS position through the next. Substrings are split into chunks that fit in one
    key alongside a rank, and are ranked from the last chunk to the first. No encoded substring is a proper prefix
    of another, so padding cannot make two distinct substrings equal.
    """
    count = len(lms_positions) - 1
    workspace = text.workspace
    rank_bits = count.bit_length()
    width = (63 - rank_bits) // text.code_bits

    # Collect the indices of substrings with at least one chunk, then those with at least two, and so on.
    members = AppendOnlyArray(workspace, text.index_type)
    bounds = [0, count]
    for block in workspace.blocks(count):
        members.append(np.arange(block.start, block.stop))
    while len(candidates := members.values()[bounds[-2] : bounds[-1]]):
        for indices in map(candidates.__getitem__, workspace.blocks(len(candidates))):
            members.append(
                indices[
                    lms_positions[indices + 1] - lms_positions[indices]
                    >= (len(bounds) - 1) * width
                ]
            )
        bounds.append(len(members))

    ranks = workspace.zeros(count, text.index_type)
    distinct = ()
    for chunk in reversed(range(len(bounds) - 2)):
        indices = members.values()[bounds[chunk] : bounds[chunk + 1]]
        keys = workspace.zeros(len(indices), np.int64)
        for block in workspace.blocks(len(indices)):
            lms_ids = indices[block].astype(np.int64)
            starts = lms_positions[lms_ids].astype(np.int64) + chunk * width
            packed = np.zeros(len(lms_ids), np.int64)
            for step in range(width):
                packed = packed << text.code_bits | text.codes.take(
                    starts + step, mode="clip"
                )
            padding = (
                np.maximum(starts + width - 1 - lms_positions[lms_ids + 1], 0)
                * text.code_bits
            )
            keys[block] = packed >> padding << (padding + rank_bits) | ranks[lms_ids]
        distinct = sorted_distinct(keys, workspace)
        for block in workspace.blocks(len(indices)):
            order = keys[block].argsort()
            ranks[indices[block][order]] = distinct.searchsorted(keys[block][order])
    return ranks, len(distinct)


@dataclass
class _SuffixBlock:
    buckets: np.ndarray
    positions: np.ndarray
    common: np.ndarray
    """LCP length with the previous suffix, or -1 if not yet computed."""
    targets: np.ndarray
    """The bucket into which each suffix induces its predecessor in the text, or `NO_BUCKET` if it induces none."""


class _InductionPass:
    """Merges sorted seed suffixes of one type with all suffixes of the other type, which are induced from them.

    A bucket id is a code, with its bits flipped in a descending pass. In both directions, buckets are visited in
    ascending order, and buckets of the induced type have even ids.
    """

    def __init__(self, text: _EncodedText, seeds: SortedSuffixes, descending: bool):
        self._text = text
        self._queue = PriorityQueue(text.workspace)
        self._flip = (1 << text.code_bits) - 1 if descending else 0
        self._common_bits = text.max_common.bit_length()
        self._minima = _BucketLcpTracker(text)

        keys, values = (
            text.workspace.zeros(len(seeds.positions), np.int64) for _ in range(2)
        )
        for block in text.workspace.blocks(len(keys)):
            positions = seeds.positions[block].astype(np.int64)
            keys[block] = self._buckets(positions) << text.rank_bits | np.arange(
                block.start, block.stop
            )
            values[block] = positions << self._common_bits | seeds.common[block]
        self._queue.push(keys, values)
        if text.length and not descending:
            # The empty suffix has rank 0 and induces the last suffix of the text.
            last = np.array([text.length - 1])
            self._queue.push(
                self._buckets(last) << text.rank_bits, last << self._common_bits
            )

    def __iter__(self) -> Iterator[_SuffixBlock]:
        rank_bits = self._text.rank_bits
        rank = 1
        last_position = self._text.length
        while self._queue:
            block, bucket_limit = self._next_block()
            inducers = np.flatnonzero(
                (block.targets >= bucket_limit) & (block.targets != NO_BUCKET)
            )
            keys = np.sort(block.targets[inducers] << rank_bits | inducers)
            inducers = keys & (1 << rank_bits) - 1
            self._complete_common(block, last_position)
            minima = self._minima.advance(
                block.common, rank, keys >> rank_bits, inducers
            )
            lcp = np.minimum(minima + 1, self._text.max_common)
            self._queue.push(
                keys + rank, (block.positions[inducers] - 1) << self._common_bits | lcp
            )
            rank = rank + len(block.positions)
            last_position = block.positions[-1]
            yield block

    def _buckets(self, positions: np.ndarray) -> np.ndarray:
        return (self._text.codes.take(positions) ^ self._flip).astype(np.int64)

    def _targets(self, positions: np.ndarray) -> np.ndarray:
        buckets = self._buckets(positions - 1)
        return buckets | -(buckets & 1 | (positions == 0)) & NO_BUCKET

    def _next_block(self) -> tuple[_SuffixBlock, int]:
        """Return the next block of sorted suffixes and a bucket limit.

        The block already includes every suffix that it induces into buckets below the limit.
        """
        rank_bits = self._text.rank_bits
        keys, values = self._queue.pop()
        buckets = keys >> rank_bits
        positions = values >> self._common_bits
        block = _SuffixBlock(
            buckets,
            positions,
            values & (1 << self._common_bits) - 1,
            self._targets(positions),
        )
        bucket_limit = buckets[-1] if self._queue else NO_BUCKET
        roots = np.flatnonzero(block.targets < bucket_limit)
        if not len(roots):
            return block, bucket_limit

        induced, bucket_limit = self._chains(
            keys[roots], positions[roots], bucket_limit
        )
        cutoff = buckets.searchsorted(bucket_limit, "right")
        self._queue.push(keys[cutoff:], values[cutoff:])
        induced_block = _SuffixBlock(
            self._buckets(induced),
            induced,
            np.full(len(induced), -1),
            self._targets(induced),
        )
        order = np.append(buckets[:cutoff], induced_block.buckets).argsort(
            kind="stable"
        )
        columns = zip(vars(block).values(), vars(induced_block).values())
        return (
            _SuffixBlock(
                *(np.append(popped[:cutoff], added)[order] for popped, added in columns)
            ),
            bucket_limit,
        )

    def _chains(
        self, keys: np.ndarray, positions: np.ndarray, bucket_limit: int
    ) -> tuple[np.ndarray, int]:
        """Return the sorted suffixes that the popped suffixes transitively induce below `bucket_limit`.

        Also returns the limit, which is lowered if the block would grow too large.
        """
        rank_bits = self._text.rank_bits
        num_roots = len(keys)
        sort_keys = [keys]
        suffixes = [positions]
        inducers = [np.arange(num_roots)]
        size = num_roots
        while len(
            active := np.flatnonzero(
                (targets := self._targets(suffixes[-1])) < bucket_limit
            )
        ):
            if size > MAX_BLOCK_GROWTH * self._text.workspace.block:
                bucket_limit = targets.min()
                break
            # Newly induced suffixes sort after those already queued for the same bucket.
            sort_keys.append((targets[active] + 1 << rank_bits) - 1)
            inducers.append(size - len(targets) + active)
            suffixes.append(suffixes[-1][active] - 1)
            size += len(active)

        # Suffixes within a bucket are ordered by their inducers. Prefix doubling ranks all chains at once.
        sort_keys, suffixes, ancestors = map(
            np.concatenate, (sort_keys, suffixes, inducers)
        )
        distinct, ranks = np.unique(sort_keys, return_inverse=True)
        while len(distinct) < size:
            distinct, ranks = np.unique(
                ranks * size + ranks[ancestors], return_inverse=True
            )
            ancestors = ancestors[ancestors]
        order = ranks.argsort()
        return (
            suffixes[
                order[
                    (order >= num_roots)
                    & (sort_keys[order] >> rank_bits < bucket_limit)
                ]
            ],
            bucket_limit,
        )

    def _complete_common(self, block: _SuffixBlock, last_position: int) -> None:
        """Compute the missing LCP values for each bucket's first suffix and for suffixes that were never queued."""
        previous = np.append(last_position, block.positions[:-1])
        is_first = block.buckets != np.append(
            self._buckets(previous[:1]), block.buckets[:-1]
        )
        missing = np.flatnonzero(is_first | (block.common < 0))
        text = self._text
        block.common[missing] = text.common_prefix(
            previous[missing], block.positions[missing], text.max_common
        )


class _BucketLcpTracker:
    """Tracks the LCP of each inducing suffix with the previous suffix that induced into the same bucket.

    This is the range minimum of the LCP array between the two suffixes.
    """

    def __init__(self, text: _EncodedText):
        self._last_use = text.workspace.zeros(1 << text.code_bits, text.index_type)
        self._last_rank_at_most = np.zeros(text.max_common + 1, np.int64)
        self._type = np.min_scalar_type(text.max_common)

    def advance(
        self,
        lcp: np.ndarray,
        first_rank: int,
        buckets: np.ndarray,
        inducers: np.ndarray,
    ) -> np.ndarray:
        """Process a block and return the LCP for each inducer.

        `inducers` are indices into the block, sorted by their target `buckets` and then by rank.
        """
        bucket_starts = run_starts(buckets)
        starts = np.roll(inducers, 1) + 1
        starts[bucket_starts] = 0
        minima = _range_minima(lcp.astype(self._type), starts, inducers + 1).astype(
            np.int64
        )
        prior_minima = self._last_rank_at_most.searchsorted(
            self._last_use[buckets[bucket_starts]], "right"
        )
        minima[bucket_starts] = np.minimum(minima[bucket_starts], prior_minima)

        self._last_use[buckets[bucket_starts - 1]] = (
            inducers[bucket_starts - 1] + first_rank
        )
        np.maximum.at(
            self._last_rank_at_most, lcp, np.arange(first_rank, first_rank + len(lcp))
        )
        np.maximum.accumulate(self._last_rank_at_most, out=self._last_rank_at_most)
        return minima


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each `values[start:stop]` range, using a sparse table."""
    size = len(values)
    table = np.empty((size.bit_length(), size), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    return np.minimum(
        table.take(levels * size + starts),
        table.take(levels * size + stops - (1 << levels)),
    )
