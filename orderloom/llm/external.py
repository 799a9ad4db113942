"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import mmap
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

# Number of similarly sized runs that triggers a merge.
FAN_IN = 16
# Number of keys sampled from each run to choose a block's upper bound.
SAMPLES_PER_RUN = 64


@dataclass(frozen=True)
class Workspace:
    """Array allocator for a task. Spill files are anonymous, so they are freed with the array or when the task ends."""

    folder: str | None = None
    """Mounted spill directory for arrays that are too large for memory. If None, all arrays stay in memory."""
    array_bytes: int = 4 << 20
    """Maximum size of an in-memory array, in bytes."""
    block: int = 1 << 14
    """Number of elements processed per block."""

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        num_bytes = length * np.dtype(dtype).itemsize
        if self.folder is None or num_bytes <= self.array_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            file.truncate(num_bytes)
            return np.frombuffer(mmap.mmap(file.fileno(), num_bytes), dtype)

    def blocks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class AppendOnlyArray:
    """An append-only dynamic array allocated from a workspace."""

    def __init__(self, workspace: Workspace, dtype: DTypeLike):
        self._workspace = workspace
        self._array = np.zeros(0, dtype)
        self._length = 0

    def __len__(self) -> int:
        return self._length

    def append(self, values: np.ndarray) -> None:
        stop = self._length + len(values)
        if stop > len(self._array):
            resized = self._workspace.zeros(
                max(stop, 2 * self._length), self._array.dtype
            )
            resized[: self._length] = self.values()
            self._array = resized
        self._array[self._length : stop] = values
        self._length = stop

    def values(self) -> np.ndarray:
        return self._array[: self._length]


@dataclass
class _SortedRun:
    keys: np.ndarray
    values: np.ndarray

    def take_through(self, max_key: int) -> tuple[np.ndarray, np.ndarray]:
        count = self.keys.searchsorted(max_key, "right")
        entries = self.keys[:count], self.values[:count]
        self.keys, self.values = self.keys[count:], self.values[count:]
        return entries


class PriorityQueue:
    """A priority queue of 64-bit keys and values, pushed and popped in sorted blocks that keep equal keys together.

    Entries are stored as sorted runs. Short runs are merged into longer ones, which the workspace spills to disk.
    Every run is written and read sequentially.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add entries to the queue. Keys must be in ascending order."""
        if len(keys):
            self._runs.append(_SortedRun(keys, values))
            max_run_length = 4 * max(len(keys), self._workspace.block)
            mergeable_runs = [
                run for run in self._runs if len(run.keys) <= max_run_length
            ]
            if len(mergeable_runs) >= FAN_IN:
                self.push(*self._merged(mergeable_runs))

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove about one block of the lowest keys, and return them in order with their values."""
        return self._take_lowest(self._runs)

    def _merged(self, runs: list[_SortedRun]) -> tuple[np.ndarray, np.ndarray]:
        total = sum(len(run.keys) for run in runs)
        offset = 0
        keys = self._workspace.zeros(total, np.int64)
        values = self._workspace.zeros(total, np.int64)
        while offset < total:
            block = self._take_lowest(runs)
            stop = offset + len(block[0])
            keys[offset:stop], values[offset:stop] = block
            offset = stop
        return keys, values

    def _take_lowest(self, runs: list[_SortedRun]) -> tuple[np.ndarray, np.ndarray]:
        block_size = self._workspace.block
        stride = max(1, block_size // SAMPLES_PER_RUN)
        samples = np.sort(
            np.concatenate([run.keys[stride - 1 : block_size : stride] for run in runs])
        )
        max_key = (
            samples[block_size // stride - 1]
            if len(samples) >= block_size // stride
            else np.iinfo(np.int64).max
        )
        keys, values = map(
            np.concatenate, zip(*(run.take_through(max_key) for run in runs))
        )
        self._runs = [run for run in self._runs if len(run.keys)]
        order = keys.argsort(kind="stable")
        return keys[order], values[order]


def sorted_distinct(keys: np.ndarray, workspace: Workspace) -> np.ndarray:
    """Sort and deduplicate non-negative 64-bit keys."""
    queue = PriorityQueue(workspace)
    distinct = AppendOnlyArray(workspace, np.int64)
    last_key = -1
    for block in workspace.blocks(len(keys)):
        run = np.sort(keys[block])
        run = run[np.diff(run, prepend=-1) > 0]
        queue.push(run, run)
    while queue:
        run = queue.pop()[0]
        distinct.append(run[np.diff(run, prepend=last_key) > 0])
        last_key = run[-1]
    return distinct.values()
