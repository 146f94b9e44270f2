"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local spill directory. They are private to
the task and deleted when it ends. No result depends on them persisting.
"""

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# The queue may use half the memory budget. About a dozen arrays share the other half.
_QUEUE_SHARE = 2
_ARRAY_SHARE = 16
_BYTES_PER_BATCH_ITEM = 2048


@dataclass(frozen=True)
class Workspace:
    """A memory budget of approximately ``memory_bytes`` for working data."""

    memory_bytes: int

    @property
    def batch(self) -> int:
        """The number of items to process per batch."""
        return max(self.memory_bytes // _BYTES_PER_BATCH_ITEM, 2)

    def chunks(self, length: int) -> list[slice]:
        """Return batch-sized slices covering ``length`` items."""
        return [
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        ]

    def fits(self, size_bytes: int) -> bool:
        """Return whether an array of ``size_bytes`` fits in the per-array memory budget."""
        return size_bytes <= self.memory_bytes // _ARRAY_SHARE

    def zeros(self, length: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the per-array budget."""
        if self.fits(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class AppendOnlyArray:
    """An array built incrementally when its final length is not known in advance."""

    def __init__(self, workspace: Workspace, dtype) -> None:
        self._workspace, self._dtype = workspace, dtype
        spill_threshold = workspace.memory_bytes // _ARRAY_SHARE
        self._file = tempfile.SpooledTemporaryFile(
            spill_threshold, dir=_get_spill_dir()
        )

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.write(np.asarray(values, self._dtype).tobytes())

    def finish(self) -> np.ndarray:
        """Close the buffer and return all appended values as a read-only array."""
        with self._file as file:
            if not self._workspace.fits(file.tell()):
                return np.asarray(np.memmap(file, self._dtype, "r"))
            file.seek(0)
            return np.frombuffer(file.read(), self._dtype)


class SpillingQueue:
    """A monotone priority queue of integer tuples, with FIFO order among equal keys.

    Tuples are the columns of a matrix whose first row is the key. ``bounds`` partitions the keys
    into range buckets, each of which must cover a single key or fit in memory. Tuples must not be
    pushed into a bucket that precedes the one being drained.
    """

    def __init__(self, workspace: Workspace, bounds: np.ndarray) -> None:
        self._workspace, self._bounds = workspace, bounds
        self._on_disk = [deque() for _ in bounds[1:]]
        self._in_memory = [deque() for _ in bounds[1:]]
        self._held = 0
        self._file: BinaryIO | None = None

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by key."""
        offsets = np.searchsorted(tuples[0], self._bounds)
        for bucket in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            self._in_memory[bucket].append(
                tuples[:, offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._held += tuples.nbytes
        if self._held > self._workspace.memory_bytes // _QUEUE_SHARE:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, range]]:
        """Yield each bucket's tuples in insertion order, along with its key range.

        Single-key buckets are yielded in batches.
        """
        for bucket, (on_disk, in_memory) in enumerate(
            zip(self._on_disk, self._in_memory)
        ):
            key_range = range(self._bounds[bucket], self._bounds[bucket + 1])
            while on_disk or in_memory:
                chunks = []
                remaining = self._workspace.batch if len(key_range) == 1 else np.inf
                while remaining > 0 and (on_disk or in_memory):
                    chunks.append(
                        self._load(*on_disk.popleft())
                        if on_disk
                        else self._take(in_memory)
                    )
                    remaining -= chunks[-1].shape[1]
                yield np.concatenate(chunks, axis=1), key_range
        if self._file:
            self._file.close()

    def _take(self, chunks: deque) -> np.ndarray:
        self._held -= chunks[0].nbytes
        return chunks.popleft()

    def _spill(self) -> None:
        self._file = self._file or _create_spill_file()
        self._file.seek(0, os.SEEK_END)
        for on_disk, in_memory in zip(self._on_disk, self._in_memory):
            if in_memory:
                tuples = np.concatenate(in_memory, axis=1)
                in_memory.clear()
                for chunk in self._workspace.chunks(tuples.shape[1]):
                    on_disk.append((self._file.tell(), tuples[:, chunk].shape))
                    self._file.write(tuples[:, chunk].tobytes())
        self._held = 0

    def _load(self, offset: int, shape: tuple[int, int]) -> np.ndarray:
        tuples = np.empty(shape, np.int64)
        self._file.seek(offset)
        self._file.readinto(tuples)
        return tuples


def _get_spill_dir() -> str | None:
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(dir=_get_spill_dir())
