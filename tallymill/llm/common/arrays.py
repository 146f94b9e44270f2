"""Vectorized NumPy and Arrow idioms for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit values (the SplitMix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in some column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each piece; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values[: offsets[-1]], offsets[filled], dtype=dtype)
    return sums


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, from 0 to 2**32, of each piece in order, and their offsets."""
    both = np.sort(offsets_to_segment_ids(offsets) << 32 | values)
    both = both[is_run_start(both)]
    return both & 0xFFFFFFFF, np.searchsorted(both >> 32, np.arange(len(offsets)))


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    flags = np.empty(len(keys), bool)
    flags[order] = np.repeat(lengths > 1, lengths)
    return flags


def slices_by_size(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Cut a sequence into slices that exceed the target size by their last element at most."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // target)
    return (
        slice(start, start + n) for start, n in zip(starts.tolist(), lengths.tolist())
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each piece of the values as one binary cell."""
    edges = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, edges, content])


def unpack_binary(
    cells: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets in binary or string cells; the reverse of ``packed``."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, edges, content = cells.buffers()
    if not len(cells) or content is None:
        return np.empty(0, dtype), np.zeros(len(cells) + 1, np.int64)
    edges = np.frombuffer(edges, np.int64, len(cells) + 1, 8 * cells.offset)
    values = np.frombuffer(content, np.uint8)[edges[0] : edges[-1]].view(dtype)
    return values, (edges - edges[0]) // values.itemsize
