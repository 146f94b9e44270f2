"""Text batches stored as one byte array, so tasks tokenize and hash without a Python loop."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.llm.common.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    slices_by_size,
    unpack_binary,
)
from tallymill.session import ship_package_to_workers

# Words are delimited by ASCII whitespace, both in Spark expressions and in ``Texts.words``.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Small enough that the arrays derived from a slice fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges grouped by text. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each followed by a newline. Nulls are treated as empty strings."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column."""
        empty, newline = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
        filled = pc.fill_null(column.cast(pa.large_binary()), empty)
        return cls(
            *unpack_binary(
                pc.binary_join_element_wise(filled, empty, newline), np.uint8
            )
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data | self.within("A", "Z").view(np.uint8) * 32, self.offsets
        )

    def within(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes in a small set of ASCII characters."""
        return np.logical_or.reduce([self.data == code for code in characters.encode()])

    def spaces(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return self.within("\t", "\r") | (self.data == ord(" "))

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited words."""
        boundaries = np.flatnonzero(np.diff(self.spaces(), prepend=True))
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return the spans of lines, excluding their newlines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.append(0, ends + 1)[:-1], ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted byte ranges by the text in which they start."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def eight_bytes(self) -> np.ndarray:
        """Read the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes."""
        lengths = spans.ends - spans.starts
        num_chunks = (lengths >> 3) + 1
        offsets = lengths_to_offsets(num_chunks)
        position = np.repeat(
            spans.starts - 8 * offsets[:-1], num_chunks
        ) + 8 * np.arange(offsets[-1])
        remaining = np.repeat(spans.ends, num_chunks) - position
        chunks = (
            self.eight_bytes()[position] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix64(chunks + (remaining + 1).view(np.uint64) * GOLDEN_GAMMA)
        return np.diff(np.cumsum(chunk_hashes)[offsets[1:] - 1], prepend=np.uint64(0))


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)


def text_slices(
    column: pa.Array | pa.ChunkedArray, size: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into row slices of about ``size`` bytes each."""
    return slices_by_size(byte_lengths(column) + 1, size)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in bounded slices regardless of batch size.

    Spark holds several off-heap copies of each batch, so this also lowers the session's
    Arrow batch size unless it has been set explicitly.
    """
    spark = SparkSession.active()
    ship_package_to_workers(spark)
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))

    def apply_in_slices(column: pa.Array) -> pa.Array:
        parts = [func(column[rows]) for rows in text_slices(column, slice_bytes)]
        return pa.concat_arrays(parts or [func(column)])

    return F.arrow_udf(apply_in_slices, return_type)(text)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` when the text is all ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
