"""Compute word-shingle sets, their 8-bit MinHash signatures, and multi-index hashing keys."""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tallymill.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    mix64,
    is_run_start,
)
from tallymill.llm.common.texts import Texts

_KEY_NUMBER_SHIFT = 48


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks`` chunks, each of ``chunk_size`` 8-bit MinHash values.

    By the pigeonhole principle, two signatures that differ in at most ``max_distance`` values
    have a chunk that differs in at most ``chunk_errors``. Each chunk is therefore indexed under
    every combination of that many masked values, so such a pair always shares a key.

    The defaults allow 63 differences in 192 values. Sets with Jaccard similarity 0.8 differ in 38
    values on average, and in more than 63 for about one in 100,000 pairs; at 0.85, for one in
    ten billion.
    """

    chunks: int = 32
    chunk_size: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_size <= _KEY_NUMBER_SHIFT // 8:
            raise ValueError(
                "A chunk has at most six values, and more values than errors"
            )

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of MinHash bytes per shingle set. Empty sets get all zeros."""
        n_hashes = self.chunks * self.chunk_size
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles32 = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, n_hashes), np.uint64)
        min_hashes[non_empty] = np.array(
            [np.minimum.reduceat(shingles32 * m, starts) for m in multipliers]
        ).T
        return mix64(min_hashes).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of keys per signature: masked chunks with the key number in the high bits."""
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_size] = signatures.reshape(
            -1, self.chunks, self.chunk_size
        )
        masked_positions = combinations(range(self.chunk_size), self.chunk_errors)
        masks = np.array(
            [
                ~sum(0xFF << 8 * position for position in positions)
                for positions in masked_positions
            ]
        )
        key_numbers = np.arange(self.chunks * len(masks))
        return (padded.view("<i8") & masks).reshape(
            -1, len(key_numbers)
        ) | key_numbers << _KEY_NUMBER_SHIFT

    def first_shared_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each signature pair's first shared key, the only key the pair is emitted under."""
        keys = self.keys(left)
        return keys[np.arange(len(keys)), np.argmax(keys == self.keys(right), axis=1)]


def compute_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, with per-text offsets.

    A shingle is ``width`` consecutive words, with ASCII letters lowercased. A text with at least
    one word but fewer than ``width`` produces a single shingle.
    """
    texts = Texts.of(column).lowered()
    words = texts.words()
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    word_hashes = np.append(texts.hashes(words), np.zeros(width, np.uint64))
    starts = ranges(words.offsets[:-1], n_shingles)
    text_ends = np.repeat(words.offsets[1:], n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(width):
        shingles = mix64(
            shingles + word_hashes[starts + position] * (starts + position < text_ends)
        )
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        is_run_start(shingles, offsets_to_segment_ids(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
