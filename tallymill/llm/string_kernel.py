"""Gap-weighted subsequence kernel for words (after Lodhi et al.) and its Nystroem approximation.

A word's features are its subsequences of three to five bytes, including start and end markers,
with at most two bytes skipped; each skip multiplies the weight by a decay factor. The kernel is
the cosine similarity of two feature vectors, so it is robust to an inserted or substituted letter.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tallymill.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_runs,
)
from tallymill.llm.common.texts import Texts, text_slices

_LENGTHS = (3, 4, 5)
_MAX_SKIPS = 2
_DECAY = 0.7
_PATTERNS = [
    (0, *rest)
    for length in _LENGTHS
    for rest in combinations(range(1, length + _MAX_SKIPS), length - 1)
]
_PATTERN_LAST_OFFSETS = np.array([pattern[-1] for pattern in _PATTERNS])
_SKIPS = (_PATTERN_LAST_OFFSETS + 1 - [len(pattern) for pattern in _PATTERNS]).astype(
    np.uint64
)
_FEATURE_BITS = np.uint64(8 * max(_LENGTHS))
_SLICE_BYTES = 1 << 12
_SENTENCE_BATCH_SIZE = 1024


class Features(NamedTuple):
    """L2-normalized sparse vectors, with one entry per ``word`` and ``subsequence``."""

    word: np.ndarray
    subsequence: np.ndarray
    value: np.ndarray


def extract_features(words: pa.Array) -> Features:
    """Compute the feature vectors for a batch of up to a few thousand words."""
    texts = Texts.of(words)
    # The newline after a word is both its end marker and the next word's start marker.
    padded = np.concatenate(
        [[ord("\n")], texts.data, [0] * _PATTERN_LAST_OFFSETS.max()]
    ).astype(np.uint64)
    word_ids = offsets_to_segment_ids(texts.offsets)
    remaining_bytes = texts.offsets[word_ids + 1] - np.arange(len(word_ids))
    entries = []
    for pattern, skips in zip(_PATTERNS, _SKIPS):
        entry = word_ids.view(np.uint64) << _FEATURE_BITS
        for byte_index, offset in enumerate(pattern):
            entry |= padded[offset : offset + len(word_ids)] << np.uint64(
                8 * byte_index
            )
        entries.append((entry << np.uint64(2) | skips)[remaining_bytes >= pattern[-1]])
    entries = np.sort(np.concatenate(entries)).view(np.int64)
    starts, _ = find_runs(entries >> 2)
    value = np.add.reduceat((_DECAY ** np.arange(4))[entries & 3], starts)
    word_ids, subsequence = np.divmod(entries[starts] >> 2, 1 << int(_FEATURE_BITS))
    return Features(
        word_ids,
        subsequence,
        value / np.sqrt(np.bincount(word_ids, value * value))[word_ids],
    )


@dataclass(frozen=True)
class WordScorer:
    """Scores words with a weighted sum of kernels, precomputed as one weight per subsequence."""

    subsequences: pd.Index
    weights: np.ndarray

    def __call__(self, words: pa.Array) -> np.ndarray:
        weights = np.append(self.weights, 0)
        scores = np.zeros(len(words))
        for rows in text_slices(words, _SLICE_BYTES):
            features = extract_features(words[rows])
            products = (
                features.value
                * weights[self.subsequences.get_indexer(features.subsequence)]
            )
            scores[rows] = np.bincount(features.word, products, rows.stop - rows.start)
        return scores


class Landmarks:
    """Landmark words spanning the kernel feature subspace in which a linear model is fitted."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = pa.array(words, pa.binary())
        features = extract_features(self.words)
        subsequences, feature_ids = np.unique(features.subsequence, return_inverse=True)
        order = np.argsort(feature_ids)
        self._subsequences = pd.Index(subsequences)
        self._offsets = lengths_to_offsets(np.bincount(feature_ids))
        self._landmark = features.word[order]
        self._value = features.value[order]

    def kernels(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        n_landmarks = len(self.words)
        result = np.zeros((len(words), n_landmarks), np.float32)
        for rows in text_slices(words, _SLICE_BYTES):
            features = extract_features(words[rows])
            feature_ids = self._subsequences.get_indexer(features.subsequence)
            counts = np.append(np.diff(self._offsets), 0)[feature_ids]
            match_indices = ranges(self._offsets[feature_ids], counts)
            flat_indices = (
                np.repeat(features.word * n_landmarks, counts)
                + self._landmark[match_indices]
            )
            products = np.repeat(features.value, counts) * self._value[match_indices]
            result[rows] = np.bincount(
                flat_indices, products, result[rows].size
            ).reshape(-1, n_landmarks)
        return result

    def summed_kernels(self, sentences: pa.Array) -> np.ndarray:
        """Sum the word-landmark kernels over each sentence (a non-empty list of words)."""
        result = np.zeros((len(sentences), len(self.words)), np.float32)
        for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
            batch = sentences[start : start + _SENTENCE_BATCH_SIZE]
            words = batch.flatten().dictionary_encode()
            offsets = batch.offsets.to_numpy()
            kernels = self.kernels(words.dictionary)
            sentence_word_ids = np.split(
                words.indices.to_numpy(), offsets[1:-1] - offsets[0]
            )
            result[start : start + len(batch)] = [
                kernels[word_ids].sum(axis=0) for word_ids in sentence_word_ids
            ]
        return result

    @cached_property
    def whitening(self) -> np.ndarray:
        """The Nystroem projection from landmark kernel values to orthonormal coordinates."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernels(self.words).astype(np.float64)
        )
        return (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))).astype(
            np.float32
        )

    def scorer(self, coefficients: np.ndarray) -> WordScorer:
        """Build a scorer for ``sum(coefficient * kernel(word, landmark))``.

        Scoring a word costs the same as a single kernel evaluation.
        """
        products = coefficients[self._landmark] * self._value
        return WordScorer(
            self._subsequences, np.add.reduceat(products, self._offsets[:-1])
        )
