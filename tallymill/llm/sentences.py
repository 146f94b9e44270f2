"""Sentence splitting and word tokenization, with normalization of simple word obfuscation."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.common.arrays import (
    distinct_per_segment,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
)
from tallymill.llm.common.texts import Texts

# Longer sentences and words are split to bound the size of anything derived from them.
_MAX_SENTENCE_LENGTH = 24
_MAX_WORD_LENGTH = 64
_SPELLED_OUT_LETTERS = 4
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences of a text batch. ``word_at`` indexes the binary ``vocabulary`` array."""

    vocabulary: pa.Array
    word_at: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Sentences":
        """Tokenize a text column into sentences of normalized words.

        Lowercases, strips ASCII punctuation (``i.d.i.o.t``) and joins spaced letters (``i d i o t``).
        """
        texts = Texts.of(pc.utf8_lower(column))
        raw_words = texts.words()
        drop_mask = texts.spaces()
        punct_positions = np.flatnonzero(_IS_PUNCTUATION[texts.data])
        punct_word_ids = np.searchsorted(raw_words.ends, punct_positions, "right")
        lengths = (
            raw_words.ends
            - raw_words.starts
            - np.bincount(punct_word_ids, minlength=len(raw_words.ends))
        )
        ends_sentence = texts.among(".!?")[raw_words.ends - 1] | (
            texts.data[raw_words.ends] == ord("\n")
        )
        drop_mask[punct_positions] = True
        word_bytes = texts.data[~drop_mask]
        boundaries = lengths_to_offsets(lengths)

        text_boundaries = boundaries[raw_words.offsets]
        is_boundary = np.zeros(len(word_bytes) + 1, bool)
        is_boundary[boundaries[:-1][~_continues_spelling(lengths)]] = True
        is_boundary[text_boundaries] = True
        word_boundaries = _split_long_segments(
            np.flatnonzero(is_boundary), _MAX_WORD_LENGTH
        )
        words = pack_binary(word_bytes, word_boundaries).dictionary_encode()

        text_word_offsets = np.searchsorted(word_boundaries, text_boundaries)
        sentence_boundaries = np.union1d(
            text_word_offsets,
            np.searchsorted(word_boundaries, boundaries[1:][ends_sentence]),
        )
        word_offsets = _split_long_segments(sentence_boundaries, _MAX_SENTENCE_LENGTH)
        text_offsets = np.searchsorted(word_offsets, text_word_offsets)
        return cls(
            words.dictionary, words.indices.to_numpy(), word_offsets, text_offsets
        )

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct vocabulary indices and the per-text offsets."""
        return distinct_per_segment(self.word_at, self.word_offsets[self.text_offsets])


def _continues_spelling(lengths: np.ndarray) -> np.ndarray:
    """Flag all but the first word in each run of ``_SPELLED_OUT_LETTERS`` or more single letters."""
    letter_indices = np.flatnonzero(lengths == 1)
    lookahead = _SPELLED_OUT_LETTERS - 1
    window_starts = letter_indices[:-lookahead][
        letter_indices[lookahead:] - letter_indices[:-lookahead] == lookahead
    ]
    is_continuation = np.zeros(len(lengths), bool)
    is_continuation[window_starts[:, None] + np.arange(1, lookahead + 1)] = True
    return is_continuation


def _split_long_segments(boundaries: np.ndarray, max_length: int) -> np.ndarray:
    """Insert boundaries so that no segment is longer than ``max_length``."""
    split_offsets = lengths_to_offsets(-(-np.diff(boundaries) // max_length))
    segment_ids = offsets_to_segment_ids(split_offsets)
    return np.append(
        boundaries[segment_ids]
        + max_length * (np.arange(len(segment_ids)) - split_offsets[segment_ids]),
        boundaries[-1],
    )
