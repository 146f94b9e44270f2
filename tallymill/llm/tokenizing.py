"""Batch encoding of texts into token ids with a ``tokenizers`` vocabulary."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tallymill.llm.common.arrays import (
    lengths_to_offsets,
    pack_binary,
    ranges,
    unpack_binary,
)
from tallymill.llm.common.texts import Texts

_CACHE_SLOTS = 1 << 22
_MAX_CACHED_IDS = 1 << 24
_TEXTS_PER_CALL = 2048
_WORDS_PER_LINE = 256
_PROBE_TEXT = " It's 42,\tdear  reader.\r\n\nNew\x0bÄpfel \x0c(end) "
# Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = "".join(
    c for c in map(chr, (*range(0x250), *range(0x386, 0x482))) if c.isalpha()
)
_PUNCTUATION = ".,;:!?"


class Encoder:
    """Encodes texts as token ids, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, texts can be encoded word by word. Token ids of recent
    words are cached in a fixed-size table keyed by a 64-bit hash, and only misses are tokenized.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = _tokenize(
            self._tokenizer, [_PROBE_TEXT, *_PROBE_TEXT.split()]
        ).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)
        self._plain = _PlainWords.of(self._tokenizer)
        # Each slot holds a word hash and a packed span: (pool offset << 32) | token count.
        self._table = np.zeros((_CACHE_SLOTS, 2), np.int64)
        self._pool = np.empty(_MAX_CACHED_IDS, np.uint32)
        self._used = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty texts."""
        if not self._by_word:
            return unpack_binary(
                _tokenize(self._tokenizer, column.fill_null("").to_pylist()), np.uint32
            )
        if self._used > 0.9 * _MAX_CACHED_IDS:
            self._table[:] = self._used = 0
        texts = Texts.of(column)
        words = texts.words()
        hashes = texts.hashes(words).view(np.int64)
        cached_hashes, spans = self._table.take(hashes & (_CACHE_SLOTS - 1), axis=0).T

        misses = np.flatnonzero(cached_hashes != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = words.starts[misses[first_idx]]
        ends = words.ends[misses[first_idx]]
        new_words = pack_binary(
            texts.data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
        )
        spans[misses] = self._remember(new_hashes, new_words.cast(pa.string()))[inverse]

        counts = spans & 0xFFFFFFFF
        return (
            self._pool[ranges(spans >> 32, counts)],
            lengths_to_offsets(counts)[words.offsets],
        )

    def _remember(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        ids, offsets = unpack_binary(self._tokenize_words(words), np.uint32)
        if self._used + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, self._used + len(ids))
        self._pool[self._used : self._used + len(ids)] = ids
        spans = (self._used + offsets[:-1]) << 32 | np.diff(offsets)
        self._table[hashes & (_CACHE_SLOTS - 1)] = np.column_stack([hashes, spans])
        self._used += len(ids)
        return spans

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        if not self._plain:
            return _tokenize(self._tokenizer, words.to_pylist())
        is_plain = self._plain.accepts(words)
        fallback_ids = _tokenize(self._tokenizer, words.filter(~is_plain).to_pylist())
        all_ids = pa.concat_arrays(
            [fallback_ids, self._plain.tokenize(words.filter(is_plain))]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))


class _PlainWords:
    """Fast path for alphabetic words with at most one trailing punctuation mark.

    Normalization and pre-tokenization cost several times more than the tokenizer's model. For these
    words they reduce to a character mapping, so it is precomputed and the model is called directly.
    """

    def __init__(self, tokenizer: Tokenizer, word_suffix: str) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normalized = tokenizer.normalizer.normalize_str(text)
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        self.letters = "".join(
            letter for letter in _LETTERS if len(pre_tokenize(f"a{letter}a")) == 1
        )
        self._spelling = [chr(code) for code in range(ord(max(_LETTERS)) + 1)]
        for character in self.letters + _PUNCTUATION:
            separator = " " if character in _PUNCTUATION else ""
            self._spelling[ord(character)] = separator + "".join(
                pre_tokenize(character)
            )
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = tokenizer.get_vocab()
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[
            [i for token, i in vocabulary.items() if token.endswith(word_suffix)]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Return the fast path if its ids match for all letters, punctuation and added tokens."""
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
            return None
        fast_path = cls(tokenizer, word_suffix)
        probes = [
            f"{c}s{c}{mark}" for c in fast_path.letters for mark in ("", *_PUNCTUATION)
        ]
        probes += [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(probes).filter(fast_path.accepts(pa.array(probes)))
        return (
            fast_path
            if fast_path.tokenize(probes) == _tokenize(tokenizer, probes.to_pylist())
            else None
        )

    def accepts(self, words: pa.Array) -> np.ndarray:
        matches = pc.match_substring_regex(
            words, f"^[{self.letters}]+[{_PUNCTUATION}]?$"
        )
        return matches.to_numpy(zero_copy_only=False)

    def tokenize(self, words: pa.Array) -> pa.Array:
        line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, words), " "
        ).to_pylist()
        lines = [line.translate(self._spelling) for line in lines]
        ids, _ = unpack_binary(_tokenize(self._bare, lines), np.uint32)
        data, word_offsets = unpack_binary(words, np.uint8)
        n_pieces = 1 + np.isin(data[word_offsets[1:] - 1], list(_PUNCTUATION.encode()))
        piece_offsets = np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        return pack_binary(
            ids, piece_offsets.take(lengths_to_offsets(n_pieces), mode="clip")
        )


def _tokenize(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    """Tokenize texts in batches and pack each text's token ids into one binary value."""
    ids = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL]
        ids += [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
    return pack_binary(
        flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(definition)
