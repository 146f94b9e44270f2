"""Document quality filtering with fixed thresholds and rules learned from labels.

Text statistics are computed in a single pass. The rules are fitted on a bounded sample of
labelled documents and applied as a ``CASE WHEN``, so evaluating a corpus needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import once, named_struct
from tallymill.llm.common.arrays import (
    GOLDEN_GAMMA,
    offsets_to_segment_ids,
    segment_sums,
    is_duplicated,
    mix64,
)
from tallymill.llm.common.documents import sample_labelled_documents
from tallymill.llm.common.texts import Spans, Texts, map_texts
from tallymill.llm.decision_list import DecisionList, learn_decision_list

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


def learn_rules(
    documents: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> DecisionList:
    """Fit a decision list that identifies low-quality documents (``labels.quality`` is 0).

    Uses at most ``sample_size`` labelled documents. No rules are learned unless the sample
    contains both classes.
    """
    sample_df = sample_labelled_documents(documents, labels, "quality", sample_size)
    counts_df = sample_df.select("doc_id", "label", _text_counts().alias("counts"))
    ratios_df = counts_df.select(
        "doc_id", "label", _compute_ratios(F.col("counts")).alias("ratios")
    )
    table = ratios_df.select("doc_id", "label", "ratios.*").toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in table.column_names[2:]}
    return learn_decision_list(features, ~table["label"].to_numpy().astype(bool))


def evaluate_quality(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute text statistics and quality check results for each document.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, the rejecting ``rule`` and ``kept``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_lines`` the non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by trigrams that occur more than once.

    A document fails the base checks if it has too few words or too many repeated words. It is
    kept if it passes them and matches no rule. Null text has no words. Rows are evaluated
    independently, so duplicate rows and null ids need no special handling. Text is never truncated.
    """
    results_df = _apply_quality_rules(
        documents, F.col("doc_id"), rules, min_words, max_repeat_percent
    )
    return results_df.select("doc_id", "counts.*", "base_failed", "rule", "kept")


def drop_low_quality(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``."""
    row = F.struct("*").alias("row")
    results_df = _apply_quality_rules(
        documents, row, rules, min_words, max_repeat_percent
    )
    return results_df.filter("kept").select("row.*")


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_col: Column,
    rules: DecisionList,
    min_words: int,
    max_repeat_percent: int,
) -> DataFrame:
    counts = F.col("counts")
    too_repetitive = 100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
    return (
        documents.select(passthrough_col, once(_text_counts()).alias("counts"))
        .withColumn("base_failed", (counts.n_words < min_words) | too_repetitive)
        .withColumn("rule", rules.first_match(_compute_ratios(counts)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def _compute_ratios(counts: Column) -> Column:
    """Build the rule features: ratios that are comparable across text lengths and languages."""
    n_words, n_chars, n_lines = (
        F.greatest(counts[name], F.lit(1))
        for name in ("n_words", "word_chars", "n_lines")
    )
    return named_struct(
        symbols_per_word=counts.n_symbols / n_words,
        capital_share=counts.n_capitals / n_chars,
        repeat_word_share=counts.n_repeat_words / n_words,
        dup_line_share=counts.n_dup_lines / n_lines,
        exclamations_per_word=counts.n_exclamations / n_words,
        digit_share=counts.n_digits / n_chars,
    )


def _text_counts() -> Column:
    return map_texts(
        "text",
        _compute_batch_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def _compute_batch_counts(column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    words, lines = texts.words(), texts.lines()
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    lines = texts.spans(lines.starts[has_word], lines.ends[has_word])

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    is_continuation_byte = texts.data & 0xC0 == 0x80
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(texts.offsets)
        - count_per_text(texts.spaces() | is_continuation_byte),
        "n_symbols": count_per_text(texts.among(_SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts, lines),
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": np.diff(lines.offsets),
        "n_capitals": count_per_text(texts.within("A", "Z")),
        "n_digits": count_per_text(texts.within("0", "9")),
        "n_exclamations": count_per_text(texts.among("!")),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_duplicate_lines(texts: Texts, lines: Spans) -> np.ndarray:
    text_ids = offsets_to_segment_ids(lines.offsets)
    _, first_indices = np.unique(
        texts.hashes(lines) + text_ids.view(np.uint64) * GOLDEN_GAMMA, return_index=True
    )
    return np.diff(lines.offsets) - np.bincount(
        text_ids[first_indices], minlength=len(texts)
    )


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    hashes = texts.hashes(words)
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + _REPEAT_WINDOW <= words.offsets[text_ids + 1]
    )
    ngram_hashes = text_ids[starts].view(np.uint64)
    for step in range(_REPEAT_WINDOW):
        ngram_hashes = mix64(ngram_hashes + hashes[starts + step])
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[is_duplicated(ngram_hashes), None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.offsets)
