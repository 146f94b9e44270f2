"""Test language model scores against reference context tree weighting and unigram models."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallymill.llm.language_model import score_documents
from tallymill.llm.queries import language_model_scores
from tallymill.sources.tables import read_table
from tests.llm.corpus import documents, lower, make_edge_case_rows, order_of, words
from tests.support import collect_rows


def iter_bit_contexts(text, depth):
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from ((bits[:n], data[i - depth : i], int(bits[n])) for n in range(8))


def build_reference_scorer(texts, depth):
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    log_kt = defaultdict(float)
    for text in texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            for start in range(depth + 1):
                node = prefix, context[start:]
                log_kt[node] += math.log(
                    (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                )
                counts[node][bit] += 1
                if start < depth:
                    children[prefix, context[start + 1 :]].add(node)

    def log_mean_exp(a, b):
        return max(a, b) + math.log((1 + math.exp(-abs(a - b))) / 2)

    @cache
    def log_children(node):
        return sum(map(log_ctw, children[node]))

    def log_ctw(node):
        return (
            log_kt[node]
            if len(node[1]) == depth
            else log_mean_exp(log_kt[node], log_children(node))
        )

    @cache
    def log_prob(prefix, context, bit):
        """Return the change in the root's weighted log probability from observing ``bit``."""
        delta = None
        for start in range(depth + 1):
            node = prefix, context[start:]
            kt = log_kt[node] + math.log(
                (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
            )
            delta = (
                log_mean_exp(kt, log_children(node) + delta) if start else kt
            ) - log_ctw(node)
        return delta

    return lambda text: sum(
        log_prob(*step) for step in iter_bit_contexts(text, depth)
    ) / math.log(10)


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_on_edge_cases(spark, depth):
    rows = [(doc_id, text and text[:700]) for doc_id, text in make_edge_case_rows()]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    vocab = Counter(
        token for text in train_texts for token in [*words(lower(text)), None]
    )
    scorer = build_reference_scorer(train_texts, depth)
    total = vocab.total()

    def score_row(doc_id, text):
        counts = [vocab[token] for token in [*words(lower(text)), None]]
        baseline = sum(
            math.log10((count + 1) / (total + len(vocab) + 1)) for count in counts
        )
        held_out = doc_id is None or doc_id % 3 == 0
        return (
            doc_id,
            held_out,
            len(counts),
            sum(map(bool, counts)),
            total,
            baseline,
            scorer(text),
        )

    scores = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 != 0, depth, 10_000
    )
    actual = collect_rows(scores.drop("bits_per_byte"))
    expected = [score_row(*row) for row in rows]
    sorted_results = (
        sorted(result, key=lambda row: (order_of(row[0]), row[2]))
        for result in (actual, expected)
    )
    for row, ref_row in zip(*sorted_results, strict=True):
        assert row[:5] == ref_row[:5] and row[5:] == pytest.approx(
            ref_row[5:], rel=1e-7
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_documents(documents(spark, make_edge_case_rows()), F.lit(False))
    assert set(
        collect_rows(scores.selectExpr("n_known", "round(bits_per_byte, 6)"))
    ) == {(0, 8.0)}


def test_held_out_prose_has_fewer_bits_per_byte_than_low_quality_text(
    spark, medium_dir
):
    scores = language_model_scores(spark, medium_dir).filter("held_out")
    labelled = scores.join(read_table(spark, medium_dir, "labels"), "doc_id")
    median_bits = dict(
        collect_rows(labelled.groupBy("quality").agg(F.median("bits_per_byte")))
    )
    assert median_bits[1] < 2.6 and median_bits[1] < median_bits[0]
