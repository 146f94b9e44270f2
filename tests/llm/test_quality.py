"""Test text statistics against a Python reference, and rule learning on synthetic data."""

import random
from collections import Counter

import numpy as np

from tallymill.llm import quality
from tallymill.llm.decision_list import DecisionList, learn_decision_list
from tallymill.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, collect_rows, table


def compute_expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + offset
            for i, t in enumerate(trigrams)
            if counts[t] > 1
            for offset in range(3)
        }
    )
    failed = len(tokens) < 50 or 2 * repeats > len(tokens)
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    rows = make_edge_case_rows()
    quality_df = quality.evaluate_quality(documents(spark, rows), DecisionList())
    actual_df = quality_df.select(
        "doc_id", *quality.COUNT_COLUMNS[:5], ~quality_df.kept
    )
    assert_same_rows(
        actual_df, [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    )


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(1)
    x = {name: rng.random(6000) for name in "abcd"}
    labels = ((x["a"] > 0.6) & (x["b"] <= 0.5) | (x["c"] > 0.9)) ^ (
        rng.random(6000) < 0.02
    )
    rules = learn_decision_list(x, labels).rules
    actual = {
        frozenset((c.statistic, c.above, round(c.threshold, 1)) for c in rule)
        for rule in rules
    }
    assert actual == {
        frozenset({("a", True, 0.6), ("b", False, 0.5)}),
        frozenset({("c", True, 0.9)}),
    }


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    statistics = {name: rng.random(3000) for name in "abcd"}
    assert learn_decision_list(statistics, rng.random(3000) < 0.1).rules == ()


def test_learned_rules_drop_unlabelled_low_quality_documents(spark):
    rng = random.Random(8)
    transforms = (str.upper, lambda text: text.replace(" ", " | "), str, str, str)
    rows = [
        (doc_id, transforms[doc_id % 5](generate_text(rng, 90)))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(100)]
    labels += [(2, None), (None, 0), (3, 1)]
    docs_df = documents(spark, [*rows, rows[2]])
    rules = quality.learn_rules(
        docs_df, table(spark, "doc_id bigint, quality int", labels)
    )
    filtered_df = quality.drop_low_quality(docs_df, rules)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df, collect_rows(docs_df.filter("doc_id % 5 > 1")))


def test_held_out_accuracy(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    quality_df = quality.evaluate_quality(
        docs_df, quality.learn_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = quality_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.98
