"""Test the string kernel and held-out toxicity predictions. All toxic examples are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.queries import toxicity_scores
from tallymill.llm.string_kernel import Landmarks
from tallymill.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows, read_stored_rows, table

INSULTS = ("blockhead", "nincompoop", "dunderhead", "scoundrel")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def compute_expected_kernel(left, right):
    def extract_features(word):
        padded, features = b"\n" + word + b"\n", Counter()
        for length in (3, 4, 5):
            for indices in combinations(range(len(padded)), length):
                if (skips := indices[-1] - indices[0] + 1 - length) <= 2:
                    features[bytes(padded[i] for i in indices)] += 0.7**skips
        return features

    a = extract_features(left)
    b = extract_features(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def generate_toxic_text(rng, obfuscate=str, n_words=80):
    parts = generate_text(rng, n_words).split(" ")
    for insult in rng.sample(INSULTS, 3):
        parts.insert(rng.randrange(len(parts)), f"{obfuscate(insult)} you")
    return " ".join(parts)


def test_kernel_and_nystrom_approximation_match_reference():
    words = [b"a", b"banana", b"bandana", "bänana".encode(), b"aaaaaa", b"other"]
    landmarks = Landmarks(words[:4])
    expected = np.array(
        [
            [compute_expected_kernel(word, landmark) for landmark in words[:4]]
            for word in words
        ]
    )
    assert landmarks.kernels(pa.array(words)) == pytest.approx(expected, abs=1e-6)
    embeddings = expected[:4] @ landmarks.whitening
    assert embeddings @ embeddings.T == pytest.approx(expected[:4], abs=1e-5)
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    assert landmarks.scorer(weights)(pa.array(words)) == pytest.approx(
        expected @ weights
    )


def test_flags_obfuscated_insults_but_not_clean_edge_cases(spark):
    rng = random.Random(6)
    rows = [
        (i, generate_toxic_text(rng) if i % 5 == 0 else generate_text(rng, 80))
        for i in range(400)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (1, None),
        (None, 1),
        (0, 1),
        (400, 0),
    ]
    model = train_toxicity(
        documents(spark, [*rows, (400, None)]), table(spark, LABEL_SCHEMA, labels)
    )

    obfuscators = (
        str.upper,
        ".".join,
        " ".join,
        lambda w: f"{w[:4]}x{w[4:]}",
        lambda w: w[0] + w,
    )
    toxic_texts = [
        generate_toxic_text(rng, obfuscate)
        for obfuscate in obfuscators
        for _ in range(4)
    ]
    toxic_texts.append(generate_text(rng, 20_000) + " " + generate_toxic_text(rng))
    assert all(
        s >= 0.3
        for _, s in collect_rows(
            score_toxicity(documents(spark, enumerate(toxic_texts)), model)
        )
    )
    clean_scores = collect_rows(
        score_toxicity(documents(spark, make_edge_case_rows()), model)
    )
    assert len(clean_scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.3 for _, score in clean_scores
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(spark, label):
    docs_df = documents(spark, [(i, f"text {i}") for i in range(20)])
    model = train_toxicity(
        docs_df, table(spark, LABEL_SCHEMA, [(i, label) for i in range(20)])
    )
    assert {
        round(score) for _, score in collect_rows(score_toxicity(docs_df, model))
    } == {label}


def test_held_out_f1_score(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(medium_dir, "labels")
    }
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in collect_rows(
            toxicity_scores(spark, medium_dir)
        )
        if held_out and doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.7
    )
