"""Test grouping against all-pairs Jaccard similarity, and the index's pigeonhole guarantee."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm.minhash import MultiIndex
from tallymill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_rows


def compute_expected_groups(rows, width):
    def get_shingles(text):
        tokens = words(lower(text))
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    root = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(docs, 2):
        overlap = len(a & b)
        if (
            None not in (id_a, id_b)
            and overlap
            and 5 * overlap >= 4 * (len(a) + len(b) - overlap)
        ):
            low, high = sorted([root[id_a], root[id_b]])
            root = {node: low if old == high else old for node, old in root.items()}
    return [
        (doc_id, len(ngrams), root[doc_id], root[doc_id] == doc_id)
        for doc_id, ngrams in docs
    ]


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(8, 5, 2), MultiIndex(16, 3, 0)]
)
def test_signatures_within_max_distance_share_a_key(index):
    rng = np.random.default_rng(0)
    size = index.chunks * index.chunk_size
    for _ in range(50):
        sig_a = rng.integers(256, size=(1, size), dtype=np.uint8)
        # Worst case: differences are spread evenly across the chunks.
        positions = rng.permuted(
            rng.permutation(np.arange(size).reshape(index.chunks, -1)), axis=1
        )
        for distance in (index.max_distance, index.max_distance + 1):
            sig_b = sig_a.copy()
            sig_b[0, positions.T.ravel()[:distance]] ^= 1
            assert (index.keys(sig_a) == index.keys(sig_b)).any() == (
                distance == index.max_distance
            )


def test_groups_edge_cases_and_transitive_matches_near_threshold(spark, no_broadcasts):
    rng = random.Random(5)
    texts = [generate_text(rng, 100)]
    for _ in range(120):
        texts.append(
            replace_random_words(rng, rng.choice(texts[-9:]), rng.randint(3, 7))
        )
    ids = rng.sample(range(10_000, 20_000), len(texts))
    pair_at_threshold = [(30_000, "a b c d e"), (30_001, "a b c d e f")]
    rows = [*make_edge_case_rows(), *zip(ids, texts), *pair_at_threshold]
    result_df = find_near_duplicate_groups(
        documents(spark, rows), Similarity(2, tile_side=4)
    )
    assert_same_rows(result_df, compute_expected_groups(rows, 2))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = make_edge_case_rows()
    expected = {
        row for row, group in zip(rows, compute_expected_groups(rows, 5)) if group[3]
    }
    input_df = documents(spark, rows)
    result_df = drop_near_duplicates(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert_same_rows(collect_rows(result_df.select("doc_id", "text")), expected)
