"""Test per-source mixing targets against exact fractions, and verify the sampled rows."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tallymill.llm.mixing import mix_documents, plan_mix
from tallymill.session import settings
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda src: (src is None, src))
    weights = {src: i % 3 + 1 for i, src in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {src: weight for src, weight in weights.items() if src not in capped}
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            src: Fraction(budget * w, sum(uncapped.values()))
            for src, w in uncapped.items()
        }
        newly_capped = {
            src: 3 * sizes[src] for src in uncapped if targets[src] > 3 * sizes[src]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_edge_cases_meet_targets_regardless_of_partitioning(spark, no_broadcasts):
    sources = ["a", "B", "", None, "é", "😀", "￿", "a", "a"]
    rows = [
        (*row, sources[i % len(sources)]) for i, row in enumerate(make_edge_case_rows())
    ]
    rows += [rows[0], (5000, None, "wordless")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = compute_expected_targets(sizes)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = collect_rows(plan_mix(documents(spark, rows, SCHEMA), (1, 2, 3)))
    expected = [
        (i, len(words(text)), sizes[name], float(targets[name]))
        for i, text, name in rows
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    for source, target in targets.items():
        allocations = [
            (size, sampled) for _, size, _, _, sampled, name in plan if name == source
        ]
        assert abs(sum(sampled for _, sampled in allocations) - target) <= 0.5
        assert all(0 <= sampled <= 3 * size for size, sampled in allocations)
        assert sum(sampled % size > 0 for size, sampled in allocations if size) <= 1
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1], SCHEMA).coalesce(1), (1, 2, 3)), plan
    )


def test_mixed_documents_match_word_budgets_exactly(spark):
    rng = random.Random(4)
    sources = ["web"] * 40 + ["books"] * 9 + ["spam"]
    texts = [generate_text(rng, 37) for _ in sources]
    rows = [
        (i, text, source, len(text))
        for i, (text, source) in enumerate(zip(texts, sources))
    ]
    input_df = documents(
        spark, [*rows, (None, None, "web", None)], f"{SCHEMA}, n_chars bigint"
    )
    result_df = mix_documents(input_df, {"web": 3, "books": 2}, percent=90)
    assert result_df.dtypes == input_df.dtypes
    word_counts = Counter()
    for doc_id, text, source, n_chars, *_ in collect_rows(result_df):
        assert texts[doc_id].startswith(text) and n_chars == len(text)
        word_counts[source] += len(words(text))
    assert word_counts == {"web": 999, "books": 666}


def test_rejects_non_integer_weights(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        plan_mix(documents(spark, [], SCHEMA), (0.5, 0.5))
