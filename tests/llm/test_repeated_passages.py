"""Test induced sorting and repeated passage removal against brute-force references."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.external_memory import SpillingQueue, Workspace
from tallymill.llm.induced_sort import PADDING, build_suffix_array
from tallymill.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import documents, make_edge_case_rows, order_of, generate_text
from tests.support import assert_same_rows, read_stored_rows, table


def compute_expected_removals(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(texts, key=lambda row: order_of(row[0])):
        mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if first_doc_ids.setdefault(data[i : i + min_bytes], doc_id) != doc_id:
                mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def padded(symbols):
    return np.array([*symbols, *[0] * PADDING], np.uint16)


@settings(max_examples=120, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=40),
    st.integers(1, 4),
    st.integers(1, 300),
    st.sampled_from([500, 20_000, 1 << 27]),
)
def test_suffix_and_lcp_arrays_match_reference(pattern, repeats, max_lcp, memory_bytes):
    suffixes, lcp = build_suffix_array(
        padded(pattern * repeats), max_lcp, Workspace(memory_bytes)
    )
    text = [*pattern * repeats, 0]
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    prefixes = (
        os.path.commonprefix([text[a:], text[b:]])
        for a, b in zip(expected, expected[1:])
    )
    assert suffixes.tolist() == expected
    assert lcp.tolist() == [0, *(min(len(prefix), max_lcp) for prefix in prefixes), 0]


def test_sorts_oversized_shard_within_memory_budget():
    text = padded((generate_text(random.Random(1), 25_000) * 2).encode())
    expected = build_suffix_array(text, 50, Workspace(1 << 30))
    tracemalloc.start()
    actual = build_suffix_array(text, 50, Workspace(2 << 20))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(map(np.array_equal, actual, expected))
    # Without spilling, the queue's tuples alone would take 24 bytes per symbol.
    assert peak_bytes < 6 << 20 < 24 * len(text)


def test_queue_preserves_insertion_order_across_spills():
    queue = SpillingQueue(Workspace(4096), np.arange(4))
    for start in range(0, 900, 3):
        queue.push(np.array([[0, 1, 2], range(start, start + 3)]))
    popped = np.concatenate([tuples for tuples, _ in queue.drain()], axis=1)
    assert popped[1].tolist() == sorted(range(900), key=lambda i: i % 3)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 100_000, "memory_bytes": 1 << 20, "crowd": 3},
        {"min_bytes": 23, "crowd": 0},
    ],
    ids=["usual", "crowded and on disk", "spread by content"],
)
def test_removal_matches_reference_on_edge_cases(spark, options):
    rows = make_edge_case_rows()
    actual_df = remove_repeated_passages(documents(spark, rows), **options)
    assert_same_rows(
        actual_df, compute_expected_removals(rows, options.get("min_bytes", 50))
    )


def test_match_requires_min_bytes_within_one_other_document(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "cdefg"),
        (4, "-abcd-bcde-"),
        (5, "wxyz wxyz"),
        (5, "wxyz"),
    ]
    actual_df = remove_repeated_passages(documents(spark, rows), min_bytes=4)
    expected = [
        (doc_id, b"---" if doc_id == 4 else text.encode()) for doc_id, text in rows
    ]
    assert_same_rows(actual_df.select("doc_id", "kept"), expected)


def test_removal_matches_reference_on_stored_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(small_dir, "documents")
    ]
    actual_df = remove_repeated_passages(
        table(spark, "doc_id bigint, text string", rows)
    )
    assert_same_rows(actual_df, compute_expected_removals(rows, 50))
