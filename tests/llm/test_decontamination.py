"""Test contamination detection against a brute-force n-gram search."""

import random
import re

from tallymill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import documents, lower, make_edge_case_rows
from tests.support import assert_same_rows, collect_rows, table

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def compute_expected_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[i : i + 13], set()).add(item_id)
    for doc_id, text in rows:
        words, matches = tokenize_words(text), set()
        mask = bytearray(len(words))
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[i : i + size]):
                    mask[i : i + size], matches = b"\1" * size, matches | item_ids
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        contaminated = 0 < len(words) <= 20 * sum(mask)
        yield doc_id, len(words), sum(mask), contaminated, spans, sorted(
            map(str, matches - {None})
        )


def test_matches_brute_force_on_edge_cases(spark, no_broadcasts):
    rows = make_edge_case_rows()
    rng = random.Random(2)
    long_texts = [
        tokenize_words(text) for _, text in rows if len(tokenize_words(text)) > 60
    ]
    items = [
        (item_id, ", ".join(rng.choice(long_texts)[9 : 9 + size]).replace("k", "K"))
        for item_id, size in enumerate([2, 3, 4, 5, 12, 13, 14, 40] * 2)
    ]
    items += [
        items[5],
        (100, items[5][1]),
        (None, "one"),
        (101, None),
        (102, "?!"),
        (103, "Ünï"),
    ]
    items += [(104, "ha " * 20), (105, "never seen " * 9)]
    result_df = find_contamination(
        documents(spark, rows), table(spark, ITEM_SCHEMA, items)
    )
    assert_same_rows(result_df, compute_expected_contamination(rows, items))


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    item = " ".join(f"w{i}" for i in range(13))
    texts = [item + " x" * 247, item + " x" * 248, item.replace("w6", "other"), None]
    input_df = documents(spark, enumerate(texts))
    result_df = drop_contaminated(input_df, table(spark, ITEM_SCHEMA, [(1, item)]))
    assert result_df.dtypes == input_df.dtypes
    assert_same_rows(result_df, collect_rows(input_df.filter("doc_id > 0")))
