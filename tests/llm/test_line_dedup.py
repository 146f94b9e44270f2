"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallymill.llm.line_dedup import (
    _RARITY_BITS,
    _bitmap,
    _find_earlier_matches,
    _build_sketches,
    _with_bitmaps,
    remove_similar_lines,
)
from tallymill.operators.duplicates import split_duplicate_candidates
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lower,
    make_edge_case_rows,
    order_of,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_rows


def similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def assert_equals_brute_force(spark, rows, percent):
    word_sets = {
        (order_of(doc_id), i): frozenset(words(lower(line)))
        for doc_id, text in rows
        if text is not None
        for i, line in enumerate(text.split("\n"))
    }
    seen, duplicates = set(), set()
    for key in sorted(word_sets):
        if any(similar(word_sets[key], other, percent) for other in seen):
            duplicates.add(key)
        seen.add(word_sets[key])

    expected = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        unique = [
            line
            for i, line in enumerate(lines)
            if (order_of(doc_id), i) not in duplicates
        ]
        expected.append(
            (doc_id, len(lines), len(lines) - len(unique), text and "\n".join(unique))
        )
    actual = collect_rows(remove_similar_lines(documents(spark, rows), percent))
    assert_same_rows([(*row[:3], row[4]) for row in actual], expected)
    for doc_id, _, _, removed, _ in actual:
        for entry in removed:
            key = (order_of(doc_id), entry["line"])
            match_key = (order_of(entry["like_doc_id"]), entry["like_line"])
            assert match_key < key and similar(
                word_sets[key], word_sets[match_key], percent
            )


def test_matches_brute_force_on_edge_cases_and_long_lines(spark):
    rng = random.Random(3)
    long_line = generate_text(rng, 5000, line_words=5000)
    rows = [(doc_id, text and text[:20_000]) for doc_id, text in make_edge_case_rows()]
    rows += [
        (10**6 + edits, replace_random_words(rng, long_line, edits))
        for edits in (0, 100, 1500)
    ]
    rows += [(-99, "a b c d\na b c d e\nA B C D E F\nd c b a a\na b c")]
    assert_equals_brute_force(spark, rows, 80)


@pytest.mark.parametrize("percent", [50, 80])
def test_matches_brute_force_on_dense_clusters(spark, no_broadcasts, percent):
    rng = random.Random(percent)
    lines = [
        " ".join(rng.sample("abcdefghijklmnopq", rng.randint(1, 14)))
        for _ in range(900)
    ]
    rows = [(i, "\n".join(lines[i::90])) for i in range(90)]
    assert_equals_brute_force(spark, rows, percent)


def test_splits_words_on_ascii_whitespace(spark):
    separators = [" ", "\t", "\v", "\f", "\r", "\t\r \f\v", "\xa0"]
    rows = [(i, sep.join(["Één", "two", "THREE"])) for i, sep in enumerate(separators)]
    assert_equals_brute_force(spark, rows, 100)


@pytest.mark.parametrize("bit", ["1L", "{word} & 1"])
def test_unrolled_bitmap_includes_each_word_once(spark, bit):
    input_df = spark.range(200).selectExpr(
        "transform(sequence(0, id), n -> xxhash64(n)) AS words"
    )
    mask_expr = f"shiftleft({bit.format(word='word')}, hash(word))"
    expected_df = input_df.selectExpr(
        f"aggregate(words, 0L, (bits, word) -> bits ^ {mask_expr})"
    )
    assert collect_rows(input_df.select(_bitmap(bit))) == collect_rows(expected_df)


def test_incremental_bitmaps_include_each_word_once(spark):
    input_df = spark.range(300).selectExpr(
        "transform(sequence(0, id), n -> xxhash64(n)) AS words"
    )
    expected_df = input_df.selectExpr(
        "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, hash(word)))",
        "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(word & 1, hash(word)))",
    )
    assert collect_rows(_with_bitmaps(input_df)) == collect_rows(expected_df)


def test_bitmap_codegen_stays_below_jit_method_size_limit(spark, capsys):
    input_df = spark.range(9).selectExpr("id AS place", "sequence(0, id) AS words")
    rarity = F.array_repeat(F.col("place"), 1 << _RARITY_BITS)
    _build_sketches(input_df, rarity, 80).explain("codegen")
    code = capsys.readouterr().out
    assert code.count("Murmur3_x86_32.hashLong") > 0
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_stored_duplicate_filter_is_reused_by_both_outputs(spark):
    reads = spark.sparkContext.accumulator(0)

    def track_read(key):
        reads.add(1)
        return (key,)

    df = (
        spark.sparkContext.parallelize([1, 2, 2, None, None], 2)
        .map(track_read)
        .toDF("key long")
    )
    unique_df, candidates_df = split_duplicate_candidates(
        df, ["key"], store_filter=True
    )
    assert_same_rows(collect_rows(unique_df), [(1,)])
    assert_same_rows(collect_rows(candidates_df), [(2,), (2,), (None,), (None,)])
    assert reads.value == 3 * 5


@pytest.mark.parametrize("decoys", [0, 1, 15, 16, 17])
def test_finds_match_after_false_positive_candidates(spark, decoys):
    lines = [*(f"only{i}" for i in range(decoys)), "a b c d", "a b c d e"]
    texts_df = documents(spark, list(enumerate(lines))).select("doc_id", "text")
    candidates_df = texts_df.selectExpr(
        "doc_id AS place",
        "0L AS bits",
        "0L AS odd_bits",
        "5 AS size",
        "0 AS position",
        "7 AS word",
    )
    assert_same_rows(
        _find_earlier_matches(candidates_df, texts_df, 80), [(decoys + 1, decoys)]
    )


def test_counting_and_sketching_share_one_input_scan(spark):
    reads = spark.sparkContext.accumulator(0)

    def track_read(doc_id):
        reads.add(1)
        return doc_id, f"a b c d e f g h i j {doc_id % 2 * 'k'}"

    df = (
        spark.sparkContext.parallelize(range(10), 2)
        .map(track_read)
        .toDF("doc_id long, text string")
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    result_df = remove_similar_lines(df)
    # The second scan fetches candidate lines for verification.
    assert reads.value == 2 * 10
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert sum(row.n_removed for row in result_df.collect()) == 9
