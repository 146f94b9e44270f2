"""Detect benchmark contamination in documents with a prefix-filtered containment join.

Each benchmark item is split into sliding windows of words. A document can contain a window only
if it contains all of the window's shingles, so the shingle that is rarest in the corpus (a prefix
of length one) suffices as the join key. Its offset in the window determines the start position.
Out-of-bounds candidates are dropped and the rest are verified word by word.
Only native Spark expressions are used, and the benchmark may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import once, named_struct
from tallymill.llm.common.documents import IDENTITY_COLUMNS, build_identity_columns
from tallymill.llm.common.tables import apply_bloom_filter
from tallymill.llm.common.texts import lower_ascii
from tallymill.operators.lookup import Lookup
from tallymill.scratch import stored, store_with_metrics

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 4


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Return benchmark contamination metrics for each document row.

    The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``spans`` and
    ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark ``text``, or the whole text if shorter.
    Each word inside a matched window is a hit. A document is contaminated if it has hits and they
    make up at least ``percent`` percent of its words. ``spans`` holds the matched word ranges
    (zero-based, end-exclusive), and ``item_ids`` the matched items as strings in ascending order.

    A null text has no words, and an item without words matches nothing. Duplicate rows get
    identical results and duplicate items count once. An item with a null id produces hits but is
    omitted from ``item_ids``.
    """
    verified_df = _verify_candidates(
        documents.select("doc_id", "text"), benchmark, window_words, percent
    )
    verified_df = verified_df.withColumns(
        {"doc_id": F.col("row.doc_id"), "spans": _positions_to_spans(F.col("hits"))}
    )
    verified_df = stored(verified_df.drop("row", "hits"), "hits")
    matched_phrases_df = verified_df.select(
        *IDENTITY_COLUMNS, F.explode("phrases").alias("phrase")
    )
    matched_items_df = (
        matched_phrases_df.join(_windows(benchmark, window_words).distinct(), "phrase")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return verified_df.join(matched_items_df, list(IDENTITY_COLUMNS), "left").select(
        "doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        "spans",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    verified_df = _verify_candidates(documents, benchmark, window_words, percent)
    return verified_df.filter(~F.col("contaminated")).select("row.*")


def _verify_candidates(
    documents: DataFrame, benchmark: DataFrame, window_words: int, percent: int
) -> DataFrame:
    """Verify candidate windows against each document, keeping its columns in a ``row`` struct."""
    candidates_df = _find_candidates(
        documents, _windows(benchmark, window_words).select("phrase")
    )

    def is_exact_match(window: Column) -> Column:
        return (
            F.array_join(F.slice("words", window.start + 1, window.size), " ")
            == window.phrase
        )

    positions = F.transform(
        "found", lambda match: F.sequence(match.start, match.start + match.size - 1)
    )
    n_words = F.size("words").cast("long")
    n_hit = F.size("hits").cast("long")
    return (
        documents.select(F.struct("*").alias("row"), *build_identity_columns())
        .join(candidates_df, list(IDENTITY_COLUMNS), "left")
        .withColumn("words", once(_extract_words("row.text")))
        .withColumn(
            "found", once(F.filter(F.coalesce("windows", F.array()), is_exact_match))
        )
        .withColumn("hits", once(F.sort_array(F.array_distinct(F.flatten(positions)))))
        .withColumns({"n_words": n_words, "n_hit": n_hit})
        .withColumn("contaminated", (n_hit > 0) & (100 * n_hit >= percent * n_words))
        .withColumn("phrases", F.array_distinct("found.phrase"))
        .drop("words", "windows", "found")
    )


def _find_candidates(documents: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Return the candidate ``windows`` for each document that has any.

    A window is a candidate if the document contains its rarest shingle at a position that keeps
    the whole window in bounds.
    """
    windows_df = phrases_df.distinct().withColumn("words", F.split("phrase", " "))
    windows_df = windows_df.withColumn(
        "width", F.least(F.size("words"), F.lit(_SHINGLE_WORDS))
    )
    window_shingles_df, metrics = store_with_metrics(
        _hash_shingles(windows_df, "phrase", "width"),
        "shingles",
        widths=F.collect_set("width"),
    )
    window_shingles_df = window_shingles_df.withColumnsRenamed(
        {"position": "offset", "n_words": "size"}
    )

    widths = F.lit(sorted(metrics["widths"] or [_SHINGLE_WORDS]))
    tokenized_df = documents.select(
        *build_identity_columns(), once(_extract_words("text")).alias("words")
    )
    doc_shingles_df = _hash_shingles(
        tokenized_df.withColumn("width", F.explode(widths)), *IDENTITY_COLUMNS
    )
    doc_shingles_df = stored(
        apply_bloom_filter(doc_shingles_df, "shingle", window_shingles_df),
        "occurrences",
    )

    rarest_shingle = F.min(
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    )
    prefixes_df = (
        window_shingles_df.join(
            doc_shingles_df.groupBy("shingle").count(), "shingle", "left"
        )
        .groupBy("phrase", "size")
        .agg(rarest_shingle.alias("rarest"))
        .select("phrase", "size", "rarest.*")
        .filter(F.col("count") > 0)
    )
    salted_df = doc_shingles_df.withColumn("place", F.xxhash64("doc_key", "position"))
    start = F.col("position") - F.col("offset")
    return (
        Lookup.of(prefixes_df, ["shingle"], "count")
        .attach(salted_df, spread_by="place")
        .filter((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.collect_set(F.struct(start.alias("start"), "size", "phrase")).alias(
                "windows"
            )
        )
    )


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.coalesce(text_col, F.lit(""))), F.lit(_WORD), 0
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per window, with its ``item_id`` and its space-joined words as ``phrase``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), once(_extract_words("text")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrase = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    windows_df = items_df.filter(F.size("words") > 0).withColumn(
        "start", F.explode(starts)
    )
    return windows_df.select("item_id", phrase.alias("phrase"))


def _hash_shingles(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the hash and position of each shingle of ``width`` consecutive ``words``."""
    positions = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    shingle_words = (
        F.when(F.col("width") > offset, F.get("words", F.col("position") + offset))
        for offset in range(_SHINGLE_WORDS)
    )
    return (
        rows.filter(F.size("words") >= F.col("width"))
        .withColumn("position", positions)
        .withColumns(
            {"n_words": F.size("words"), "shingle": F.xxhash64(*shingle_words)}
        )
        .select(*passthrough_cols, "n_words", "position", "shingle")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge ascending positions into contiguous, end-exclusive ranges."""
    first_positions = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: named_struct(start=first, end=last + 1),
    )
