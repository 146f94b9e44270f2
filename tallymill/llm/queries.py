"""Corpus queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Large outputs are reduced to digests so that runs are cheap to compare. The ``*_SQL`` constants
are equivalent DuckDB queries that the tests use as reference implementations.
"""

import inspect
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import quality
from tallymill.llm.common.documents import assign_fold
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.html_extraction import extract_main_text
from tallymill.llm.language_model import score_documents
from tallymill.llm.line_dedup import remove_similar_lines
from tallymill.llm.mixing import plan_mix
from tallymill.llm.near_duplicates import Similarity, find_near_duplicate_groups
from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.token_shards import read_documents, write_token_shards
from tallymill.llm.toxicity import score_toxicity, train_toxicity
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_table

NEAR_DUPLICATES = Similarity(shingle_words=2)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
HELD_OUT_FOLD = 2
TOXIC_FROM = 0.3

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this module's query functions, keyed by name."""
    functions = filter(inspect.isfunction, globals().values())
    return {
        f.__name__: f
        for f in functions
        if [*inspect.signature(f).parameters][1:] == ["data_dir"]
    }


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 13-gram overlap with benchmark items."""
    contamination_df = find_contamination(
        *_read_tables(spark, data_dir, "documents", "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents), windows AS (
    SELECT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS w
    FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), ahead AS (
    SELECT doc_id, place, unnest((SELECT list(DISTINCT len(w)) FROM windows)) AS size, list(word)
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(w))) AS hit
    FROM ahead JOIN windows ON words[1:size] = w
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that have at least 80% word similarity to an earlier line."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"), percent=80)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for source weights 1, 2, 3, 1, ..."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        if(len(w) < 2, w, [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach (doc_id, one) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reach JOIN links USING (one)
)
SELECT doc_id, len(shingles) AS n_shingles, min(one) AS component_id, min(one) = doc_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY 1, 2"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three of four folds."""
    documents, labels = _read_tables(spark, data_dir, "documents", "labels")
    held_out = _is_held_out(folds=4)
    scores_df = score_toxicity(
        documents, train_toxicity(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token shards and return each document's offset, token count and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the thresholds and learned rules."""
    documents, labels = _read_tables(spark, data_dir, "documents", "labels")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = quality.evaluate_quality(
        documents, quality.learn_rules(documents, labels)
    )
    return results_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), ~_is_held_out(folds=7)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def export_tokens(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read them back as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``path`` defaults to a new shared scratch directory and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(documents, path, tokenizer_path, END_OF_DOCUMENT)
    tokens_df = read_documents(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(folds: int) -> Column:
    return assign_fold(folds).eqNullSafe(HELD_OUT_FOLD)


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
