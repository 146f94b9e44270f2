"""End-to-end tests for the built-in queries and the corpus pipeline."""

import inspect
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm import queries
from tallymill.llm.__main__ import main
from tallymill.scratch import stored
from tallymill.sources.tables import read_table
from tests.llm.corpus import words
from tests.llm.test_decontamination import compute_expected_contamination
from tests.llm.test_near_duplicates import compute_expected_groups
from tests.llm.test_quality import compute_expected_counts
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_stored_rows,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*queries.available_queries().values(), corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicates]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    sql = getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL")
    assert_same_rows(
        query(spark, medium_dir), connect_duckdb(medium_dir).execute(sql).fetchall()
    )


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    stage_dfs = [read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], small_dir)))
    *corpus_dfs, tokens_df = stage_dfs
    assert all(df.dtypes == corpus_dfs[0].dtypes for df in corpus_dfs)
    raw, filtered, deduped, decontaminated, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in corpus_dfs
    )
    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(small_dir, "benchmark")
    ]

    assert set(filtered) < {
        row for row in raw if not compute_expected_counts(row[1])[-1]
    }
    assert_same_rows(
        deduped,
        [
            row
            for row, group in zip(filtered, compute_expected_groups(filtered, 5))
            if group[3]
        ],
    )
    contamination = compute_expected_contamination(deduped, benchmark_items)
    assert_same_rows(
        decontaminated,
        [row for row, result in zip(deduped, contamination) if not result[3]],
    )
    before, after = (
        sum(len(words(text)) for _, text in rows) for rows in (decontaminated, mixed)
    )
    assert dict(mixed).keys() < dict(decontaminated).keys() and after == pytest.approx(
        before, abs=10
    )
    assert Counter(collect_rows(tokens_df.select("doc_id"))) == Counter(
        row[:1] for row in mixed
    )


def test_command_line(spark, small_dir, tmp_path):
    main(["page_texts", small_dir, f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_stored_rows(small_dir, "pages")
    )
