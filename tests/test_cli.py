"""End-to-end CLI tests, from input files to output files."""

import json

from tallymill.cli import main
from tallymill.plans.catalog import get_catalog_table
from tests.odd_tables import make_response, make_user
from tests.support import collect_rows


def run(*args):
    return main(list(map(str, args)))


def test_daily_job_accepts_generated_transactions_and_enforces_min_rows(
    spark, tmp_path
):
    assert run("generate", tmp_path / "in", "--rows", 500) == 0
    assert run("transactions", tmp_path / "in", tmp_path / "out", "--run-id", "r") == 0
    assert spark.read.parquet(f"{tmp_path}/out/deduped").count() == 500
    min_rows_args = ("--run-id", "r", "--min-rows", 511)
    assert run("transactions", tmp_path / "in", tmp_path / "out", *min_rows_args) == 1


def test_stream(spark, tmp_path):
    assert run("generate", tmp_path / "in", "--rows", 500) == 0
    assert (
        run(
            "stream", "dedupe", tmp_path / "in", tmp_path / "out", tmp_path / "progress"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 500


def test_ingest(spark, tmp_path):
    header = "customer_id,transaction_id,transaction_date,transaction_amount"
    (tmp_path / "a.csv").write_text(f"{header}\nC,T,2024-01-01,2.50\nC,T,soon,1\n")
    assert (
        run(
            "ingest",
            tmp_path / "a.csv",
            tmp_path / "good",
            tmp_path / "bad",
            "--strict",
        )
        == 0
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/good").select(
        "row_ord", "transaction_amount"
    )
    assert collect_rows(loaded_df) == [(1, 2.5)]


def test_catalog(spark, tmp_path):
    (tmp_path / "n.csv").write_text(
        'show_id,title,cast,release_year\ns1,Up,"Ann,\nBo",NA\n'
    )
    (tmp_path / "h.csv").write_text("release_year,title\n2001,UP\n")
    platform_args = ("--hulu", tmp_path / "h.csv", "--netflix", tmp_path / "n.csv")
    assert run("catalog", tmp_path, *platform_args) == 0
    catalog_df = get_catalog_table(spark, f"{tmp_path}/unified").read()
    columns = ("show_id", "cast_names", "release_year", "in_hulu")
    assert collect_rows(catalog_df.select(*columns)) == [
        ("netflix_s1", "Ann,\nBo", 2001, True)
    ]


def test_users(spark, tmp_path):
    payload = {
        "payload_id": 1,
        "fetched_at": "2024-01-01T00:00:00",
        "body": make_response(make_user()),
    }
    (tmp_path / "in.json").write_text(json.dumps(payload))
    paths = (tmp_path / name for name in ("in.json", "users", "bad"))
    assert run("users", *paths, "--format", "json", "--start", "2024-01-01") == 0
    assert spark.read.parquet(f"{tmp_path}/users").first().username == "ann"


def test_query(small_dir, capsys):
    assert run("query", "cohort_summary", small_dir) == 0
    assert "total_cohorts" in capsys.readouterr().out
