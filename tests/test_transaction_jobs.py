"""Tests for transaction job outputs and for rerun and resume behavior."""

import json
from datetime import datetime

import pytest

from tallymill.errors import ValidationError
from tallymill.operators import periods, summary
from tallymill.operators.cleaning import deduplicate
from tallymill.operators.csv_records import validate_files
from tallymill.plans import transaction_files, transactions_daily
from tallymill.plans.transactions_daily import Settings, read_published_metrics
from tallymill.plans.transactions_incremental import (
    TransactionStore,
    upsert_daily_summary,
)
from tallymill.queries.inputs import split_at_cutover
from tallymill.queries.transaction_loads import TRANSACTIONS_DAILY_ETL_SQL
from tallymill.sources.tables import read_table, read_transactions
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    collect_rows,
    transactions,
)

RUN_TIME = datetime(2025, 1, 2, 3, 4, 5)


@pytest.fixture
def raw(spark, odd_dir):
    return read_transactions(spark, odd_dir)


@pytest.fixture
def two_rows(spark):
    return transactions(spark, [("a", "2024-01-01", 1.0), ("b", "2024-02-01", None)])


def test_daily_job_publishes_exports_and_quality_report(spark, raw, tmp_path, caplog):
    stages = transactions_daily.run(raw, str(tmp_path), "run-1", RUN_TIME)
    assert_same_rows(stages.read("raw"), collect_rows(raw))

    summary_doc, export_doc = (
        json.loads(spark.read.text(stages.path(name)).first().value)
        for name in ("final_summary", "export_json")
    )
    assert export_doc.pop("export_metadata")["run_id"] == "run-1"
    assert (
        export_doc == summary_doc
        and summary_doc["processing_date"] == "2025-01-02T03:04:05"
    )
    total_cohorts = summary_doc["cohort_analysis"]["total_cohorts"]
    assert (
        stages.read("export_wide").first().cohort_analysis_total_cohorts
        == total_cohorts
    )
    long_row = (0, "cohort_analysis", "total_cohorts", "number", str(total_cohorts))
    assert long_row in collect_rows(stages.read("export_long"))

    report = {row.check_name: row for row in stages.read("quality_report").collect()}
    assert (
        report["duplicate_rate"].status
        == report["completeness_merchant"].status
        == "WARN"
    )
    assert report["outliers_iqr"].measure == stages.read("outliers").count() > 0
    assert report["trend_analysis_exists"].status == "PASS"
    run_metadata = {
        (row.overall_status, row.run_id, row.run_time) for row in report.values()
    }
    assert run_metadata == {("PASSED", "run-1", RUN_TIME)}
    assert "WARN duplicate_rate" in caplog.text


def test_resume_keeps_completed_stages_and_rewrites_failed_stage(
    spark, raw, odd_dir, tmp_path, monkeypatch
):
    job_args = (raw, str(tmp_path), "run-1", RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        failing_expr = "int(raise_error('stop')) AS x"
        patch.setattr(periods, "time_features", lambda df: df.selectExpr(failing_expr))
        transactions_daily.run(*job_args)
    (tmp_path / "time_features").mkdir(exist_ok=True)
    (tmp_path / "time_features" / "part-0.parquet").write_text(
        "a made-up, half-written file"
    )
    completed_mtimes = get_file_mtimes(tmp_path / "raw") | get_file_mtimes(
        tmp_path / "deduped"
    )

    stages = transactions_daily.run(*job_args, resume=True)
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    row_count = deduplicate(raw).count()
    inventory = stages.inventory(["deduped", "time_features"])
    assert_same_rows(
        inventory, [("deduped", row_count, 1), ("time_features", row_count, 2)]
    )
    expected = connect_duckdb(odd_dir).execute(TRANSACTIONS_DAILY_ETL_SQL).fetchall()
    assert_same_rows(read_published_metrics(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("run_id", "resume"), [("run-1", False), ("run-2", True)])
def test_new_run_does_not_reuse_previous_stages(two_rows, tmp_path, run_id, resume):
    transactions_daily.run(
        two_rows, str(tmp_path), "run-1", RUN_TIME, last_phase="clean"
    )
    stages = transactions_daily.run(
        two_rows.limit(1),
        str(tmp_path),
        run_id,
        RUN_TIME,
        resume=resume,
        last_phase="extract",
    )
    assert stages.read("raw").count() == 1
    with pytest.raises(FileNotFoundError):
        stages.read("deduped")


def test_settings_control_fill_strategy_outlier_method_and_windows(two_rows, tmp_path):
    settings = Settings(
        outlier_method="zscore", fill_strategy="mean_fill", windows=(2,)
    )
    df = two_rows.drop("merchant")
    stages = transactions_daily.run(df, str(tmp_path), "run", RUN_TIME, settings)
    assert collect_rows(stages.read("deduped").select("transaction_amount")) == [
        (1.0,),
        (1.0,),
    ]
    assert (
        stages.read("quality_report").filter("check_name = 'outliers_zscore'").count()
        == 1
    )
    assert stages.read("trend_summary").count() == 3
    with pytest.raises(ValueError, match="outlier_method"):
        Settings(outlier_method="other")


def test_invalid_input_writes_nothing(two_rows, tmp_path):
    with pytest.raises(ValidationError, match="transaction_date"):
        transactions_daily.run(
            two_rows.drop("transaction_date"), str(tmp_path), "run", RUN_TIME
        )
    assert not get_file_mtimes(tmp_path)


def test_missing_summary_section_raises_after_writing_report(
    spark, two_rows, tmp_path, monkeypatch
):
    original_fn = summary.analysis_summary
    monkeypatch.setattr(
        summary,
        "analysis_summary",
        lambda *args: original_fn(*args).drop("trend_analysis"),
    )
    with pytest.raises(ValidationError, match="trend_analysis_exists"):
        transactions_daily.run(two_rows, str(tmp_path), "run", RUN_TIME)
    assert (
        spark.read.parquet(f"{tmp_path}/quality_report").first().overall_status
        == "FAILED"
    )


def test_clean_export_reports_row_counts(raw, tmp_path):
    export = transaction_files.export_clean(raw, str(tmp_path))
    assert export.remaining == export.rows.count() == raw.count() - export.removed


def test_ingest_record_counts_reconcile_after_rerun(spark, odd_dir, tmp_path):
    records_df = read_table(spark, odd_dir, "transaction_csv")
    for _ in range(2):
        loaded_df = transaction_files.ingest_csv(
            records_df, f"{tmp_path}/good", f"{tmp_path}/bad"
        )
    reject_counts = dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/bad").groupBy("reason").count())
    )
    assert reject_counts == {
        "missing_columns": 2,
        "broken_quoting": 3,
        "too_many_fields": 1,
        "bad_transaction_date": 5,
        "bad_transaction_amount": 7,
        "bad_created_at": 5,
    }
    files = validate_files(records_df).collect()
    input_count = sum(file.record_count for file in files)
    bad_header_count = sum(
        file.status == "missing_columns" and file.column_count > 0 for file in files
    )
    assert (
        loaded_df.count() + sum(reject_counts.values())
        == input_count + bad_header_count
    )


def test_strict_file_validation(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "transaction_csv")
    assert (
        validate_files(records_df.filter("file_name = 'main'"), strict=True).count()
        == 1
    )
    with pytest.raises(ValidationError, match="empty"):
        validate_files(records_df.filter("file_name = 'header_only'"), strict=True)


def test_retrying_partial_merge_adds_no_duplicates(spark, raw, tmp_path):
    history_df, increment_df = split_at_cutover(raw, "created_at")
    baseline, retried = (
        TransactionStore(spark, f"{tmp_path}/{name}") for name in ("once", "twice")
    )
    partial_df = increment_df.filter("transaction_date < '2024-06-15'")
    for store, batches in (
        (baseline, [increment_df]),
        (retried, [partial_df, increment_df, increment_df]),
    ):
        store.merge(history_df, "history")
        for batch_df in batches:
            store.merge(batch_df, "increment")
    assert_same_rows(retried.read(), collect_rows(baseline.read()))


def test_summary_upsert_is_idempotent_and_writes_only_affected_dates(
    spark, two_rows, tmp_path
):
    paths = (f"{tmp_path}/store", f"{tmp_path}/summary")
    late_df = transactions(spark, [("a", "2024-01-01", 1.0), ("c", "2024-01-01", 2.0)])
    upsert_daily_summary(two_rows, "first", *paths)
    first_rows, rerun_rows = (
        collect_rows(upsert_daily_summary(late_df, "late", *paths)) for _ in range(2)
    )
    assert_same_rows(first_rows, rerun_rows)
    assert [row[1:] for row in sorted(first_rows)] == [
        (3.0, 1.5, 2, 2, "first", "late"),
        (0.0, None, 0, 1, "first", "first"),
    ]
    assert spark.read.parquet(str(max((tmp_path / "summary").iterdir()))).count() == 1
