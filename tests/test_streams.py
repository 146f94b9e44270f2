"""Tests for streaming jobs, covering restarts, replayed batches and late-arriving data."""

import math
from functools import partial

import pytest

from tallymill.operators import cohorts as batch_cohorts
from tallymill.operators.cleaning import deduplicate
from tallymill.operators.periods import daily_summary
from tallymill.queries.sql import TRANSACTIONS_SQL
from tallymill.queries.streams import transactions_dedupe_stream
from tallymill.schemas import TRANSACTION_KEY, TRANSACTION_SCHEMA
from tallymill.sources import feed
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import read_table
from tallymill.streaming import cohorts, loads
from tallymill.streaming import transactions as jobs
from tallymill.streaming.runner import Progress, read_parquet_stream
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    table,
    transactions,
)

FIRST_BATCH = [
    ("a", "2024-03-05", 1.0),
    ("b", "2024-03-05", None),
    ("b", "2024-05-01", 2.0),
]
LATE_BATCH = [
    ("a", "2024-03-05", 1.0),
    ("b", "2024-01-31", 4.0),
    ("a", "2024-03-05", 8.0),
]
EDGE_CASE_ROWS = [
    (None, "2024-03-05", 1.0),
    (None, "2024-03-06", None),
    ("", "2024-03-05", 0.0),
    ("", "2024-03-05", -0.0),
    ("a", None, 3.0),
    ("c", "2024-03-05", math.nan),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends any given rows and runs a job on all available input."""
    source_path = f"{tmp_path}/inbox"

    def run_job(job, df=None):
        if df is not None:
            df.write.parquet(source_path, mode="append")
        stream_df = read_parquet_stream(
            spark, source_path, spark.read.parquet(source_path).schema
        )
        query = job(stream_df, progress=Progress(f"{tmp_path}/progress"))
        query.awaitTermination()
        return query

    return run_job


def fail_after_write(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        raise RuntimeError("stopped before the batch was recorded")

    return write_then_fail


def test_dedupe_stream_emits_each_transaction_once(spark, data_dir):
    key_columns = ", ".join(TRANSACTION_KEY)
    connection = connect_duckdb(data_dir)
    rows = collect_rows(transactions_dedupe_stream(spark, data_dir))
    expected_keys = connection.execute(
        f"{TRANSACTIONS_SQL} SELECT {key_columns} FROM clean"
    ).fetchall()
    assert_same_rows([row[:3] for row in rows], expected_keys)
    raw_rows_sql = (
        f"{TRANSACTIONS_SQL} SELECT {key_columns}, row_ord, transaction_id FROM raw"
    )
    assert set(rows) <= set(connection.execute(raw_rows_sql).fetchall())


def test_replayed_uncommitted_batch_is_counted_once(
    spark, deliver, tmp_path, monkeypatch
):
    summary_table = KeyedTable(spark, f"{tmp_path}/summary", ("transaction_date",))
    job = partial(jobs.keep_daily_summary, path=summary_table.path)
    deliver(job, transactions(spark, FIRST_BATCH))
    assert_same_rows(
        summary_table.read(),
        collect_rows(daily_summary(transactions(spark, FIRST_BATCH))),
    )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(KeyedTable, "upsert", fail_after_write(KeyedTable.upsert))
        deliver(job, transactions(spark, LATE_BATCH))
    deliver(job)
    expected_df = daily_summary(
        deduplicate(transactions(spark, FIRST_BATCH + LATE_BATCH))
    )
    assert_same_rows(summary_table.read(), collect_rows(expected_df))


def test_restart_restores_state_without_changelog_replay(spark, deliver, tmp_path):
    summary_table = KeyedTable(spark, f"{tmp_path}/summary", ("transaction_date",))
    job = partial(jobs.keep_daily_summary, path=summary_table.path)
    for rows in (FIRST_BATCH + EDGE_CASE_ROWS, [], LATE_BATCH + EDGE_CASE_ROWS):
        state_operators = deliver(
            job, transactions(spark, rows)
        ).lastProgress.stateOperators
        assert {
            op.customMetrics["rocksdbNumReplayChangelogFiles"] for op in state_operators
        } == {0}
    expected_df = daily_summary(
        deduplicate(transactions(spark, FIRST_BATCH + LATE_BATCH + EDGE_CASE_ROWS))
    )
    assert_same_rows(summary_table.read(), collect_rows(expected_df))


def test_job_can_switch_triggers_between_restarts(spark, deliver, tmp_path):
    summary_table = KeyedTable(spark, f"{tmp_path}/summary", ("transaction_date",))
    job = partial(jobs.keep_daily_summary, path=summary_table.path)
    deliver(job, transactions(spark, FIRST_BATCH))

    transactions(spark, EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/inbox", mode="append"
    )
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", TRANSACTION_SCHEMA)
    query = job(
        stream_df, progress=Progress(f"{tmp_path}/progress", "100 milliseconds")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert any((tmp_path / "progress").rglob("*.changelog"))

    deliver(job, transactions(spark, LATE_BATCH + EDGE_CASE_ROWS))
    expected_df = daily_summary(
        deduplicate(transactions(spark, FIRST_BATCH + LATE_BATCH + EDGE_CASE_ROWS))
    )
    assert_same_rows(summary_table.read(), collect_rows(expected_df))


def test_late_row_reassigns_cohort_once_when_replayed(
    spark, deliver, tmp_path, monkeypatch
):
    retention_table = KeyedTable(
        spark, f"{tmp_path}/retention", batch_cohorts.COHORT_PERIOD_KEY
    )
    job = partial(cohorts.keep_retention, path=retention_table.path)
    deliver(job, transactions(spark, FIRST_BATCH))
    assert_same_rows(
        retention_table.read(), [("2024-03", 0, 2, 2, 1.0), ("2024-03", 2, 1, 2, 0.5)]
    )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(cohorts, "apply_batch", fail_after_write(cohorts.apply_batch))
        deliver(job, transactions(spark, LATE_BATCH))
    deliver(job)
    reassigned_rows = [("2024-01", period, 1, 1, 1.0) for period in (0, 2, 4)]
    assert_same_rows(
        retention_table.read(), [("2024-03", 0, 1, 1, 1.0), *reassigned_rows]
    )


def test_payloads_are_written_exactly_once(
    spark, deliver, odd_dir, tmp_path, monkeypatch
):
    payloads_df = read_table(spark, odd_dir, "user_payloads")
    paths = {
        "table_path": f"{tmp_path}/users",
        "quarantine_path": f"{tmp_path}/quarantine",
    }
    job = partial(loads.ingest_users, **paths)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(loads, "write_parquet", fail_after_write(loads.write_parquet))
        deliver(job, payloads_df)
    deliver(job)
    users_df, quarantined_df = (
        spark.read.parquet(path).select("payload_id") for path in paths.values()
    )
    assert_same_rows(
        users_df.union(quarantined_df), collect_rows(payloads_df.select("payload_id"))
    )


def test_outlier_bounds_are_unchanged_after_restart(spark, deliver, tmp_path):
    def make_transactions(*amounts):
        return transactions(spark, [("a", None, float(amount)) for amount in amounts])

    job = partial(
        jobs.alert_on_outliers, fences_path=f"{tmp_path}/f", path=f"{tmp_path}/alerts"
    )
    deliver(
        partial(job, history=make_transactions(1, 2, 3, 4, 5)), make_transactions(7, 8)
    )
    deliver(
        partial(job, history=make_transactions(-100, 100)), make_transactions(-1, -2)
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts").select(
        "transaction_amount", "side", "fence"
    )
    assert_same_rows(alerts_df, [(8.0, "high", 7.0), (-2.0, "low", -1.0)])


def test_consumer_picks_up_new_files_and_reruns_add_no_rows(spark, tmp_path):
    feed_dir, output_dir, checkpoint_dir = (
        f"{tmp_path}/{name}" for name in ("lines", "output", "progress")
    )
    messages_df = table(spark, "message string", [("beat",), ("",)])
    feed.append_records(messages_df, feed_dir)
    query = loads.consume_feed(
        spark, feed_dir, output_dir, Progress(checkpoint_dir, "100 milliseconds")
    )
    try:
        query.processAllAvailable()
        feed.append_records(messages_df, feed_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    for _ in range(2):
        loads.consume_feed(
            spark, feed_dir, output_dir, Progress(checkpoint_dir)
        ).awaitTermination()
        assert_same_rows(spark.read.parquet(output_dir), [("beat",), ("",)] * 2)


def test_starting_stream_preserves_session_config(spark, deliver, tmp_path):
    conf_before = spark.conf.getAll
    deliver(
        partial(jobs.pass_on_once, path=f"{tmp_path}/out"),
        transactions(spark, FIRST_BATCH),
    )
    assert spark.conf.getAll == conf_before
