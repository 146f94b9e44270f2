"""Test the transaction job's scan counts and that shared computations do not change results.

All test data is synthetic.
"""

import math
import uuid
from datetime import date, datetime
from functools import partial

import pytest

from tallymill.errors import ValidationError
from tallymill.operators import cleaning, cohorts, periods, quality
from tallymill.plans import transactions_daily
from tallymill.plans.stages import Stages
from tallymill.plans.transactions_daily import Settings
from tallymill.schemas import TRANSACTION_KEY, TRANSACTION_SCHEMA
from tallymill.session import settings
from tallymill.sources.files import store_parquet
from tallymill.sources.tables import read_transactions
from tests.support import assert_same_rows, collect_rows, table

NUM_ROWS = 100_000
RUN_TIME = datetime(2025, 1, 2, 3, 4, 5)
DAY = date(2024, 1, 31)
EDGE_CASE_ROWS = [
    ("T1", "a", DAY, 0.0, "purchase", "Shop", RUN_TIME),
    ("T1", "a", DAY, -0.0, "purchase", "Shop", RUN_TIME),
    ("T1", "a", DAY, 0.0, "purchase", None, RUN_TIME),
    ("T2", "a", DAY, math.nan, None, None, None),
    ("T3", "b", DAY, 8.0, "refund", "Other", None),
    ("T2", "a", DAY, math.inf, None, None, None),
    (None,) * 7,
    (None,) * 7,
    ("T3", "c", None, 2.0, "", "", None),
    ("T4", "c", None, None, "", "", None),
]


@pytest.fixture
def awkward(spark):
    return table(
        spark, TRANSACTION_SCHEMA, ((i, *row) for i, row in enumerate(EDGE_CASE_ROWS))
    )


@pytest.fixture
def job(spark, tmp_path):
    df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS row_ord",
        "'T' || id AS transaction_id",
        "'C' || pmod(hash(id), 500) AS customer_id",
        "date_add(DATE '2024-01-01', int(id / 1000)) AS transaction_date",
        "double(id % 50) AS transaction_amount",
        "if(id % 20 = 0, NULL, 'Shop') AS merchant",
    )
    input_df = store_parquet(df, f"{tmp_path}/input")
    return partial(
        transactions_daily.run, input_df, f"{tmp_path}/output", "run", RUN_TIME
    )


@pytest.fixture
def passes(spark):
    """Return a function that runs an action and counts its scans (records read / ``NUM_ROWS``)."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def count_scans(action, **kwargs):
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            action(**kwargs)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = map(
            jvm_sc.statusStore().lastStageAttempt,
            {n for job in jobs for n in job.stageIds},
        )
        return round(sum(stage.inputRecords() for stage in stages) / NUM_ROWS)

    return count_scans


def test_quality_checks_and_cleaning_share_duplicate_detection(job, passes):
    assert 0 < passes(job, last_phase="clean") <= 12


def test_analysis_stages_share_scans(job, passes):
    job(last_phase="clean")
    assert 0 < passes(job, last_phase="analyse", resume=True) <= 4


def test_metrics_from_digest_match_metrics_from_transactions(spark, data_dir):
    df = cleaning.with_finite_amounts(read_transactions(spark, data_dir))
    digest = periods.Digest.of(df)
    for summarize in (
        periods.daily_summary,
        periods.monthly_summary,
        periods.transaction_insights,
    ):
        assert summarize(digest).dtypes == summarize(df).dtypes
        assert_same_rows(summarize(digest), collect_rows(summarize(df)))
    retention_df = cohorts.cohort_retention(digest.visits(monthly=True))
    assert_same_rows(retention_df, collect_rows(cohorts.cohort_retention(df)))


def test_resume_skips_scans_for_completed_stages(job, passes):
    job(last_phase="analyse")
    assert passes(job, last_phase="analyse", resume=True) == 0


def test_inventory_counts_rows_without_full_scan(spark, tmp_path, passes):
    stages = Stages.begin(spark, str(tmp_path), "run", resume=False)
    df = spark.range(NUM_ROWS, numPartitions=1).selectExpr("xxhash64(id) AS value")
    stages.store("full", lambda: df, **{"parquet.block.size": 50_000})
    stages.store("empty", lambda: df.limit(0))
    stages.store("text", lambda: df.limit(3), "csv")
    df.limit(2).write.parquet(stages.path("full"), mode="append")

    def check_inventory():
        inventory_df = stages.inventory(["full", "empty", "text"])
        assert [dtype for _, dtype in inventory_df.dtypes] == [
            "string",
            "bigint",
            "int",
        ]
        assert_same_rows(
            inventory_df, [("full", NUM_ROWS + 2, 1), ("empty", 0, 1), ("text", 3, 1)]
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        original_conf = spark.conf.getAll
        assert passes(check_inventory) == 0
        assert spark.conf.getAll == original_conf


def test_resumed_run_rejects_invalid_input(awkward, tmp_path):
    run_job = partial(
        transactions_daily.run, output=str(tmp_path), run_id="run", run_time=RUN_TIME
    )
    run_job(awkward, last_phase="extract")
    with pytest.raises(ValidationError, match="customer_id"):
        run_job(awkward.drop("customer_id"), resume=True)
    with pytest.raises(ValidationError, match="has 0 rows"):
        run_job(awkward.limit(0), resume=True)
    with pytest.raises(ValidationError, match="has 10 rows"):
        run_job(awkward, settings=Settings(min_rows=11), resume=True)


@pytest.mark.parametrize(
    "chosen",
    [
        Settings(),
        Settings(fill_strategy="mean_fill"),
        Settings(duplicate_key=("transaction_id",)),
        Settings(duplicate_key=(*TRANSACTION_KEY, "merchant")),
    ],
)
def test_quality_checks_and_deduplication_handle_edge_cases(awkward, tmp_path, chosen):
    job_args = (awkward, str(tmp_path), "run", RUN_TIME, chosen)
    stages = transactions_daily.run(*job_args, last_phase="clean")
    metrics = dict(
        collect_rows(stages.read("quality_checks").select("check_name", "measure"))
    )
    assert metrics["input_rows"] == 10 and metrics["duplicate_rate"] == 0.3
    completeness = [metrics[f"completeness_{name}"] for name in awkward.columns[1:]]
    assert completeness == [0.8, 0.8, 0.6, 0.5, 0.6, 0.5, 0.3]
    expected_df = cleaning.deduplicate(stages.read("cleaned"), chosen.duplicate_key)
    assert_same_rows(stages.read("deduped"), collect_rows(expected_df))


def test_precomputed_duplicate_filter_does_not_affect_checks_on_empty_input(awkward):
    empty_df = awkward.limit(0)
    checks_df = quality.table_checks(
        empty_df, repeats=cleaning.build_transaction_duplicate_filter(empty_df)
    )
    assert_same_rows(checks_df.dropna(), [("input_rows", 0.0, "FAIL")])


def test_deduplicate_rejects_duplicate_filter_with_mismatched_key(awkward):
    duplicate_filter = cleaning.build_transaction_duplicate_filter(awkward)
    with pytest.raises(ValueError, match="transaction_id"):
        cleaning.deduplicate(
            awkward, ["transaction_id"], whole_rows=True, repeats=duplicate_filter
        )
