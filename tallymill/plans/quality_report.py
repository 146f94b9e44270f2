"""Data quality report covering all inputs."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import timestamp_ntz_lit
from tallymill.operators import quality, titles, users
from tallymill.operators.outliers import OUTLIER_METHODS
from tallymill.session import run_concurrently
from tallymill.sources.files import store_parquet


def with_run_metadata(report: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Add the given ``run_id`` and ``run_time`` as columns."""
    return report.withColumns(
        {"run_id": F.lit(run_id), "run_time": timestamp_ntz_lit(run_time)}
    )


def run(
    transactions: DataFrame,
    title_lists: Mapping[str, DataFrame],
    payloads: DataFrame,
    output: str,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """Run quality checks on all inputs, then write and return the report even if checks fail."""

    def run_title_check() -> DataFrame:
        violations = titles.constraint_violations(titles.union_platforms(title_lists))
        return quality.check_findings(
            "title_constraint_violations", violations, quality.FAIL
        )

    def run_outlier_check(method: str) -> DataFrame:
        return quality.check_outliers(method, OUTLIER_METHODS[method](transactions))

    # Each of these checks triggers its own initial scan, so run them concurrently.
    two_pass_checks = [
        run_title_check,
        *(partial(run_outlier_check, method) for method in OUTLIER_METHODS),
    ]
    rejected_df = users.rejected_payloads(users.screen_payloads(payloads))
    checks = [
        quality.table_checks(transactions),
        *run_concurrently(transactions.sparkSession, two_pass_checks),
        quality.check_findings("user_payload_rejects", rejected_df, quality.FAIL),
    ]
    return store_parquet(
        with_run_metadata(quality.with_overall_status(checks), run_id, run_time), output
    )
