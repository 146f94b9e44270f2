"""The daily transaction job, from the raw extract to the published summary."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.functions.columns import named_struct
from tallymill.operators import (
    cleaning,
    cohorts,
    documents,
    periods,
    quality,
    summary,
    trends,
)
from tallymill.operators.csv_records import parse_transactions
from tallymill.operators.customers import customer_metrics
from tallymill.operators.duplicates import RepeatFilter
from tallymill.operators.outliers import OUTLIER_METHODS
from tallymill.operators.screening import Sides, settle
from tallymill.plans.quality_report import with_run_metadata
from tallymill.plans.stages import Stages
from tallymill.schemas import (
    AMOUNT,
    FILE_POSITION_TYPES,
    REQUIRED_TRANSACTION_COLUMNS,
    ROW_ORDER,
    TRANSACTION_KEY,
    TRANSACTION_TYPES,
    WINDOWS,
)
from tallymill.session import run_concurrently
from tallymill.sources import folders
from tallymill.sources.csv_files import scan_records
from tallymill.sources.files import read_json
from tallymill.sources.tables import small_table

log = logging.getLogger(__name__)

PHASES = ("extract", "clean", "analyse", "publish")


@dataclass(frozen=True)
class Settings:
    """Job configuration that can be overridden per deployment."""

    job_id: str = "transactions_daily_etl"
    completeness_threshold: float = quality.COMPLETENESS_THRESHOLD
    duplicate_threshold: float = quality.DUPLICATE_THRESHOLD
    outlier_method: str = "iqr"
    fill_strategy: str = "forward_fill"
    windows: tuple[int, ...] = WINDOWS
    min_rows: int = 1
    duplicate_key: tuple[str, ...] = TRANSACTION_KEY

    def __post_init__(self) -> None:
        if not self.duplicate_key or not set(self.duplicate_key) <= set(
            TRANSACTION_TYPES
        ):
            raise ValueError(
                f"duplicate_key must be some of {', '.join(TRANSACTION_TYPES)}"
            )
        if self.outlier_method not in OUTLIER_METHODS:
            raise ValueError(
                f"outlier_method must be one of {', '.join(OUTLIER_METHODS)}"
            )
        if self.fill_strategy not in cleaning.FILL_STRATEGIES:
            raise ValueError(
                f"fill_strategy must be one of {', '.join(cleaning.FILL_STRATEGIES)}"
            )


def run(
    transactions: DataFrame,
    output: str,
    run_id: str,
    run_time: datetime,
    settings: Settings = Settings(),
    resume: bool = False,
    last_phase: str = PHASES[-1],
) -> Stages:
    """Run the job, writing one directory per dataset under ``output``, and return its stages.

    Empty input or a missing required column raises before anything is written. Quality warnings
    do not fail the job. A new run overwrites all datasets. With ``resume``, datasets completed by
    a previous attempt of the same ``run_id`` are reused and only the rest are written.
    """
    if last_phase not in PHASES:
        raise ValueError(f"last_phase must be one of {', '.join(PHASES)}")
    required = (ROW_ORDER, *REQUIRED_TRANSACTION_COLUMNS)
    spark = transactions.sparkSession
    previous = resume and Stages.latest(spark, output, run_id)
    if previous and previous.written_by("raw"):
        # The input is already fully extracted, so validation only needs to count up to min_rows.
        quality.validate_input(
            transactions.limit(settings.min_rows), required, settings.min_rows
        )
        row_count = None
    else:
        row_count = quality.validate_input(transactions, required, settings.min_rows)
        log.info("Run %s has %d transactions", run_id, row_count)
    stages = Stages.begin(spark, output, run_id, resume)
    log.info("Attempt %d of run %s begins", stages.attempt, run_id)

    _extract(stages, transactions, row_count)
    if last_phase != "extract":
        _check_clean_and_analyse(stages, settings, analyse=last_phase != "clean")
    if last_phase == "publish":
        _publish(stages, settings, run_id, run_time)
    return stages


def run_on_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    run_id: str,
    run_time: datetime,
    settings: Settings = Settings(),
    resume: bool = False,
) -> Stages:
    """Run the job on CSV files with arbitrary headers, in file name order.

    Rejected files and records go to the ``quarantine`` dataset. Accepted records keep their
    ``file_name`` and ``record_number`` through cleaning. A missing input directory raises before
    anything is written; too few accepted records raises before anything is published.
    """
    if not folders.exists(spark, input_dir):
        raise ValidationError(f"There is no input at {input_dir}")
    stages = Stages.begin(spark, output, run_id, resume)
    lineage = (ROW_ORDER, *FILE_POSITION_TYPES)

    @cache
    def load() -> Sides:
        records = scan_records(spark, input_dir)
        return settle(parse_transactions(records, lenient=True), "csv_text")

    stages.store(
        "quarantine", lambda: load().rejected.select(*lineage, "csv_text", "reason")
    )
    accepted = stages.store(
        "extracted", lambda: load().accepted.select(*lineage, *TRANSACTION_TYPES)
    )
    row_count = quality.validate_input(accepted, min_rows=settings.min_rows)
    _check_clean_and_analyse(stages, settings)
    remaining = stages.read("deduped").count()
    counts = {"removed": row_count - remaining, "remaining": remaining}
    stages.store("cleaning_counts", partial(small_table, spark, [counts]))
    log.info("Cleaning removed %(removed)d rows and left %(remaining)d", counts)
    _publish(stages, settings, run_id, run_time)
    return stages


def read_published_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the summary published in ``output`` and return one row per metric."""
    document = read_json(spark, f"{output}/final_summary", summary.FIGURES_SCHEMA)
    return summary.extract_summary_metrics(document)


def _extract(stages: Stages, transactions: DataFrame, rows: int | None) -> None:
    """Write the raw CSV and parse it once; all downstream steps read the Parquet copy.

    Each file is read by a single task anyway, so gzip does not reduce parallelism.
    """
    build_raw = partial(_to_raw_schema, transactions)
    raw = stages.store("raw", build_raw, "csv", rows=rows, compression="gzip")
    stages.store("extracted", lambda: raw)


def _to_raw_schema(transactions: DataFrame) -> DataFrame:
    input_columns = transactions.columns
    return transactions.select(
        *(
            (F.col(name) if name in input_columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in {ROW_ORDER: "bigint", **TRANSACTION_TYPES}.items()
        )
    )


def _run_branches(stages: Stages, *branches: Callable[[], object]) -> None:
    run_concurrently(stages.spark, branches)


def _build_shared_duplicate_filter(
    stages: Stages, settings: Settings, raw: DataFrame
) -> RepeatFilter | None:
    """Build one filter for the duplicate check and deduplication, if both can use it.

    Duplicates share a customer, date and amount, and filling merchants changes none of these.
    """
    both_pending = not any(map(stages.written_by, ("quality_checks", "deduped")))
    covers_transaction_key = set(TRANSACTION_KEY) <= set(settings.duplicate_key)
    if (
        both_pending
        and covers_transaction_key
        and settings.fill_strategy == "forward_fill"
    ):
        return cleaning.build_transaction_duplicate_filter(raw)
    return None


def _check_clean_and_analyse(
    stages: Stages, settings: Settings, analyse: bool = True
) -> None:
    """Run quality checks concurrently with cleaning and analysis, since the checks only warn."""
    raw = stages.read("extracted")
    dup_filter = _build_shared_duplicate_filter(stages, settings, raw)

    def run_checks() -> DataFrame:
        method = settings.outlier_method
        find_outliers = partial(OUTLIER_METHODS[method], raw.select(ROW_ORDER, AMOUNT))
        outlier_check = quality.check_outliers(
            method, stages.store("outliers", find_outliers)
        )
        thresholds = (settings.completeness_threshold, settings.duplicate_threshold)
        return quality.table_checks(
            raw.drop(*FILE_POSITION_TYPES), *thresholds, dup_filter
        ).union(outlier_check)

    def clean_and_analyse() -> None:
        fill = cleaning.FILL_STRATEGIES[settings.fill_strategy]
        filled = stages.store("cleaned", partial(fill, raw))
        key = settings.duplicate_key
        dedupe = partial(
            cleaning.deduplicate, filled, key, whole_rows=True, repeats=dup_filter
        )
        stages.store("deduped", dedupe)
        if analyse:
            _analyse(stages, settings)

    _run_branches(
        stages, partial(stages.store, "quality_checks", run_checks), clean_and_analyse
    )


def _analyse(stages: Stages, settings: Settings) -> None:
    deduped = stages.read("deduped")
    _run_branches(
        stages,
        partial(_analyse_periods, stages, settings, deduped),
        partial(stages.store, "customer_metrics", partial(customer_metrics, deduped)),
        partial(stages.store, "time_features", partial(periods.time_features, deduped)),
    )


def _analyse_periods(stages: Stages, settings: Settings, deduped: DataFrame) -> None:
    """Run the four period analyses, sharing a pre-aggregation if at least three are pending.

    Pre-aggregating takes two scans, so it saves nothing for fewer analyses.
    """
    stage_names = (
        "rolling_metrics",
        "cohort_retention",
        "monthly_summary",
        "transaction_insights",
    )
    source = activity = deduped
    if sum(not stages.written_by(name) for name in stage_names) > 2:
        source = periods.Digest.of(deduped)
        activity = source.visits(monthly=True)

    def analyse_trends() -> None:
        daily = periods.daily_summary(source)
        build_rolling = partial(trends.rolling_metrics, daily, settings.windows)
        rolling = stages.store("rolling_metrics", build_rolling)
        growth = stages.store(
            "trends_with_growth", partial(trends.with_growth, rolling)
        )
        stages.store("trend_summary", partial(trends.trend_summary, growth))

    def analyse_cohorts() -> None:
        retention = stages.store(
            "cohort_retention", partial(cohorts.cohort_retention, activity)
        )
        observed = cohorts.get_observed_periods(retention)
        for name, measure in cohorts.MATRIX_MEASURES.items():
            stages.store(
                name,
                partial(cohorts.cohort_matrix, retention, measure, observed),
                "csv",
            )

    transforms = {
        "monthly_summary": periods.monthly_summary,
        "transaction_insights": periods.transaction_insights,
    }
    tasks = (
        partial(stages.store, name, partial(f, source))
        for name, f in transforms.items()
    )
    _run_branches(stages, analyse_trends, analyse_cohorts, *tasks)


def _publish(
    stages: Stages, settings: Settings, run_id: str, run_time: datetime
) -> None:
    def build_summary() -> DataFrame:
        return summary.analysis_summary(
            cohorts.cohort_summary(stages.read("cohort_retention")),
            stages.read("transaction_insights"),
            stages.read("trend_summary"),
            run_time,
        )

    stages.store("final_summary", build_summary, "json")
    summary_df = stages.spark.read.text(stages.path("final_summary")).select(
        F.lit(0).cast("long").alias("report_id"),
        F.lit(run_id).alias("run_label"),
        F.col("value").alias("report_json"),
    )

    def build_quality_report() -> DataFrame:
        sections = documents.check_sections(summary_df).select(
            "check_name", "status", "message"
        )
        checks = quality.with_overall_status([stages.read("quality_checks"), sections])
        report = checks.withColumn(
            "pipeline_metadata", named_struct(**summary.RUN_CONSTANTS)
        )
        return with_run_metadata(report, run_id, run_time)

    build_json_export = partial(
        documents.stamped, summary_df, run_time, settings.job_id
    )
    _run_branches(
        stages,
        partial(
            stages.store, "export_long", partial(documents.long_form, summary_df), "csv"
        ),
        partial(
            stages.store,
            "export_wide",
            partial(documents.wide_form, summary_df),
            "parquet",
        ),
        partial(stages.store, "export_json", build_json_export, "lines"),
        partial(stages.store, "quality_report", build_quality_report),
    )
    _enforce_quality_checks(stages.read("quality_report"))


def _enforce_quality_checks(report: DataFrame) -> None:
    """Log every check that did not pass, and raise if any failed."""
    flagged = report.filter(F.col("status") != quality.PASS).collect()
    for check in flagged:
        log.warning(
            "%s %s: %s", check.status, check.check_name, check.message or check.measure
        )
    if failed := [
        check.check_name for check in flagged if check.status == quality.FAIL
    ]:
        raise ValidationError(f"Checks failed: {', '.join(failed)}")
