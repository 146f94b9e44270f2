"""Publish a directory of summary documents in three formats and report each file's status."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.functions import json_text
from tallymill.functions.columns import named_struct
from tallymill.operators import documents
from tallymill.operators.quality import FAIL, PASS
from tallymill.operators.screening import accepted, rejected
from tallymill.operators.summary import RUN_CONSTANTS
from tallymill.plans import exports
from tallymill.plans.quality_report import with_run_metadata
from tallymill.schemas import SUMMARY_SECTIONS
from tallymill.scratch import stored
from tallymill.session import run_concurrently
from tallymill.sources import files
from tallymill.sources.document_files import scan_documents

JOB_ID = "summary_files_publish"
PASSED = "PASSED"


def publish(
    spark: SparkSession,
    input_dir: str,
    output: str,
    run_time: datetime,
    run_id: str = documents.UNKNOWN_RUN,
    strict: bool = False,
) -> DataFrame:
    """Overwrite exports, ``quarantine`` and ``quality_report`` in ``output``; return the report.

    ``report_id`` is the number in a file name like ``17.json``, or else a hash of the name.
    ``status`` is ``UNREADABLE`` unless the file is a single UTF-8 JSON object, and ``FAILED`` if a
    section is missing. Failed documents are still exported. If ``strict`` is set, any status other
    than ``PASSED`` raises ``ValidationError`` after all outputs are written.
    """
    reports = stored(
        _prepare_reports(scan_documents(spark, input_dir), run_id), "documents"
    )
    readable = accepted(reports)
    unreadable = rejected(reports).select("file_name", "report_json", "reason")
    validation_results = with_run_metadata(_validate_reports(reports), run_id, run_time)
    quality_report, *_ = run_concurrently(
        spark,
        [
            partial(
                files.store_parquet, validation_results, f"{output}/quality_report"
            ),
            partial(files.write_parquet, unreadable, f"{output}/quarantine"),
            partial(exports.export_long, readable, f"{output}/export_long"),
            partial(exports.export_wide, readable, f"{output}/export_wide"),
            partial(
                exports.export_json, readable, f"{output}/export_json", run_time, JOB_ID
            ),
        ],
    )
    if strict and (failure := quality_report.filter(F.col("status") != PASSED).first()):
        raise ValidationError(
            f"The file {failure.file_name} has the status {failure.status}"
        )
    return quality_report


def read_publish_status(spark: SparkSession, output: str) -> DataFrame:
    """Return each file's status, long row count, wide cell count and exported JSON."""
    long_rows = files.read_csv(spark, f"{output}/export_long", documents.LONG_SCHEMA)
    wide_cells = documents.wide_cells(spark.read.parquet(f"{output}/export_wide"))
    json_df = documents.parse_export_metadata(spark.read.text(f"{output}/export_json"))
    status_df = spark.read.parquet(f"{output}/quality_report")
    status_df = status_df.select("report_id", "status", "missing_sections")
    for name, df in {"long_rows": long_rows, "wide_cells": wide_cells}.items():
        counts = df.groupBy("report_id").agg(F.count("*").alias(name))
        status_df = status_df.join(counts, "report_id", "left").fillna(0, name)
    return status_df.join(
        json_df.select("report_id", "exported_json"), "report_id", "left"
    )


def _prepare_reports(files_df: DataFrame, run_id: str) -> DataFrame:
    parsed_id = F.regexp_extract("file_name", r"\A(0|-?[1-9]\d*)\.json\z", 1).try_cast(
        "long"
    )
    text = F.col("content").cast("string")
    reason = (
        F.when(F.length("content") == 0, "empty")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(json_text.is_object(text), None)
        .when(json_text.is_valid(text), "not_an_object")
        .otherwise("invalid_json")
    )
    return files_df.select(
        F.coalesce(parsed_id, F.xxhash64("file_name")).alias("report_id"),
        "file_name",
        F.lit(run_id).alias("run_label"),
        F.make_valid_utf8(text).alias("report_json"),
        reason.alias("reason"),
    )


def _validate_reports(reports: DataFrame) -> DataFrame:
    status = F.when(F.col("reason").isNotNull(), "UNREADABLE").when(
        F.size("absent") > 0, "FAILED"
    )
    checks = (
        F.when(F.array_contains("absent", section), FAIL)
        .otherwise(PASS)
        .alias(f"{section}_exists")
        for section in SUMMARY_SECTIONS
    )
    readable_text = F.when(F.col("reason").isNull(), F.col("report_json"))
    return reports.withColumn(
        "absent", documents.find_missing_sections(readable_text)
    ).select(
        "report_id",
        "file_name",
        status.otherwise(PASSED).alias("status"),
        F.array_join("absent", ",").alias("missing_sections"),
        *checks,
        named_struct(**RUN_CONSTANTS).alias("pipeline_metadata"),
    )
