"""Parsing, validation and export of archived summary documents."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import documents
from tallymill.plans import exports
from tallymill.plans.transactions_daily import Settings
from tallymill.queries.inputs import RUN_TIME
from tallymill.schemas import SUMMARY_SECTIONS
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_table

_DOCUMENTS_SQL = """documents AS (
    SELECT report_id, CASE WHEN json_type(valid) = 'OBJECT' THEN valid::JSON END AS doc
    FROM (
        SELECT *, CASE WHEN json_valid(report_json) THEN report_json END AS valid
        FROM archived_reports)
)"""
_MEMBERS_SQL = "unnest(map_entries(({})::MAP(VARCHAR, JSON)))"
_NUMBER_TYPES = ("BIGINT", "UBIGINT", "DOUBLE")


def _typed_field_sql(json_expr: str, path: str, sql_type: str) -> str:
    """Build SQL that extracts a JSON field as ``sql_type``, or null on a type mismatch."""
    allowed_types = {
        "VARCHAR": ["VARCHAR"],
        "BIGINT": _NUMBER_TYPES[:2],
        "DOUBLE": _NUMBER_TYPES,
    }
    return f"""CASE WHEN json_type({json_expr}, '$.{path}') IN {list(allowed_types[sql_type])}
        THEN ({json_expr} ->> '$.{path}')::{sql_type} END AS {path.rpartition(".")[2]}"""


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_reports")


def summary_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed history of trend metrics from the archived summaries."""
    return documents.extract_trend_history(_read_reports(spark, data_dir))


SUMMARY_JSON_SCAN_SQL = f"""
WITH {_DOCUMENTS_SQL}, metrics AS (
    SELECT *, {_MEMBERS_SQL.format("doc -> 'trend_analysis'")} AS member
    FROM documents WHERE json_type(doc, '$.trend_analysis') = 'OBJECT'
)
SELECT report_id, member.key AS metric, {_typed_field_sql("doc", "processing_date", "VARCHAR")},
    {_typed_field_sql("doc", "cohort_analysis.total_cohorts", "BIGINT")},
    {_typed_field_sql("member.value", "recent_growth_rate", "DOUBLE")},
    {_typed_field_sql("member.value", "trend_direction", "VARCHAR")},
    {_typed_field_sql("member.value", "volatility", "DOUBLE")}
FROM metrics"""


def summary_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived summary has its cohort, insight and trend sections."""
    return exports.validate_summaries(
        _read_reports(spark, data_dir), new_scratch_path(spark, "validation")
    )


SUMMARY_VALIDATE_SQL = f"""
WITH {_DOCUMENTS_SQL}, sections AS (
    SELECT *, coalesce(list_contains(json_keys(doc), section), false) AS found
    FROM (SELECT *, unnest({list(SUMMARY_SECTIONS)}) AS section FROM documents)
)
SELECT report_id, section || '_exists' AS check_name, if(found, 'PASS', 'FAIL') AS status,
    section || if(found, ' data found', ' data missing') AS message,
    bool_and(found) OVER (PARTITION BY report_id) AS validation_passed
FROM sections"""


def summary_export_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the summaries one level, export them as long-format CSV and read them back."""
    return exports.export_long(
        _read_reports(spark, data_dir), new_scratch_path(spark, "summary_long")
    )


def summary_export_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summaries to Parquet, one column per leaf field, and return the non-null cells."""
    wide_df = exports.export_wide(
        _read_reports(spark, data_dir), new_scratch_path(spark, "summary_wide")
    )
    return documents.wide_cells(wide_df)


SUMMARY_EXPORT_WIDE_SQL = f"""
WITH RECURSIVE {_DOCUMENTS_SQL}, nodes (report_id, name, value) AS (
    SELECT report_id, NULL::VARCHAR, doc FROM documents
    UNION ALL
    SELECT report_id, concat_ws('_', name, member.key), member.value
    FROM (
        SELECT report_id, name, {_MEMBERS_SQL.format("value")} AS member
        FROM nodes WHERE json_type(value) = 'OBJECT')
), leaves AS (
    SELECT *, value ->> '$' AS text,
        bool_and(json_type(value) IN {_NUMBER_TYPES}) OVER (PARTITION BY name) AS is_numeric
    FROM nodes WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
)
SELECT report_id, name AS column_name, CASE WHEN is_numeric THEN text::DOUBLE END AS number_value,
    CASE WHEN NOT is_numeric THEN text END AS text_value
FROM leaves"""


def summary_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summaries as JSON with metadata (time, format, job, run) and read them back."""
    path = new_scratch_path(spark, "summary_json")
    return exports.export_json(
        _read_reports(spark, data_dir), path, RUN_TIME, Settings().job_id
    )
