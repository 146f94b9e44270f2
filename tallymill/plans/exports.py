"""Export jobs that write summaries to files and send pending documents to a search index."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.operators import documents, search
from tallymill.operators.screening import accepted, rejected
from tallymill.scratch import materialize
from tallymill.session import run_concurrently
from tallymill.sources import files, search_index

_BULK_LINE_COLUMNS = ("action_line", "doc_line")


def validate_summaries(
    reports: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Write and return the section checks. If ``strict``, raise after writing if any failed."""
    checks = files.store_parquet(documents.check_sections(reports), path)
    if strict and (failed_check := checks.filter(~F.col("validation_passed")).first()):
        raise ValidationError(
            f"Report {failed_check.report_id} lacks a section; see {path}"
        )
    return checks


def export_long(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite the long-format CSV export (category, metric, value) and return its rows."""
    return files.overwrite_csv(documents.long_form(reports), path)


def export_wide(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite the wide-format Parquet export (one column per metric) and return its rows."""
    return files.store_parquet(documents.wide_form(reports), path)


def export_json(
    reports: DataFrame, path: str, exported_at: datetime, job_id: str
) -> DataFrame:
    """Overwrite the JSON export, adding metadata, and return each document's metadata and text."""
    files.write_lines(documents.stamped(reports, exported_at, job_id), path)
    return documents.parse_export_metadata(reports.sparkSession.read.text(path))


def export_requests(requests: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Overwrite the bulk-load files and quarantine, and return each exported request's lines."""
    validated_df = search.validate_requests(requests)
    bulk_lines = accepted(validated_df).select("request_id", *_BULK_LINE_COLUMNS)
    run_concurrently(
        requests.sparkSession,
        [
            partial(search_index.write_bulk_files, bulk_lines, path),
            partial(
                files.write_parquet,
                rejected(validated_df).drop(*_BULK_LINE_COLUMNS),
                quarantine_path,
            ),
        ],
    )
    return bulk_lines


def export_catalog(
    catalog: DataFrame, path: str, index_name: str = "titles"
) -> DataFrame:
    """Overwrite the merged catalog's bulk-load files and return each title's lines."""
    bulk_lines = materialize(search.build_catalog_documents(catalog, index_name))
    search_index.write_bulk_files(bulk_lines, path)
    return bulk_lines


def send_index_requests(
    requests: DataFrame,
    sender: search_index.Sender,
    responses_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Send pending documents to a live search cluster and return the response to each request.

    ``sender`` is usually a :class:`~tallymill.sources.search_index.BulkEndpoint`. The request ID
    is used as the document ID, so indexing is idempotent for duplicate requests and task retries.
    """
    validated_df = search.validate_requests(
        requests, document_id=F.col("request_id").cast("string")
    )
    files.write_parquet(
        rejected(validated_df).drop(*_BULK_LINE_COLUMNS), quarantine_path
    )
    bulk_lines = accepted(validated_df).select("request_id", *_BULK_LINE_COLUMNS)
    return search_index.bulk_index(bulk_lines, sender, responses_path)
