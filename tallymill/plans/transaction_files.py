"""File ingestion and export jobs for transactions."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.functions.dates import iso_seconds
from tallymill.functions.money import finite_or_null
from tallymill.functions.text import customer_id, transaction_id
from tallymill.operators import cleaning, cohorts
from tallymill.operators.csv_records import parse_transactions, quarantine_columns
from tallymill.operators.screening import settle
from tallymill.schemas import ROW_ORDER, TRANSACTION_COLUMNS
from tallymill.scratch import materialize
from tallymill.session import run_concurrently
from tallymill.sources.files import overwrite_csv, store_parquet

log = logging.getLogger(__name__)


def extract_orders(orders: DataFrame, path: str) -> DataFrame:
    """Map orders to the raw transaction schema, overwrite the CSV extract, and return it."""
    extract = orders.select(
        transaction_id("o_orderkey").alias("transaction_id"),
        customer_id("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("date").cast("string").alias("transaction_date"),
        finite_or_null("o_totalprice").alias("transaction_amount"),
        iso_seconds("o_orderdate").alias("created_at"),
    )
    return overwrite_csv(extract, path)


def ingest_csv(
    records: DataFrame, table_path: str, quarantine_path: str, lenient: bool = False
) -> DataFrame:
    """Load raw CSV records into a typed table and return it, overwriting table and quarantine."""
    parsed = settle(parse_transactions(records, lenient), "csv_text")
    valid = parsed.accepted.select(ROW_ORDER, "file_name", *TRANSACTION_COLUMNS)
    invalid = parsed.rejected.select(*quarantine_columns(records))
    table, _ = run_concurrently(
        records.sparkSession,
        [
            partial(store_parquet, valid, table_path),
            partial(store_parquet, invalid, quarantine_path),
        ],
    )
    return table


@dataclass(frozen=True)
class CleanExport:
    """Exported rows, with the counts of rows removed and remaining after cleaning."""

    rows: DataFrame
    removed: int
    remaining: int


def export_clean(transactions: DataFrame, path: str) -> CleanExport:
    """Fill missing merchants, deduplicate, and overwrite the CSV export with the result."""
    observation = Observation()
    cleaned = cleaning.clean(transactions).observe(
        observation, F.count("*").alias("rows")
    )
    exported = overwrite_csv(cleaned, path)
    remaining = observation.get["rows"]
    removed = transactions.count() - remaining
    log.info("Cleaning removed %d rows and left %d", removed, remaining)
    return CleanExport(exported, removed, remaining)


def export_cohort_matrices(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the count and rate matrix CSVs and return them unpivoted and joined."""
    retention = materialize(cohorts.cohort_retention(transactions))
    periods = cohorts.get_observed_periods(retention)

    def export_matrix(name: str, measure: str) -> DataFrame:
        matrix = overwrite_csv(
            cohorts.cohort_matrix(retention, measure, periods), f"{output_dir}/{name}"
        )
        return cohorts.unpivot_matrix(matrix, measure, dict(retention.dtypes)[measure])

    export_tasks = (
        partial(export_matrix, *entry) for entry in cohorts.MATRIX_MEASURES.items()
    )
    counts, rates = run_concurrently(transactions.sparkSession, export_tasks)
    return counts.join(rates, list(cohorts.COHORT_PERIOD_KEY))
