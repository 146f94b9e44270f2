"""Queries that replay a table through a streaming job in batches, restarting between batches.

Each query returns the final contents of the job's output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.cohorts import COHORT_PERIOD_KEY
from tallymill.plans.catalog import get_catalog_table
from tallymill.queries.catalog_loads import CATALOG_MERGE_TITLES_SQL
from tallymill.queries.cohorts import COHORT_RETENTION_SQL
from tallymill.queries.inputs import CUTOVER, split_at_cutover
from tallymill.queries.sql import TRANSACTIONS_SQL, fences_sql
from tallymill.queries.transactions import CUSTOMER_METRICS_SQL, DAILY_SUMMARY_SQL
from tallymill.queries.users import RESPONSES_SQL
from tallymill.schemas import (
    AMOUNT,
    ROW_ORDER,
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    USER_COLUMNS,
)
from tallymill.scratch import new_scratch_path
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import read_table, read_title_lists, read_transactions
from tallymill.streaming import cohorts, loads, transactions
from tallymill.streaming.replay import replay
from tallymill.streaming.runner import Progress


def _read_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir).select(ROW_ORDER, *TRANSACTION_KEY)


def users_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user payloads into the users table with exactly-once semantics."""
    scratch_dir = new_scratch_path(spark, "users")
    table_path = f"{scratch_dir}/users"
    quarantine_path = f"{scratch_dir}/quarantine"
    start_query = partial(
        loads.ingest_users, table_path=table_path, quarantine_path=quarantine_path
    )
    replay([read_table(spark, data_dir, "user_payloads")], start_query)
    return spark.read.parquet(table_path).drop("batch")


USERS_INGEST_STREAM_SQL = f"""{RESPONSES_SQL}
SELECT payload_id, {", ".join(USER_COLUMNS)} FROM accepted"""


def transactions_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first occurrence however late duplicates arrive."""
    path = new_scratch_path(spark, "first_arrivals")
    transactions_df = read_transactions(spark, data_dir).select(
        ROW_ORDER, "transaction_id", *TRANSACTION_KEY
    )
    replay([transactions_df], partial(transactions.pass_on_once, path=path))
    return spark.read.parquet(path).select(
        *TRANSACTION_KEY, ROW_ORDER, "transaction_id"
    )


def daily_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary, handling duplicates and late-arriving rows."""
    path = new_scratch_path(spark, "daily_summary")
    start_query = partial(transactions.keep_daily_summary, path=path)
    replay([_read_transaction_keys(spark, data_dir)], start_query)
    return KeyedTable(spark, path, ("transaction_date",)).read()


DAILY_SUMMARY_STREAM_SQL = DAILY_SUMMARY_SQL


def customer_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's running totals and active dates."""
    path = new_scratch_path(spark, "customer_metrics")
    start_query = partial(transactions.keep_customer_metrics, path=path)
    replay([_read_transaction_keys(spark, data_dir)], start_query)
    return KeyedTable(spark, path, ("customer_id",)).read()


CUSTOMER_METRICS_STREAM_SQL = f"""
SELECT * EXCLUDE (transaction_amount_std, transaction_type_mode, avg_transaction_per_day)
FROM ({CUSTOMER_METRICS_SQL})"""


def quality_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track completeness and late-arriving transaction counts by record creation date."""
    path = new_scratch_path(spark, "quality_monitor")
    replay(
        [read_transactions(spark, data_dir)],
        partial(transactions.monitor_quality, path=path),
    )
    return KeyedTable(spark, path, ("created_date",)).read()


_COLUMNS_BELOW_SQL = ", ".join(
    f"if(count({name}) * 100 < count(*) * 95, '{name}', NULL)"
    for name in sorted(TRANSACTION_COLUMNS)
)
QUALITY_MONITOR_STREAM_SQL = f"""{TRANSACTIONS_SQL}
SELECT created_at::DATE AS created_date, count(*) AS row_count,
    count(*) FILTER (transaction_date < created_at::DATE) AS late_count,
    count(merchant) / count(*) AS merchant_completeness,
    count(transaction_amount) / count(*) AS amount_completeness,
    concat_ws(',', {_COLUMNS_BELOW_SQL}) AS columns_below
FROM raw GROUP BY 1"""


def outlier_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each new transaction outside the IQR fences of the historical data."""
    transactions_df = read_transactions(spark, data_dir).select(
        ROW_ORDER, "customer_id", AMOUNT, "created_at"
    )
    history_df, _ = split_at_cutover(transactions_df, "created_at")
    scratch_dir = new_scratch_path(spark, "outlier_alerts")
    fences_path = f"{scratch_dir}/fences"
    alerts_path = f"{scratch_dir}/alerts"

    def start_query(stream_df: DataFrame, progress: Progress) -> StreamingQuery:
        _, increment_df = split_at_cutover(stream_df, "created_at")
        return transactions.alert_on_outliers(
            increment_df, history_df, fences_path, alerts_path, progress
        )

    replay([transactions_df], start_query)
    return spark.read.parquet(alerts_path).drop("created_at")


OUTLIER_ALERTS_STREAM_SQL = f"""{TRANSACTIONS_SQL}, history AS (
    SELECT * FROM raw WHERE created_at IS NULL OR created_at < TIMESTAMP '{CUTOVER}'
), fences AS ({fences_sql("history")})
SELECT row_ord, customer_id, transaction_amount, if(exact < low, 'low', 'high') AS side,
    if(exact < low, low, high)::DOUBLE AS fence
FROM raw JOIN fences ON exact < low OR exact > high WHERE created_at >= TIMESTAMP '{CUTOVER}'"""


def cohort_retention_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update cohort retention; late rows can move customers to earlier cohorts."""
    path = new_scratch_path(spark, "cohort_retention")
    start_query = partial(cohorts.keep_retention, path=path)
    replay([_read_transaction_keys(spark, data_dir).drop(AMOUNT)], start_query)
    return KeyedTable(spark, path, COHORT_PERIOD_KEY).read()


COHORT_RETENTION_STREAM_SQL = COHORT_RETENTION_SQL


def catalog_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the platforms' title streams into the unified catalog, handling out-of-order rows."""
    title_lists = read_title_lists(spark, data_dir)
    path = new_scratch_path(spark, "catalog")

    def start_query(*stream_dfs: DataFrame, progress: Progress) -> StreamingQuery:
        return loads.upsert_catalog(dict(zip(title_lists, stream_dfs)), path, progress)

    replay(list(title_lists.values()), start_query)
    return get_catalog_table(spark, path).read()


CATALOG_UPSERT_STREAM_SQL = CATALOG_MERGE_TITLES_SQL
