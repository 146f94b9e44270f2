"""Queries for the daily transaction ETL job, extracts and incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import transactions_daily
from tallymill.plans.transaction_files import extract_orders
from tallymill.plans.transactions_incremental import (
    TransactionStore,
    upsert_daily_summary,
    with_upsert_action,
)
from tallymill.queries.cohorts import COHORT_SUMMARY_SQL
from tallymill.queries.inputs import CUTOVER, RUN_ID, RUN_TIME, split_at_cutover
from tallymill.queries.sql import TRANSACTIONS_SQL
from tallymill.queries.transactions import (
    DAILY_SUMMARY_SQL,
    TRANSACTION_INSIGHTS_SQL,
    TREND_SUMMARY_SQL,
)
from tallymill.schemas import ROW_ORDER, TRANSACTION_KEY
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_table, read_transactions

_IS_NEW_SQL = f"coalesce(created_at >= TIMESTAMP '{CUTOVER}', false)"


def transactions_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL job and return the metrics from its published summary."""
    output_path = new_scratch_path(spark, "transactions_daily")
    transactions_daily.run(
        read_transactions(spark, data_dir), output_path, RUN_ID, RUN_TIME
    )
    return transactions_daily.read_published_metrics(spark, output_path)


TRANSACTIONS_DAILY_ETL_SQL = f"""
SELECT 'transaction_insights' AS section, insight AS item, group_key,
    unnest(['sum', 'mean', 'count']) AS statistic,
    unnest([amount_sum, amount_mean, amount_count]) AS number_value, NULL::VARCHAR AS text_value
FROM ({TRANSACTION_INSIGHTS_SQL})
UNION ALL
SELECT 'trend_analysis', metric, '',
    unnest(['recent_growth_rate', 'volatility', 'trend_direction']),
    unnest([recent_growth_rate, volatility, NULL]), unnest([NULL, NULL, trend_direction])
FROM ({TREND_SUMMARY_SQL})
UNION ALL
SELECT 'cohort_analysis', '', '',
    unnest(['total_cohorts', 'avg_retention_month_1', 'avg_retention_period_1']),
    unnest([total_cohorts, avg_retention_month_1, avg_retention_period_1]), NULL
FROM ({COHORT_SUMMARY_SQL})"""


def transactions_extract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract orders to CSV in the raw transaction schema and read them back."""
    return extract_orders(
        read_table(spark, data_dir, "orders"), new_scratch_path(spark, "extract")
    )


TRANSACTIONS_EXTRACT_ORDERS_SQL = """
SELECT printf('TXN_%08d', o_orderkey) AS transaction_id,
    printf('CUST_%06d', o_custkey) AS customer_id,
    strftime(o_orderdate, '%Y-%m-%d') AS transaction_date,
    CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS transaction_amount,
    strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S') AS created_at
FROM orders"""


def transactions_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an incremental batch into the transaction history and return the stored table."""
    history_df, increment_df = split_at_cutover(
        read_transactions(spark, data_dir), "created_at"
    )
    store = TransactionStore(spark, new_scratch_path(spark, "transaction_store"))
    store.merge(history_df, "history")
    store.merge(increment_df, "increment")
    return store.read()


TRANSACTIONS_INCREMENTAL_MERGE_SQL = f"""{TRANSACTIONS_SQL}
SELECT * EXCLUDE (exact), if({_IS_NEW_SQL}, 'increment', 'history') AS loaded_by FROM raw
QUALIFY row_number() OVER (
    PARTITION BY customer_id, transaction_date, transaction_amount ORDER BY loaded_by, row_ord
) = 1"""


def daily_summary_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after upserting a batch with new dates, late rows and duplicates."""
    batches = split_at_cutover(read_transactions(spark, data_dir), "created_at")
    history_df, increment_df = (
        df.select(ROW_ORDER, *TRANSACTION_KEY) for df in batches
    )
    scratch_dir = new_scratch_path(spark, "daily_summary")
    paths = (f"{scratch_dir}/transactions", f"{scratch_dir}/summary")
    upsert_daily_summary(history_df, "history", *paths)
    return with_upsert_action(
        upsert_daily_summary(increment_df, "increment", *paths), "increment"
    )


DAILY_SUMMARY_LATE_UPSERT_SQL = f"""
SELECT * FROM ({DAILY_SUMMARY_SQL}) JOIN (
    SELECT transaction_date, CASE WHEN bool_and({_IS_NEW_SQL}) THEN 'inserted'
        WHEN bool_or({_IS_NEW_SQL}) THEN 'revised' ELSE 'kept' END AS upsert_action
    FROM customer_transactions GROUP BY 1
) USING (transaction_date)"""
