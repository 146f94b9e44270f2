"""Queries that fill missing values, deduplicate transactions and inject duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import finite_or_null
from tallymill.operators import cleaning, duplicates, filling
from tallymill.plans.transaction_files import export_clean
from tallymill.queries.sql import TRANSACTIONS_SQL
from tallymill.schemas import AMOUNT, ROW_ORDER
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_transactions


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw transactions with missing merchants forward-filled in file order."""
    df = read_transactions(spark, data_dir).select(
        ROW_ORDER, "transaction_id", "customer_id", "merchant"
    )
    return cleaning.fill_merchants(
        df.withColumn("was_filled", F.col("merchant").isNull())
    )


FORWARD_FILL_SQL = """
SELECT row_ord, transaction_id, customer_id,
    coalesce(last_value(t.merchant IGNORE NULLS) OVER (ORDER BY row_ord), 'Unknown') AS merchant,
    t.merchant IS NULL AS was_filled
FROM customer_transactions t"""


def mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw transactions with missing amounts imputed using the overall mean."""
    df = read_transactions(spark, data_dir).withColumn(
        "was_missing", finite_or_null(AMOUNT).isNull()
    )
    return filling.mean_fill(df)


MEAN_FILL_SQL = f"""{TRANSACTIONS_SQL}
SELECT * EXCLUDE (exact) REPLACE (
        coalesce(transaction_amount, avg(transaction_amount) OVER ()) AS transaction_amount),
    exact IS NULL AS was_missing
FROM raw"""


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transactions, export them to CSV, and read them back."""
    return export_clean(
        read_transactions(spark, data_dir), new_scratch_path(spark, "clean")
    ).rows


TRANSACTIONS_CLEAN_SQL = f"{TRANSACTIONS_SQL} SELECT * EXCLUDE (exact) FROM clean"


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with exactly 2% duplicated, to test quality checks and cleaning."""
    return duplicates.inject_duplicates(read_transactions(spark, data_dir))
