"""Monthly customer cohort queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import cohorts, sketches
from tallymill.operators.cleaning import deduplicate
from tallymill.plans.transaction_files import export_cohort_matrices
from tallymill.queries.inputs import read_deduplicated_transactions
from tallymill.queries.sql import TRANSACTIONS_SQL, half_even_sql
from tallymill.schemas import ROW_ORDER
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_transactions

_LABELLED_SQL = f"""{TRANSACTIONS_SQL}, labelled AS (
    SELECT *, strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', first_date, transaction_date)::INT AS period_number,
        count(DISTINCT customer_id) OVER (PARTITION BY last_day(first_date)) AS cohort_size
    FROM (
        SELECT *, min(transaction_date) OVER (PARTITION BY customer_id) AS first_date
        FROM clean WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
)"""


def assign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each deduplicated transaction with its customer's cohort month and month offset."""
    raw_df = read_transactions(spark, data_dir)
    deduplicated_df = deduplicate(raw_df).select(
        ROW_ORDER, "customer_id", "transaction_date"
    )
    return cohorts.assign_cohort(deduplicated_df, history=raw_df)


ASSIGN_COHORT_SQL = f"""{_LABELLED_SQL}
SELECT row_ord, customer_id, transaction_date, cohort_month, period_number FROM labelled"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's retention rate by months since the first transaction."""
    return cohorts.cohort_retention(read_transactions(spark, data_dir))


COHORT_RETENTION_SQL = f"""{_LABELLED_SQL}
SELECT cohort_month, period_number, count(DISTINCT customer_id) AS customers, cohort_size,
    customers / cohort_size AS retention_rate
FROM labelled GROUP BY cohort_month, period_number, cohort_size"""


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the count and retention matrices and return every cell, with null for empty cells."""
    return export_cohort_matrices(
        read_transactions(spark, data_dir), new_scratch_path(spark, "cohorts")
    )


COHORT_MATRIX_SQL = f"""
WITH retention AS ({COHORT_RETENTION_SQL}), grid AS (
    SELECT cohort_month,
        unnest((SELECT list(DISTINCT period_number) FROM retention)) AS period_number
    FROM retention WHERE period_number = 0
)
SELECT cohort_month, period_number, customers, retention_rate
FROM grid LEFT JOIN retention USING (cohort_month, period_number)"""


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cohorts and their average retention in periods 0 and 1."""
    return cohorts.cohort_summary(cohort_retention(spark, data_dir))


COHORT_SUMMARY_SQL = f"""
SELECT count(DISTINCT cohort_month) AS total_cohorts,
    coalesce(avg(retention_rate) FILTER (period_number = 0), 0) AS avg_retention_month_1,
    coalesce(avg(retention_rate) FILTER (period_number = 1), 0) AS avg_retention_period_1
FROM ({COHORT_RETENTION_SQL})"""


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's revenue over time, in total and per acquired customer."""
    return cohorts.cohort_revenue(read_deduplicated_transactions(spark, data_dir))


COHORT_REVENUE_SQL = f"""{_LABELLED_SQL}, totals AS (
    SELECT cohort_month, period_number, cohort_size, coalesce(sum(exact), 0) AS total,
        sum(total) OVER (PARTITION BY cohort_month ORDER BY period_number) AS so_far
    FROM labelled GROUP BY 1, 2, 3
)
SELECT cohort_month, period_number, cohort_size, {half_even_sql("total")} AS amount_sum,
    {half_even_sql("so_far")} AS cumulative_sum,
    {half_even_sql("so_far", "cohort_size")} AS cumulative_per_customer
FROM totals"""


def cohort_retention_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention using approximate distinct customer counts."""
    return sketches.cohort_retention(read_transactions(spark, data_dir))
