"""Transaction metrics by customer, period and merchant, and their trends."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import cleaning, customers, periods, sketches, trends
from tallymill.queries.inputs import read_deduplicated_transactions
from tallymill.queries.sql import TRANSACTIONS_SQL, amount_statistics_sql, half_even_sql
from tallymill.schemas import AMOUNT, ROW_ORDER, TRANSACTION_KEY, WINDOWS
from tallymill.scratch import new_scratch_path
from tallymill.sources.files import store_parquet
from tallymill.sources.tables import read_transactions

_PERIOD_FIGURES_SQL = f"{amount_statistics_sql(AMOUNT)}, count(DISTINCT customer_id) AS customer_id_nunique"
_ROLLING_SOURCE_COLUMNS = {
    "rolling_sum": "transaction_amount_sum",
    "rolling_avg_amount": "transaction_amount_mean",
    "rolling_customer_count": "customer_id_nunique",
}
_METRICS = [f"{name}_{size}d" for size in WINDOWS for name in _ROLLING_SOURCE_COLUMNS]


def _rolling_means_sql(source_columns: dict[str, str], partition: str = "") -> str:
    def mean_sql(column: str, size: int) -> str:
        frame = (
            f"OVER ({partition} ORDER BY transaction_date ROWS {size - 1} PRECEDING)"
        )
        return half_even_sql(
            f"sum({column}::DECIMAL(24, 2)) {frame}", f"count({column}) {frame}"
        )

    return ", ".join(
        f"{mean_sql(column, size)} AS {name}_{size}d"
        for size in WINDOWS
        for name, column in source_columns.items()
    )


def _growth_sql(column: str, partition: str = "") -> str:
    previous = f"lag({column}) OVER ({partition} ORDER BY transaction_date)"
    return f"100 * ({column} / nullif({previous}, 0) - 1) AS {column}_growth"


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and activity metrics for each customer."""
    return customers.customer_metrics(read_deduplicated_transactions(spark, data_dir))


CUSTOMER_METRICS_SQL = f"""{TRANSACTIONS_SQL}, favourites AS (
    SELECT customer_id, first(transaction_type ORDER BY uses DESC, transaction_type) AS favourite
    FROM (
        SELECT customer_id, transaction_type, count(*) AS uses
        FROM clean WHERE transaction_type IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id
)
SELECT customer_id, {amount_statistics_sql(AMOUNT)},
    round_even(round(stddev_samp(exact * 100), 9), 0) / 100 AS transaction_amount_std,
    min(transaction_date) AS transaction_date_min, max(transaction_date) AS transaction_date_max,
    coalesce(min(favourite), 'purchase') AS transaction_type_mode,
    (transaction_date_max - transaction_date_min)::INT AS days_active,
    {half_even_sql("count(exact)", "if(days_active = 0, 1, days_active)")}
        AS avg_transaction_per_day
FROM clean LEFT JOIN favourites USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend over the trailing 7, 30 and 90 calendar days."""
    return customers.compute_rolling_spend(
        read_deduplicated_transactions(spark, data_dir)
    )


def _trailing_spend_sql(days: int) -> str:
    frame = f"""OVER (PARTITION BY customer_id ORDER BY transaction_date
        RANGE INTERVAL {days - 1} DAYS PRECEDING)"""
    spend = half_even_sql(f"coalesce(sum(exact) {frame}, 0)")
    return f"{spend} AS spend_{days}d, count(exact) {frame} AS count_{days}d"


CUSTOMER_ROLLING_SPEND_SQL = f"""{TRANSACTIONS_SQL}
SELECT DISTINCT customer_id, transaction_date, {", ".join(map(_trailing_spend_sql, WINDOWS))}
FROM clean WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions with calendar features derived from their dates."""
    df = read_deduplicated_transactions(spark, data_dir).select(
        ROW_ORDER, *TRANSACTION_KEY
    )
    return periods.time_features(df)


TIME_FEATURES_SQL = f"""{TRANSACTIONS_SQL}
SELECT row_ord, customer_id, transaction_date, transaction_amount,
    year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
    (isodow(transaction_date) - 1)::INT AS day_of_week, day(transaction_date)::INT AS day_of_month,
    week(transaction_date)::INT AS week_of_year,
    coalesce(isodow(transaction_date) > 5, false) AS is_weekend,
    quarter(transaction_date)::INT AS quarter
FROM clean"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics and distinct customer counts per calendar month."""
    return periods.monthly_summary(read_deduplicated_transactions(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""{TRANSACTIONS_SQL}
SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
    {_PERIOD_FIGURES_SQL}
FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics and distinct customer counts per business date."""
    return periods.daily_summary(read_deduplicated_transactions(spark, data_dir))


DAILY_SUMMARY_SQL = f"""{TRANSACTIONS_SQL}
SELECT transaction_date, {_PERIOD_FIGURES_SQL}
FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1"""


def transaction_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics by day of week, weekend flag, month and transaction type."""
    return periods.transaction_insights(read_deduplicated_transactions(spark, data_dir))


TRANSACTION_INSIGHTS_SQL = f"""{TRANSACTIONS_SQL}, grouped (insight, group_key, exact) AS (
    SELECT 'day_of_week_patterns', (isodow(transaction_date) - 1)::VARCHAR, exact FROM clean
    UNION ALL
    SELECT 'weekend_analysis', if(isodow(transaction_date) > 5, 'true', 'false'), exact FROM clean
    UNION ALL SELECT 'monthly_trends', strftime(transaction_date, '%Y-%m'), exact FROM clean
    UNION ALL SELECT 'transaction_type_analysis', transaction_type, exact FROM clean
)
SELECT insight, group_key, {amount_statistics_sql("amount")}
FROM grouped WHERE group_key IS NOT NULL GROUP BY 1, 2"""


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary with rolling means over the last 7, 30 and 90 dates with data."""
    return trends.rolling_metrics(daily_summary(spark, data_dir))


ROLLING_METRICS_SQL = f"SELECT *, {_rolling_means_sql(_ROLLING_SOURCE_COLUMNS)} FROM ({DAILY_SUMMARY_SQL})"


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in each rolling metric from one date to the next."""
    growth_df = trends.with_growth(rolling_metrics(spark, data_dir))
    return growth_df.select("transaction_date", *trends.get_growth_columns(growth_df))


GROWTH_RATES_SQL = f"""
SELECT transaction_date, {", ".join(map(_growth_sql, _METRICS))} FROM ({ROLLING_METRICS_SQL})"""


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the recent growth, trend direction and volatility of each rolling metric."""
    return trends.trend_summary(growth_rates(spark, data_dir))


_TREND_FIGURES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS metric, avg({name}_growth) FILTER (age <= 30) AS recent,
        stddev_samp({name}_growth) AS deviation FROM growth""" for name in _METRICS
)
TREND_SUMMARY_SQL = f"""
WITH growth AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY transaction_date DESC) AS age FROM ({GROWTH_RATES_SQL})
)
SELECT metric, round_even(recent, 2) AS recent_growth_rate,
    if(recent > 0, 'increasing', 'decreasing') AS trend_direction,
    round_even(deviation, 2) AS volatility
FROM ({_TREND_FIGURES_SQL})"""


def merchant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, rolling means and growth per merchant from cleaned transactions."""
    return trends.merchant_trends(cleaning.clean(read_transactions(spark, data_dir)))


MERCHANT_TRENDS_SQL = f"""{TRANSACTIONS_SQL}, daily AS (
    SELECT merchant, transaction_date, {half_even_sql("coalesce(sum(exact), 0)")} AS amount_sum
    FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1, 2
), smoothed AS (
    SELECT *, {_rolling_means_sql({"rolling_sum": "amount_sum"}, "PARTITION BY merchant")}
    FROM daily
)
SELECT *, {_growth_sql("rolling_sum_7d", "PARTITION BY merchant")} FROM smoothed"""


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, per month and overall from stored daily sketches."""
    sketch_df = sketches.daily_sketches(read_transactions(spark, data_dir))
    return sketches.estimate_active_customers(
        store_parquet(sketch_df, new_scratch_path(spark, "daily_sketches"))
    )


def rolling_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over the trailing 7, 30 and 90 calendar days."""
    return sketches.estimate_rolling_customers(
        sketches.daily_sketches(read_transactions(spark, data_dir))
    )
