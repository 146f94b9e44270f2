"""Data quality checks on the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import cleaning, outliers, quality
from tallymill.plans import quality_report as report_job
from tallymill.queries.catalog_loads import TITLE_CONSTRAINT_VIOLATIONS_SQL
from tallymill.queries.inputs import RUN_ID, RUN_TIME
from tallymill.queries.sql import TRANSACTIONS_SQL, fences_sql
from tallymill.queries.users import USER_PAYLOAD_REJECTS_SQL
from tallymill.schemas import AMOUNT, ROW_ORDER, TRANSACTION_COLUMNS
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_table, read_title_lists, read_transactions


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir).select(ROW_ORDER, AMOUNT)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each raw transaction column, flagging rates below 95%."""
    return quality.completeness(
        read_transactions(spark, data_dir).select(*TRANSACTION_COLUMNS)
    )


_PRESENT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS row_count, "
    f"count({name}) AS non_null_count FROM raw"
    for name in TRANSACTION_COLUMNS
)
COMPLETENESS_SQL = f"""{TRANSACTIONS_SQL}
SELECT *, non_null_count / nullif(row_count, 0) AS completeness,
    coalesce(completeness < 0.95, false) AS below_threshold
FROM ({_PRESENT_COUNTS_SQL})"""


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of exact duplicates in the raw transactions, flagging it above 5%."""
    return quality.duplicate_rate(
        read_transactions(spark, data_dir).select(*TRANSACTION_COLUMNS)
    )


DUPLICATE_RATE_SQL = f"""{TRANSACTIONS_SQL}
SELECT count(*) AS row_count, count(*) FILTER (copy > 1) AS duplicate_count,
    duplicate_count / nullif(row_count, 0) AS duplicate_rate,
    coalesce(duplicate_rate > 0.05, false) AS above_threshold
FROM (SELECT row_number() OVER (PARTITION BY {", ".join(TRANSACTION_COLUMNS)}) AS copy FROM raw)"""


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions with amounts outside the exact interquartile range (IQR) fences."""
    return outliers.iqr_outliers(_read_amounts(spark, data_dir))


OUTLIERS_IQR_SQL = f"""{TRANSACTIONS_SQL}, fences AS ({fences_sql("raw")})
SELECT row_ord, transaction_amount, low::DOUBLE AS lower_bound, high::DOUBLE AS upper_bound,
    count(*) OVER () AS outlier_count, count(*) OVER () / n AS outlier_rate
FROM raw JOIN fences ON exact < low OR exact > high"""


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions whose amount has an absolute z-score above 3."""
    return outliers.zscore_outliers(_read_amounts(spark, data_dir))


OUTLIERS_ZSCORE_SQL = f"""{TRANSACTIONS_SQL}, scored AS (
    SELECT row_ord, transaction_amount, count(transaction_amount) OVER () AS n,
        abs(transaction_amount - avg(transaction_amount) OVER ())
            / nullif(stddev_samp(transaction_amount) OVER (), 0) AS z_score
    FROM raw
)
SELECT * EXCLUDE (n), count(*) OVER () AS outlier_count, count(*) OVER () / n AS outlier_rate
FROM scored WHERE z_score > 3"""


def merchant_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR outlier statistics per merchant on cleaned transactions."""
    cleaned_df = cleaning.clean(read_transactions(spark, data_dir))
    return outliers.iqr_outliers_per_group(cleaned_df, ["merchant"])


MERCHANT_OUTLIERS_SQL = f"""{TRANSACTIONS_SQL}, fences AS ({fences_sql("clean", "merchant")})
SELECT merchant, n AS amount_count, q1::DOUBLE AS q1, q3::DOUBLE AS q3,
    count(*) FILTER (exact < low OR exact > high) AS outlier_count,
    outlier_count / n AS outlier_rate
FROM clean JOIN fences ON merchant = group_key GROUP BY merchant, n, q1, q3"""


def outlier_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the IQR outlier check with approximate quartiles to avoid shuffling the amounts."""
    return outliers.compute_approx_fences(_read_amounts(spark, data_dir))


def outliers_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by iterative sigma clipping, including those masked by larger outliers."""
    return outliers.sigma_clip(_read_amounts(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data quality report for transactions, title lists and user payloads."""
    report_df = report_job.run(
        read_transactions(spark, data_dir).select(*TRANSACTION_COLUMNS),
        read_title_lists(spark, data_dir),
        read_table(spark, data_dir, "user_payloads"),
        new_scratch_path(spark, "quality_report"),
        RUN_ID,
        RUN_TIME,
    )
    return report_df.drop("run_id", "run_time")


QUALITY_REPORT_SQL = f"""
WITH checks (check_name, measure, status) AS (
    SELECT 'input_rows', count(*)::DOUBLE, if(count(*) = 0, 'FAIL', 'PASS')
    FROM customer_transactions
    UNION ALL SELECT 'completeness_' || column_name, completeness,
        if(below_threshold, 'WARN', 'PASS') FROM ({COMPLETENESS_SQL})
    UNION ALL SELECT 'duplicate_rate', duplicate_rate, if(above_threshold, 'WARN', 'PASS')
    FROM ({DUPLICATE_RATE_SQL})
    UNION ALL SELECT 'outliers_iqr', count(*), 'PASS' FROM ({OUTLIERS_IQR_SQL})
    UNION ALL SELECT 'outliers_zscore', count(*), 'PASS' FROM ({OUTLIERS_ZSCORE_SQL})
    UNION ALL SELECT 'title_constraint_violations', count(*), if(count(*) > 0, 'FAIL', 'PASS')
    FROM ({TITLE_CONSTRAINT_VIOLATIONS_SQL})
    UNION ALL SELECT 'user_payload_rejects', count(*), if(count(*) > 0, 'FAIL', 'PASS')
    FROM ({USER_PAYLOAD_REJECTS_SQL})
)
SELECT *, if(bool_or(status = 'FAIL') OVER (), 'FAILED', 'PASSED') AS overall_status FROM checks"""
