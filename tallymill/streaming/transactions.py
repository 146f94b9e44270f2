"""Streaming jobs on raw transactions. There is no watermark, so late data is always processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.columns import concat_matching_names
from tallymill.functions.money import amount_statistics, amount_totals
from tallymill.operators.cleaning import with_finite_amounts
from tallymill.operators.customers import ACTIVE_DATE_COLUMNS, active_date_aggs
from tallymill.operators.outliers import compute_iqr_fences, is_outside_fences
from tallymill.operators.quality import COMPLETENESS_THRESHOLD
from tallymill.schemas import AMOUNT, TRANSACTION_COLUMNS, TRANSACTION_KEY
from tallymill.sources import folders
from tallymill.sources.files import write_parquet
from tallymill.sources.keyed_table import KeyedTable
from tallymill.streaming.duplicates import first_arrivals
from tallymill.streaming.runner import Progress, append_stream, upsert_stream


def pass_on_once(
    transactions: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Deduplicate transactions and append the first occurrence of each to a Parquet table."""
    deduplicated = first_arrivals(with_finite_amounts(transactions), TRANSACTION_KEY)
    return append_stream(deduplicated, path, progress)


def keep_daily_summary(
    transactions: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Maintain the daily summary of deduplicated transactions, keyed by ``transaction_date``.

    Streaming aggregations don't support exact distinct counts, so each row is also emitted with a
    null amount. Deduplication leaves exactly one such row per customer and date, and counting
    those gives the distinct customer count.
    """
    amount = F.col(AMOUNT)
    deduplicated = (
        with_finite_amounts(transactions)
        .filter(F.col("transaction_date").isNotNull())
        .withColumn(AMOUNT, F.explode(F.array(amount, F.lit(None))))
        .select(*TRANSACTION_KEY)
        .transform(first_arrivals, TRANSACTION_KEY)
    )
    totals = deduplicated.groupBy("transaction_date").agg(
        *amount_totals(AMOUNT),
        F.count(F.when(amount.isNull(), F.col("customer_id"))).alias(
            "customer_id_nunique"
        ),
    )
    summary = totals.select(
        "transaction_date", *amount_statistics(AMOUNT), "customer_id_nunique"
    )
    table = KeyedTable(transactions.sparkSession, path, ("transaction_date",))
    return upsert_stream(summary, table, progress)


def keep_customer_metrics(
    transactions: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Maintain totals and active dates of deduplicated transactions, keyed by ``customer_id``."""
    metrics = (
        with_finite_amounts(transactions)
        .filter(F.col("customer_id").isNotNull())
        .select(*TRANSACTION_KEY)
        .transform(first_arrivals, TRANSACTION_KEY)
        .groupBy("customer_id")
        .agg(*amount_totals(AMOUNT), *active_date_aggs())
        .select("customer_id", *amount_statistics(AMOUNT), *ACTIVE_DATE_COLUMNS)
    )
    table = KeyedTable(transactions.sparkSession, path, ("customer_id",))
    return upsert_stream(metrics, table, progress)


def monitor_quality(
    transactions: DataFrame,
    path: str,
    progress: Progress,
    threshold: float = COMPLETENESS_THRESHOLD,
) -> StreamingQuery:
    """Maintain completeness and late-arrival metrics for all raw rows by ``created_date``."""
    created_date = F.col("created_at").cast("date")
    ratios = {
        name: F.count(name) / F.count("*") for name in sorted(TRANSACTION_COLUMNS)
    }
    incomplete = concat_matching_names(
        {name: ratio < threshold for name, ratio in ratios.items()}
    )
    metrics = (
        with_finite_amounts(transactions)
        .groupBy(created_date.alias("created_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("transaction_date") < created_date).alias("late_count"),
            ratios["merchant"].alias("merchant_completeness"),
            ratios[AMOUNT].alias("amount_completeness"),
            incomplete.alias("columns_below"),
        )
    )
    table = KeyedTable(transactions.sparkSession, path, ("created_date",))
    return upsert_stream(metrics, table, progress)


def alert_on_outliers(
    transactions: DataFrame,
    history: DataFrame,
    fences_path: str,
    path: str,
    progress: Progress,
) -> StreamingQuery:
    """Append rows whose amount is outside the IQR fences, adding ``side`` and ``fence`` columns.

    The fences are computed from ``history`` on the first run, saved, and reused on later runs.
    """
    spark = transactions.sparkSession
    if not folders.is_committed(spark, fences_path):
        write_parquet(compute_iqr_fences(history), fences_path)
    fences = spark.read.schema("lower_bound double, upper_bound double").parquet(
        fences_path
    )
    lower, upper = (F.lit(bound).cast("double") for bound in fences.first())

    is_low = F.col(AMOUNT) < lower
    alerts = transactions.filter(
        is_outside_fences(F.col(AMOUNT), lower, upper)
    ).withColumns(
        {
            "side": F.when(is_low, "low").otherwise("high"),
            "fence": F.when(is_low, lower).otherwise(upper),
        }
    )
    return append_stream(alerts, path, progress)
