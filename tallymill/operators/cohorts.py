"""Monthly cohort analysis. A customer's cohort is the month of their first transaction.

Rows without a customer or a date are ignored. Activity is aggregated to one row per customer and
month before any window function, and cohort tables have one row per pair of months, so every
window partition is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import money
from tallymill.functions.dates import month_label, month_offset, month_start
from tallymill.operators.lookup import Lookup
from tallymill.schemas import AMOUNT, ROW_ORDER

COHORT_PERIOD_KEY = ("cohort_month", "period_number")
# Maps each published matrix to the measure it contains.
MATRIX_MEASURES = {"cohort_table": "customers", "retention_rates": "retention_rate"}


def drop_missing_customer_or_date(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null customer id or transaction date."""
    has_customer_and_date = (
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    return transactions.filter(has_customer_and_date)


def collect_active_months(transactions: DataFrame) -> DataFrame:
    """Collect each customer's distinct active ``months``, sorted and bounded by the date range."""
    months = F.sort_array(F.collect_set(month_start("transaction_date")))
    return (
        drop_missing_customer_or_date(transactions)
        .groupBy("customer_id")
        .agg(months.alias("months"))
    )


def explode_active_months(active_months: DataFrame) -> DataFrame:
    """Return one row per customer and active ``month``, with the customer's ``first_month``."""
    first_month = F.get("months", 0).alias("first_month")
    return active_months.select(
        "*", first_month, F.explode("months").alias("month")
    ).drop("months")


def cells(activity: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate monthly activity per ``cohort_month`` and ``period_number``."""
    totals = activity.groupBy("first_month", "month").agg(*aggregates)
    return totals.select(
        *_cohort_period_columns("first_month", "month"), *totals.columns[2:]
    )


def _cohort_period_columns(first_date_col: str, activity_date_col: str) -> list[Column]:
    return [
        month_label(first_date_col).alias("cohort_month"),
        month_offset(first_date_col, activity_date_col).alias("period_number"),
    ]


def first_period_value(column: str) -> Column:
    """Return the cohort's value in period 0, when all its customers are active."""
    return F.first(column).over(
        Window.partitionBy("cohort_month").orderBy("period_number")
    )


def assign_cohort(
    transactions: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add ``cohort_month`` and ``period_number`` to every row.

    Cohorts are derived from ``history``, which defaults to ``transactions``. Duplicates don't
    affect the earliest date, so passing the raw rows as ``history`` avoids cleaning them twice.
    """
    first_dates = (
        drop_missing_customer_or_date(transactions if history is None else history)
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("_first"), F.count("*").alias("_rows"))
    )
    lookup = Lookup.of(first_dates, ["customer_id"], "_rows")
    joined = lookup.attach(
        drop_missing_customer_or_date(transactions), spread_by=ROW_ORDER
    )
    return joined.select(
        *transactions.columns, *_cohort_period_columns("_first", "transaction_date")
    )


def count_cohort_customers(transactions: DataFrame) -> DataFrame:
    """Count distinct active ``customers`` per cohort and period. Duplicate rows have no effect."""
    return cells(
        explode_active_months(collect_active_months(transactions)),
        F.count("*").alias("customers"),
    )


def with_retention(counts: DataFrame) -> DataFrame:
    """Add ``cohort_size`` and the unrounded ``retention_rate`` to cohort counts."""
    counts_with_size = counts.withColumn("cohort_size", first_period_value("customers"))
    return counts_with_size.withColumn(
        "retention_rate", F.col("customers") / F.col("cohort_size")
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the share of each cohort that is active in each monthly period."""
    return with_retention(count_cohort_customers(transactions))


def get_observed_periods(retention: DataFrame) -> list[int]:
    """Return the sorted period numbers in which any cohort is active."""
    return retention.agg(F.sort_array(F.collect_set("period_number"))).first()[0]


def cohort_matrix(
    retention: DataFrame, measure: str, periods: Sequence[int]
) -> DataFrame:
    """Pivot to one row per cohort and one column per period. Missing cells are null."""
    by_period = F.map_from_entries(F.collect_list(F.struct("period_number", measure)))
    cohorts = retention.groupBy("cohort_month").agg(by_period.alias("cells"))
    period_cols = (
        F.try_element_at("cells", F.lit(period)).alias(str(period))
        for period in periods
    )
    return cohorts.select("cohort_month", *period_cols).orderBy("cohort_month")


def unpivot_matrix(matrix: DataFrame, measure: str, data_type: str) -> DataFrame:
    """Unpivot a cohort matrix to one row per cohort and period, including null cells."""
    periods = matrix.columns[1:]
    by_period = F.map_from_arrays(
        F.lit(periods).cast("array<int>"), F.array(*periods).cast(f"array<{data_type}>")
    )
    return matrix.select(
        "cohort_month", F.explode(by_period).alias("period_number", measure)
    )


def cohort_summary(retention: DataFrame) -> DataFrame:
    """Return one row with the cohort count and unweighted mean retention for periods 0 and 1.

    ``avg_retention_month_1`` covers a cohort's own first month, so it is 1 whenever there are
    cohorts. ``avg_retention_period_1`` covers the next month, over the cohorts active in it.
    """
    period = F.col("period_number")

    def average_retention(period_number: int) -> Column:
        return F.coalesce(
            F.avg(F.when(period == period_number, F.col("retention_rate"))), F.lit(0.0)
        )

    return retention.agg(
        F.count_if(period == 0).alias("total_cohorts"),
        average_retention(0).alias("avg_retention_month_1"),
        average_retention(1).alias("avg_retention_period_1"),
    )


def cohort_revenue(transactions: DataFrame) -> DataFrame:
    """Compute cohort revenue per period, cumulatively, and cumulatively per acquired customer."""
    activity = (
        drop_missing_customer_or_date(transactions)
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(money.exact_sum(AMOUNT).alias("total"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    total = money.Exact.in_column("total")
    running_total = money.Exact.in_column("so_far")
    totals = cells(
        activity, F.count("*").alias("customers"), total.total().alias("total")
    )
    running_total_col = total.over(
        Window.partitionBy("cohort_month").orderBy("period_number")
    )
    cohort_size = first_period_value("customers").alias("cohort_size")
    return totals.select("*", cohort_size, running_total_col.alias("so_far")).select(
        *COHORT_PERIOD_KEY,
        "cohort_size",
        total.rounded().alias("amount_sum"),
        running_total.rounded().alias("cumulative_sum"),
        running_total.rounded("cohort_size").alias("cumulative_per_customer"),
    )
