"""Calendar features and summaries of deduplicated transactions. Refunds are included as is."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import explode_rows
from tallymill.functions.dates import (
    calendar_features,
    is_weekend,
    month_label,
    month_start,
)
from tallymill.functions.money import Exact, amount_statistics, amount_totals
from tallymill.schemas import AMOUNT
from tallymill.scratch import stored
from tallymill.session import run_concurrently

INSIGHTS = (
    "day_of_week_patterns",
    "weekend_analysis",
    "monthly_trends",
    "transaction_type_analysis",
)


def time_features(transactions: DataFrame) -> DataFrame:
    """Add year, month, weekday, day, ISO week, weekend flag and quarter to every row."""
    return transactions.withColumns(calendar_features("transaction_date"))


@dataclass(frozen=True)
class Digest:
    """Pre-aggregated transactions, shared between summaries to avoid repeated scans.

    ``totals`` holds the exact amounts per date and type. ``customers`` holds each customer's
    distinct ``dates``, an array whose size is bounded by the number of calendar days.
    """

    totals: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Digest":
        """Compute and materialize both aggregates."""
        customers = (
            transactions.dropna(subset=["customer_id", "transaction_date"])
            .groupBy("customer_id")
            .agg(F.sort_array(F.collect_set("transaction_date")).alias("dates"))
        )
        write_tasks = (
            partial(stored, df, "digest")
            for df in (_aggregate_daily_totals(transactions), customers)
        )
        return cls(*run_concurrently(transactions.sparkSession, write_tasks))

    def visits(self, monthly: bool = False) -> DataFrame:
        """Return one row per customer and active date, truncated to the month if ``monthly``."""
        dates = (
            F.array_distinct(F.transform("dates", month_start))
            if monthly
            else F.col("dates")
        )
        return self.customers.select(
            "customer_id", F.explode(dates).alias("transaction_date")
        )


def _aggregate_daily_totals(transactions: DataFrame | Digest) -> DataFrame:
    """Return the exact ``total`` and the count of ``amounts`` per date and type."""
    if isinstance(transactions, Digest):
        return transactions.totals
    return transactions.groupBy("transaction_date", "transaction_type").agg(
        *amount_totals(AMOUNT)
    )


def _rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up :func:`_aggregate_daily_totals`."""
    return [
        Exact.in_column("total").total().alias("total"),
        F.sum("amounts").alias("amounts"),
    ]


def _summarize_by_period(
    transactions: DataFrame | Digest, monthly: bool, **period: Column
) -> DataFrame:
    if isinstance(transactions, Digest):
        customer_activity = transactions.visits(monthly)
        df = transactions.totals.unionByName(
            customer_activity, allowMissingColumns=True
        )
        amount_aggs = _rollup_aggs()
        customer_count = F.count("customer_id")
    else:
        df = transactions
        amount_aggs = amount_totals(AMOUNT)
        customer_count = F.count_distinct("customer_id")
    return (
        df.filter(F.col("transaction_date").isNotNull())
        .groupBy(*(expr.alias(name) for name, expr in period.items()))
        .agg(*amount_aggs, customer_count.alias("customer_id_nunique"))
        .select(*period, *amount_statistics(AMOUNT), "customer_id_nunique")
    )


def daily_summary(transactions: DataFrame | Digest) -> DataFrame:
    """Return the amount sum, mean and count, and distinct customers, per date in the data."""
    return _summarize_by_period(
        transactions, monthly=False, transaction_date=F.col("transaction_date")
    )


def monthly_summary(transactions: DataFrame | Digest) -> DataFrame:
    """Return the amount sum, mean and count, and distinct customers, per month in the data."""
    date = F.col("transaction_date")
    return _summarize_by_period(
        transactions, monthly=True, year=F.year(date), month=F.month(date)
    )


def transaction_insights(transactions: DataFrame | Digest) -> DataFrame:
    """Return the amount sum, mean and count by weekday, weekend, month and type, in long format.

    Transactions are aggregated once by date and type, then rolled up into the four groupings.
    """
    date = F.col("transaction_date")
    group_keys = (
        F.weekday(date),
        is_weekend(date),
        month_label(date),
        F.col("transaction_type"),
    )
    groupings = explode_rows(
        {"insight": insight, "group_key": group_key.cast("string")}
        for insight, group_key in zip(INSIGHTS, group_keys)
    )
    return (
        _aggregate_daily_totals(transactions)
        .select(groupings, "total", "amounts")
        .filter(F.col("group_key").isNotNull())
        .groupBy("insight", "group_key")
        .agg(*_rollup_aggs())
        .select("insight", "group_key", *amount_statistics("amount"))
    )
