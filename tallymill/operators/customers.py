"""Compute per-customer metrics from deduplicated transactions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import money
from tallymill.functions.columns import named_struct
from tallymill.functions.windows import total_of_last_days
from tallymill.schemas import AMOUNT, WINDOWS

ACTIVE_DATE_COLUMNS = ("transaction_date_min", "transaction_date_max", "days_active")

_DEFAULT_TRANSACTION_TYPE = "purchase"


def active_date_aggs(
    start_col: str = "transaction_date", end_col: str = "transaction_date"
) -> list[Column]:
    """Return aggregates for the first date, the last date and ``days_active`` between them."""
    aggs = (
        F.min(start_col),
        F.max(end_col),
        F.datediff(F.max(end_col), F.min(start_col)),
    )
    return [agg.alias(name) for agg, name in zip(aggs, ACTIVE_DATE_COLUMNS)]


def customer_metrics(transactions: DataFrame) -> DataFrame:
    """Compute spend, activity and the most frequent transaction type for each customer.

    Ties resolve to the type that sorts first. Pre-aggregating by customer and type finds the mode
    without a per-customer map, and reduces the rows of high-volume customers before the shuffle.
    """
    amount = F.col(AMOUNT)
    per_type_df = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "transaction_type")
        .agg(
            F.count("transaction_type").alias("uses"),
            *money.amount_totals(amount),
            F.try_sum(money.squared_cents(money.Exact.of(amount))).alias(
                "cent_squares"
            ),
            F.avg(amount).alias("mean"),
            F.var_pop(amount).alias("variance"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    total = money.Exact.in_column("total")
    amount_count = F.col("amounts")
    group_keys = ["customer_id"]
    window = Window.partitionBy(group_keys)
    mean = F.try_divide(
        F.sum(amount_count * F.col("mean")).over(window),
        F.sum(amount_count).over(window),
    )
    squared_deviations = amount_count * (
        F.col("variance") + (F.col("mean") - mean) ** 2
    )
    per_type_df = per_type_df.withColumn("centred_squares", squared_deviations)
    per_customer_df = per_type_df.groupBy(group_keys).agg(
        F.sum(amount_count).alias("amounts"),
        total.total().alias("total"),
        F.try_sum("cent_squares").alias("cent_squares"),
        F.sum("centred_squares").alias("centred_squares"),
        F.min(
            named_struct(rarity=-F.col("uses"), name=F.col("transaction_type"))
        ).alias("favourite"),
        *active_date_aggs("first_date", "last_date"),
    )
    stddev = money.rounded_stddev("amounts", "centred_squares", total, "cent_squares")
    days = F.when(F.col("days_active") == 0, 1).otherwise(F.col("days_active"))
    return per_customer_df.select(
        "customer_id",
        *money.amount_statistics(AMOUNT),
        stddev.alias(f"{AMOUNT}_std"),
        "transaction_date_min",
        "transaction_date_max",
        F.coalesce("favourite.name", F.lit(_DEFAULT_TRANSACTION_TYPE)).alias(
            "transaction_type_mode"
        ),
        "days_active",
        money.rounded_ratio("amounts", days).alias("avg_transaction_per_day"),
    )


def compute_rolling_spend(
    transactions: DataFrame, window_days: Sequence[int] = WINDOWS
) -> DataFrame:
    """Compute spend and amount counts over trailing calendar days, per customer and active day.

    Transactions are aggregated by day first, so even a high-volume customer has only one row per
    day in the window.
    """
    daily_df = (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", "transaction_date")
        .agg(*money.amount_totals(AMOUNT))
        .withColumn("day", F.unix_date("transaction_date"))
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    metric_cols, rounded_cols = [], {}
    for days in window_days:
        name = f"spend_{days}d"
        rolling_sum = partial(total_of_last_days, by_day_number=window, days=days)
        frame = window.rangeBetween(1 - days, 0)
        metric_cols.append(
            money.Exact.in_column("total").over(frame, rolling_sum).alias(name)
        )
        metric_cols.append(rolling_sum("amounts").alias(f"count_{days}d"))
        rounded_cols[name] = money.Exact.in_column(name).rounded()
    return daily_df.select("customer_id", "transaction_date", *metric_cols).withColumns(
        rounded_cols
    )
