"""Approximate distinct customer counts using compact, mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import explode_rows
from tallymill.functions.dates import month_label
from tallymill.operators import cohorts
from tallymill.schemas import WINDOWS

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_BLOCK = 128
# Sketches are small but expensive to merge, so override Spark's size-based partitioning.
_MERGE_TASKS = 32


def _customer_sketch() -> Column:
    # Hash the IDs first because sketches ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)


def daily_sketches(transactions: DataFrame) -> DataFrame:
    """Build one ``sketch`` of active customers per date."""
    by_date = cohorts.drop_missing_customer_or_date(transactions).groupBy(
        "transaction_date"
    )
    return by_date.agg(_customer_sketch().alias("sketch"))


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall, using only daily sketches."""
    date = F.col("transaction_date")
    periods = {"day": date.cast("string"), "month": month_label(date), "all": "all"}
    grains = explode_rows(
        {"grain": grain, "period": period} for grain, period in periods.items()
    )
    return (
        sketches.select(grains, "sketch")
        .groupBy("grain", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_estimate")
        )
    )


def estimate_rolling_customers(
    sketches: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Estimate distinct customers over trailing calendar-day windows for each date.

    Dates are partitioned into blocks so that sketches can be merged in parallel. Each day is also
    replicated to any later block whose windows include it.
    """
    day = F.unix_date("transaction_date")
    source_block = F.floor(day / _DAYS_PER_BLOCK)
    last_block = F.floor((day + max(windows) - 1) / _DAYS_PER_BLOCK)
    block_window = Window.partitionBy("block").orderBy("day")
    estimates = {
        f"customers_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(block_window.rangeBetween(1 - days, 0))
        )
        for days in windows
    }
    return (
        sketches.withColumns(
            {"day": day, "block": F.explode(F.sequence(source_block, last_block))}
        )
        .repartition(_MERGE_TASKS, "block")
        .withColumns(estimates)
        .filter(F.col("block") == source_block)
        .select("transaction_date", *estimates)
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Return exact cohort retention, with the count columns named ``*_estimate``.

    Cohort assignment already produces one row per customer and month. Counting those rows is
    cheaper than building sketches from them.
    """
    exact_df = cohorts.cohort_retention(transactions)
    return exact_df.toDF(
        *cohorts.COHORT_PERIOD_KEY,
        "customers_estimate",
        "cohort_size_estimate",
        "retention_rate",
    )
