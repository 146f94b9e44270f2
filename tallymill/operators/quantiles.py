"""Exact quartiles, computed without loading a whole group into memory.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
builds a histogram to locate the few bins that contain the quartiles. Those bins are subdivided
until they are small enough, and only their distinct values are sorted.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import named_struct
from tallymill.functions.money import interpolate, finite_or_null
from tallymill.functions.windows import running_total
from tallymill.operators.lookup import Lookup

# The initial bins are 3% wide. Finite doubles span 2 * 710 log units, or under 46,000 such bins.
_BINS_PER_LOG_UNIT = 32
_BINS_PER_SPLIT = 1024
_QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count the ``occurrences`` of each distinct finite ``value`` per group."""
    values_df = df.select(*keys, finite_or_null(column).alias("value")).dropna()
    return values_df.groupBy(*keys, "value").agg(F.count("*").alias("occurrences"))


def compute_quartiles(
    counts: DataFrame, keys: Sequence[str] = (), sort_limit: int = 50_000
) -> DataFrame:
    """Return the exact ``q1`` and ``q3`` and the count ``n`` per group of :func:`value_counts`.

    Quartiles are linearly interpolated at positions ``0.25 (n - 1)`` and ``0.75 (n - 1)``. Only
    bins with at most ``sort_limit`` distinct values are sorted. ``counts`` is read repeatedly, so
    materialize it first.
    """
    value = F.col("value")
    candidates = counts.withColumns({"before": F.lit(0), "n": F.lit(None).cast("long")})
    bin_number = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    while True:
        binned_df = candidates.select(
            *counts.columns, "before", "n", bin_number.alias("bin")
        )
        bins = _find_quartile_bins(binned_df, keys)
        candidates = bins.attach(binned_df.drop("n"), "value").withColumn(
            "before", F.col("start")
        )
        if bins.most_rows <= sort_limit:
            break
        bin_number = F.coalesce(
            F.width_bucket(value, "low", "high", _BINS_PER_SPLIT), F.lit(0)
        )

    ranked_df = candidates.withColumn("start", _start_rank(keys, order="value"))
    bounds = (
        _interpolation_bounds(quantile).alias(name)
        for name, quantile in _QUARTILES.items()
    )
    bounds_df = ranked_df.groupBy(*keys).agg(*bounds, F.max("n").alias("n"))
    return bounds_df.withColumns(
        {
            q: interpolate(F.col(q).below, F.col(q).above, F.col(q).fraction)
            for q in _QUARTILES
        }
    )


def _find_quartile_bins(binned_df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return the bins that contain a value adjacent to a quartile, with their starting ranks."""
    bin_keys = [*keys, "before", "bin"]
    bins = binned_df.groupBy(*bin_keys, "n").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    n = F.coalesce("n", F.sum("occurrences").over(Window.partitionBy(*keys, "before")))
    overlaps_q1, overlaps_q3 = map(_overlaps_quantile, _QUARTILES.values())
    quartile_bins = bins.withColumns(
        {"n": n, "start": _start_rank(keys, order="bin")}
    ).filter(overlaps_q1 | overlaps_q3)
    return Lookup.of(quartile_bins.drop("occurrences"), bin_keys, "values")


def _start_rank(keys: Sequence[str], order: str) -> Column:
    """Return a row's starting rank, offset by ``before``, the starting rank of its parent bin."""
    parent_bin_window = Window.partitionBy(*keys, "before").orderBy(order)
    return F.col("before") + running_total("occurrences", parent_bin_window, lag=1)


def _position(share: Decimal) -> Column:
    return (F.col("n") - 1) * share


def _overlaps_quantile(share: Decimal) -> Column:
    """Check whether the row's rank range includes a rank adjacent to the quantile position."""
    position, start = _position(share), F.col("start")
    return (position > start - 1) & (position < start + F.col("occurrences"))


def _interpolation_bounds(share: Decimal) -> Column:
    value = F.when(_overlaps_quantile(share), F.col("value"))
    return named_struct(
        below=F.min(value), above=F.max(value), fraction=F.max(_position(share) % 1)
    )
