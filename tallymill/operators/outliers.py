"""Detect outliers among the finite values of a numeric column. Rows are reported, not removed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import named_struct
from tallymill.functions.money import interpolate, finite_or_null
from tallymill.operators.lookup import Lookup
from tallymill.operators.quantiles import compute_quartiles, value_counts
from tallymill.schemas import AMOUNT
from tallymill.scratch import materialize

# Distance from the quartiles to the Tukey fences, in interquartile ranges (IQR).
_IQR_MULTIPLIER = Decimal("1.5")
_ZSCORE_THRESHOLD = 3.0


def _with_fences(quartiles_df: DataFrame) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    return quartiles_df.withColumns(
        {
            "lower_bound": interpolate(q1, q3, -_IQR_MULTIPLIER),
            "upper_bound": interpolate(q1, q3, 1 + _IQR_MULTIPLIER),
        }
    )


def _double_literal(number: float | None) -> Column:
    return F.lit(number).cast("double")


def _with_outlier_stats(
    outliers_df: DataFrame, outlier_count: Column, total_count: int | None
) -> DataFrame:
    rate = F.try_divide(outlier_count, _double_literal(total_count))
    return outliers_df.withColumns(
        {"outlier_count": outlier_count, "outlier_rate": rate}
    )


def is_outside_fences(value: Column, lower: Column, upper: Column) -> Column:
    """Check that a value is finite and strictly outside the fences. Both predicates push down."""
    return ~value.between(lower, upper) & (value > -math.inf) & (value < math.inf)


def compute_iqr_fences(table: DataFrame, column: str = AMOUNT) -> DataFrame:
    """Return one row of exact ``q1``, ``q3``, ``lower_bound``, ``upper_bound`` and ``n``, or nulls."""
    return _with_fences(compute_quartiles(materialize(value_counts(table, column))))


def iqr_outliers(table: DataFrame, column: str = AMOUNT) -> DataFrame:
    """Return the rows outside the IQR fences, with the bounds, outlier count and outlier rate."""
    counts_df = materialize(value_counts(table, column))
    fences = _with_fences(compute_quartiles(counts_df)).first()
    lower = _double_literal(fences.lower_bound)
    upper = _double_literal(fences.upper_bound)
    outliers_df = table.filter(is_outside_fences(F.col(column), lower, upper))
    outlier_counts_df = counts_df.filter(
        is_outside_fences(F.col("value"), lower, upper)
    )
    outlier_count = outlier_counts_df.agg(F.sum("occurrences")).scalar()
    with_bounds_df = outliers_df.withColumns(
        {"lower_bound": lower, "upper_bound": upper}
    )
    return _with_outlier_stats(with_bounds_df, outlier_count, fences.n)


def zscore_outliers(
    table: DataFrame, column: str = AMOUNT, deviations: float = _ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the rows more than ``deviations`` sample standard deviations from the mean."""
    value = finite_or_null(column)
    has_variance = F.min(value) < F.max(value)
    n, mean, stddev = table.agg(
        F.count(value), F.avg(value), F.when(has_variance, F.stddev_samp(value))
    ).first()
    z_score = F.try_divide(
        F.abs(value - _double_literal(mean)), _double_literal(stddev)
    )
    outliers_df = table.withColumn("z_score", z_score).filter(
        F.col("z_score") > deviations
    )
    return _with_outlier_stats(outliers_df, outliers_df.agg(F.count("*")).scalar(), n)


OUTLIER_METHODS = {"iqr": iqr_outliers, "zscore": zscore_outliers}


def iqr_outliers_per_group(
    table: DataFrame, keys: Sequence[str], column: str = AMOUNT
) -> DataFrame:
    """Compute exact quartiles for each non-null group and count the values outside its fences."""
    counts_df = materialize(value_counts(table, column, keys))
    fence_lookup = Lookup.of(
        _with_fences(compute_quartiles(counts_df, keys)), keys, "n"
    )
    is_outlier = is_outside_fences(
        F.col("value"), F.col("lower_bound"), F.col("upper_bound")
    )
    return (
        fence_lookup.attach(counts_df, spread_by="value")
        .groupBy(*keys, F.col("n").alias("amount_count"), "q1", "q3")
        .agg(
            F.sum(F.when(is_outlier, F.col("occurrences")).otherwise(0)).alias(
                "outlier_count"
            )
        )
        .withColumn("outlier_rate", F.col("outlier_count") / F.col("amount_count"))
    )


def compute_approx_fences(
    table: DataFrame, column: str = AMOUNT, accuracy: int = 10_000
) -> DataFrame:
    """Return one row with approximate IQR fences and the exact count of values outside them.

    The quartiles have a rank error of at most ``n / accuracy``. This scans the column twice and
    shuffles only quantile sketches.
    """
    value = finite_or_null(column)
    approx_quartiles = table.agg(
        F.percentile_approx(value, [0.25, 0.75], accuracy)
    ).first()[0]
    q1, q3 = map(_double_literal, approx_quartiles or (None, None))
    margin = (q3 - q1) * float(_IQR_MULTIPLIER)
    return table.agg(
        F.count(value).alias("amount_count"),
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - margin).alias("lower_bound"),
        (q3 + margin).alias("upper_bound"),
        F.count_if(~value.between(q1 - margin, q3 + margin)).alias("outlier_count"),
    )


@dataclass(frozen=True)
class _DistributionStats:
    smallest: float
    largest: float
    mean: float
    deviation: float


def _compute_stats_in_range(
    counts_df: DataFrame, lower: float, upper: float, centre: float
) -> _DistributionStats | None:
    """Return the min, max, mean and sample standard deviation of values in ``[lower, upper]``.

    Returns ``None`` if there are fewer than two distinct values. Squared deviations are computed
    around ``centre``. If it is far from the mean, floating-point cancellation loses precision, so
    they are recomputed around the mean.
    """
    value = F.col("value")
    weight = F.col("occurrences")
    offset = value - centre
    min_value, max_value, n, sum_offsets, sum_squares = (
        counts_df.filter(value.between(lower, upper))
        .agg(
            F.min(value),
            F.max(value),
            F.sum(weight),
            F.sum(weight * offset),
            F.sum(weight * offset * offset),
        )
        .first()
    )
    if min_value == max_value:
        return None
    mean = centre + sum_offsets / n
    centred_sum_squares = sum_squares - sum_offsets * sum_offsets / n
    if centred_sum_squares < sum_squares * 1e-4 and mean != centre:
        return _compute_stats_in_range(counts_df, lower, upper, mean)
    return _DistributionStats(
        min_value, max_value, mean, math.sqrt(centred_sum_squares / (n - 1))
    )


def sigma_clip(
    table: DataFrame, column: str = AMOUNT, deviations: float = _ZSCORE_THRESHOLD
) -> DataFrame:
    """Repeat the z-score check on the remaining values until no new outliers are found.

    Returns the outlier rows with the ``round_number`` that detected each and its ``z_score`` in
    that round. The remaining values always form an interval, so each iteration aggregates only the
    value counts, and the table is scanned twice regardless of the number of iterations.
    """
    counts_df = materialize(value_counts(table, column))
    lower, upper, centre = -math.inf, math.inf, 0.0
    clip_bounds = []
    while stats := _compute_stats_in_range(counts_df, lower, upper, centre):
        centre = stats.mean
        margin = deviations * stats.deviation
        lower = max(stats.smallest, centre - margin)
        upper = min(stats.largest, centre + margin)
        if (lower, upper) == (stats.smallest, stats.largest):
            break
        round_number = len(clip_bounds) + 1
        clip_bounds.append(
            named_struct(
                number=round_number,
                low=lower,
                high=upper,
                mean=centre,
                unit=stats.deviation,
            )
        )

    value = F.col(column)
    bounds_type = (
        "array<struct<number:int,low:double,high:double,mean:double,unit:double>>"
    )
    violated_bounds = F.filter(
        F.array(*clip_bounds).cast(bounds_type),
        lambda bounds: ~value.between(bounds.low, bounds.high),
    )
    return (
        table.filter(~value.between(lower, upper) & (F.abs(value) < math.inf))
        .withColumn("_cut", F.get(violated_bounds, 0))
        .select(
            *table.columns,
            F.col("_cut.number").alias("round_number"),
            (F.abs(value - F.col("_cut.mean")) / F.col("_cut.unit")).alias("z_score"),
        )
    )
