"""Rolling means, growth rates and trends for daily time series.

Every window runs over one row per date, so its size is bounded by the date range regardless of
data volume.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import money
from tallymill.functions.columns import explode_rows
from tallymill.functions.windows import total_of_last_rows
from tallymill.schemas import AMOUNT, WINDOWS

_DATE_COLUMN = "transaction_date"
_GROWTH_SUFFIX = "_growth"
# Maps each rolling metric to its source column in the daily summary.
_ROLLING_SOURCE_COLUMNS = {
    "rolling_sum": f"{AMOUNT}_sum",
    "rolling_avg_amount": f"{AMOUNT}_mean",
    "rolling_customer_count": "customer_id_nunique",
}


def with_rolling_means(
    daily: DataFrame,
    source_columns: Mapping[str, str],
    windows: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_<w>d``: the mean of a source column over the last ``w`` dates in the data.

    Missing dates and nulls are skipped, and the earliest dates use a partial window.
    """
    if any(window_size < 1 for window_size in windows):
        raise ValueError("Windows must be at least one date long")
    date_window = Window.partitionBy(*keys).orderBy(_DATE_COLUMN)
    inputs = (
        money.Exact.of(source).alias(f"_{name}")
        for name, source in source_columns.items()
    )
    exact_values = {name: money.Exact.in_column(f"_{name}") for name in source_columns}
    totals, means = [], []
    for window_size in windows:
        frame = date_window.rowsBetween(1 - window_size, 0)
        rolling_sum = partial(total_of_last_rows, ordered=date_window, rows=window_size)
        for name, source in source_columns.items():
            mean_name = f"{name}_{window_size}d"
            totals.append(
                exact_values[name].over(frame, rolling_sum).alias(f"_{mean_name}")
            )
            totals.append(F.count(source).over(frame).alias(f"_{mean_name}_count"))
            means.append(
                money.Exact.in_column(f"_{mean_name}")
                .rounded(f"_{mean_name}_count")
                .alias(mean_name)
            )
    return (
        daily.select("*", *inputs).select("*", *totals).select(*daily.columns, *means)
    )


def rolling_metrics(
    daily_summary: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Smooth the daily sum, mean and customer count. ``rolling_sum_*`` is a mean of daily sums."""
    return with_rolling_means(daily_summary, _ROLLING_SOURCE_COLUMNS, windows)


def with_growth(
    daily: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_growth``, the percent change from the previous date in the data.

    Applies to every rolling metric by default. Growth is null when the previous value is 0.
    """
    if columns is None:
        columns = [name for name in daily.columns if name.startswith("rolling_")]
    date_window = Window.partitionBy(*keys).orderBy(_DATE_COLUMN)
    return daily.withColumns(
        {
            name
            + _GROWTH_SUFFIX: money.percent_change(
                F.col(name), F.lag(name).over(date_window)
            )
            for name in columns
        }
    )


def get_growth_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns added by :func:`with_growth`."""
    return [name for name in df.columns if name.endswith(_GROWTH_SUFFIX)]


def trend_summary(growth: DataFrame, recent_dates: int = 30) -> DataFrame:
    """Return one row per metric with its mean recent growth, trend direction and volatility.

    Volatility is the sample standard deviation of growth over all dates. Zero or null growth is
    classified as ``decreasing``.
    """
    columns = get_growth_columns(growth)
    is_recent = (
        F.row_number().over(Window.orderBy(F.desc(_DATE_COLUMN))) <= recent_dates
    )
    growth_stats = growth.withColumn("is_recent", is_recent).agg(
        *(
            F.avg(F.when(F.col("is_recent"), F.col(name))).alias(f"{name}_mean")
            for name in columns
        ),
        *(F.stddev_samp(name).alias(f"{name}_std") for name in columns),
    )
    metric_rows = explode_rows(
        {
            "metric": name.removesuffix(_GROWTH_SUFFIX),
            "mean": F.col(f"{name}_mean"),
            "std": F.col(f"{name}_std"),
        }
        for name in columns
    )
    return growth_stats.select(metric_rows).select(
        "metric",
        money.round_half_even("mean").alias("recent_growth_rate"),
        F.when(F.col("mean") > 0, "increasing")
        .otherwise("decreasing")
        .alias("trend_direction"),
        money.round_half_even("std").alias("volatility"),
    )


def merchant_trends(
    transactions: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return daily sums and their rolling means per merchant, with growth for the first window."""
    daily_totals = (
        transactions.filter(F.col(_DATE_COLUMN).isNotNull())
        .groupBy("merchant", _DATE_COLUMN)
        .agg(money.exact_sum(AMOUNT).alias("amount_sum"))
        .withColumn("amount_sum", money.Exact.in_column("amount_sum").rounded())
    )
    rolling_df = with_rolling_means(
        daily_totals, {"rolling_sum": "amount_sum"}, windows, ["merchant"]
    )
    return with_growth(rolling_df, [f"rolling_sum_{windows[0]}d"], ["merchant"])
