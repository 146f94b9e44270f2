"""Linear revenue forecast with one intercept per weekday and a shared slope."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import exact_sum
from tallymill.schemas import AMOUNT

_WEEKDAYS = 7


def forecast_daily_revenue(transactions_df: DataFrame, days: int = 30) -> DataFrame:
    """Fit daily revenue by least squares and forecast ``days`` days past the last observation.

    Dates without an amount are excluded. The result is empty unless every weekday has an
    observation and there are at least eight in total.

    The fit has a closed form: the slope is pooled across the per-weekday regressions, and each
    weekday's line passes through its centroid. Fitting is therefore one aggregation to seven rows.
    """
    daily_df = (
        transactions_df.dropna(subset=["transaction_date", AMOUNT])
        .groupBy("transaction_date")
        .agg(exact_sum(AMOUNT).unrounded().alias("revenue"))
        .withColumn("day", F.unix_date("transaction_date"))
    )
    weekday_stats_df = daily_df.groupBy(
        F.weekday("transaction_date").alias("day_of_week")
    ).agg(
        F.count("*").alias("observations"),
        F.max("transaction_date").alias("last_date"),
        F.avg("day").alias("mean_day"),
        F.avg("revenue").alias("mean_revenue"),
        F.regr_sxy("revenue", "day").alias("covariation"),
        F.regr_sxx("revenue", "day").alias("variation"),
    )
    global_window = Window.partitionBy()
    fitted_df = weekday_stats_df.withColumns(
        {
            "slope": F.try_divide(
                F.sum("covariation").over(global_window),
                F.sum("variation").over(global_window),
            ),
            "last_date": F.max("last_date").over(global_window),
            "weekdays": F.count("*").over(global_window),
            "observations": F.sum("observations").over(global_window),
        }
    ).filter((F.col("weekdays") == _WEEKDAYS) & (F.col("observations") > _WEEKDAYS))

    days_from_mean = F.unix_date("forecast_date") - F.col("mean_day")
    return (
        fitted_df.withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .withColumn("forecast_date", F.date_add("last_date", "lead"))
        .filter(F.weekday("forecast_date") == F.col("day_of_week"))
        .select(
            "forecast_date",
            "day_of_week",
            (F.col("mean_revenue") + F.col("slope") * days_from_mean).alias(
                "predicted_sum"
            ),
            F.col("slope").alias("slope_per_day"),
        )
    )
