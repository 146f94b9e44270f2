"""Machine learning queries on transactions: segmentation, prediction and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.learning import forecast, merchants, mixture, returns, segments
from tallymill.queries.inputs import CUTOVER, read_deduplicated_transactions
from tallymill.scratch import materialize, new_scratch_path
from tallymill.sources.tables import read_transactions


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-segment model, then return each customer's features and segment."""
    features_df = materialize(
        segments.customer_features(read_deduplicated_transactions(spark, data_dir))
    )
    model = segments.fit(features_df)
    model.save(spark, new_scratch_path(spark, "segment_model"))
    return model.assign(features_df)


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's return probability for the last 90 days, with the actual outcome."""
    scratch_dir = new_scratch_path(spark, "return_model")
    return returns.train_and_evaluate(
        read_transactions(spark, data_dir), scratch_dir
    ).scores


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue for the next 30 days from its trend and day-of-week effects."""
    return forecast.forecast_daily_revenue(
        read_deduplicated_transactions(spark, data_dir)
    )


def merchant_fill_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the merchant for rows missing one and for holdout rows on or after the cutover."""
    predictions_df, _ = merchants.impute_and_evaluate(
        read_transactions(spark, data_dir), CUTOVER.date()
    )
    return predictions_df


def amount_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture of regular and large amounts to distinguish large payments from outliers."""
    return mixture.fit_amount_mixture(read_deduplicated_transactions(spark, data_dir))
