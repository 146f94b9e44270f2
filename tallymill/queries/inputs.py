"""Shared query parameters and input readers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import in_period
from tallymill.operators.cleaning import deduplicate
from tallymill.operators.titles import merge_titles, union_platforms
from tallymill.sources.tables import read_title_lists, read_transactions

# Rows before this timestamp are historical data; the rest form the incremental batch.
CUTOVER = datetime(2024, 10, 1)
# Run ID and timestamp for the jobs that the queries launch.
RUN_ID = "on_demand"
RUN_TIME = datetime(2025, 3, 1)


def read_deduplicated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate transactions without filling missing merchants."""
    return deduplicate(read_transactions(spark, data_dir))


def read_staged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all four title lists, conform them to the staging schema and union them."""
    return union_platforms(read_title_lists(spark, data_dir))


def build_merged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the four title lists into one record per title."""
    return merge_titles(read_staged_titles(spark, data_dir))


def split_at_cutover(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows at ``CUTOVER`` into (history, increment); null timestamps go to history."""
    history_df = df.filter(in_period(time_column, end=CUTOVER))
    return history_df, df.filter(in_period(time_column, start=CUTOVER))
