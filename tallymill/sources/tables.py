"""Readers for raw tables stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.schemas import PLATFORMS
from tallymill.session import run_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions table."""
    return read_table(spark, data_dir, "customer_transactions")


def read_title_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw title tables concurrently and return them keyed by platform."""
    tasks = (
        partial(read_table, spark, data_dir, f"{platform}_titles")
        for platform in PLATFORMS
    )
    return dict(zip(PLATFORMS, run_concurrently(spark, tasks)))


def small_table(spark: SparkSession, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Create a small DataFrame of parameters or metrics without starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))
