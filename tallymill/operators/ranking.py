"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName


def top_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``n`` rows in a total order with a 1-based ``rank``, avoiding a full sort."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
