"""Distributed prefix sums and a broadcast Bloom filter of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.scratch import stored

_BLOOM_FILTER_WORDS = 1 << 18


def compute_partition_offsets(
    df: DataFrame, partition_col: str, value_col: str
) -> DataFrame:
    """Compute each partition's ``_offset``: the sum of ``value_col`` over preceding partitions.

    ``partition_col`` holds range partition ids, so the result is small enough to broadcast.
    """
    totals = df.groupBy(partition_col).agg(F.sum(value_col).alias(value_col))
    return totals.select(
        partition_col,
        _sum_preceding(value_col, Window.orderBy(partition_col)).alias("_offset"),
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` without moving all rows to one partition.

    Rows are range-partitioned on ``order_by``, and each partition adds the preceding partitions'
    totals to its local running sum. The partitions are materialized, so task retries see the same
    ranges. ``df`` is read twice and should be cheap to read.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = stored(partitioned_df, "ranges")
    local_sum = _sum_preceding(
        value_col, Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        partitioned_df.join(
            F.broadcast(compute_partition_offsets(partitioned_df, "_range", value_col)),
            "_range",
        )
        .withColumn(output_col, F.col("_offset") + local_sum)
        .drop("_range", "_offset")
    )


def _sum_preceding(value_col: str, window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0))


def apply_bloom_filter(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Prefilter a join input to rows whose ``key`` is in ``keys_df``, allowing false positives.

    The filter is a broadcast bitmap of at most 262,144 64-bit words. Adding keys raises the false
    positive rate, but never grows the bitmap beyond that limit.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit) != 0
    )
    return rows.join(F.broadcast(bitmap), might_contain, "left_semi")
