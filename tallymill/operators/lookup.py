"""Join lookup tables to data with skewed keys, using a broadcast or salted join."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallymill.scratch import materialize_with_metrics

_ROWS_PER_SLICE = 512
_MAX_SLICES = 65_536
# Maximum number of keys to salt. Any key outside the top 4096 has less than 1/4096 of the rows.
_MAX_SPLIT_KEYS = 4096
_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its estimated size and the maximum row count per key.

    The table is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
    the join shuffles, and each hot key gets salt buckets in proportion to its row count.
    """

    facts: DataFrame
    keys: tuple[str, ...]
    size_in_bytes: int
    most_rows: int

    @classmethod
    def of(
        cls, lookup_df: DataFrame, keys: Sequence[str], row_count_col: str
    ) -> "Lookup":
        """Materialize ``lookup_df``, whose ``row_count_col`` estimates the matching rows per key.

        Only keys present in the lookup table are salted, so include every key that may be skewed.
        Lookup rows with the same key must have the same value in ``row_count_col``.
        """
        num_salts = F.ceil(F.col(row_count_col) / _ROWS_PER_SLICE)
        clamped_num_salts = F.greatest(F.least(num_salts, F.lit(_MAX_SLICES)), F.lit(1))
        row_size = sum(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in lookup_df.schema
        )
        materialized_df, metrics = materialize_with_metrics(
            lookup_df.withColumn("_slices", clamped_num_salts),
            size=F.sum(row_size),
            most=F.max(row_count_col),
        )
        return cls(
            materialized_df, tuple(keys), metrics["size"] or 0, metrics["most"] or 0
        )

    def renamed(self, **column_mapping: str) -> "Lookup":
        """Return a copy with renamed columns so the lookup can be joined a second time."""
        keys = tuple(column_mapping.get(key, key) for key in self.keys)
        return replace(
            self, facts=self.facts.withColumnsRenamed(column_mapping), keys=keys
        )

    def attach(self, rows: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``rows``.

        ``spread_by`` is the column hashed to compute the salt, so it should vary within a key.
        """
        keys = list(self.keys)
        if self.size_in_bytes <= _get_broadcast_threshold(rows.sparkSession):
            return rows.join(F.broadcast(self.facts.drop("_slices")), keys, how)

        hot_keys_df = (
            self.facts.select(*keys, "_slices")
            .filter(F.col("_slices") > 1)
            .distinct()
            .orderBy(F.desc("_slices"), *keys)
            .limit(_MAX_SPLIT_KEYS)
        )
        # Null keys never match, but an outer join keeps their rows, so salt them too.
        null_salt_counts = (F.when(F.col(key).isNull(), _MAX_SLICES) for key in keys)
        salt = F.pmod(
            F.xxhash64(spread_by), F.coalesce("_slices", *null_salt_counts, F.lit(1))
        )
        salted_df = rows.join(F.broadcast(hot_keys_df), keys, "left").withColumn(
            "_slice", salt
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        replicated_df = (
            self.facts.withColumn("_slice", all_salts).drop("_slices").hint("merge")
        )
        return (
            salted_df.drop("_slices")
            .join(replicated_df, [*keys, "_slice"], how)
            .drop("_slice")
        )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    word_size = F.lit(_WORD_BYTES)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        array_size = F.aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_size, word_size)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value) + word_size, word_size)
    return word_size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
