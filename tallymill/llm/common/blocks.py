"""Shuffle per-byte or per-word keys between blocks of documents as packed arrays.

Shuffling one row per key would cost more than processing it. Instead, each block hash-partitions
its distinct keys into as many buckets as there are blocks and emits one row per bucket. Even a hot
key is sent at most once per block, and a bucket stays about the size of a block at any corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.llm.common.arrays import pack_binary, find_runs
from tallymill.llm.common.documents import build_identity_columns
from tallymill.session import ship_package_to_workers, get_shuffle_partitions

_ROW_OVERHEAD = 64
_MIN_BLOCK_BYTES = 1 << 17
# Maximum tasks per configured shuffle partition. With more blocks, a task runs several in sequence.
_TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into ``count`` blocks, so task retries are deterministic."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_bytes: int, *extra_cols: Column
    ) -> "Blocks":
        """Build blocks of up to about ``block_bytes`` with ``text``, identity and extra columns."""
        row_size = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD
        )
        total_bytes = documents.agg(F.sum(row_size)).first()[0] or 1
        min_blocks = min(
            get_shuffle_partitions(documents.sparkSession),
            total_bytes // _MIN_BLOCK_BYTES,
        )
        ship_package_to_workers(documents.sparkSession)
        rows = documents.select("text", *build_identity_columns(), *extra_cols)
        return cls(rows, max(math.ceil(total_bytes / block_bytes), min_blocks))

    def documents(self) -> GroupedData:
        """Group the documents by block."""
        return self.deal(self.rows, F.col("doc_key"))

    def deal(self, rows: DataFrame, key: Column) -> GroupedData:
        """Group rows by ``to`` (``key`` modulo ``count``), spreading groups evenly across tasks."""
        num_tasks = min(
            self.count, _TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        )
        bucketed_df = rows.withColumn("to", F.pmod(key, F.lit(self.count)).cast("int"))
        return bucketed_df.repartitionById(num_tasks, "to").groupBy("to")


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its upper 32 bits."""
    return (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)


def cells(sender: int, targets: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """Pack the arrays into one ``(to, sender, ...)`` row per run of equal targets."""
    starts, _ = find_runs(targets)
    offsets = np.append(starts, len(targets))
    routing = {"to": targets[starts], "sender": np.full(len(starts), sender)}
    columns = {name: values.astype(np.int32) for name, values in routing.items()}
    return pa.table(
        columns
        | {name: pack_binary(values, offsets) for name, values in arrays.items()}
    )
