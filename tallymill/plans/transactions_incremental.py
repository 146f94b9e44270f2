"""Incremental transaction loads whose cost scales with the affected month partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import month_label
from tallymill.operators.changes import filter_new_rows
from tallymill.operators.cleaning import deduplicate
from tallymill.operators.periods import daily_summary
from tallymill.schemas import TRANSACTION_KEY, TRANSACTION_SCHEMA
from tallymill.scratch import materialize
from tallymill.sources import folders
from tallymill.sources.files import read_parquet
from tallymill.sources.keyed_table import KeyedTable

_DATE_COLUMN = "transaction_date"


def _month_partition() -> Column:
    return F.coalesce(month_label(_DATE_COLUMN), F.lit("undated"))


@dataclass(frozen=True)
class TransactionStore:
    """Append-only table of deduplicated transactions, partitioned by transaction month."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all transactions; ``loaded_by`` identifies the batch that inserted each row."""
        return self._partitions().drop("month")

    def in_months_of(self, rows: DataFrame) -> DataFrame:
        """Read only the month partitions that match the dates in ``rows``."""
        months = rows.agg(F.collect_set(_month_partition())).first()[0]
        return self._partitions().filter(F.col("month").isin(months)).drop("month")

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Insert the first row for each new transaction key; existing rows are never updated.

        Rows written by an interrupted merge count as existing, so retries are idempotent.
        """
        new_rows = deduplicate(batch)
        if folders.exists(self.spark, self.path):
            new_rows = filter_new_rows(
                new_rows, self.in_months_of(batch), TRANSACTION_KEY
            )
        inserts = new_rows.withColumns(
            {"loaded_by": F.lit(batch_id), "month": _month_partition()}
        )
        # Rebalance to avoid small files and to split months that are too large for one task.
        writer = inserts.hint("rebalance", "month").write.partitionBy("month")
        writer.parquet(self.path, mode="append")

    def _partitions(self) -> DataFrame:
        schema = f"{TRANSACTION_SCHEMA}, loaded_by string, month string"
        return read_parquet(self.spark, self.path, schema)


def upsert_daily_summary(
    batch: DataFrame, batch_id: str, store_path: str, summary_path: str
) -> DataFrame:
    """Merge a batch into the store, upsert metrics for its dates, and return the full summary.

    Distinct customer counts are not additive, so affected dates are recomputed from the store.
    Batches need only the row order and key columns, unless the store has other consumers.
    ``first_delivery`` and ``last_delivery`` identify the first and last batch containing each date.
    """
    spark = batch.sparkSession
    store = TransactionStore(spark, store_path)
    store.merge(batch, batch_id)

    # Dates have low cardinality, so they are safe to broadcast.
    dates = materialize(batch.select(_DATE_COLUMN).dropna().distinct())
    affected_rows = store.in_months_of(dates).join(
        F.broadcast(dates), _DATE_COLUMN, "left_semi"
    )
    metrics = daily_summary(affected_rows)

    summary = KeyedTable(spark, summary_path, (_DATE_COLUMN,))
    first_batch = F.lit(batch_id)
    if summary.exists():
        metrics = metrics.join(
            summary.read().select(_DATE_COLUMN, "first_delivery"), _DATE_COLUMN, "left"
        )
        first_batch = F.coalesce("first_delivery", first_batch)
    summary.upsert(
        metrics.withColumns(
            {"first_delivery": first_batch, "last_delivery": F.lit(batch_id)}
        )
    )
    return summary.read()


def with_upsert_action(summary: DataFrame, batch_id: str) -> DataFrame:
    """Label each date as ``inserted``, ``revised`` or ``kept`` by the latest batch."""
    action = (
        F.when(F.col("first_delivery") == batch_id, "inserted")
        .when(F.col("last_delivery") == batch_id, "revised")
        .otherwise("kept")
    )
    return summary.withColumn("upsert_action", action).drop(
        "first_delivery", "last_delivery"
    )
