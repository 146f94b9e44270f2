"""Streaming ingestion of feed lines, users and titles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators import titles
from tallymill.operators.screening import accepted
from tallymill.operators.users import rejected_payloads, screen_payloads
from tallymill.plans.catalog import get_catalog_table
from tallymill.schemas import CATALOG_COLUMNS, USER_COLUMNS
from tallymill.sources.files import write_parquet
from tallymill.streaming.runner import Progress, append_stream, start, upsert_stream


def consume_feed(
    spark: SparkSession, feed_path: str, path: str, progress: Progress
) -> StreamingQuery:
    """Append each new line of the text feed to a Parquet table exactly once."""
    return append_stream(spark.readStream.text(feed_path), path, progress)


def ingest_users(
    payloads: DataFrame, table_path: str, quarantine_path: str, progress: Progress
) -> StreamingQuery:
    """Write valid payloads to the users table and invalid ones to quarantine, exactly once.

    Both tables are partitioned by ``batch``, so a replayed batch overwrites its own partition.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            users = accepted(batch_df).select("payload_id", *USER_COLUMNS)
            write_parquet(users, f"{table_path}/batch={batch_id}")
            write_parquet(
                rejected_payloads(batch_df), f"{quarantine_path}/batch={batch_id}"
            )
        finally:
            batch_df.unpersist()

    writer = screen_payloads(payloads).writeStream.foreachBatch(write_batch)
    return start(payloads.sparkSession, writer, progress)


def upsert_catalog(
    title_streams: Mapping[str, DataFrame], path: str, progress: Progress
) -> StreamingQuery:
    """Upsert incoming title rows into the catalog table.

    State tracks the source row of each value, so a higher-priority row takes precedence
    even if it arrives later.
    """
    merged = titles.merge_titles(titles.union_platforms(title_streams)).select(
        *CATALOG_COLUMNS
    )
    return upsert_stream(merged, get_catalog_table(merged.sparkSession, path), progress)
