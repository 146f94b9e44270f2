"""Shared streaming utilities: file sources, query startup, and append and upsert sinks."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymill.session import is_local_mode
from tallymill.sources.keyed_table import KeyedTable

# These jobs have no watermark, so state grows with the number of keys. Store it on disk in RocksDB,
# and disable disk preallocation and row count tracking, which costs extra reads.
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled"
_MIN_CLUSTER_PARTITIONS = 200


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and stops.
    Restarting with the same ``folder`` resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start(
    spark: SparkSession, writer: DataStreamWriter, config: Progress
) -> StreamingQuery:
    """Start a streaming query with the configured trigger and checkpoint location."""
    if config.interval:
        writer = writer.trigger(processingTime=config.interval)
    else:
        writer = writer.trigger(availableNow=True)
    # The state partition count is fixed on the first run, so base its default on the core count.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    )
    defaults = {
        **_ROCKSDB_STATE_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    # Changelog checkpointing commits state fastest, but the changelog must be replayed on restart.
    # availableNow jobs write incremental RocksDB snapshots instead, which load without a replay.
    defaults[_CHANGELOG_CHECKPOINTING_KEY] = "true" if config.interval else "false"
    with _with_default_conf(spark, defaults):
        return writer.option("checkpointLocation", config.folder).start()


def append_stream(rows: DataFrame, path: str, config: Progress) -> StreamingQuery:
    """Append each row of the stream to a Parquet table exactly once."""
    writer = rows.writeStream.format("parquet").option("path", path)
    return start(rows.sparkSession, writer, config)


def upsert_stream(
    agg_df: DataFrame, table: KeyedTable, config: Progress
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation after each micro-batch."""
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(agg_df.sparkSession, writer, config)


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
