"""Shared scratch directory and lineage truncation that tolerates executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small, since a reader may buffer an entire row group of wide rows.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 << 20}
_SETUP_LOCK = threading.Lock()
# Per-session config values saved by in-flight writes. The last to finish restores the original.
_SHUFFLE_CLEANUP_STACKS: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not scratch_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            scratch_dir = tempfile.mkdtemp(prefix="tallymill-")
            atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch directory and return the result."""
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()


def materialize_with_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(table.observe(observation, *metrics)), observation.get


def stored(table: DataFrame, label: str = "step", dictionary: bool = True) -> DataFrame:
    """Truncate lineage by writing Parquet to the scratch directory and reading it back.

    Unlike a checkpoint, the copy is compressed, supports column pruning, and gives Spark size
    statistics based on the files. (A checkpoint inherits its plan's size estimate, which grows so
    large in iterative joins that planning takes longer than execution.)
    The upstream shuffle files are no longer needed, so they are cleaned up immediately.
    Disable ``dictionary`` for tables of hashes, where dictionary encoding only adds overhead.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark, label)
    encoding_options = {} if dictionary else {"parquet.enable.dictionary": False}
    with _shuffle_cleanup_enabled(spark):
        table.write.options(**_PARQUET_OPTIONS, **encoding_options).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def store_with_metrics(
    table: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame as Parquet and compute aggregate metrics in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return stored(table.observe(observation, *metrics), label), observation.get


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _SETUP_LOCK:
        _SHUFFLE_CLEANUP_STACKS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _SETUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _SHUFFLE_CLEANUP_STACKS[spark].pop())
