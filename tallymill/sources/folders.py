"""File and directory helpers for any Hadoop-compatible file system. None of them delete files."""

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SUCCESS = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{_SUCCESS}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def get_relative_path(spark: SparkSession, directory: str, file_uri: Column) -> Column:
    """Decode a file URI to a path relative to ``directory``, or to its basename if outside it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    prefix = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    encoded_path = F.regexp_replace(file_uri, r"\A[^/]*(?://[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    )
    return relative_path.otherwise(F.substring_index(path, "/", -1))


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(data).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning ``None`` if it is missing or invalid (e.g. truncated)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
