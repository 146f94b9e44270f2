"""Readers and writers that round-trip CSV, JSON, Parquet and text datasets losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so keep them moderately sized.
_CSV_RECORDS_PER_FILE = (10_000, 1_000_000)
# Spark reads an empty unquoted field as the null marker, and "" as an empty string unless the
# marker is also empty. This sentinel is never written and cannot collide with a real value.
_CSV_NULL = uuid.uuid4().hex


def write_csv(
    table: DataFrame,
    path: str,
    header: bool = True,
    rows: int | None = None,
    compression: str | None = None,
) -> None:
    """Overwrite the dataset as standard CSV, preserving whitespace, nulls and empty strings.

    If the row count is given as ``rows``, files are sized so that each core can read one.
    """
    min_records, max_records = _CSV_RECORDS_PER_FILE
    rows_per_core = (
        -(-rows // table.sparkSession.sparkContext.defaultParallelism)
        if rows
        else max_records
    )
    table.write.options(
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=min(max(rows_per_core, min_records), max_records),
    ).csv(path, mode="overwrite", compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read the output of :func:`write_csv`. A missing path or mismatched header is an error."""
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        enforceSchema=False,
        escape='"',
        lineSep="\n",
        multiLine=True,
        nullValue=_CSV_NULL,
        mode="FAILFAST",
    )


def overwrite_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset and read it back."""
    write_csv(table, path)
    return read_csv(table.sparkSession, path, table.schema)


def write_parquet(table: DataFrame, path: str, **options: str) -> None:
    """Overwrite the dataset as Parquet, writing ``_SUCCESS`` regardless of the cluster default."""
    writer = table.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.options(**options).parquet(path, mode="overwrite")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet files with an explicit schema, which also works for an empty directory."""
    return spark.read.schema(schema).parquet(path)


def store_parquet(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset and read it back."""
    write_parquet(table, path)
    return read_parquet(table.sparkSession, path, table.schema)


def ensure_table(template_df: DataFrame, path: str) -> None:
    """Create an empty Parquet table with the schema of ``template_df``, unless the path exists."""
    template_df.limit(0).write.parquet(path, mode="ignore")


def write_json(table: DataFrame, path: str) -> None:
    """Overwrite the dataset as JSON Lines, including null fields."""
    table.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, indented: bool = False
) -> DataFrame:
    """Read JSON Lines or, if ``indented``, one multiline document per file."""
    return spark.read.json(path, schema=schema, multiLine=indented, mode="FAILFAST")


def write_lines(table: DataFrame, path: str) -> None:
    """Overwrite the text dataset from a DataFrame with one column of single-line strings."""
    table.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_lines`."""
    return spark.read.schema(schema).text(path)
