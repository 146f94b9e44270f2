"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymill.schemas import TRANSACTION_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = dict(field.split() for field in schema.split(","))
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[t]) for n, t in fields.items())
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a Spark DDL schema string."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def transactions(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create transactions in input order from ``(customer, ISO date, amount[, type[, merchant]])``."""
    padded_rows = ((*row, None, None)[:5] for row in rows)
    records = (
        (
            i,
            f"T{i}",
            customer,
            day and date.fromisoformat(day),
            amount,
            txn_type,
            merchant,
            None,
        )
        for i, (customer, day, amount, txn_type, merchant) in enumerate(padded_rows)
    )
    return table(spark, TRANSACTION_SCHEMA, records)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)
        for value in row
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, comparing floats with a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
