"""Parse raw CSV files stored as a table of ``(row_ord, file_name, csv_text)`` records.

Each file's header is its first non-empty record. Headers are extracted by aggregation and joined
back as field positions, so the records of a single large file are parsed in parallel.

Records must follow the standard format. With ``lenient``, intended for files from external systems,
a quote inside an unquoted field is a literal character, and an amount may omit the digits on one
side of the decimal point.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.functions import csv_text
from tallymill.functions.columns import concat_matching_names, once
from tallymill.functions.text import BYTE_ORDER_MARK, cast_if_matches
from tallymill.operators.lookup import Lookup
from tallymill.operators.titles import FILE_COLUMN_NAMES
from tallymill.schemas import (
    PLATFORMS,
    REQUIRED_TRANSACTION_COLUMNS,
    ROW_ORDER,
    TITLE_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
)

# The only formats accepted for the typed transaction columns.
_TRANSACTION_PATTERNS = {
    "transaction_date": r"\A\d{4}-\d\d-\d\d\z",
    "transaction_amount": r"\A[+-]?\d++(?:\.\d++)?\z",
    "created_at": r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z",
}
_LENIENT_PATTERNS = _TRANSACTION_PATTERNS | {
    "transaction_amount": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
}


def _file_key_columns(records: DataFrame) -> list[str]:
    """Return the columns that identify a file. File names may repeat across platforms."""
    return [name for name in ("platform", "file_name") if name in records.columns]


def quarantine_columns(records: DataFrame) -> list[str]:
    """Return the columns stored for a rejected record: its location, raw text and reason."""
    position_cols = [
        name for name in ("record_number", ROW_ORDER) if name in records.columns
    ]
    return [*_file_key_columns(records), *position_cols, "csv_text", "reason"]


def _extract_headers(records: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each file's header ``names`` and position, ``record_count`` and ``missing_columns``."""
    position = F.when(F.col("csv_text") != "", F.col(ROW_ORDER))
    header = F.regexp_replace(
        F.min_by("csv_text", position), rf"\A{BYTE_ORDER_MARK}", ""
    )
    files_df = records.groupBy(_file_key_columns(records)).agg(
        header.alias("header"),
        F.min(position).alias("header_at"),
        F.greatest(F.count(position) - 1, F.lit(0)).alias("record_count"),
    )
    header_names = F.transform(
        csv_text.split_raw_fields(F.col("header")), csv_text.unquote
    )
    missing_cols = concat_matching_names(
        {name: ~F.array_contains("names", name) for name in required}
    )
    return files_df.withColumn("names", F.coalesce(header_names, F.array())).withColumn(
        "missing_columns", missing_cols
    )


def validate_files(
    records: DataFrame,
    required: Sequence[str] = REQUIRED_TRANSACTION_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Return one row per file with a ``status`` of ``ok``, ``empty`` or ``missing_columns``.

    If ``strict``, raise ``ValidationError`` for any status other than ``ok``.
    """
    status = (
        F.when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("ok")
    )
    files_df = _extract_headers(records, required).select(
        "file_name",
        F.size("names").alias("column_count"),
        "record_count",
        "missing_columns",
        status.alias("status"),
    )
    if strict and (invalid_file := files_df.filter(F.col("status") != "ok").first()):
        raise ValidationError(
            f"The file {invalid_file.file_name} has the status {invalid_file.status}"
        )
    return files_df


def map_columns_by_header(
    records: DataFrame,
    column_mapping: Mapping[str, str],
    required: Sequence[str],
    null_markers: Sequence[str] = csv_text.MISSING_MARKERS,
    lenient: bool = False,
) -> DataFrame:
    """Return the records after each header, with the mapped fields added as string columns.

    ``column_mapping`` maps output column names to header names. Missing columns, missing trailing
    fields and null markers become null. ``reason`` holds the rejection reason, or null for a valid
    record. If a header is malformed or lacks a required column, the entire file is rejected,
    including the header.
    """
    field_indexes = F.array(
        *(F.array_position("names", name) - 1 for name in column_mapping.values())
    )
    file_reason = F.when(F.col("missing_columns") != "", "missing_columns").when(
        ~csv_text.has_valid_quoting(F.col("header")), "broken_header"
    )
    layouts_df = _extract_headers(records, required).select(
        *_file_key_columns(records),
        "header_at",
        "record_count",
        file_reason.alias("file_reason"),
        F.size("names").alias("width"),
        field_indexes.cast("array<int>").alias("places"),
    )
    text = F.col("csv_text")
    fields_df = (
        Lookup.of(layouts_df, _file_key_columns(records), "record_count")
        .attach(records.filter(text != ""), spread_by=ROW_ORDER)
        .filter(
            (F.col(ROW_ORDER) > F.col("header_at")) | F.col("file_reason").isNotNull()
        )
        .withColumn("fields", once(csv_text.split_raw_fields(text)))
    )
    reason = (
        F.when(F.col("file_reason").isNotNull(), F.col("file_reason"))
        .when(~csv_text.has_valid_quoting(text, lenient), "broken_quoting")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
    )
    string_cols = (
        csv_text.unquote(F.get("fields", F.get("places", i))).alias(name)
        for i, name in enumerate(column_mapping)
    )
    return fields_df.select(
        *records.columns, *string_cols, reason.alias("reason")
    ).withColumns(
        {
            name: csv_text.null_if_missing(F.col(name), null_markers)
            for name in column_mapping
        }
    )


def parse_transactions(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse raw records into typed transactions. Malformed values also set ``reason``."""
    column_mapping = {name: name for name in TRANSACTION_COLUMNS}
    mapped_df = map_columns_by_header(
        records, column_mapping, REQUIRED_TRANSACTION_COLUMNS, lenient=lenient
    )
    typed_df = mapped_df.withColumns(
        {
            f"typed_{name}": cast_if_matches(name, pattern, TRANSACTION_TYPES[name])
            for name, pattern in (
                _LENIENT_PATTERNS if lenient else _TRANSACTION_PATTERNS
            ).items()
        }
    )
    cast_errors = (
        F.when(F.col(name).isNotNull() & F.col(f"typed_{name}").isNull(), f"bad_{name}")
        for name in _TRANSACTION_PATTERNS
    )
    output_cols = (
        F.col(f"typed_{n}").alias(n) if n in _TRANSACTION_PATTERNS else n
        for n in column_mapping
    )
    reason = once(F.coalesce("reason", *cast_errors)).alias("reason")
    return typed_df.select(*records.columns, *output_cols, reason)


def parse_titles(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse title columns as strings from raw records that include a ``platform`` column."""
    header_names = {
        name: header_name for header_name, name in FILE_COLUMN_NAMES.items()
    }
    column_mapping = {name: header_names.get(name, name) for name in TITLE_COLUMNS}
    is_known_platform = F.col("platform").isin(*PLATFORMS)
    mapped_df = map_columns_by_header(
        records.filter(is_known_platform),
        column_mapping,
        ["release_year"],
        lenient=lenient,
    )
    unknown_platform_df = records.filter(~is_known_platform).withColumn(
        "reason", F.lit("unknown_platform")
    )
    return mapped_df.unionByName(unknown_platform_df, allowMissingColumns=True)
