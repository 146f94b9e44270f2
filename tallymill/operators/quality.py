"""Data quality checks and their report rows, ``(check_name, measure, status)``."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.functions.columns import explode_rows
from tallymill.functions.money import finite_or_null
from tallymill.operators.duplicates import (
    MAY_REPEAT,
    RepeatFilter,
    split_duplicate_candidates,
)
from tallymill.schemas import REQUIRED_TRANSACTION_COLUMNS, ROW_ORDER

# Minimum non-null ratio and maximum duplicate rate allowed without a warning.
COMPLETENESS_THRESHOLD = 0.95
DUPLICATE_THRESHOLD = 0.05

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


def validate_input(
    table: DataFrame,
    required_columns: Sequence[str] = REQUIRED_TRANSACTION_COLUMNS,
    min_rows: int = 1,
) -> int:
    """Return the row count, or raise if a required column is missing or there are too few rows."""
    missing_columns = [name for name in required_columns if name not in table.columns]
    if missing_columns:
        raise ValidationError(
            f"The input lacks the columns {', '.join(missing_columns)}"
        )
    row_count = table.count()
    if row_count < min_rows:
        raise ValidationError(
            f"The input has {row_count} rows and needs at least {min_rows}"
        )
    return row_count


def _normalize_data_columns(table: DataFrame) -> DataFrame:
    """Drop the row order column and replace non-finite numbers with null."""
    float_columns = [
        name for name, data_type in table.dtypes if data_type in ("double", "float")
    ]
    return table.drop(ROW_ORDER).withColumns(
        {name: finite_or_null(name) for name in float_columns}
    )


def completeness(
    table: DataFrame, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Return one row per column with its non-null ratio, flagged if below the threshold."""
    normalized_df = _normalize_data_columns(table)
    column_counts = explode_rows(
        {
            "column_name": name,
            "row_count": F.count("*"),
            "non_null_count": F.count(name),
        }
        for name in normalized_df.columns
    )
    ratio = F.try_divide("non_null_count", "row_count")
    return normalized_df.agg(column_counts).withColumns(
        {
            "completeness": ratio,
            "below_threshold": F.coalesce(ratio < threshold, F.lit(False)),
        }
    )


def _group_duplicate_rows(
    table: DataFrame, repeats: RepeatFilter | None = None
) -> DataFrame:
    """Count rows (``_copies``) and duplicates (``_repeats``) per group, with non-null flags.

    Only duplicate candidates are grouped by value and shuffled. The remaining rows are counted in
    the same pass, grouped only by which of their columns are non-null.
    """
    normalized_df = _normalize_data_columns(table)
    flagged_df = split_duplicate_candidates(
        normalized_df, normalized_df.columns, repeats=repeats
    ).flagged
    is_candidate = F.col(MAY_REPEAT)
    row_count = F.count("*")
    values = (
        F.when(is_candidate, F.col(name)).alias(f"_value_{name}")
        for name in normalized_df.columns
    )
    non_null_flags = (
        F.col(name).isNotNull().alias(name) for name in normalized_df.columns
    )
    return (
        flagged_df.groupBy(is_candidate, *values, *non_null_flags)
        .agg(
            row_count.alias("_copies"),
            F.when(is_candidate, row_count - 1).alias("_repeats"),
        )
        .select(*normalized_df.columns, "_copies", "_repeats")
    )


def _count_rows_where(condition: Column) -> Column:
    """Aggregate :func:`_group_duplicate_rows` to count matching rows, including duplicates."""
    return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))


def _count_duplicate_rows() -> Column:
    """Aggregate :func:`_group_duplicate_rows` to count rows that duplicate an earlier row."""
    return F.coalesce(F.sum("_repeats"), F.lit(0))


def duplicate_rate(
    table: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return one row with the exact-duplicate count and rate, flagged if above the threshold."""
    row_count = _count_rows_where(F.lit(True))
    duplicate_count = _count_duplicate_rows()
    rate = F.try_divide(duplicate_count, row_count)
    return _group_duplicate_rows(table).agg(
        row_count.alias("row_count"),
        duplicate_count.alias("duplicate_count"),
        rate.alias("duplicate_rate"),
        F.coalesce(rate > threshold, F.lit(False)).alias("above_threshold"),
    )


def _build_check_columns(
    name: str, measure: Column, is_violated: Column, severity: str
) -> dict[str, object]:
    status = F.when(is_violated, severity).otherwise(PASS)
    return {"check_name": name, "measure": measure.cast("double"), "status": status}


def table_checks(
    table: DataFrame,
    completeness_threshold: float = COMPLETENESS_THRESHOLD,
    duplicate_threshold: float = DUPLICATE_THRESHOLD,
    repeats: RepeatFilter | None = None,
) -> DataFrame:
    """Check the row count, completeness and duplicate rate. Only an empty table fails.

    The table is scanned twice, or once if ``repeats`` provides a precomputed duplicate filter
    on a subset of its columns.
    """
    grouped_df = _group_duplicate_rows(table, repeats)
    row_count = _count_rows_where(F.lit(True))
    checks = [_build_check_columns("input_rows", row_count, row_count == 0, FAIL)]
    for name in grouped_df.drop("_copies", "_repeats").columns:
        ratio = F.try_divide(_count_rows_where(F.col(name)), row_count)
        checks.append(
            _build_check_columns(
                f"completeness_{name}", ratio, ratio < completeness_threshold, WARN
            )
        )
    rate = F.try_divide(_count_duplicate_rows(), row_count)
    checks.append(
        _build_check_columns("duplicate_rate", rate, rate > duplicate_threshold, WARN)
    )
    return grouped_df.agg(explode_rows(checks))


def check_findings(name: str, findings: DataFrame, severity: str) -> DataFrame:
    """Return a check row that counts the findings, with status ``severity`` if there are any."""
    return findings.agg(
        explode_rows(
            [_build_check_columns(name, F.count("*"), F.count("*") > 0, severity)]
        )
    )


def check_outliers(method: str, outliers: DataFrame) -> DataFrame:
    """Report the outlier count. This check is informational and always passes."""
    return check_findings(f"outliers_{method}", outliers, PASS)


def with_overall_status(checks: Iterable[DataFrame]) -> DataFrame:
    """Union the checks and add ``overall_status``: ``FAILED`` if any failed, else ``PASSED``."""
    checks_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), checks
    )
    any_failed = F.bool_or(F.col("status") == FAIL).over(Window.partitionBy())
    return checks_df.withColumn(
        "overall_status", F.when(any_failed, "FAILED").otherwise("PASSED")
    )
