"""Conform the platforms' title lists to a common schema and merge them into one record per title.

The catalog has no nulls: missing strings default to ``''`` and a missing year to 0.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.functions.platforms import (
    platform_count,
    platform_rank,
    validate_platform,
    title_key,
)
from tallymill.functions.text import whole_number
from tallymill.operators.duplicates import find_duplicate_keys
from tallymill.schemas import (
    CATALOG_COLUMNS,
    FILE_POSITION_TYPES,
    PLATFORM_FLAGS,
    PLATFORMS,
    ROW_ORDER,
    TITLE_COLUMNS,
)

# Maps column names in the platforms' CSV files to their catalog names.
FILE_COLUMN_NAMES = {"type": "show_type", "cast": "cast_names"}
_FIRST_ROW_COLUMNS = ("show_id", "show_type", "title")


def tag_platform(titles: DataFrame, platform: str) -> DataFrame:
    """Add ``platform`` and cast the common title columns to strings.

    Missing columns are filled with null, and extra columns are dropped.
    """
    titles = titles.withColumnsRenamed(FILE_COLUMN_NAMES)
    input_columns = titles.columns
    if "release_year" not in input_columns:
        raise ValidationError(
            f"The title list of {platform} has no release_year column"
        )
    fields = (
        f"CAST({name if name in input_columns else 'NULL'} AS STRING) AS {name}"
        for name in TITLE_COLUMNS
    )
    return titles.selectExpr(
        f"'{validate_platform(platform)}' AS platform", ROW_ORDER, *fields
    )


def conform_titles(tagged_df: DataFrame) -> DataFrame:
    """Convert string rows with a ``platform`` to staged rows: prefixed IDs, integer years, flags."""
    platform, empty = F.col("platform"), F.lit("")
    fields = {name: F.coalesce(name, empty) for name in TITLE_COLUMNS}
    fields["show_id"] = F.concat(platform, F.lit("_"), fields["show_id"])
    fields["release_year"] = whole_number("release_year")
    return tagged_df.select(
        platform,
        platform_rank(platform).alias("platform_rank"),
        ROW_ORDER,
        *(expr.alias(name) for name, expr in fields.items()),
        *(
            (platform == name).alias(flag)
            for name, flag in zip(PLATFORMS, PLATFORM_FLAGS)
        ),
        *(name for name in FILE_POSITION_TYPES if name in tagged_df.columns),
    )


def union_platforms(title_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given platforms' title lists and conform them to the staging schema."""
    tagged_dfs = (
        tag_platform(titles, platform) for platform, titles in title_lists.items()
    )
    return conform_titles(reduce(DataFrame.unionByName, tagged_dfs))


def position() -> Column:
    """Return the sort key for merging staged rows: platform priority, then source row order."""
    return F.struct("platform_rank", ROW_ORDER)


def merge_titles(staged_df: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Merge staged rows into one record per combination of ``title_key`` and ``also_by`` columns.

    ID, type and title come from the first row in merge order. Other string columns take the first
    non-empty value, and a year of 0 falls back to the first positive year. ``source_rows`` and
    ``first_position`` hold the count and the lowest sort key of the merged rows.

    This is a single aggregation with fixed-size state, so a skewed key, such as a placeholder
    title on a third of the rows, is partially aggregated before the shuffle. Streaming DataFrames
    are also supported.
    """
    sort_key, empty = position(), F.lit("")

    def merge_column(name: str) -> Column:
        value = F.col(name)
        if name in _FIRST_ROW_COLUMNS:
            return F.min_by(value, sort_key)
        if name == "release_year":
            first_positive = F.min_by(value, F.when(value > 0, sort_key))
            return F.coalesce(
                F.nullifzero(F.min_by(value, sort_key)), first_positive, F.lit(0)
            )
        return F.coalesce(F.min_by(value, F.when(value != empty, sort_key)), empty)

    merged_df = staged_df.groupBy(title_key("title").alias("title_key"), *also_by).agg(
        *(
            merge_column(name).alias(name)
            for name in TITLE_COLUMNS
            if name not in also_by
        ),
        *(F.bool_or(flag).alias(flag) for flag in PLATFORM_FLAGS),
        F.count("*").alias("source_rows"),
        F.min(sort_key).alias("first_position"),
    )
    return merged_df.select(*CATALOG_COLUMNS, "source_rows", "first_position")


def constraint_violations(staged_df: DataFrame) -> DataFrame:
    """Return one row per staged row and violation: a duplicate ID, or an empty type or title."""
    id_columns = ["platform", ROW_ORDER, "show_id"]
    duplicates = find_duplicate_keys(staged_df.select(*id_columns), ["show_id"])
    violations = F.array(
        F.when(F.col("show_type") == "", "missing_type"),
        F.when(F.col("title") == "", "missing_title"),
    )
    missing_values = staged_df.select(
        *id_columns, F.explode(F.array_compact(violations)).alias("violation")
    )
    return (
        duplicates.withColumn("violation", F.lit("duplicate_show_id"))
        .unionByName(missing_values, allowMissingColumns=True)
        .select("platform", ROW_ORDER, "violation", "show_id", f"first_{ROW_ORDER}")
    )


def merge_conflicts(staged_df: DataFrame) -> DataFrame:
    """Return titles with conflicting types or years, which probably refer to different works.

    Types and years are unpivoted into separate rows. Counting those takes one distinct
    aggregation, whereas two ``count_distinct`` calls would triple the input.
    """
    year = F.col("release_year")
    show_type = F.col("show_type")
    is_type = F.col("is_type")
    distinct_values = (
        staged_df.withColumn("title_key", title_key("title"))
        .withColumn("is_type", F.explode(F.lit([True, False])))
        .groupBy(
            "title_key",
            F.when(is_type & (show_type != ""), show_type).alias("show_type"),
            F.when(~is_type & (year > 0), year).alias("release_year"),
        )
        .agg(
            F.count_if(is_type).alias("source_rows"),
            *(F.bool_or(flag).alias(flag) for flag in PLATFORM_FLAGS),
        )
    )
    title_stats = distinct_values.groupBy("title_key").agg(
        F.sum("source_rows").alias("source_rows"),
        *(F.bool_or(flag).alias(flag) for flag in PLATFORM_FLAGS),
        F.count(show_type).alias("type_count"),
        F.count(year).alias("year_count"),
        F.min(year).alias("earliest_year"),
        F.max(year).alias("latest_year"),
    )
    return title_stats.filter(
        (F.col("type_count") > 1) | (F.col("year_count") > 1)
    ).select(
        "title_key",
        "source_rows",
        platform_count().alias("platform_count"),
        "type_count",
        "year_count",
        "earliest_year",
        "latest_year",
    )
