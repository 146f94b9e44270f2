"""Catalog jobs: stage and merge the platforms' title lists, refresh the catalog, write reports."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.platforms import validate_platform
from tallymill.operators import availability, changes, titles
from tallymill.operators.csv_records import parse_titles, quarantine_columns
from tallymill.operators.screening import settle
from tallymill.schemas import (
    CATALOG_COLUMNS,
    FILE_POSITION_TYPES,
    PLATFORMS,
    RECORD_SCHEMA,
    TITLE_COLUMNS,
)
from tallymill.scratch import materialize_with_metrics
from tallymill.session import run_concurrently
from tallymill.sources.csv_files import scan_records
from tallymill.sources.files import store_parquet, write_parquet
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.staging import StagingArea

log = logging.getLogger(__name__)

REPORTS = {
    "catalog_validation_report": availability.validation_report,
    "genre_movie_counts": availability.genre_movie_counts,
    "newest_multi_platform": availability.newest_multi_platform,
    "top_directors": availability.top_directors,
    "rich_exclusives": availability.rich_exclusives,
}


def get_catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the catalog table, which holds one record per title."""
    return KeyedTable(spark, path, ("title_key",))


def _collect_platforms(rows: DataFrame) -> set[str]:
    supported_df = rows.filter(F.col("platform").isin(*PLATFORMS))
    return set(supported_df.agg(F.collect_set("platform")).first()[0])


def _split_by_platform(
    staged: DataFrame, platforms: Iterable[str]
) -> dict[str, DataFrame]:
    return {
        platform: staged.filter(F.col("platform") == platform) for platform in platforms
    }


def stage_title_lists(
    title_lists: Mapping[str, DataFrame], staging: StagingArea, delivery_id: str = ""
) -> None:
    """Overwrite the given platforms' staged rows.

    Raises before writing anything if a title list has no ``release_year`` column.
    """
    staging.replace(
        _split_by_platform(titles.union_platforms(title_lists), title_lists),
        delivery_id,
    )


def stage_redelivery(
    rows: DataFrame, staging: StagingArea, delivery_id: str = ""
) -> None:
    """Overwrite the staged rows of each supported platform found in the ``platform`` column."""
    staging.replace(
        _split_by_platform(titles.conform_titles(rows), _collect_platforms(rows)),
        delivery_id,
    )


def stage_csv(
    records: DataFrame,
    staging: StagingArea,
    quarantine_path: str,
    delivery_id: str = "",
    lenient: bool = False,
) -> None:
    """Overwrite the staged rows of each platform that sent files, and quarantine invalid records.

    If all of a platform's records are rejected, its existing staged rows are kept so that a
    corrupt delivery doesn't remove its titles from the catalog.
    """
    platform = F.col("platform")
    is_valid = F.col("reason").isNull()
    observation = Observation()
    any_valid_aggs = (
        F.bool_or(F.when(platform == name, is_valid)).alias(name) for name in PLATFORMS
    )
    parsed_df = parse_titles(records, lenient).observe(observation, *any_valid_aggs)
    validation_result = settle(parsed_df, "csv_text", by="platform")
    write_parquet(
        validation_result.rejected.select(*quarantine_columns(records)), quarantine_path
    )

    rejected_platforms = [
        name
        for name, has_valid_rows in observation.get.items()
        if has_valid_rows is False
    ]
    for name in rejected_platforms:
        log.warning("Not replacing %s, whose records were all rejected", name)
    platforms = _collect_platforms(records).difference(rejected_platforms)
    staging.replace(
        _split_by_platform(
            titles.conform_titles(validation_result.accepted), platforms
        ),
        delivery_id,
    )


def scan_title_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read records from each platform's CSV file or directory. Raises if a path is missing."""

    def scan_platform(platform: str) -> DataFrame:
        records = scan_records(spark, paths[validate_platform(platform)])
        return records.withColumn("platform", F.lit(platform))

    empty_df = spark.read.schema(f"{RECORD_SCHEMA}, platform string").parquet()
    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(scan_platform, p) for p in paths)),
        empty_df,
    )


def load_files(spark: SparkSession, paths: Mapping[str, str], output: str) -> DataFrame:
    """Overwrite ``staging`` and ``quarantine`` under ``output`` from each platform's CSV files.

    Returns every non-header record from both, with its ``outcome``: ``staged``, ``bad_file``,
    ``broken_quoting`` or ``extra_fields``. Unlike the daily job, this overwrites a platform's
    staged rows even if it has no valid records.
    """
    staging = StagingArea(spark, f"{output}/staging")
    quarantine_path = f"{output}/quarantine"
    records = scan_title_files(spark, paths)
    valid_df, rejected_df = settle(
        parse_titles(records, lenient=True), "csv_text", by="platform"
    )
    rejected_df = store_parquet(
        rejected_df.select(*quarantine_columns(records)), quarantine_path
    )
    staging.replace(_split_by_platform(titles.conform_titles(valid_df), paths))

    lineage_columns = ("platform", *FILE_POSITION_TYPES)
    reason = F.col("reason")
    outcome = F.when(reason == "too_many_fields", "extra_fields").when(
        reason == "broken_quoting", reason
    )
    rejected_outcomes = rejected_df.filter("record_number > 0").select(
        *lineage_columns, outcome.otherwise("bad_file").alias("outcome")
    )
    staged_df = staging.read(with_places=True).filter(F.col("platform").isin(*paths))
    staged_df = staged_df.select(
        *lineage_columns, F.lit("staged").alias("outcome"), *TITLE_COLUMNS
    )
    return staged_df.unionByName(rejected_outcomes, allowMissingColumns=True)


def rebuild(staged: DataFrame, table: KeyedTable) -> dict[str, int]:
    """Overwrite the catalog with the merged staged rows and return its title counts."""
    table.replace(titles.merge_titles(staged).select(*CATALOG_COLUMNS))
    counts = availability.platform_stats(table.read()).first().asDict()
    log.info(
        "The catalog has %(total_unique)d titles, %(multi_platform)d on several", counts
    )
    return counts


def refresh_catalog(staged: DataFrame, table: KeyedTable) -> DataFrame:
    """Apply only the upserts and deletes needed to match a full rebuild, and return them."""
    merged_df = titles.merge_titles(staged).select(*CATALOG_COLUMNS)
    changes_df, metrics = materialize_with_metrics(
        changes.detect_changes(table.read(), merged_df, table.keys), rows=F.count("*")
    )
    if metrics["rows"]:
        upsert_df = changes_df.withColumn(
            "gone", F.col("change_type") == changes.DELETE
        )
        table.upsert(upsert_df.select(*CATALOG_COLUMNS, "gone"), deleted="gone")
    return changes_df


def run_daily(
    spark: SparkSession,
    deliveries: DataFrame | Mapping[str, DataFrame],
    output: str,
    lenient: bool = False,
) -> DataFrame:
    """Run the daily job on raw CSV records or per-platform title lists, and return the catalog.

    Maintains ``staging``, ``quarantine``, ``constraint_violations``, ``unified`` and ``reports``
    under ``output``. Platforms with no new data keep their staged rows from earlier runs. Rows
    that violate a constraint are reported but still merged.
    """
    staging = StagingArea(spark, f"{output}/staging")
    if isinstance(deliveries, DataFrame):
        stage_csv(deliveries, staging, f"{output}/quarantine", lenient=lenient)
    elif deliveries:
        stage_title_lists(deliveries, staging)

    staged_df = staging.read()
    table = get_catalog_table(spark, f"{output}/unified")

    def write_violations() -> None:
        write_parquet(
            titles.constraint_violations(staged_df), f"{output}/constraint_violations"
        )

    run_concurrently(spark, [write_violations, partial(rebuild, staged_df, table)])
    catalog = table.read()

    def write_report(name: str) -> None:
        write_parquet(REPORTS[name](catalog), f"{output}/reports/{name}")

    run_concurrently(spark, (partial(write_report, name) for name in REPORTS))
    return catalog
