"""Test the catalog jobs, and the title merge rules against a hand-computed example."""

import pytest

from tallymill.errors import ValidationError
from tallymill.operators import availability, titles
from tallymill.plans import catalog
from tallymill.schemas import CATALOG_COLUMNS
from tallymill.sources.staging import StagingArea
from tallymill.sources.tables import read_table, read_title_lists
from tests.odd_tables import SCHEMAS
from tests.support import assert_same_rows, get_file_mtimes, collect_rows, table

SCHEMA = (
    "row_ord bigint, type string, title string, director string, release_year string"
)
EXAMPLE = {
    "prime": [
        (0, "Movie", "UP RIVER", "D2", "2020"),
        (1, "Movie", "Late", None, "2020"),
    ],
    "netflix": [
        (9, "Movie", "Up River", "", "unknown"),
        (10, "Movie", "Minus", " ", "-1"),
    ],
    "disney": [
        (0, "TV Show", " up river\t", "D1", "2009"),
        (1, "Movie", "minus", "D4", "1999"),
    ],
    "hulu": [(0, "Movie", "Solo", "D1", "2015.0"), (1, "Movie", "solo", "D3", "2021")],
}


@pytest.fixture
def lists(spark):
    return {platform: table(spark, SCHEMA, rows) for platform, rows in EXAMPLE.items()}


@pytest.fixture
def merged(lists):
    return titles.merge_titles(titles.union_platforms(lists))


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, f"{tmp_path}/staging")


def names(df):
    return [row.title for row in df.collect()]


def test_merge_rules(merged):
    columns = ("show_id", "title", "director", "release_year", "platforms_list")
    assert_same_rows(
        availability.with_list_columns(merged).select(*columns),
        [
            ("netflix_", "Up River", "D1", 2009, ["Netflix", "Disney+", "Prime Video"]),
            ("netflix_", "Minus", " ", -1, ["Netflix", "Disney+"]),
            ("hulu_", "Solo", "D1", 2015, ["Hulu"]),
            ("prime_", "Late", "", 2020, ["Prime Video"]),
        ],
    )


def test_platform_parameters(merged):
    assert names(availability.platform_titles(merged, "prime")) == ["Late", "Up River"]
    assert names(availability.platform_titles(merged, "disney", "TV Show")) == []
    with pytest.raises(ValueError, match="cinema"):
        availability.platform_titles(merged, "cinema")
    assert names(availability.recent_movies(merged, "cinema")) == ["Late"]
    assert names(availability.recent_movies(merged, "hulu", after_year=2014)) == [
        "Solo"
    ]
    assert names(availability.multi_platform_titles(merged, 3)) == ["Up River"]


def test_missing_release_year_column_fails_before_staging(lists, staging, tmp_path):
    with pytest.raises(ValidationError, match="hulu"):
        catalog.stage_title_lists(
            lists | {"hulu": lists["hulu"].drop("release_year")}, staging
        )
    assert not get_file_mtimes(tmp_path)


def test_empty_title_list_clears_only_its_partition(lists, staging):
    catalog.stage_title_lists(lists, staging)
    prime_mtimes = get_file_mtimes(f"{staging.path}/platform=prime")
    catalog.stage_title_lists({"hulu": lists["hulu"].limit(0)}, staging)
    assert prime_mtimes == get_file_mtimes(f"{staging.path}/platform=prime")
    assert {row.platform for row in staging.read().collect()} == {
        "netflix",
        "disney",
        "prime",
    }


def test_missing_partition_warns_and_incomplete_partition_fails(
    lists, staging, tmp_path, caplog
):
    catalog.stage_title_lists({"hulu": lists["hulu"]}, staging)
    assert staging.read().count() == 2 and "Skipping prime" in caplog.text
    (tmp_path / "staging" / "platform=prime").mkdir()
    with pytest.raises(ValidationError, match="prime"):
        staging.read()


def test_fully_rejected_delivery_does_not_overwrite_partition(
    spark, lists, staging, tmp_path
):
    catalog.stage_title_lists(lists, staging)
    csv_rows = [(0, "hulu", "h", "title"), (1, "prime", "p", "title,release_year")]
    catalog.stage_csv(
        table(spark, SCHEMAS["title_csv"], csv_rows), staging, f"{tmp_path}/bad"
    )
    assert {row.platform for row in staging.read().collect()} == {
        "netflix",
        "disney",
        "hulu",
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/bad")
    assert collect_rows(quarantine_df) == [("hulu", "h", 0, "title", "missing_columns")]


def test_refresh_matches_rebuild_and_is_idempotent(spark, odd_dir, staging, tmp_path):
    catalog_table = catalog.get_catalog_table(spark, f"{tmp_path}/unified")
    catalog.stage_title_lists(read_title_lists(spark, odd_dir), staging)
    counts = catalog.rebuild(staging.read(), catalog_table)
    assert (
        counts["total_unique"]
        == catalog_table.read().count()
        > counts["multi_platform"]
        > 0
    )

    change_types = []
    for _ in range(2):
        catalog.stage_redelivery(
            read_table(spark, odd_dir, "title_redelivery"), staging
        )
        change_types.append(
            {
                row.change_type
                for row in catalog.refresh_catalog(
                    staging.read(), catalog_table
                ).collect()
            }
        )
    assert change_types == [{"insert", "update", "delete"}, set()]
    rebuilt_df = titles.merge_titles(staging.read()).select(*CATALOG_COLUMNS)
    assert_same_rows(catalog_table.read(), collect_rows(rebuilt_df))


def test_daily_job_ignores_arrival_order_and_writes_reports(spark, odd_dir, tmp_path):
    csv_df = read_table(spark, odd_dir, "title_csv")
    single_batch_rows = collect_rows(catalog.run_daily(spark, csv_df, f"{tmp_path}/a"))
    catalog.run_daily(spark, csv_df.filter("platform = 'prime'"), f"{tmp_path}/b")
    incremental_df = catalog.run_daily(
        spark, csv_df.filter("platform != 'prime'"), f"{tmp_path}/b"
    )
    assert_same_rows(incremental_df, single_batch_rows)

    def read_distinct_values(name, column):
        return {
            row[column] for row in spark.read.parquet(f"{tmp_path}/a/{name}").collect()
        }

    assert {path.name for path in (tmp_path / "a" / "reports").iterdir()} == set(
        catalog.REPORTS
    )
    assert read_distinct_values("reports/newest_multi_platform", "title") == {
        "UP RIVER"
    }
    assert "duplicate_show_id" in read_distinct_values(
        "constraint_violations", "violation"
    )
    reasons = {
        "broken_quoting",
        "too_many_fields",
        "missing_columns",
        "unknown_platform",
    }
    assert read_distinct_values("quarantine", "reason") == reasons
