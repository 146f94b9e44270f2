"""Tests that run queries on small datasets and compare them with hand-computed results."""

import json
import math
from datetime import date, datetime

import pytest

from tallymill import queries
from tests import odd_tables
from tests.support import assert_same_rows

SUNDAY = date(2023, 1, 1)
SATURDAY = date(2023, 1, 7)
NEXT_SUNDAY = date(2023, 1, 8)
TUESDAY = date(2023, 1, 31)
WEDNESDAY = date(2023, 2, 1)
LATE_MONDAY = date(2024, 12, 30)
CREATED_AT = datetime(2023, 1, 7, 23, 59)
TRANSACTIONS = [
    (1, "T1", "ann", SUNDAY, 10.0, "purchase", None, CREATED_AT),
    (2, "T2", "ann", SATURDAY, 10.25, "purchase", "Shop", CREATED_AT),
    (3, "T3", "ann", NEXT_SUNDAY, 1.0, "refund", None, None),
    (4, "T4", "ann", NEXT_SUNDAY, 1.0, "a copy", "Kiosk", None),
    (5, "T5", "bo", WEDNESDAY, 4.0, "Refund", None, None),
    (6, "T6", "bo", TUESDAY, math.nan, None, "Kiosk", None),
    (7, "T7", None, LATE_MONDAY, 2.0, "refund", "Shop", None),
    (8, "T8", "cy", None, 3.0, "refund", "Shop", None),
]
CAST_51_CHARS = " Al ,, Bo,Al,".ljust(51, "x")


def listing(
    row_ord,
    title,
    release_year,
    show_type="Movie",
    genres=None,
    director=None,
    cast=None,
):
    return (
        row_ord,
        f"s{row_ord}",
        show_type,
        title,
        director,
        cast,
        None,
        release_year,
        None,
        genres,
    )


TITLES = {
    "netflix_titles": [
        listing(1, "Zed", "unknown", director="Xi"),
        listing(2, "alpha", "2020", genres="action, Drama", director="Xi"),
        listing(
            3,
            "Long",
            "2019",
            genres="Live Action,Drama,Drama",
            director="Xi",
            cast=CAST_51_CHARS,
        ),
        listing(4, "Short", "2022", director="Wu", cast=CAST_51_CHARS[:50]),
    ],
    "disney_titles": [
        listing(1, " ZED\t", "2019.7", "TV Show", "Action & Adventure"),
        listing(2, "Beta", "1990", "TV Show", director="Wu"),
    ],
    "hulu_titles": [
        listing(1, "Alpha", "2001"),
        listing(2, "beta", "1990", "TV Show"),
        listing(3, "Solo", "2021", "movie", director="Wu"),
        listing(4, "solo", "2021", "movie"),
        listing(5, "zed", "0"),
    ],
    "prime_titles": [],
}
REPORT = {
    "processing_date": "today",
    "cohort_analysis": {"total_cohorts": 3},
    "trend_analysis": {
        "a": {
            "recent_growth_rate": 1.5,
            "trend_direction": "increasing",
            "volatility": 2,
        },
        "b": {"recent_growth_rate": "1.5", "trend_direction": 7},
    },
}

# Maps each query name to the columns to select, followed by the expected rows.
EXPECTED = {
    "time_features": (
        "row_ord year week_of_year day_of_week is_weekend quarter",
        (1, 2023, 52, 6, True, 1),
        (2, 2023, 1, 5, True, 1),
        (3, 2023, 1, 6, True, 1),
        (5, 2023, 5, 2, False, 1),
        (6, 2023, 5, 1, False, 1),
        (7, 2024, 1, 0, False, 4),
        (8, None, None, None, False, None),
    ),
    "monthly_summary": (
        "*",
        (2023, 1, 21.25, 7.08, 3, 2),
        (2023, 2, 4.0, 4.0, 1, 1),
        (2024, 12, 2.0, 2.0, 1, 0),
    ),
    "transaction_insights": (
        "group_key amount_sum amount_mean amount_count",
        ("0", 2.0, 2.0, 1),
        ("1", 0.0, None, 0),
        ("2", 4.0, 4.0, 1),
        ("5", 10.25, 10.25, 1),
        ("6", 11.0, 5.5, 2),
        ("true", 21.25, 7.08, 3),
        ("false", 9.0, 3.0, 3),
        ("2023-01", 21.25, 7.08, 3),
        ("2023-02", 4.0, 4.0, 1),
        ("2024-12", 2.0, 2.0, 1),
        ("purchase", 20.25, 10.12, 2),
        ("refund", 6.0, 2.0, 3),
        ("Refund", 4.0, 4.0, 1),
    ),
    "assign_cohort": (
        "row_ord cohort_month period_number",
        *((row_ord, "2023-01", 0) for row_ord in (1, 2, 3, 6)),
        (5, "2023-01", 1),
    ),
    "cohort_revenue": (
        "*",
        ("2023-01", 0, 2, 21.25, 21.25, 10.62),
        ("2023-01", 1, 2, 4.0, 25.25, 12.62),
    ),
    "merchant_trends": (
        "merchant amount_sum rolling_sum_7d rolling_sum_7d_growth",
        ("Unknown", 10.0, 10.0, None),
        ("Shop", 10.25, 10.25, None),
        ("Shop", 1.0, 5.62, 100 * (5.62 / 10.25 - 1)),
        ("Shop", 2.0, 4.42, 100 * (4.42 / 5.62 - 1)),
        ("Kiosk", 0.0, 0.0, None),
        ("Kiosk", 4.0, 2.0, None),
    ),
    "customer_rolling_spend": (
        "transaction_date spend_7d count_7d spend_30d",
        (SUNDAY, 10.0, 1, 10.0),
        (SATURDAY, 20.25, 2, 20.25),
        (NEXT_SUNDAY, 11.25, 2, 21.25),
        (TUESDAY, 0.0, 0, 0.0),
        (WEDNESDAY, 4.0, 1, 4.0),
    ),
    "customer_metrics_stream": (
        "*",
        ("ann", 21.25, 7.08, 3, SUNDAY, NEXT_SUNDAY, 7),
        ("bo", 4.0, 4.0, 1, TUESDAY, WEDNESDAY, 1),
        ("cy", 3.0, 3.0, 1, None, None, None),
    ),
    "quality_monitor_stream": (
        "*",
        (SATURDAY, 2, 1, 0.5, 1.0, "merchant"),
        (
            *(None, 6, 0, 4 / 6, 5 / 6),
            "created_at,customer_id,merchant,transaction_amount,transaction_date,transaction_type",
        ),
    ),
    "titles_by_genre": ("title release_year", ("Zed", 2019), ("Long", 2019)),
    "exclusive_titles": (
        "title platform",
        ("Long", "netflix"),
        ("Short", "netflix"),
        ("Solo", "hulu"),
    ),
    "widest_available": (
        "rank title platforms",
        (1, "Zed", "Netflix, Disney+, Hulu"),
        (2, "Beta", "Disney+, Hulu"),
        (3, "alpha", "Netflix, Hulu"),
    ),
    "sample_multi_platform": ("rank title", (1, "Zed"), (2, "alpha"), (3, "Beta")),
    "top_directors": ("*", (1, "Wu", 3), (2, "Xi", 3)),
    "rich_exclusives": ("title lead_cast", ("Long", "Al, Bo, Al")),
    "top_genres": (
        "platform rank genre title_count",
        *((platform, 1, "Drama", 2) for platform in ("all", "netflix")),
        *((platform, 2, "Action & Adventure", 1) for platform in ("all", "netflix")),
        *((platform, 3, "Live Action", 1) for platform in ("all", "netflix")),
        *((platform, 4, "action", 1) for platform in ("all", "netflix")),
        *((platform, 1, "Action & Adventure", 1) for platform in ("disney", "hulu")),
        ("hulu", 2, "Drama", 1),
        ("hulu", 3, "action", 1),
    ),
    "platform_overlap": (
        "platform other_platform shared_count shared_rate",
        ("netflix", "disney", 1, 0.25),
        ("netflix", "hulu", 2, 0.5),
        ("disney", "netflix", 1, 0.5),
        ("disney", "hulu", 2, 1.0),
        ("hulu", "netflix", 2, 0.5),
        ("hulu", "disney", 2, 0.5),
        *((platform, "prime", 0, 0.0) for platform in ("netflix", "disney", "hulu")),
        *(("prime", platform, 0, None) for platform in ("netflix", "disney", "hulu")),
    ),
    "platform_stats": ("*", (4, 2, 4, 0, 6, 3)),
    "catalog_validation_report": (
        "*",
        *zip(["type"] * 3, ("total", "Movie", "TV Show"), (6, 4, 1)),
        *zip(["distribution"] * 2, ("Single platform", "Multiple platforms"), (3, 3)),
        *zip(["platform"] * 4, ("netflix", "disney", "hulu", "prime"), (4, 2, 4, 0)),
        *zip(["exclusive"] * 4, ("netflix", "disney", "hulu", "prime"), (2, 0, 1, 0)),
        *zip(
            ["recent_movies"] * 4, ("netflix", "disney", "hulu", "prime"), (2, 0, 1, 0)
        ),
    ),
    "genre_movie_counts": (
        "*",
        ("netflix", 2),
        ("disney", 1),
        ("hulu", 1),
        ("prime", 0),
    ),
    "merge_conflicts": (
        "*",
        ("zed", 3, 3, 2, 1, 2019, 2019),
        ("alpha", 2, 2, 1, 2, 2001, 2020),
    ),
    "catalog_merge_by_title_year": (
        "show_id release_year source_rows",
        ("netflix_s1", 0, 2),
        ("netflix_s2", 2020, 1),
        ("netflix_s3", 2019, 1),
        ("netflix_s4", 2022, 1),
        ("disney_s1", 2019, 1),
        ("disney_s2", 1990, 2),
        ("hulu_s1", 2001, 1),
        ("hulu_s3", 2021, 2),
    ),
    "catalog_upsert_stream": (
        "show_id release_year director in_hulu",
        ("netflix_s1", 2019, "Xi", True),
        ("netflix_s2", 2020, "Xi", True),
        ("netflix_s3", 2019, "Xi", False),
        ("netflix_s4", 2022, "Wu", False),
        ("disney_s2", 1990, "Wu", True),
        ("hulu_s3", 2021, "Wu", True),
    ),
    "summary_json_scan": (
        "*",
        (1, "a", "today", 3, 1.5, "increasing", 2.0),
        (1, "b", "today", 3, None, None, None),
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    reports = [
        (1, None, CREATED_AT, json.dumps(REPORT, indent=1)),
        (2, None, CREATED_AT, "{"),
    ]
    tables = TITLES | {
        "customer_transactions": TRANSACTIONS,
        "archived_reports": reports,
    }
    return odd_tables.write(tmp_path_factory.mktemp("examples"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    columns, *expected_rows = EXPECTED[name]
    assert_same_rows(
        queries.discover_queries()[name](spark, example_dir).select(*columns.split()),
        expected_rows,
    )


def test_search_document(spark, example_dir):
    export_df = queries.discover_queries()["catalog_search_export"](spark, example_dir)
    assert json.loads(export_df.filter("title_key = 'zed'").first().doc_line) == {
        "title_key": "zed",
        "show_id": "netflix_s1",
        "show_type": "Movie",
        "title": "Zed",
        "release_year": 2019,
        "platforms": ["Netflix", "Disney+", "Hulu"],
    }
