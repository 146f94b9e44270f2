"""Availability, ranking and count queries over the merged catalog."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import availability
from tallymill.queries.inputs import build_merged_catalog
from tallymill.queries.sql import CARRIERS_SQL, TITLES_SQL, strip_sql
from tallymill.schemas import PLATFORM_FLAGS, PLATFORMS

_LISTING_COLUMNS = ("title_key", "show_id", "title", "release_year")

_LISTING_SQL = ", ".join(_LISTING_COLUMNS)
_NEWEST_SQL = "release_year DESC, show_id, title_key"
_PLATFORMS_SQL = f"concat_ws(', ', {CARRIERS_SQL}) AS platforms"


def _split_list_sql(column: str) -> str:
    trimmed = strip_sql("piece")
    return f"[{trimmed} FOR piece IN string_split({column}, ',') IF {trimmed} <> '']"


def multi_platform_titles(
    spark: SparkSession, data_dir: str, min_platforms: int = 2
) -> DataFrame:
    """Return multi-platform titles, ordered by platform count and release year descending."""
    titles = availability.multi_platform_titles(
        build_merged_catalog(spark, data_dir), min_platforms
    )
    return titles.select(
        *_LISTING_COLUMNS, "show_type", "platform_count", *PLATFORM_FLAGS
    )


MULTI_PLATFORM_TITLES_SQL = f"""{TITLES_SQL}
SELECT {_LISTING_SQL}, show_type, platform_count, {", ".join(PLATFORM_FLAGS)}
FROM catalog WHERE platform_count >= 2 ORDER BY platform_count DESC, {_NEWEST_SQL}"""


def platform_titles(
    spark: SparkSession,
    data_dir: str,
    platform: str = "hulu",
    show_type: str | None = "TV Show",
) -> DataFrame:
    """Return a platform's titles of the given type, newest first."""
    titles = availability.platform_titles(
        build_merged_catalog(spark, data_dir), platform, show_type
    )
    return titles.select(*_LISTING_COLUMNS, "country", "duration")


PLATFORM_TITLES_SQL = f"""{TITLES_SQL}
SELECT {_LISTING_SQL}, country, duration
FROM catalog WHERE in_hulu AND show_type = 'TV Show' ORDER BY {_NEWEST_SQL}"""


def recent_movies(
    spark: SparkSession,
    data_dir: str,
    platform: str | None = None,
    after_year: int = 2015,
) -> DataFrame:
    """Return movies released after ``after_year``, optionally for one platform, newest first."""
    movies = availability.recent_movies(
        build_merged_catalog(spark, data_dir), platform, after_year
    )
    return movies.select(*_LISTING_COLUMNS, "platform_count")


RECENT_MOVIES_SQL = f"""{TITLES_SQL}
SELECT {_LISTING_SQL}, platform_count
FROM catalog WHERE show_type = 'Movie' AND release_year > 2015 ORDER BY release_year DESC, title"""


def titles_by_genre(
    spark: SparkSession, data_dir: str, genre: str = "Action"
) -> DataFrame:
    """Return titles whose ``listed_in`` contains the substring ``genre``, newest first."""
    titles = availability.titles_by_genre(build_merged_catalog(spark, data_dir), genre)
    return titles.select(*_LISTING_COLUMNS, "show_type", "listed_in")


TITLES_BY_GENRE_SQL = f"""{TITLES_SQL}
SELECT {_LISTING_SQL}, show_type, listed_in
FROM catalog WHERE contains(listed_in, 'Action') ORDER BY {_NEWEST_SQL}"""


def exclusive_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles available on exactly one platform, with the platform name."""
    titles = availability.exclusive_titles(build_merged_catalog(spark, data_dir))
    return titles.select(*_LISTING_COLUMNS, "show_type", "platform")


EXCLUSIVE_TITLES_SQL = f"""{TITLES_SQL}
SELECT {_LISTING_SQL}, show_type, carriers[1] AS platform FROM catalog WHERE platform_count = 1"""


def newest_multi_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten newest titles available on two or more platforms."""
    return availability.newest_multi_platform(build_merged_catalog(spark, data_dir))


NEWEST_MULTI_PLATFORM_SQL = f"""{TITLES_SQL}
SELECT (row_number() OVER (ORDER BY {_NEWEST_SQL}))::INT AS rank,
    {_LISTING_SQL}, platform_count, {_PLATFORMS_SQL}
FROM catalog WHERE platform_count >= 2 QUALIFY rank <= 10"""


def widest_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten multi-platform titles by platform count."""
    return availability.widest_available(build_merged_catalog(spark, data_dir))


WIDEST_AVAILABLE_SQL = f"""{TITLES_SQL}
SELECT (row_number() OVER (ORDER BY platform_count DESC, title))::INT AS rank,
    {_LISTING_SQL}, platform_count, {_PLATFORMS_SQL}
FROM catalog WHERE platform_count >= 2 QUALIFY rank <= 10"""


def sample_multi_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five multi-platform titles in merge order, as a spot check."""
    return availability.sample_multi_platform(build_merged_catalog(spark, data_dir))


SAMPLE_MULTI_PLATFORM_SQL = f"""{TITLES_SQL}
SELECT (row_number() OVER (ORDER BY first_visit))::INT AS rank, {_LISTING_SQL}, {_PLATFORMS_SQL}
FROM catalog WHERE platform_count >= 2 QUALIFY rank <= 5"""


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors by title count, among those with at least three titles."""
    return availability.top_directors(build_merged_catalog(spark, data_dir))


TOP_DIRECTORS_SQL = f"""{TITLES_SQL}
SELECT (row_number() OVER (ORDER BY count(*) DESC, director))::INT AS rank, director,
    count(*) AS title_count
FROM catalog WHERE director <> '' GROUP BY director HAVING count(*) >= 3 QUALIFY rank <= 10"""


def rich_exclusives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five newest Netflix-exclusive movies with a director and a long cast list."""
    return availability.rich_exclusives(build_merged_catalog(spark, data_dir))


RICH_EXCLUSIVES_SQL = f"""{TITLES_SQL}
SELECT (row_number() OVER (ORDER BY {_NEWEST_SQL}))::INT AS rank, {_LISTING_SQL}, director,
    coalesce(array_to_string(({_split_list_sql("cast_names")})[1:3], ', '), '') AS lead_cast
FROM catalog
WHERE carriers = ['netflix'] AND show_type = 'Movie' AND director <> '' AND length(cast_names) > 50
QUALIFY rank <= 5"""


def catalog_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by type, platform coverage and platform, plus exclusives and recent movies."""
    return availability.validation_report(build_merged_catalog(spark, data_dir))


CATALOG_VALIDATION_REPORT_SQL = f"""{TITLES_SQL}
SELECT 'type' AS section, unnest(['total', 'Movie', 'TV Show']) AS label,
    unnest([count(*), count(*) FILTER (show_type = 'Movie'),
        count(*) FILTER (show_type = 'TV Show')]) AS title_count
FROM catalog
UNION ALL
SELECT 'distribution', unnest(['Single platform', 'Multiple platforms']),
    unnest([count(*) FILTER (platform_count = 1), count(*) FILTER (platform_count > 1)])
FROM catalog
UNION ALL
SELECT unnest(['platform', 'exclusive', 'recent_movies']), platform,
    unnest([count(title_key), count(*) FILTER (platform_count = 1),
        count(*) FILTER (show_type = 'Movie' AND release_year >= 2020)])
FROM platforms LEFT JOIN catalog ON list_contains(carriers, platform) GROUP BY platform"""


def genre_movie_counts(
    spark: SparkSession, data_dir: str, genre: str = "Action"
) -> DataFrame:
    """Count movies of the given genre per platform."""
    return availability.genre_movie_counts(build_merged_catalog(spark, data_dir), genre)


GENRE_MOVIE_COUNTS_SQL = f"""{TITLES_SQL}
SELECT platform,
    count(*) FILTER (show_type = 'Movie' AND contains(listed_in, 'Action')) AS movie_count
FROM platforms LEFT JOIN catalog ON list_contains(carriers, platform) GROUP BY platform"""


def platform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with per-platform, unique and multi-platform title counts."""
    return availability.platform_stats(build_merged_catalog(spark, data_dir))


PLATFORM_STATS_SQL = f"""{TITLES_SQL}
SELECT {", ".join(f"count(*) FILTER (in_{name}) AS {name}" for name in PLATFORMS)},
    count(*) AS total_unique, count(*) FILTER (platform_count > 1) AS multi_platform
FROM catalog"""


def title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's platforms, genres and cast as array columns."""
    df = availability.with_list_columns(build_merged_catalog(spark, data_dir))
    return df.select(
        "title_key", "platform_count", "platforms_list", "genres_list", "cast_list"
    )


TITLE_LISTS_SQL = f"""{TITLES_SQL}
SELECT title_key, platform_count,
    [name FOR name IN [{CARRIERS_SQL}] IF name IS NOT NULL] AS platforms_list,
    {_split_list_sql("listed_in")} AS genres_list, {_split_list_sql("cast_names")} AS cast_list
FROM catalog"""


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common genres per platform and across the whole catalog."""
    return availability.top_genres(build_merged_catalog(spark, data_dir))


TOP_GENRES_SQL = f"""{TITLES_SQL}, counts AS (
    SELECT platform, genre, count(DISTINCT title_key) AS title_count
    FROM (
        SELECT title_key, platform, unnest({_split_list_sql("listed_in")}) AS genre
        FROM (SELECT *, unnest(carriers || ['all']) AS platform FROM catalog))
    GROUP BY 1, 2
)
SELECT platform,
    (row_number() OVER (PARTITION BY platform ORDER BY title_count DESC, genre))::INT AS rank,
    genre, title_count
FROM counts QUALIFY rank <= 10"""


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each platform's titles available on each other platform."""
    return availability.platform_overlap(build_merged_catalog(spark, data_dir))


PLATFORM_OVERLAP_SQL = f"""{TITLES_SQL}
SELECT a.platform, b.platform AS other_platform, count(title_key) AS title_count,
    count(*) FILTER (list_contains(carriers, b.platform)) AS shared_count,
    shared_count / nullif(title_count, 0) AS shared_rate
FROM platforms a JOIN platforms b ON a.platform <> b.platform
LEFT JOIN catalog ON list_contains(carriers, a.platform) GROUP BY 1, 2"""
