"""Queries on the merged catalog. Every sort ends in a unique key to break ties deterministically."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import explode_rows
from tallymill.functions.platforms import (
    is_on_platform,
    is_exclusive_to,
    platform_count,
    platforms_list,
)
from tallymill.functions.text import comma_list
from tallymill.operators.ranking import top_n, top_n_per_group
from tallymill.schemas import PLATFORMS

MOVIE, TV_SHOW = "Movie", "TV Show"


def _newest_first() -> list[Column]:
    return [F.desc("release_year"), F.asc("show_id"), F.asc("title_key")]


def _is_type(show_type: str) -> Column:
    return F.col("show_type") == show_type


def _filter_multi_platform(catalog: DataFrame, min_platforms: int = 2) -> DataFrame:
    return catalog.withColumns(
        {
            "platform_count": platform_count(),
            "platforms": F.array_join(platforms_list(), ", "),
        }
    ).filter(F.col("platform_count") >= min_platforms)


def _platform_name_columns() -> list[Column]:
    return [F.when(is_on_platform(platform), platform) for platform in PLATFORMS]


def with_list_columns(catalog: DataFrame) -> DataFrame:
    """Add ``platform_count`` and array columns for each title's platforms, genres and cast."""
    return catalog.withColumns(
        {
            "platform_count": platform_count(),
            "platforms_list": platforms_list(),
            "genres_list": comma_list("listed_in"),
            "cast_list": comma_list("cast_names"),
        }
    )


def multi_platform_titles(catalog: DataFrame, min_platforms: int = 2) -> DataFrame:
    """Return titles on at least ``min_platforms`` platforms, most platforms first, then newest."""
    return _filter_multi_platform(catalog, min_platforms).orderBy(
        F.desc("platform_count"), *_newest_first()
    )


def platform_titles(
    catalog: DataFrame, platform: str, show_type: str | None = None
) -> DataFrame:
    """Return a platform's titles, optionally filtered by type, newest first.

    Raises an error for an unknown platform.
    """
    titles = catalog.filter(is_on_platform(platform))
    if show_type:
        titles = titles.filter(_is_type(show_type))
    return titles.orderBy(*_newest_first())


def recent_movies(
    catalog: DataFrame, platform: str | None = None, after_year: int = 2015
) -> DataFrame:
    """Return movies released after ``after_year``, newest first. An unknown platform is ignored."""
    movies = catalog.filter(_is_type(MOVIE) & (F.col("release_year") > after_year))
    if platform in PLATFORMS:
        movies = movies.filter(is_on_platform(platform))
    movies_with_count = movies.withColumn("platform_count", platform_count())
    return movies_with_count.orderBy(F.desc("release_year"), "title")


def titles_by_genre(catalog: DataFrame, genre: str) -> DataFrame:
    """Return titles whose genres contain ``genre`` (case-sensitive substring), newest first."""
    return catalog.filter(F.col("listed_in").contains(genre)).orderBy(*_newest_first())


def exclusive_titles(catalog: DataFrame) -> DataFrame:
    """Return titles available on exactly one platform, with its name in ``platform``."""
    return catalog.filter(platform_count() == 1).withColumn(
        "platform", F.coalesce(*_platform_name_columns())
    )


def newest_multi_platform(catalog: DataFrame, count: int = 10) -> DataFrame:
    """Return the newest titles on two or more platforms."""
    return _rank_multi_platform(catalog, count, _newest_first())


def widest_available(catalog: DataFrame, count: int = 10) -> DataFrame:
    """Return the top multi-platform titles by platform count, breaking ties by title."""
    return _rank_multi_platform(
        catalog, count, [F.desc("platform_count"), F.asc("title")]
    )


def sample_multi_platform(catalog: DataFrame, count: int = 5) -> DataFrame:
    """Return the first multi-platform titles in merge input order, as a spot check."""
    return _rank_multi_platform(catalog, count, [F.asc("first_position")]).drop(
        "platform_count"
    )


def _rank_multi_platform(
    catalog: DataFrame, count: int, order_by: list[Column]
) -> DataFrame:
    return top_n(_filter_multi_platform(catalog), count, order_by).select(
        "rank",
        "title_key",
        "show_id",
        "title",
        "release_year",
        "platform_count",
        "platforms",
    )


def top_directors(
    catalog: DataFrame, count: int = 10, min_titles: int = 3
) -> DataFrame:
    """Return the top directors by title count. A team such as ``A, B`` counts as one director."""
    directors = (
        catalog.filter(F.col("director") != "")
        .groupBy("director")
        .agg(F.count("*").alias("title_count"))
        .filter(F.col("title_count") >= min_titles)
    )
    return top_n(directors, count, [F.desc("title_count"), "director"])


def rich_exclusives(
    catalog: DataFrame,
    platform: str = PLATFORMS[0],
    count: int = 5,
    cast_longer_than: int = 50,
) -> DataFrame:
    """Return a platform's newest exclusive movies that have a director and a long cast list.

    ``lead_cast`` holds the first three cast members.
    """
    movies = catalog.filter(
        is_exclusive_to(platform)
        & _is_type(MOVIE)
        & (F.col("director") != "")
        & (F.length("cast_names") > cast_longer_than)
    )
    lead_cast = F.array_join(F.slice(comma_list("cast_names"), 1, 3), ", ").alias(
        "lead_cast"
    )
    return top_n(movies, count, _newest_first()).select(
        "rank", "title_key", "show_id", "title", "release_year", "director", lead_cast
    )


def top_genres(catalog: DataFrame, count: int = 10) -> DataFrame:
    """Return the most common genres per platform and in the whole catalog (platform ``all``)."""
    counts = (
        catalog.withColumn(
            "genre", F.explode(F.array_distinct(comma_list("listed_in")))
        )
        .groupBy("genre")
        .agg(
            *(
                F.count_if(is_on_platform(platform)).alias(platform)
                for platform in PLATFORMS
            ),
            F.count("*").alias("all"),
        )
        .unpivot("genre", [*PLATFORMS, "all"], "platform", "title_count")
        .filter(F.col("title_count") > 0)
    )
    ranked = top_n_per_group(
        counts, ["platform"], count, [F.desc("title_count"), "genre"]
    )
    return ranked.select("platform", "rank", "genre", "title_count")


def _build_count_report(
    catalog: DataFrame, rows: list[dict[str, str | Column]]
) -> DataFrame:
    """Build fixed report rows in one pass, keeping strings and counting titles per condition."""

    def resolve_cell(cell: str | Column) -> str | Column:
        return cell if isinstance(cell, str) else F.count_if(cell)

    return catalog.agg(
        explode_rows(
            {name: resolve_cell(cell) for name, cell in row.items()} for row in rows
        )
    )


def validation_report(catalog: DataFrame, recent_from: int = 2020) -> DataFrame:
    """Count titles by type, platform distribution, platform and exclusivity, plus recent movies.

    Zero counts are included.
    """
    is_recent_movie = _is_type(MOVIE) & (F.col("release_year") >= recent_from)
    is_exclusive = platform_count() == 1
    sections = {
        "type": {
            "total": F.lit(True),
            MOVIE: _is_type(MOVIE),
            TV_SHOW: _is_type(TV_SHOW),
        },
        "distribution": {
            "Single platform": is_exclusive,
            "Multiple platforms": platform_count() > 1,
        },
        "platform": {name: is_on_platform(name) for name in PLATFORMS},
        "exclusive": {name: is_on_platform(name) & is_exclusive for name in PLATFORMS},
        "recent_movies": {
            name: is_on_platform(name) & is_recent_movie for name in PLATFORMS
        },
    }
    rows = [
        {"section": section, "label": label, "title_count": condition}
        for section, conditions in sections.items()
        for label, condition in conditions.items()
    ]
    return _build_count_report(catalog, rows)


def genre_movie_counts(catalog: DataFrame, genre: str = "Action") -> DataFrame:
    """Count the movies on each platform whose ``listed_in`` contains ``genre``."""
    is_genre_movie = _is_type(MOVIE) & F.col("listed_in").contains(genre)
    rows = [
        {"platform": name, "movie_count": is_on_platform(name) & is_genre_movie}
        for name in PLATFORMS
    ]
    return _build_count_report(catalog, rows)


def platform_overlap(catalog: DataFrame) -> DataFrame:
    """Return the count and share of each platform's titles that are also on each other platform."""
    rows = [
        {
            "platform": platform,
            "other_platform": other,
            "title_count": is_on_platform(platform),
            "shared_count": is_on_platform(platform) & is_on_platform(other),
        }
        for platform, other in permutations(PLATFORMS, 2)
    ]
    shared_rate = F.try_divide("shared_count", "title_count")
    return _build_count_report(catalog, rows).withColumn("shared_rate", shared_rate)


def platform_stats(catalog: DataFrame) -> DataFrame:
    """Return one row with per-platform, total unique and multi-platform title counts."""
    return catalog.agg(
        *(
            F.count_if(is_on_platform(platform)).alias(platform)
            for platform in PLATFORMS
        ),
        F.count("*").alias("total_unique"),
        F.count_if(platform_count() > 1).alias("multi_platform"),
    )
