"""Entity resolution: cluster records that refer to the same title or user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.platforms import platform_by_priority, title_key
from tallymill.operators.components import cluster_rows
from tallymill.operators.titles import position
from tallymill.schemas import ROW_ORDER


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def cluster_titles(staged_df: DataFrame) -> DataFrame:
    """Cluster listings transitively by matching title or credits (director, cast and year).

    Blank titles and incomplete credits never match. Credits can be very long, so their SHA-256
    digest is shuffled instead.
    """
    has_full_credits = (
        (F.col("director") != "")
        & (F.col("cast_names") != "")
        & (F.col("release_year") > 0)
    )
    credits_hash = F.unhex(
        F.sha2(F.to_json(F.struct("director", "cast_names", "release_year")), 256)
    )
    listings_df = staged_df.select(
        position().alias("listing"),
        _null_if_empty(title_key("title")).alias("title_key"),
        F.when(has_full_credits, credits_hash).alias("credits"),
    )
    return cluster_rows(listings_df, "listing", ["title_key", "credits"]).select(
        platform_by_priority(F.col("listing.platform_rank")).alias("platform"),
        F.col("listing")[ROW_ORDER].alias(ROW_ORDER),
        platform_by_priority(F.col("cluster.platform_rank")).alias("cluster_platform"),
        F.col("cluster")[ROW_ORDER].alias(f"cluster_{ROW_ORDER}"),
        "cluster_size",
    )


def cluster_users(users_df: DataFrame) -> DataFrame:
    """Cluster payloads transitively by matching username or case-insensitive email."""
    accounts_df = users_df.select(
        "payload_id",
        _null_if_empty(F.col("username")).alias("username"),
        _null_if_empty(F.lower("email")).alias("email"),
    )
    clusters_df = cluster_rows(accounts_df, "payload_id", ["username", "email"])
    return clusters_df.withColumnsRenamed(
        {"cluster": "identity_id", "cluster_size": "identity_size"}
    )
