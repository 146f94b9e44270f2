"""Queries that stage, merge, refresh and validate the platforms' title lists."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import identity, titles
from tallymill.plans import catalog
from tallymill.queries.inputs import read_staged_titles
from tallymill.queries.sql import TITLES_SQL, conform_sql, merge_sql, strip_sql
from tallymill.schemas import CATALOG_COLUMNS, ROW_ORDER, TITLE_COLUMNS
from tallymill.scratch import new_scratch_path
from tallymill.sources.staging import StagingArea
from tallymill.sources.tables import read_table, read_title_lists

_CATALOG_COLUMNS_SQL = ", ".join(CATALOG_COLUMNS)
_RESTAGED_SQL = f"""{TITLES_SQL}, restaged AS (
    SELECT *, 'first' AS delivery FROM staged
    WHERE platform NOT IN (SELECT platform FROM title_redelivery)
    UNION ALL SELECT *, 'later' FROM ({conform_sql("title_redelivery")})
)"""


def _stage_initial_load(spark: SparkSession, data_dir: str) -> StagingArea:
    staging = StagingArea(spark, new_scratch_path(spark, "staging"))
    catalog.stage_title_lists(read_title_lists(spark, data_dir), staging, "first")
    return staging


def titles_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four title lists in a common schema, tagged by platform, and read them back."""
    return _stage_initial_load(spark, data_dir).read().drop("delivery")


TITLES_STAGE_SQL = f"{TITLES_SQL} SELECT * FROM staged"


def titles_replace_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staged titles of redelivered platforms and return all staged rows."""
    staging = _stage_initial_load(spark, data_dir)
    catalog.stage_redelivery(
        read_table(spark, data_dir, "title_redelivery"), staging, "later"
    )
    return staging.read().select("platform", ROW_ORDER, "delivery", *TITLE_COLUMNS)


TITLES_REPLACE_PLATFORM_SQL = f"""{_RESTAGED_SQL}
SELECT platform, row_ord, delivery, {", ".join(TITLE_COLUMNS)} FROM restaged"""


def catalog_merge_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the catalog: one record per title, with values coalesced by platform priority."""
    table = catalog.get_catalog_table(spark, new_scratch_path(spark, "catalog"))
    catalog.rebuild(read_staged_titles(spark, data_dir), table)
    return table.read()


CATALOG_MERGE_TITLES_SQL = f"{TITLES_SQL} SELECT {_CATALOG_COLUMNS_SQL} FROM catalog"


def catalog_merge_by_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per title and release year, keeping remakes separate."""
    merged = titles.merge_titles(
        read_staged_titles(spark, data_dir), also_by=["release_year"]
    )
    return merged.select(*CATALOG_COLUMNS, "source_rows")


CATALOG_MERGE_BY_TITLE_YEAR_SQL = f"""{TITLES_SQL}
SELECT {_CATALOG_COLUMNS_SQL}, source_rows
FROM ({merge_sql("staged", "title_key, release_year")})"""


def catalog_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog from redelivered lists and return the inserts, updates and deletes."""
    staging = _stage_initial_load(spark, data_dir)
    table = catalog.get_catalog_table(spark, new_scratch_path(spark, "catalog"))
    catalog.rebuild(staging.read(), table)
    catalog.stage_redelivery(
        read_table(spark, data_dir, "title_redelivery"), staging, "later"
    )
    changes = catalog.refresh_catalog(staging.read(), table)
    return changes.select("title_key", "change_type", "title", "changed_columns")


_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN o.{name} <> n.{name} THEN '{name}' END"
    for name in sorted(CATALOG_COLUMNS)
)
CATALOG_REFRESH_CHANGES_SQL = f"""{_RESTAGED_SQL}
SELECT title_key,
    CASE WHEN o.title IS NULL THEN 'insert' WHEN n.title IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    coalesce(n.title, o.title) AS title, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS changed_columns
FROM catalog o FULL JOIN ({merge_sql("restaged")}) n USING (title_key)
WHERE change_type <> 'update' OR changed_columns <> ''"""


def title_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a duplicate ``show_id`` within a platform, or a missing type or title."""
    return titles.constraint_violations(read_staged_titles(spark, data_dir))


TITLE_CONSTRAINT_VIOLATIONS_SQL = f"""{TITLES_SQL}
SELECT platform, row_ord, 'duplicate_show_id' AS violation, show_id,
    min(row_ord) OVER (PARTITION BY platform, show_id) AS first_row_ord
FROM staged QUALIFY row_ord > first_row_ord
UNION ALL SELECT platform, row_ord, 'missing_type', show_id, NULL FROM staged WHERE show_type = ''
UNION ALL SELECT platform, row_ord, 'missing_title', show_id, NULL FROM staged WHERE title = ''"""


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged titles whose source rows conflict on type or year (likely false matches)."""
    return titles.merge_conflicts(read_staged_titles(spark, data_dir))


MERGE_CONFLICTS_SQL = f"""{TITLES_SQL}
SELECT {strip_sql("lower(title)")} AS title_key, count(*) AS source_rows,
    count(DISTINCT platform)::INT AS platform_count,
    count(DISTINCT nullif(show_type, '')) AS type_count,
    count(DISTINCT release_year) FILTER (release_year > 0) AS year_count,
    min(release_year) FILTER (release_year > 0) AS earliest_year,
    max(release_year) FILTER (release_year > 0) AS latest_year
FROM staged GROUP BY 1 HAVING type_count > 1 OR year_count > 1"""


def title_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into connected components linked by matching titles or credits."""
    return identity.cluster_titles(read_staged_titles(spark, data_dir))
