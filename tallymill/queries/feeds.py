"""Text feed queries and bulk-load exports for search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans import exports
from tallymill.queries.inputs import build_merged_catalog, split_at_cutover
from tallymill.queries.sql import CARRIERS_SQL, TITLES_SQL
from tallymill.scratch import new_scratch_path
from tallymill.sources import feed
from tallymill.sources.files import read_parquet
from tallymill.sources.tables import read_table
from tallymill.streaming.loads import consume_feed
from tallymill.streaming.runner import Progress


def _split_feed_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return split_at_cutover(read_table(spark, data_dir, "feed_records"), "produced_at")


def feed_consume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed, restarting after each appended batch, and return all stored lines."""
    scratch_dir = new_scratch_path(spark, "feed")
    feed_path = f"{scratch_dir}/lines"
    output_path = f"{scratch_dir}/consumed"
    for batch_df in _split_feed_batches(spark, data_dir):
        feed.append_records(batch_df, feed_path)
        consume_feed(
            spark, feed_path, output_path, Progress(f"{scratch_dir}/progress")
        ).awaitTermination()
    return read_parquet(spark, output_path, "value string")


FEED_CONSUME_STREAM_SQL = r"""
SELECT regexp_replace(message, '[\r\n]', ' ', 'g') AS value
FROM feed_records WHERE message IS NOT NULL"""


def feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches to the feed and count the occurrences of each distinct line."""
    path = new_scratch_path(spark, "feed")
    for batch_df in _split_feed_batches(spark, data_dir):
        feed.append_records(batch_df, path)
    return (
        feed.read_lines(spark, path)
        .groupBy("value")
        .agg(F.count("*").alias("occurrences"))
    )


FEED_APPEND_SQL = f"""
SELECT value, count(*) AS occurrences FROM ({FEED_CONSUME_STREAM_SQL}) GROUP BY value"""


def search_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the bulk-load action and document lines for each valid index request."""
    scratch_dir = new_scratch_path(spark, "search_export")
    requests_df = read_table(spark, data_dir, "index_requests")
    return exports.export_requests(
        requests_df, f"{scratch_dir}/bulk", f"{scratch_dir}/quarantine"
    )


SEARCH_INDEX_EXPORT_SQL = r"""
SELECT request_id,
    '{"index":{"_index":' || to_json(index_name)
        || if(doc_type IS NULL, '', ',"_type":' || to_json(doc_type)) || '}}' AS action_line,
    regexp_replace(doc, '[\r\n]', ' ', 'g') AS doc_line
FROM index_requests
WHERE index_name <> '' AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'"""


def catalog_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the bulk-load action and document lines for each merged title."""
    path = new_scratch_path(spark, "title_export")
    return exports.export_catalog(build_merged_catalog(spark, data_dir), path)


CATALOG_SEARCH_EXPORT_SQL = f"""{TITLES_SQL}
SELECT title_key, json_object('index', json_object('_index', 'titles'))::VARCHAR AS action_line,
    json_object(
        'title_key', title_key, 'show_id', show_id, 'show_type', show_type, 'title', title,
        'release_year', release_year,
        'platforms', [name FOR name IN [{CARRIERS_SQL}] IF name IS NOT NULL]
    )::VARCHAR AS doc_line
FROM catalog"""
