"""Validation and ingestion of landed CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.csv_text import MISSING_MARKERS
from tallymill.operators.csv_records import validate_files
from tallymill.plans import catalog
from tallymill.plans.transaction_files import ingest_csv
from tallymill.queries.sql import conform_sql, merge_sql
from tallymill.schemas import (
    CATALOG_COLUMNS,
    REQUIRED_TRANSACTION_COLUMNS,
    ROW_ORDER,
    TITLE_COLUMNS,
    TRANSACTION_COLUMNS,
)
from tallymill.scratch import new_scratch_path
from tallymill.sources.staging import StagingArea
from tallymill.sources.tables import read_table


def _records_sql(table: str, file_key: str = "file_name") -> str:
    """Build CTEs that parse a table of landed CSV files into ``records`` and ``headers``."""
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""
    WITH numbered AS (
        SELECT *, {file_key} AS file, row_number() OVER (PARTITION BY file ORDER BY row_ord) AS place,
            if(place = 1 AND csv_text[1] = chr(65279), csv_text[2:], csv_text) AS line
        FROM {table} WHERE csv_text <> ''
    ), records AS (
        SELECT *, regexp_full_match(line, '{field_pattern}(,{field_pattern})*') AS well_quoted,
            [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(',' || line, ',{field_pattern}', 1)] AS fields
        FROM numbered
    ), headers AS (
        SELECT file, file_name, fields AS names, well_quoted AS sound
        FROM records WHERE place = 1)"""


def _map_columns_sql(
    column_headers: dict[str, str], required_headers: tuple[str, ...]
) -> str:
    """Build SQL that selects valid ``records`` and maps their fields to columns by header name."""
    select_list = ", ".join(
        f"""CASE WHEN fields[list_position(names, '{header}')] NOT IN {MISSING_MARKERS}
            THEN fields[list_position(names, '{header}')] END AS {name}"""
        for name, header in column_headers.items()
    )
    return f"""
    SELECT records.*, {select_list} FROM records JOIN headers USING (file)
    WHERE place > 1 AND sound AND well_quoted AND len(fields) <= len(names)
        AND list_has_all(names, {list(required_headers)})"""


def transaction_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed transaction file has the required columns and at least one record."""
    return validate_files(read_table(spark, data_dir, "transaction_csv"))


TRANSACTION_CSV_VALIDATE_SQL = f"""{_records_sql("transaction_csv")}, sizes AS (
    SELECT file_name, greatest(count(*) FILTER (csv_text <> '') - 1, 0) AS record_count
    FROM transaction_csv GROUP BY 1
)
SELECT file_name, coalesce(len(names), 0)::INT AS column_count, record_count,
    coalesce(array_to_string([name FOR name IN {list(REQUIRED_TRANSACTION_COLUMNS)}
        IF NOT list_contains(coalesce(names, []), name)], ','), '') AS missing_columns,
    CASE WHEN missing_columns <> '' THEN 'missing_columns' WHEN record_count = 0 THEN 'empty'
        ELSE 'ok' END AS status
FROM sizes LEFT JOIN headers USING (file_name)"""


def transaction_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed transaction files into a typed table, quarantining invalid records."""
    scratch_dir = new_scratch_path(spark, "transaction_ingest")
    records_df = read_table(spark, data_dir, "transaction_csv")
    return ingest_csv(
        records_df, f"{scratch_dir}/transactions", f"{scratch_dir}/quarantine"
    )


TRANSACTION_CSV_INGEST_SQL = rf"""{_records_sql("transaction_csv")}, bound AS (
    {_map_columns_sql({name: name for name in TRANSACTION_COLUMNS}, REQUIRED_TRANSACTION_COLUMNS)}
)
SELECT row_ord, file_name, transaction_id, customer_id,
    TRY_CAST(b.transaction_date AS DATE) AS transaction_date,
    TRY_CAST(b.transaction_amount AS DOUBLE) AS transaction_amount, transaction_type, merchant,
    TRY_CAST(b.created_at AS TIMESTAMP) AS created_at
FROM bound b
WHERE (b.transaction_date IS NULL OR regexp_full_match(b.transaction_date, '\d\d\d\d-\d\d-\d\d')
        AND TRY_CAST(b.transaction_date AS DATE) IS NOT NULL)
    AND (b.transaction_amount IS NULL
        OR regexp_full_match(b.transaction_amount, '[+-]?\d+(\.\d+)?'))
    AND (b.created_at IS NULL OR TRY_CAST(b.created_at AS TIMESTAMP) IS NOT NULL
        AND regexp_full_match(
            b.created_at, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'))"""

_HEADER_OVERRIDES = {"show_type": "type", "cast_names": "cast"}
_TITLE_HEADERS = {name: _HEADER_OVERRIDES.get(name, name) for name in TITLE_COLUMNS}
_STAGED_FILES_SQL = f"""{_records_sql("title_csv", "[platform, file_name]")},
bound AS ({_map_columns_sql(_TITLE_HEADERS, ("release_year",))}), staged AS ({conform_sql("bound")})"""


def title_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the platforms' landed files into staging, quarantining invalid records."""
    scratch_dir = new_scratch_path(spark, "title_load")
    staging = StagingArea(spark, f"{scratch_dir}/staging")
    catalog.stage_csv(
        read_table(spark, data_dir, "title_csv"), staging, f"{scratch_dir}/quarantine"
    )
    return staging.read().select(ROW_ORDER, "platform", *TITLE_COLUMNS)


TITLE_CSV_LOAD_SQL = f"""{_STAGED_FILES_SQL}
SELECT row_ord, platform, {", ".join(TITLE_COLUMNS)} FROM staged"""


def catalog_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL job on the platforms' landed files and return the unified catalog."""
    records_df = read_table(spark, data_dir, "title_csv")
    return catalog.run_daily(
        spark, records_df, new_scratch_path(spark, "catalog_daily")
    )


CATALOG_DAILY_ETL_SQL = f"""{_STAGED_FILES_SQL}
SELECT {", ".join(CATALOG_COLUMNS)} FROM ({merge_sql("staged")})"""
