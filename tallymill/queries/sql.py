"""DuckDB SQL fragments shared across queries."""

from tallymill.schemas import PLATFORM_NAMES, PLATFORMS


def half_even_sql(total: str, count: str = "1") -> str:
    """Build SQL that rounds ``total / count`` half-even to cents using integer arithmetic."""
    micros = f"(({total})::DECIMAL(28, 6) * 1000000)::HUGEINT"
    divisor = f"(nullif({count}, 0)::HUGEINT * 10000)"
    cents = f"(abs({micros}) // {divisor})"
    rounds_up = f"2 * (abs({micros}) - {cents} * {divisor}) + ({cents} & 1) > {divisor}"
    return f"(sign({micros}) * ({cents} + ({rounds_up})::INT) / 100)::DOUBLE"


def amount_statistics_sql(prefix: str) -> str:
    """Build SQL for the rounded sum, rounded mean and count of the ``exact`` amount column."""
    return f"""
        {half_even_sql("coalesce(sum(exact), 0)")} AS {prefix}_sum,
        {half_even_sql("sum(exact)", "count(exact)")} AS {prefix}_mean,
        count(exact) AS {prefix}_count"""


def fences_sql(source: str, group_by: str = "NULL") -> str:
    """Build SQL for the exact quartiles and IQR fences of the amounts in ``source``, per group."""

    def quantile_sql(probability: str) -> str:
        lower = f"sorted[floor((n - 1) * {probability})::BIGINT + 1]"
        upper = f"sorted[ceil((n - 1) * {probability})::BIGINT + 1]"
        fraction = (
            f"((n - 1) * {probability} - floor((n - 1) * {probability}))::DECIMAL(3, 2)"
        )
        return f"{lower} + ({upper} - {lower}) * {fraction}"

    return f"""
    SELECT group_key, n, {quantile_sql("0.25")} AS q1, {quantile_sql("0.75")} AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (
        SELECT {group_by} AS group_key, count(*) AS n, list(exact ORDER BY exact) AS sorted
        FROM {source} WHERE exact IS NOT NULL GROUP BY 1)"""


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    whitespace_pattern = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def conform_sql(source: str) -> str:
    """Build SQL that conforms ``source`` (platform and string title columns) for staging."""
    number_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"""
    SELECT platform, (list_position({list(PLATFORMS)}, platform) - 1)::INT AS platform_rank,
        row_ord, platform || '_' || coalesce(show_id, '') AS show_id,
        coalesce(show_type, '') AS show_type, coalesce(title, '') AS title,
        coalesce(director, '') AS director, coalesce(cast_names, '') AS cast_names,
        coalesce(country, '') AS country,
        coalesce(CASE WHEN regexp_full_match(release_year, '{number_pattern}')
            THEN TRY_CAST(trunc(TRY_CAST(release_year AS DOUBLE)) AS INT) END, 0) AS release_year,
        coalesce(duration, '') AS duration, coalesce(listed_in, '') AS listed_in,
        {", ".join(f"platform = '{name}' AS in_{name}" for name in PLATFORMS)}
    FROM {source} WHERE platform IN {PLATFORMS}"""


def merge_sql(source: str, group_by: str = "title_key") -> str:
    """Build SQL that merges staged title rows into one record per group."""
    first_non_empty = ", ".join(
        f"coalesce(first({name} ORDER BY visit) FILTER ({name} <> ''), '') AS {name}"
        for name in ("director", "cast_names", "country", "duration", "listed_in")
    )
    return f"""
    SELECT title_key, first(show_id ORDER BY visit) AS show_id,
        first(show_type ORDER BY visit) AS show_type, first(title ORDER BY visit) AS title,
        {first_non_empty},
        coalesce(nullif(first(release_year ORDER BY visit), 0),
            first(release_year ORDER BY visit) FILTER (release_year > 0), 0) AS release_year,
        {", ".join(f"bool_or(in_{name}) AS in_{name}" for name in PLATFORMS)},
        count(DISTINCT platform)::INT AS platform_count, list(DISTINCT platform) AS carriers,
        count(*) AS source_rows, min(visit) AS first_visit
    FROM (
        SELECT *, {strip_sql("lower(title)")} AS title_key,
            row_number() OVER (ORDER BY platform_rank, row_ord) AS visit
        FROM {source}
    ) GROUP BY {group_by}"""


# Transaction CTEs: ``raw`` (non-finite amounts set to null), ``filled`` (merchants
# forward-filled) and ``clean`` (deduplicated).
TRANSACTIONS_SQL = """
WITH raw AS (
    SELECT *, transaction_amount::DECIMAL(24, 6) AS exact FROM (
        SELECT * REPLACE (
            if(isfinite(transaction_amount), transaction_amount, NULL) AS transaction_amount)
        FROM customer_transactions)
), filled AS (
    SELECT * REPLACE (
        coalesce(last_value(merchant IGNORE NULLS) OVER (ORDER BY row_ord), 'Unknown') AS merchant)
    FROM raw
), clean AS (
    SELECT * FROM filled
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, transaction_date, transaction_amount ORDER BY row_ord) = 1
)"""

_TITLE_LISTS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS platform, * FROM {name}_titles" for name in PLATFORMS
)
# Title CTEs: ``platforms``, ``lists`` (raw), ``staged`` (conformed) and ``catalog`` (merged).
TITLES_SQL = f"""
WITH platforms AS (SELECT unnest({list(PLATFORMS)}) AS platform),
lists AS ({_TITLE_LISTS_SQL}),
staged AS ({conform_sql("lists")}),
catalog AS ({merge_sql("staged")})"""

# One expression per platform: its display name if the title is available there, otherwise null.
CARRIERS_SQL = ", ".join(
    f"if(in_{key}, '{name}', NULL)" for key, name in PLATFORM_NAMES.items()
)
