"""Column names and schemas of the tables shared between jobs."""

ROW_ORDER = "row_ord"
# Columns that record a row's position in its source CSV file.
FILE_POSITION_TYPES = {"file_name": "string", "record_number": "bigint"}
RECORD_SCHEMA = (
    f"{ROW_ORDER} bigint, file_name string, record_number bigint, csv_text string"
)

TRANSACTION_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "transaction_date": "date",
    "transaction_amount": "double",
    "transaction_type": "string",
    "merchant": "string",
    "created_at": "timestamp_ntz",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
TRANSACTION_SCHEMA = ", ".join(
    map(" ".join, {ROW_ORDER: "bigint", **TRANSACTION_TYPES}.items())
)
REQUIRED_TRANSACTION_COLUMNS = TRANSACTION_COLUMNS[:4]
# Transaction IDs are reused and re-sent rows get new ones, so use this natural key instead.
TRANSACTION_KEY = ("customer_id", "transaction_date", "transaction_amount")
AMOUNT = "transaction_amount"

# The video platforms in merge priority order, with their display names.
PLATFORM_NAMES = {
    "netflix": "Netflix",
    "disney": "Disney+",
    "hulu": "Hulu",
    "prime": "Prime Video",
}
PLATFORMS = tuple(PLATFORM_NAMES)
PLATFORM_FLAGS = tuple(f"in_{platform}" for platform in PLATFORMS)

TITLE_COLUMNS = (
    "show_id",
    "show_type",
    "title",
    "director",
    "cast_names",
    "country",
    "release_year",
    "duration",
    "listed_in",
)
CATALOG_COLUMNS = ("title_key", *TITLE_COLUMNS, *PLATFORM_FLAGS)

# Maps each users table column to its JSON path within a user object in the API response.
USER_PATHS = {
    "firstname": "name.first",
    "lastname": "name.last",
    "country": "location.country",
    "username": "login.username",
    "password": "login.password",
    "email": "email",
}
USER_COLUMNS = tuple(USER_PATHS)
PAYLOAD_SCHEMA = "payload_id bigint, fetched_at timestamp_ntz, body string"

SUMMARY_SECTIONS = ("cohort_analysis", "transaction_insights", "trend_analysis")

# Lengths of the trailing windows.
WINDOWS = (7, 30, 90)
