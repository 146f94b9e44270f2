"""Date and timestamp expressions. None of them depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

_SATURDAY = 5


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday; false for a null date."""
    return F.coalesce(F.weekday(date) >= _SATURDAY, F.lit(False))


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Return calendar feature columns keyed by name. Monday is day 0, and weeks are ISO weeks."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day_of_week": F.weekday(date),
        "day_of_month": F.dayofmonth(date),
        "week_of_year": F.weekofyear(date),
        "is_weekend": is_weekend(date),
        "quarter": F.quarter(date),
    }


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    date_str = as_column(date).cast("string")
    return F.left(date_str, F.length(date_str) - len("-dd"))


def month_offset(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months between two dates: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def iso_seconds(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``.

    ``date_format`` would shift a ``timestamp_ntz`` value that falls in a daylight-saving gap.
    """
    truncated = F.substring_index(
        as_column(timestamp).cast("timestamp_ntz").cast("string"), ".", 1
    )
    return F.replace(truncated, F.lit(" "), F.lit("T"))


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def in_period(
    column: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Check whether a ``timestamp_ntz`` is in ``[start, end)``. Null counts as the earliest time."""
    timestamp, condition = F.col(column), F.lit(True)
    if start is not None:
        condition &= timestamp >= timestamp_ntz_lit(start)
    if end is not None:
        condition &= timestamp.isNull() | (timestamp < timestamp_ntz_lit(end))
    return condition
