"""Rolling sums whose cost is independent of the window size.

Spark recomputes a sliding frame for every row. Subtracting two running totals takes one
addition per row and gives the same result as long as the values are integers or decimals.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName


def _sum_over_window(value: ColumnOrName, frame: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(frame), F.lit(0))


def running_total(value: ColumnOrName, ordered: WindowSpec, lag: int = 0) -> Column:
    """Return the cumulative sum ending ``lag`` rows before the current row; 0 for an empty frame."""
    return _sum_over_window(value, ordered.rowsBetween(Window.unboundedPreceding, -lag))


def total_of_last_rows(value: ColumnOrName, ordered: WindowSpec, rows: int) -> Column:
    """Return the rolling sum over the current row and the preceding ``rows - 1`` rows."""
    return running_total(value, ordered) - running_total(value, ordered, rows)


def total_of_last_days(
    value: ColumnOrName, by_day_number: WindowSpec, days: int
) -> Column:
    """Return the rolling sum over the current day and the preceding ``days - 1`` calendar days."""
    cumulative_frame = by_day_number.rangeBetween(Window.unboundedPreceding, 0)
    lagged_frame = by_day_number.rangeBetween(Window.unboundedPreceding, -days)
    return _sum_over_window(value, cumulative_frame) - _sum_over_window(
        value, lagged_frame
    )
