"""The text feed: an append-only directory of UTF-8 files with one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import BYTE_ORDER_MARK, replace_line_breaks

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def append_records(records: DataFrame, path: str, column: str = "message") -> None:
    """Append each non-null message as one line, in new files as streaming file sources require."""
    line = replace_line_breaks(column)
    # Text readers strip one byte order mark from the start of a file, so double it to preserve it.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    extra_bom = F.when(is_first_row & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    lines = records.filter(F.col(column).isNotNull()).select(
        F.concat_ws("", extra_bom, line)
    )
    lines.write.mode("append").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the feed into a ``value`` column."""
    return spark.read.text(path)
