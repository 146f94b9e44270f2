"""Text normalisation and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Capture groups: sign, integer part, fractional part and exponent.
_DECIMAL_NUMBER = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_INT_DIGITS = 10


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def comma_list(text: ColumnOrName) -> Column:
    """Split on commas, strip each item and drop empty ones. Order and duplicates are preserved."""
    return F.array_remove(F.transform(F.split(text, ","), strip), "")


def replace_line_breaks(text: ColumnOrName) -> Column:
    """Replace each carriage return and each line feed with a space."""
    space = F.lit(" ")
    return F.replace(F.replace(text, F.lit("\r"), space), F.lit("\n"), space)


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast text that matches the pattern, else return null. Spark's casts are far more permissive."""
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a decimal number and truncate toward zero; 0 if it is invalid or overflows 32 bits."""
    text = as_column(text).cast("string")
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    length = F.length(digits) - F.length(fraction) + shift
    truncated = F.concat(sign, F.rpad(digits, length.cast("int"), "0"))
    number = F.when(text.rlike(r"\A\d++\z"), text).when(
        length.between(1, _INT_DIGITS), truncated
    )
    return F.coalesce(number.try_cast("int"), F.lit(0))


def padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Zero-pad a number to at least ``width`` characters, never truncating, and add the prefix."""
    number = as_column(number)
    digits = number.cast("string")
    padded = (
        F.when(F.length(digits) >= width, digits)
        .when(
            number < 0,
            F.concat(F.lit("-"), F.lpad((-number).cast("string"), width - 1, "0")),
        )
        .otherwise(F.lpad(digits, width, "0"))
    )
    return F.concat(F.lit(prefix), padded)


def transaction_id(number: ColumnOrName) -> Column:
    """Format a number as a transaction ID, such as ``TXN_00000042``."""
    return padded_id("TXN_", number, 8)


def customer_id(number: ColumnOrName) -> Column:
    """Format a number as a customer ID, such as ``CUST_000042``."""
    return padded_id("CUST_", number, 6)
