"""Column expressions for parsing a raw CSV record.

``from_csv`` needs one schema for all rows and tolerates malformed quoting. Input files each have
their own header, and their malformed records must be quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null in input files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'{_OPEN_QUOTED_FIELD}"'
_FIELD = rf'(?>{_QUOTED_FIELD}|(?!")[^,]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_STRICT_FIELD = rf'(?>{_QUOTED_FIELD}|[^",]*+)'
_STRICT_RECORD = rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
_INCOMPLETE_RECORD = rf"\A(?:{_FIELD},)*+{_OPEN_QUOTED_FIELD}\z"
_NEXT_FIELD = rf",((?:{_QUOTED_FIELD})?+[^,]*+)"


def has_valid_quoting(record: Column, lenient: bool = True) -> Column:
    """Check that every quoted field ends with a quote and escapes inner quotes by doubling them.

    A quote inside an unquoted field is accepted as literal text only if ``lenient``.
    """
    return ~record.contains('"') | record.rlike(_RECORD if lenient else _STRICT_RECORD)


def is_incomplete_record(record: Column) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return record.rlike(_INCOMPLETE_RECORD)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_NEXT_FIELD), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*markers), text)
