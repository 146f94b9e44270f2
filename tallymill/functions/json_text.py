"""Strict, lossless JSON parsing.

Spark's parsers stop after the first value, so ``{"a": 1} junk`` would pass. Here the text is
wrapped in an array that ends with its checksum: the parser only reaches that checksum if the
text is exactly one well-formed value.

Spark's parsers also round long numbers and replace lone surrogates. Before parsing, both are
encoded as strings prefixed with a random marker, which this module's accessors strip again.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_NUMBER_MARK, _SURROGATE_MARK = (f"{prefix}{secrets.token_hex(8)}" for prefix in "#%")
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER})(?!\s*+:)'
_HIGH, _LOW = (rf"u[dD][{digits}]\p{{XDigit}}{{2}}" for digits in ("89abAB", "c-fC-F"))
_NEXT_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|\\{_HIGH}\\{_LOW}|\\(?!{_HIGH}|{_LOW}).)*+)\\(?=u)"
)


def _checksum(text: ColumnOrName) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_in_array(text: ColumnOrName, checksum: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))


def is_valid(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value; false for null."""
    values = F.from_json(
        _wrap_in_array(text, _checksum(text)), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.get(values, 1).eqNullSafe(_checksum(text))


def is_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON object; false for null."""
    return as_column(text).rlike(r"\A\s*+\{") & is_valid(text)


def parse_json(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse text into a variant for this module's accessors; null unless it is one JSON value.

    For duplicate keys, the last value is kept. Spark only exposes this as a session config,
    which this function enables as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    encoded = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    encoded = F.regexp_replace(encoded, _NEXT_LONE_SURROGATE, f"$1{_SURROGATE_MARK}")
    verified = F.filter(
        F.array(F.try_parse_json(_wrap_in_array(encoded, _checksum(text)))),
        lambda values: F.try_variant_get(values, "$[1]", "string") == _checksum(text),
    )
    return F.try_variant_get(F.get(verified, 0), "$[0]", "variant")


def members(value: ColumnOrName) -> Column:
    """Convert a parsed object to a map; null for other JSON types."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_json(value: ColumnOrName) -> Column:
    """Serialize a parsed value to compact JSON, preserving the original number formatting."""
    return strip_markers(F.to_json(value))


def as_text(value: ColumnOrName) -> Column:
    """Convert a parsed value to text: strings and nulls are unchanged, other values become JSON."""
    return strip_markers(as_column(value).cast("string"))


def strip_markers(text: Column) -> Column:
    """Remove the markers from parsed text or an object key. Lone surrogates stay escaped."""
    stripped = F.regexp_replace(text, f'"{_NUMBER_MARK}([^"]*+)"|{_NUMBER_MARK}', "$1")
    return F.replace(stripped, F.lit(_SURROGATE_MARK), F.lit("\\"))


def kind(value: ColumnOrName) -> Column:
    """Return the JSON type of a parsed value."""
    type_by_first_char = F.map_from_arrays(
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    first_char = F.substring(F.coalesce(as_json(value), F.lit("null")), 1, 1)
    return F.coalesce(F.try_element_at(type_by_first_char, first_char), F.lit("number"))


def is_number(value: Column) -> Column:
    """Check whether a parsed value is a number; false for numeric strings and null for null."""
    return value.cast("string").startswith(_NUMBER_MARK)


def as_number(value: Column) -> Column:
    """Extract a parsed number as a double; null for other JSON types."""
    return F.when(is_number(value), as_text(value).try_cast("double"))


def as_integer(value: Column) -> Column:
    """Extract a parsed 64-bit integer; null for other values."""
    return F.when(is_number(value), as_text(value).try_cast("long"))


def as_string(value: Column) -> Column:
    """Extract a parsed string; null for other JSON types."""
    return F.when(
        (F.schema_of_variant(value) == "STRING") & ~is_number(value), as_text(value)
    )
