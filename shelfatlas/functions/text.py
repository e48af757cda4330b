"""Strict parsers for dirty text. Malformed values become null instead of raising an error.

Spark's built-in casts are too permissive: they accept ``nan``, ``inf``, ``1f`` and ``0x1p3``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName, as_column

_WHITESPACE = " \t\n\v\f\r"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,18}+(?:\.\d*+)?(?:[eE][+-]?\d\d?)?\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def is_number(text: ColumnOrName) -> Column:
    """Return whether the text is a finite decimal number, ignoring surrounding whitespace. Null input gives null."""
    text = as_column(text)
    # Fast path: nearly all values are too short to overflow, so they can skip the cast.
    return text.rlike(_SHORT_DECIMAL_PATTERN) | (
        text.rlike(_DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < float("inf"))
    )


def number(text: ColumnOrName) -> Column:
    """Parse the text as a finite double, or return null if it is invalid."""
    text = as_column(text)
    return F.when(is_number(text), text.try_cast("double"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse the text as a 64-bit integer, or return null. Surrounding whitespace and leading zeros are ignored."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def pad_zipcode(zipcode: ColumnOrName) -> Column:
    """Zero-pad a ZIP code to at least five digits, matching the format used by polygons and value files."""
    return F.format_string("%05d", zipcode)


def timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with optional fractional seconds as ``timestamp_ntz``, or return null."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE)) == ""


def strip_quotes(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, then surrounding double quotes."""
    return F.btrim(F.btrim(text, F.lit(_WHITESPACE)), F.lit('"'))


def words(text: ColumnOrName) -> Column:
    """Split the text into whitespace-delimited fields."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, removing enclosing quotes and unescaping doubled quotes.

    A field with stray or unclosed quotes ends at the next comma.
    """

    def unquote(field: Column) -> Column:
        return F.when(
            field.like('"%"'), F.regexp_replace(field, r'\A"|"(")|"\z', "$1")
        ).otherwise(field)

    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
