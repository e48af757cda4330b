"""Parse income files: tax returns by ZIP code and income bracket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import as_column
from shelfatlas.functions.text import is_blank, number, whole_number
from shelfatlas.sources.delimited import is_header, parse_positional_fields

# File format constants: the header marker (the name of the income field) and the fields to parse.
HEADER_MARKER = "A00100"
_LAYOUT = {
    "state": (1, as_column),
    "zipcode": (2, whole_number),
    "returns": (4, number),
    "agi": (11, number),
}
_MIN_FIELDS = 1 + max(position for position, _ in _LAYOUT.values())


def _parse(income_lines: DataFrame) -> DataFrame:
    return parse_positional_fields(
        income_lines.filter(~is_header(HEADER_MARKER)), _LAYOUT
    )


def income_records(income_lines: DataFrame) -> DataFrame:
    """Return one typed record per non-header line. ``usable`` is true if the ZIP, returns and AGI all parsed."""
    is_usable = "zipcode IS NOT NULL AND returns IS NOT NULL AND agi IS NOT NULL"
    return _parse(income_lines).selectExpr(
        "* EXCEPT (line, n_fields)", f"{is_usable} AS usable"
    )


def income_faults(income_lines: DataFrame) -> DataFrame:
    """Return each non-header line with its rejection ``reason``, which is null for valid lines."""
    reason = (
        F.when(is_blank("line"), "blank")
        .when(F.col("n_fields") < _MIN_FIELDS, "field_count")
        .when(F.isnull("zipcode"), "bad_zip")
        .when(F.isnull("returns") | F.isnull("agi"), "bad_number")
    )
    return _parse(income_lines).select(
        "file_name", "line_no", "line", reason.alias("reason")
    )
