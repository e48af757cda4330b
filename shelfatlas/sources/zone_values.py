"""Parse two-column CSV files that provide one value per ZIP code for a choropleth map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import as_column
from shelfatlas.functions.text import is_blank, number
from shelfatlas.sources.delimited import parse_positional_fields

_LAYOUT = {"zipcode": (0, as_column), "zone_value": (1, number)}


def _parse(value_lines: DataFrame) -> DataFrame:
    reason = (
        F.when(is_blank("line"), "blank")
        .when(F.col("n_fields") != len(_LAYOUT), "field_count")
        .when(F.col("zipcode") == "", "bad_zip")
        .when(F.isnull("zone_value"), "bad_number")
    )
    return parse_positional_fields(
        value_lines.filter("line_no > 0"), _LAYOUT, quoted=True
    ).withColumn("reason", reason)


def zone_values(value_lines: DataFrame) -> DataFrame:
    """Return ``(zipcode, zone_value, n_lines)``, keeping the last valid value for each ZIP code.

    ZIP codes are compared as exact strings. The first line of every file is skipped, regardless of its content.
    """
    last_value = F.max_by("zone_value", F.struct("file_name", "line_no"))
    valid_records = _parse(value_lines).filter(F.isnull("reason"))
    return valid_records.groupBy("zipcode").agg(
        last_value.alias("zone_value"), F.count("*").alias("n_lines")
    )


def zone_value_faults(value_lines: DataFrame) -> DataFrame:
    """Return each line after a file's first with its rejection ``reason``, which is null for valid lines."""
    return _parse(value_lines).select("file_name", "line_no", "line", "reason")
