"""Parse the lists of ZIP codes under study and the gazetteer that provides their locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.text import is_blank, whole_number
from shelfatlas.sources.delimited import is_header, parse_positional_fields

# File format constants for the zone list: the header marker and the field to parse.
HEADER_MARKER = "zipcode"
_LAYOUT = {"zipcode": (0, whole_number)}


def _parse(zone_lines: DataFrame) -> DataFrame:
    return parse_positional_fields(
        zone_lines.filter(~is_header(HEADER_MARKER)), _LAYOUT
    )


def listed_zones(zone_lines: DataFrame) -> DataFrame:
    """Return the distinct ZIP codes under study, as integers."""
    return _parse(zone_lines).select("zipcode").dropna().distinct()


def zone_list_faults(zone_lines: DataFrame) -> DataFrame:
    """Return each non-header line with its rejection ``reason``, which is null for valid lines."""
    reason = F.when(is_blank("line"), "blank").when(F.isnull("zipcode"), "bad_zip")
    return _parse(zone_lines).select(
        "file_name", "line_no", "line", reason.alias("reason")
    )


def places(gazetteer: DataFrame) -> DataFrame:
    """Return the gazetteer with ZIP codes cast to integers, to match the other tables."""
    return gazetteer.withColumn("zipcode", whole_number("zipcode"))
