"""Parse deliveries: CSV files of new and corrected observations, each with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import evaluate_once
from shelfatlas.functions.text import timestamp, whole_number
from shelfatlas.operators.joins import join_lookup
from shelfatlas.sources.delimited import parse_named_fields
from shelfatlas.sources.tables import OBSERVATION_COLUMNS

_PARSERS = {"bigint": whole_number, "timestamp_ntz": timestamp}


def parse_delivered_records(observation_lines: DataFrame) -> DataFrame:
    """Return each record's ``file_name`` and ``line_no``, with its observation columns as unvalidated strings."""
    headers = observation_lines.filter("line_no = 0").selectExpr(
        "file_name", "line AS header"
    )
    return parse_named_fields(observation_lines, headers, list(OBSERVATION_COLUMNS))


def with_types(records: DataFrame) -> DataFrame:
    """Cast delivered records to the observations table's column types. Invalid IDs and timestamps become null."""
    typed_columns = {
        name: _PARSERS[data_type](name)
        for name, data_type in OBSERVATION_COLUMNS.items()
        if data_type in _PARSERS
    }
    return records.withColumns(typed_columns)


def typed_records(records: DataFrame) -> DataFrame:
    """Apply :func:`with_types` so that downstream filters on IDs and timestamps do not parse them again."""
    return (
        with_types(records)
        .select(evaluate_once(F.struct("*")).alias("record"))
        .select("record.*")
    )


def deduplicate_lines_across_files(lines: DataFrame) -> DataFrame:
    """Keep each line only in the first file, by name, that contains it. Duplicates within that file are kept."""
    file_range_by_line = lines.groupBy("line").agg(
        F.min("file_name").alias("first"), F.max("file_name").alias("last")
    )
    # Only lines that appear in multiple files can be dropped, and there are usually few enough to broadcast.
    duplicates = file_range_by_line.filter("first != last").drop("last")
    deduplicated = join_lookup(lines, duplicates, ["line"], "left").filter(
        "first IS NULL OR first = file_name"
    )
    return deduplicated.select(*lines.columns)
