"""Parse comma-separated lines into columns, by position or by header."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import evaluate_once
from shelfatlas.functions.text import csv_fields
from shelfatlas.operators.joins import join_lookup

# Maps each column name to its zero-based field position and parser.
Layout = Mapping[str, tuple[int, Callable[[Column], Column]]]


def is_header(marker: str) -> Column:
    """Return whether ``line`` is a header. Files are often concatenated, so a header can appear on any line."""
    return F.col("line").contains(marker)


def parse_positional_fields(
    lines: DataFrame, layout: Layout, quoted: bool = False
) -> DataFrame:
    """Add the layout's columns and ``n_fields`` to each line. Missing fields are null.

    Unless ``quoted`` is set, every comma is a delimiter and quotes are treated as literal characters.
    """
    fields = csv_fields("line") if quoted else F.split("line", ",")
    columns = {
        name: parse(F.get("fields", position))
        for name, (position, parse) in layout.items()
    }
    return (
        lines.withColumn("fields", evaluate_once(fields))
        .withColumns({**columns, "n_fields": F.size("fields")})
        .drop("fields")
    )


def parse_named_fields(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each CSV ``line`` with the requested string columns, resolved against its own file's header.

    ``headers`` contains ``(file_name, header)``. Headers, including repeated ones, and empty lines are skipped.
    Fields that are empty, or missing from the line or the header, are null. Extra trailing fields are ignored.
    """
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    layouts = (
        headers.withColumn("names", csv_fields("header"))
        .withColumn("position", positions)
        .drop("names")
    )
    field_exprs = (
        f"nullif(get(fields, position[{index}]), '') AS `{name}`"
        for index, name in enumerate(columns)
    )
    return (
        join_lookup(lines, layouts, ["file_name"])
        .filter("line != header AND line != ''")
        .withColumn("fields", evaluate_once(csv_fields("line")))
        .selectExpr(*(name for name in lines.columns if name != "line"), *field_exprs)
    )
