"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated only once per row. Use at most once per ``select``.

    Catalyst inlines a projected expression into every downstream filter that references it, which repeats
    expensive parsing. It cannot push a filter down past the generator that produces the column.
    """
    return F.explode(F.array(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(
        F.isnotnull(value), F.greatest(F.lit(low), F.least(F.lit(high), value))
    )


def matrix_literal(rows: Iterable[Iterable[float]]) -> Column:
    """Build a nested array literal of finite numbers in one JVM call, where ``lit`` would make one per element."""
    arrays = (
        f"array({', '.join(f'{float(entry)}D' for entry in row)})" for row in rows
    )
    return F.expr(f"array({', '.join(arrays)})").cast("array<array<double>>")
