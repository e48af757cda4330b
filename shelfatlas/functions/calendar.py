"""Truncation of timezone-naive timestamps to calendar periods.

Values are cast to date first because Spark's own truncation would interpret them in the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName, as_column


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(as_column(timestamp).cast("date"), "week")
