"""Income aggregation per ZIP code, and joins between income and prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.statistics import weighted_mean
from shelfatlas.operators.joins import join_lookup


def filter_valid_records(records: DataFrame, state: str | None = None) -> DataFrame:
    """Keep the income records flagged ``usable``, optionally filtered by an exact match on ``state``."""
    valid_records = records.filter("usable").drop("usable")
    return (
        valid_records
        if state is None
        else valid_records.filter(F.col("state") == state)
    )


def restrict_to_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the rows whose ZIP is in ``zones``. Duplicate ZIPs in ``zones`` do not duplicate rows."""
    return df.join(zones, "zipcode", "left_semi")


def weighted_income(
    records: DataFrame, keys: Sequence[str] = ("zipcode",)
) -> DataFrame:
    """Compute totals and mean income weighted by number of returns per ``keys``, dropping groups with no returns."""
    totals = records.groupBy(*keys).agg(
        F.count("*").alias("n_records"),
        F.sum("returns").alias("sum_returns"),
        F.sum("agi").alias("sum_agi"),
        weighted_mean("agi", "returns").alias("weighted_agi"),
    )
    return totals.filter("sum_returns != 0")


def join_with_prices(
    records: DataFrame, prices: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Join each income record to every price in its ZIP. ``counts`` optionally gives ``n_rows`` of prices per ZIP.

    Intended for exports. The study's statistics are derived from each side's totals and do not need this join.
    """
    income = records.selectExpr(
        "zipcode", "returns", "agi", "agi * returns AS agi_x_returns"
    )
    return join_lookup(prices, income, ["zipcode"], counts=counts)
