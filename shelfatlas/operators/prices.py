"""Compute the food metric from price observations.

A *relative price* is a price divided by the mean price of its bundle and unit, and the *food metric* of a ZIP
and bundle is the mean of its relative prices. The divisor is constant within a bundle and unit, so both can be
derived from *totals*: counts and sums per area, bundle and unit. Totals are additive, so the whole study needs
only one scan of the observations, and streams and batch deliveries can update it incrementally.

``scope`` lists extra grouping columns for the mean prices, such as a month or a city.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.operators.text_match import ZoneMatcher, aggregate_by_position, position
from shelfatlas.storage.scratch import checkpoint

UNIT_COLUMN = "normalized_size_units"
PRICE_GROUP_KEYS = ["bundle", UNIT_COLUMN]
ITEM_KEYS = ["spec_uuid", UNIT_COLUMN]

# Grouping keys and schema of the totals used to compute a ZIP price index.
CELL_KEYS = ["zipcode", *PRICE_GROUP_KEYS]
CELL_SCHEMA = f"zipcode bigint, bundle string, {UNIT_COLUMN} string"
TOTALS_SCHEMA = (
    f"{CELL_SCHEMA}, n_prices bigint, price_sum double, price_magnitude double"
)

_TOTAL_AGGREGATES = {
    "n_prices": "count(price)",
    "price_sum": "sum(price)",
    "price_magnitude": "sum(abs(price))",
}

# Approximate floating-point error, relative to their magnitude, when prices cancel out (e.g. 0.1 + 0.2 - 0.3).
_CANCELLATION_TOLERANCE = 1e-14


def product_bundles(taxonomy: DataFrame) -> Lookup:
    """Build a lookup from ``spec_uuid`` to bundle. Duplicate taxonomy entries are preserved."""
    return Lookup(taxonomy.selectExpr("uuid AS spec_uuid", "bundle"), ["spec_uuid"])


def join_bundles(df: DataFrame, bundle_lookup: Lookup) -> DataFrame:
    """Join each observation to its product's bundles, including null bundles. Unknown products are dropped."""
    return bundle_lookup.join(df)


def join_price_groups(df: DataFrame, bundle_lookup: Lookup) -> DataFrame:
    """Apply :func:`join_bundles` and keep rows with a bundle and a unit, both needed to look up a mean price."""
    return join_bundles(df, bundle_lookup).filter(
        F.isnotnull("bundle") & F.isnotnull(UNIT_COLUMN)
    )


def _total_columns() -> list[Column]:
    return [
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in _TOTAL_AGGREGATES.items()
    ]


def aggregate_totals(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute totals of non-null ``price`` values per ``keys``, plus any extra aggregates."""
    return df.groupBy(*keys).agg(*_total_columns(), *extra_aggs)


def totals_to_row_counts(totals: DataFrame) -> DataFrame:
    """Convert totals to the row counts used to handle skew when joining the underlying observations."""
    return totals.withColumnRenamed("n_prices", "n_rows")


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge totals into one row per ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _TOTAL_AGGREGATES)
    )


def zone_totals(df: DataFrame, centroids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals of priced observations per ``zipcode`` and ``keys``, assigning ZIPs by text matching."""
    return merge_totals(
        aggregate_by_position(df, centroids, keys, *_total_columns()),
        ["zipcode", *keys],
    )


class LocatedPrices:
    """Priced observations with a text-matched ``zipcode`` (``rows``) and their per-cell aggregates (``totals``).

    One scan of the observations computes the totals, the ZIP of each position and the hot keys for all
    downstream joins. Reading ``rows`` triggers the second and final scan.
    """

    def __init__(self, observations: DataFrame, centroids: DataFrame):
        position_totals = checkpoint(
            aggregate_totals(observations, [*position(), *PRICE_GROUP_KEYS])
        )
        matcher = ZoneMatcher(totals_to_row_counts(position_totals), centroids)
        self.rows = matcher.assign(observations, "inner")
        self.totals = merge_totals(matcher.assign(position_totals, "inner"), CELL_KEYS)


def mean_price() -> Column:
    """Return the mean price for a row of totals, or exactly 0 if its prices cancel out."""
    return F.expr(
        f"if(abs(price_sum) < {_CANCELLATION_TOLERANCE} * price_magnitude, 0D, price_sum / n_prices)"
    )


def mean_prices(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the price count (``n_prices``) and mean (``avg_nprice``) per bundle and unit."""
    keys = [*scope, *PRICE_GROUP_KEYS]
    return merge_totals(totals, keys).select(
        *keys, "n_prices", mean_price().alias("avg_nprice")
    )


def with_mean_price(
    df: DataFrame,
    totals: DataFrame,
    scope: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``avg_nprice`` for each row's bundle and unit. Rows with a zero mean are dropped to avoid division by zero."""
    divisors = mean_prices(totals, scope).filter("avg_nprice != 0").drop("n_prices")
    return join_lookup(df, divisors, [*scope, *PRICE_GROUP_KEYS], counts=counts)


def relative_prices(located_prices: LocatedPrices) -> DataFrame:
    """Return the observations with ``avg_nprice`` and the relative price, ``demeaned_price``."""
    df = with_mean_price(
        located_prices.rows,
        located_prices.totals,
        counts=totals_to_row_counts(located_prices.totals),
    )
    return df.selectExpr("*", "price / avg_nprice AS demeaned_price")


def price_index(
    totals: DataFrame,
    area_keys: Sequence[str] = ("zipcode",),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_prices`` and ``food_metric`` per area and bundle. ``totals`` is read twice, so checkpoint it first."""
    return (
        with_mean_price(totals, totals, scope)
        .groupBy(*scope, *area_keys, "bundle")
        .agg(
            F.expr("sum(n_prices) AS n_prices"),
            F.expr("sum(price_sum / avg_nprice) / sum(n_prices) AS food_metric"),
        )
    )
