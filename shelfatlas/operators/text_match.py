"""Assign ZIP codes to observations by substring matching on their coordinates.

A ZIP has two *tokens*: its centroid's coordinates, rounded and formatted as strings. It matches an observation
when each token is a substring of the corresponding coordinate string. If several ZIPs match, the lowest is used.

Two properties reduce this substring search to a small equi-join, for any input strings:

- Decimals beyond the token precision cannot affect a match, so they are truncated. All visits to a shop then
  share the same *position*, which is matched once.
- A token can only occur around a decimal point with the same adjacent characters. These characters form the
  join key, or *blocking key*. A block covers ten by ten tokens, which bounds the candidates per position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.coordinates import format_coordinate
from shelfatlas.operators.joins import Lookup
from shelfatlas.storage.scratch import checkpoint

TOKEN_DECIMALS = 2
TOKEN_COLUMNS = ["lat_token", "lon_token"]
POSITION_COLUMNS = ["loc_lat", "loc_long"]

# Characters that can precede a token such as "7.25" in a string and so form part of that string's blocking key.
_LEADING_CHARS = ["", "-", *"0123456789"]


def zone_centroids(zones: DataFrame, places: DataFrame) -> DataFrame:
    """Add each zone's centroid and tokens, which are all null unless ``places`` has two finite coordinates for it."""
    valid_places = places.filter(
        "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
    )
    return with_tokens(
        zones.join(
            valid_places.select("zipcode", "latitude", "longitude"), "zipcode", "left"
        )
    )


def with_tokens(centroids: DataFrame, decimals: int = TOKEN_DECIMALS) -> DataFrame:
    """Add or replace the centroids' token columns at the given precision."""
    return centroids.withColumns(
        {
            "lat_token": format_coordinate("latitude", decimals),
            "lon_token": format_coordinate("longitude", decimals),
        }
    )


def position(decimals: int = TOKEN_DECIMALS) -> list[Column]:
    """Return the coordinate strings without the digits that cannot affect a token match at this precision."""
    return [
        F.expr(
            rf"""CASE WHEN {_has_single_decimal_point(column)} THEN left({column}, instr({column}, '.') + {decimals})
                 ELSE regexp_replace({column}, r'(\.\d{{{decimals}}})\d++(?!\.)', '$1') END"""
        ).alias(column)
        for column in POSITION_COLUMNS
    ]


def _has_single_decimal_point(column: str) -> str:
    """Build SQL to test for exactly one decimal point. Nearly all values qualify and can take a much faster path."""
    return f"contains({column}, '.') AND substring_index({column}, '.', 2) = {column}"


def token_matches(
    positions: DataFrame, centroids: DataFrame, decimals: int = TOKEN_DECIMALS
) -> DataFrame:
    """Join each row of ``positions`` to every token pair it contains. The result may include duplicates.

    ``zipcode`` and ``last_zipcode`` are the lowest and highest ZIPs with those tokens.
    """
    key_decimals = max(1, decimals - 1)
    tokens = (
        centroids.dropna(subset=TOKEN_COLUMNS)
        .groupBy(*TOKEN_COLUMNS)
        .agg(F.min("zipcode").alias("zipcode"), F.max("zipcode").alias("last_zipcode"))
    )
    blocking_keys = ["lat_block", "lon_block"]
    for key, token_column, position_column in zip(
        blocking_keys, TOKEN_COLUMNS, POSITION_COLUMNS
    ):
        tokens = tokens.withColumn(
            key, F.explode(_token_blocking_keys(token_column, key_decimals))
        )
        positions = positions.withColumn(
            key, F.explode(_text_blocking_keys(position_column, key_decimals))
        )
    candidates = positions.join(tokens, blocking_keys).drop(*blocking_keys)
    return candidates.filter(
        "contains(loc_lat, lat_token) AND contains(loc_long, lon_token)"
    )


def _token_blocking_keys(column: str, key_decimals: int) -> Column:
    """Return the keys of strings that may contain the token: two characters before the point and ``key_decimals`` after."""
    key_sql = rf"regexp_extract({column}, r'.?\d\.\d{{1,{key_decimals}}}', 0)"
    prefixes = ", ".join(f"'{prefix}'" for prefix in _LEADING_CHARS)
    return F.expr(
        f"if({column} LIKE '_.%', transform(array({prefixes}), lead -> lead || {key_sql}), array({key_sql}))"
    )


def _text_blocking_keys(column: str, key_decimals: int) -> Column:
    """Return the blocking keys around every decimal point. A plain number has one key when ``key_decimals`` is 1."""
    precisions = range(1, key_decimals + 1)
    single_point_keys = ", ".join(
        rf"regexp_extract({column}, r'[-\d]?\d\.\d{{{n}}}', 0)" for n in precisions
    )
    multi_point_keys = ", ".join(
        rf"regexp_extract_all({column}, r'(?=((?:[-\d]|(?<![-\d]))\d\.\d{{{n}}}))')"
        for n in precisions
    )
    return F.expr(
        f"if({_has_single_decimal_point(column)}, array({single_point_keys}), array_distinct(concat({multi_point_keys})))"
    )


def aggregate_by_position(
    df: DataFrame, centroids: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate observations by position and ``keys``, and add each group's ``zipcode``. Unmatched groups are dropped.

    This is the efficient way to compute per-ZIP metrics: it scans the observations once and aggregates before
    joining. The caller merges the partial aggregates across each ZIP's positions.
    """
    return _with_lowest_zipcode(
        df.groupBy(*position(), *keys).agg(*aggs), centroids, keys
    ).drop(*POSITION_COLUMNS)


class ZoneMatcher:
    """ZIP lookup for known ``positions``, which must have ``POSITION_COLUMNS`` and an observation count, ``n_rows``."""

    _KEY = ("lat_key", "lon_key")

    def __init__(self, positions: DataFrame, centroids: DataFrame):
        matches = _with_lowest_zipcode(
            positions.select(*POSITION_COLUMNS).distinct(), centroids
        )
        self._winners = Lookup(matches.toDF(*self._KEY, "zipcode"), self._KEY)
        self._counts = positions.select(*POSITION_COLUMNS, "n_rows").toDF(
            *self._KEY, "n_rows"
        )

    def assign(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``zipcode`` to rows at the known positions. With ``how="inner"``, unmatched rows are dropped."""
        keyed_df = df.withColumns(dict(zip(self._KEY, position())))
        return self._winners.join(keyed_df, how, self._counts).drop(*self._KEY)


def assign_zone(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``zipcode`` to every observation, null where no ZIP matches."""
    positions = checkpoint(df.groupBy(*position()).agg(F.count("*").alias("n_rows")))
    return ZoneMatcher(positions, centroids).assign(df)


def _with_lowest_zipcode(
    groups: DataFrame, centroids: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the matched ``groups`` with their lowest ``zipcode``. The input must be unique on position and ``keys``."""
    # Carry metrics through with first() instead of grouping by them: a sum's last digits may differ on task retry.
    metrics = (
        F.first(name).alias(name)
        for name in groups.columns
        if name not in (*POSITION_COLUMNS, *keys)
    )
    return (
        token_matches(groups, centroids)
        .groupBy(*POSITION_COLUMNS, *keys)
        .agg(*metrics, F.min("zipcode").alias("zipcode"))
    )
