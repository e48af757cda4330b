"""Text matching with blocking keys returns the same matches as a brute-force substring search."""

import random

import pytest
from pyspark.sql import functions as F

from shelfatlas.operators import text_match
from tests.helpers import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def centroids(spark):
    rng = random.Random(3)

    def generate_coordinate() -> float:
        degrees = rng.choice(["1", "2", "-1", "12", "-12", "112", "-112"])
        return float(f"{degrees}.{''.join(rng.choices('0012', k=3))}")

    rows = [
        (zipcode, generate_coordinate(), generate_coordinate())
        for zipcode in range(300)
    ] + [(300, None, None)]
    return text_match.with_tokens(
        make_df(spark, "zipcode bigint, latitude double, longitude double", rows)
    )


@pytest.fixture(scope="module")
def positions() -> list[tuple]:
    """Generate malformed coordinates from a small alphabet to cover every way a token can occur in a string."""
    rng = random.Random(4)

    def generate_text() -> str:
        return "".join(
            rng.choices(
                ["1", "2", "0", "12", ".", ".1", "1.2", "-", " ", "é"],
                k=rng.randrange(9),
            )
        )

    rows = [(generate_text(), generate_text()) for _ in range(8000)] + [
        (None, "1.1"),
        ("1.1", None),
    ]
    return rows + rows[:100]


def matching_zones(tokens, lat, lon) -> list[int]:
    return [
        t.zipcode
        for t in tokens
        if t.lat_token and t.lat_token in (lat or "") and t.lon_token in (lon or "")
    ]


def test_assigns_lowest_matching_zone_to_each_row(spark, centroids, positions):
    tokens = centroids.collect()
    expected = [
        (lat, lon, min(matching_zones(tokens, lat, lon), default=None))
        for lat, lon in positions
    ]
    assert len({zipcode for *_, zipcode in expected}) > 20
    positions_df = make_df(spark, "loc_lat string, loc_long string", positions)
    assert_rows_equal(text_match.assign_zone(positions_df, centroids), expected)

    counts_df = (
        text_match.aggregate_by_position(
            positions_df, centroids, [], F.count("*").alias("n")
        )
        .groupBy("zipcode")
        .sum("n")
    )
    assigned_zipcodes = [zipcode for *_, zipcode in expected if zipcode is not None]
    assert_rows_equal(
        counts_df,
        [
            (zipcode, assigned_zipcodes.count(zipcode))
            for zipcode in set(assigned_zipcodes)
        ],
    )


@pytest.mark.parametrize("decimals", [1, 2, 3, 4])
def test_all_matches_are_found_at_any_precision(spark, centroids, positions, decimals):
    centroids = text_match.with_tokens(centroids, decimals)
    tokens = centroids.collect()
    expected = {
        (lat, lon, tokens[zipcode].lat_token, tokens[zipcode].lon_token)
        for lat, lon in positions
        for zipcode in matching_zones(tokens, lat, lon)
    }
    positions_df = make_df(spark, "loc_lat string, loc_long string", positions)
    truncated_df = positions_df.select(
        F.struct("*").alias("whole"), *text_match.position(decimals)
    )
    matches_df = text_match.token_matches(truncated_df, centroids, decimals).select(
        "whole.*", *text_match.TOKEN_COLUMNS
    )
    assert set(map(tuple, matches_df.collect())) == expected
