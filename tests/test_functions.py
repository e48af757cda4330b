"""Value-level tests for the column expressions. The malformed inputs are synthetic."""

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfatlas.functions import text
from shelfatlas.functions.coordinates import (
    format_coordinate,
    great_circle_km,
    grid_cell,
)
from shelfatlas.functions.statistics import pearson, weighted_mean
from tests.helpers import make_df


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_number_parses_only_finite_decimals(spark):
    valid = {
        raw: float(raw)
        for raw in ("1", " -2.5\t", "+.5", "3.", "1E+2", "007", "1e-999", "1" * 30)
    }
    non_finite = ["nan", "inf", "1e999", "9" * 400]
    invalid = [
        None,
        "",
        ".",
        "-",
        "e5",
        "1e",
        *non_finite,
        "1,5",
        "$2",
        "1f",
        "0x1p3",
        "\u0663",
        "1\u2028",
    ]
    assert_maps(spark, text.number, {**valid, **dict.fromkeys(invalid)})


def test_whole_number_parses_only_64_bit_integers(spark):
    valid = {" 007 ": 7, "+1": 1, "-0": 0, str(2**63 - 1): 2**63 - 1, "0" * 30 + "5": 5}
    invalid = [None, "", "1.0", "1e3", '"1"', "1-2", str(2**63)]
    assert_maps(spark, text.whole_number, {**valid, **dict.fromkeys(invalid)})


def test_timestamp_parses_only_valid_dates_in_expected_format(spark):
    valid = {
        raw: datetime.fromisoformat(raw)
        for raw in ("2024-02-29 01:02:03", "2025-01-01 00:00:00.5")
    }
    invalid = [
        "2025-02-29 00:00:00",
        *(f"2025-01-01{time}" for time in ("", "T00:00:00", " 24:00:00", " 00:00:00Z")),
    ]
    assert_maps(spark, text.timestamp, {**valid, **dict.fromkeys(invalid)})


def test_strip_quotes_preserves_quoted_whitespace(spark):
    assert_maps(
        spark,
        text.strip_quotes,
        {'\t"a" ': "a", '"" b "': " b ", 'a"b': 'a"b', '"': ""},
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=1, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, text.csv_fields, lines) == records


def test_csv_fields_handles_unbalanced_quotes_and_long_fields(spark):
    long_field = '"' + 'a"",' * 50_000 + '"'
    expected = {
        '"a,b': ['"a', "b"],
        'a"b,c': ['a"b', "c"],
        f"{long_field},x": ['a",' * 50_000, "x"],
    }
    assert_maps(spark, text.csv_fields, expected)


def test_format_coordinate_rounds_half_away_from_zero_and_trims_trailing_zeros(spark):
    expected = {
        32.719: "32.72",
        32.702: "32.7",
        -117.001: "-117.0",
        32.745: "32.75",
        -9.995: "-10.0",
        100.0: "100.0",
    }
    assert_maps(
        spark,
        lambda value: format_coordinate(value, 2),
        {**expected, None: None},
        "double",
    )
    assert_maps(
        spark,
        lambda value: format_coordinate(value, 4),
        {32.70002: "32.7", 0.0001: "0.0001"},
        "double",
    )


def test_grid_cell_rounds_down_and_handles_invalid_coordinates(spark):
    assert_maps(
        spark,
        lambda value: grid_cell(value, 4),
        {-0.1: -1, 0.25: 1, 1e300: 1024, None: None},
        "double",
    )


def test_great_circle_distance_from_the_equator(spark):
    distances = evaluate(
        spark,
        lambda lat: great_circle_km(F.lit(0), F.lit(0), F.lit(180), lat),
        [90.0, 0.0],
        "double",
    )
    assert distances == pytest.approx([6371 * math.pi / 2, 6371 * math.pi])


def test_pearson_returns_null_when_undefined(spark):
    groups = {
        "line": [(1e9 + x, -2.0 * x) for x in range(5)],
        "single": [(1.0, 1.0)],
        "constant": [(1.0, 5.0), (2.0, 5.0)],
        "noise": [(1.0, 1.0), (2.0, 1.0 + 1e-12)],
    }
    rows = [(name, *point) for name, group in groups.items() for point in group]
    points_df = make_df(spark, "name string, x double, y double", rows)
    result = dict(points_df.groupBy("name").agg(pearson("x", "y")).collect())
    assert result == {
        "line": pytest.approx(-1),
        "single": None,
        "constant": None,
        "noise": None,
    }
    assert result["line"] >= -1


def test_pearson_ignores_pairs_with_nulls(spark):
    linear_rows = [
        ("line", 1.0, 2.0),
        ("line", 2.0, 4.0),
        ("line", 3.0, 6.0),
        ("line", 100.0, None),
    ]
    flat_rows = [("flat", 1.0, 5.0), ("flat", 2.0, 5.0 + 1e-12), ("flat", None, 9.0)]
    grouped = make_df(
        spark, "name string, x double, y double", linear_rows + flat_rows
    ).groupBy("name")
    assert dict(grouped.agg(pearson("x", "y")).collect()) == {
        "line": pytest.approx(1.0),
        "flat": None,
    }


def test_weighted_mean_ignores_weights_of_null_values(spark):
    df = make_df(
        spark, "value double, weight double", [(10.0, 1.0), (None, 1.0), (99.0, None)]
    )
    assert df.agg(weighted_mean("value", "weight")).first()[0] == 10.0
