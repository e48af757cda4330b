"""Tests that row positions and medians stay exact when a group spans many partitions."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from shelfatlas.operators.ordering import (
    exact_median,
    top_k_per_group,
    with_cumulative_counts,
)
from tests.helpers import assert_rows_equal, make_df, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_cumulative_counts_continue_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    result_df = with_cumulative_counts(
        make_df(spark, "value bigint", [(value,) for value in values]), [], ["value"]
    )
    assert_rows_equal(
        result_df,
        [(value, position, 500) for position, value in enumerate(sorted(values))],
    )


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.gauss(0, 1) for _ in range(900)],
        "ties": [float(rng.randrange(3)) for _ in range(301)],
        "between two ties": [1.0] * 50 + [2.0] * 50,
        "zeros": [-0.0, 0.0, 0.0, 5.0],
        "single": [7.0],
    }
    df = make_df(
        spark,
        "name string, value double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    assert_rows_equal(
        exact_median(df, ["name"], "value"),
        [(name, statistics.median(v)) for name, v in groups.items()],
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert_rows_equal(top_k_df, [(1, 99, 1), (1, 97, 2), (0, 98, 1), (0, 96, 2)])
    top_k_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
