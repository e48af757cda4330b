"""Tests that lookup joins match a plain join, with or without broadcasting, and spread skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F

from shelfatlas.catalog import JOBS
from shelfatlas.definitions import get_definition_sql
from shelfatlas.operators.joins import Lookup, join_lookup, with_group_aggregates
from shelfatlas.settings import BROADCAST_BYTES
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    rows_per_task,
    settings,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [-1, 10**6])
def test_join_lookup_matches_plain_join(spark, how, limit):
    rows = (
        [(1, "a", 0)] * 60
        + [(key % 7, "ab"[key % 2], key) for key in range(40)]
        + [(None, "a", -1)] * 30
    )
    facts_df = make_df(spark, "number bigint, letter string, fact bigint", rows)
    lookup_df = make_df(
        spark,
        "number bigint, letter string, value string",
        [
            (1, "a", "hot"),
            (1, "a", "hot again"),
            (2, "b", None),
            (None, "a", "null"),
            (99, "z", "unused"),
        ],
    )
    with settings(spark, {BROADCAST_BYTES.key: limit}):
        joined_df = join_lookup(facts_df, lookup_df, ["number", "letter"], how)
        expected_df = facts_df.join(lookup_df, ["number", "letter"], how)
        assert joined_df.columns == expected_df.columns
        assert_rows_equal(joined_df, expected_df)


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    def make_single_row_lookup(value_expr: str) -> Lookup:
        return Lookup(spark.range(1).selectExpr("id", f"{value_expr} AS value"), ["id"])

    with settings(spark, {BROADCAST_BYTES.key: 10_000}):
        assert make_single_row_lookup(
            "array(named_struct('texts', array('short')))"
        ).is_broadcast
        assert not make_single_row_lookup(
            "array(named_struct('texts', array(repeat('long', 5000))))"
        ).is_broadcast


def test_join_lookup_spreads_duplicate_rows_across_tasks(spark, no_broadcast):
    facts_df = spark.range(0, 64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        joined_df = join_lookup(
            facts_df,
            spark.range(64_000).selectExpr("id AS key", "id AS value"),
            ["key"],
        )
        partition_sizes = rows_per_task(joined_df)
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 6


@pytest.mark.parametrize(
    "name",
    [
        "price_income_correlation",
        "assign_zone",
        "zone_value_map",
        "observation_csv_load",
    ],
)
def test_job_matches_sql_definition_with_broadcast_disabled(
    spark, sample, no_broadcast, name
):
    assert_matches_sql(JOBS[name](spark, sample), sample, get_definition_sql(name))


def test_group_aggregates_match_window_functions_and_avoid_skew(spark, no_broadcast):
    df = spark.range(0, 6400, numPartitions=32).selectExpr(
        "id", "if(id % 2 = 0, 0, id div 3) AS key"
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        result_df = with_group_aggregates(
            df, ["key"], F.max("id").alias("last"), having="n_rows > 1"
        )
        assert max(rows_per_task(result_df)) < 6400 / 6
    windowed_df = df.selectExpr(
        "key",
        "id",
        *(f"{f} OVER (PARTITION BY key) AS `{f}`" for f in ("count(*)", "max(id)")),
    )
    assert_rows_equal(result_df, windowed_df.filter("`count(*)` > 1"))
