"""Tests that row-level jobs scan the observations at most twice, even when only fixed-size lookups can be broadcast."""

import pytest

from shelfatlas.catalog import JOBS
from shelfatlas.operators import prices
from shelfatlas.settings import BROADCAST_BYTES
from shelfatlas.sources.tables import SCHEMAS, load_table, resolve_input
from tests.helpers import assert_rows_equal, settings

MAX_PASSES = {
    "assign_zone": 2,
    "relative_prices": 2,
    "prices_beside_means": 2,
    "income_price_pairs": 2,
    "balanced_zone_sample": 2,
    "observation_loss_funnel": 2,
    "correlation_by_match_method": 1,
}


@pytest.mark.parametrize("name", MAX_PASSES)
def test_job_scans_observations_expected_number_of_times(
    spark, small_sample, monkeypatch, name
):
    observations_df = load_table(spark, small_sample, "observations")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs = {table: resolve_input(small_sample, table) for table in SCHEMAS}
    inputs["observations"] = observations_df.mapInArrow(
        count_rows, observations_df.schema
    )
    # The taxonomy is the only fixed-size table, so build its lookup before disabling broadcasts.
    bundles = prices.product_bundles(load_table(spark, inputs, "taxonomy"))
    monkeypatch.setattr(prices, "product_bundles", lambda taxonomy: bundles)
    with settings(
        spark, {BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        shuffle_join_rows = JOBS[name](spark, inputs).collect()
    assert rows_read.value == MAX_PASSES[name] * observations_df.count()
    assert_rows_equal(shuffle_join_rows, JOBS[name](spark, small_sample))
