"""Test error bounds of bootstrap, sampling and sketch estimates, and numerical stability of exact statistics."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from shelfatlas.definitions import get_definition_sql, expand_query
from shelfatlas.operators.bootstrap import bootstrap_interval, count_draws_in_chunk
from shelfatlas.operators.correlation import correlate_leave_one_out, fit_trend_lines
from shelfatlas.operators.sampling import sample_by_id, stratified_sample
from shelfatlas.plans import reports, robustness
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_df,
    make_inputs,
    make_points,
)
from tests.worked_example import ROWS


def test_leave_one_out_correlation_is_stable_when_one_point_dominates_variance(spark):
    x = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 1e9])
    groups = {
        "outlier": (x, np.array([3, 1, 4, 2, 9, 5, 6])),
        "one step": (x, np.array([1] * 6 + [2])),
    }
    expected = [
        ("pair", 0, 1.0, None),
        ("pair", 1, 1.0, None),
        ("single", 0, None, None),
    ]
    for name, (x, y) in groups.items():
        for n in range(len(x)):
            remaining = np.delete(x, n), np.delete(y, n)
            leave_one_out_r = (
                float(np.corrcoef(*remaining)[0, 1]) if np.ptp(remaining[1]) else None
            )
            expected.append((name, n, float(np.corrcoef(x, y)[0, 1]), leave_one_out_r))
    points = make_points(
        spark, {**groups, "pair": ([1, 2], [1, 2]), "single": ([1], [1])}
    )
    assert_rows_equal(correlate_leave_one_out(points), expected)


def test_perfect_fit_has_zero_standard_error(spark):
    trend_lines = fit_trend_lines(
        make_points(spark, {"line": ([1, 2, 3, 4, 5], [9, 7, 5, 3, 1])})
    )
    assert_rows_equal(trend_lines, [("line", 5, -1.0, -2.0, 11.0, 0.0, -1.0, -1.0)])


def test_chunk_draw_counts_are_multinomial_and_sum_to_group_size():
    draws = np.array(
        [count_draws_in_chunk(1, 2600, start, 4000) for start in range(0, 2600, 512)]
    )
    probabilities = np.array([512] * 5 + [40]) / 2600
    assert (draws.sum(axis=0) == 2600).all()
    assert draws.mean(axis=1) == pytest.approx(2600 * probabilities, rel=0.01)
    assert draws.var(axis=1) == pytest.approx(
        2600 * probabilities * (1 - probabilities), rel=0.1
    )


def test_bootstrap_intervals_match_naive_resampling(spark):
    rng = np.random.default_rng(10)
    groups = {"nearly constant": (np.arange(10.0), np.array([1.0] * 8 + [2.0, 3.0]))}
    for n in (9, 12, 1300):
        x = rng.lognormal(10, 1, n)
        groups[str(n)] = x, np.log(x) + rng.normal(0, 2, n)
    points = make_points(spark, {**groups, "flat": (range(20), [1] * 20)})
    intervals = {row.bundle: row for row in bootstrap_interval(points).collect()}

    assert intervals["9"].r_low is intervals["flat"].r_high is None
    for name in ("nearly constant", "12", "1300"):
        x, y = groups[name]
        resamples = (rng.integers(len(x), size=len(x)) for _ in range(4000))
        r = np.array(
            [
                np.corrcoef(x[indices], y[indices])[0, 1]
                for indices in resamples
                if np.ptp(y[indices])
            ]
        )
        assert 0.005 < (r <= intervals[name].r_low).mean() < 0.06
        assert 0.94 < (r <= intervals[name].r_high).mean() < 0.995
    assert_rows_equal(bootstrap_interval(points.repartition(5)), intervals.values())


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    population = spark.range(20_003).selectExpr("id div 100 AS stratum", "id")

    def collect_sample(df, seed):
        return (
            stratified_sample(df, ["stratum"], "id", 20, seed)
            .toPandas()
            .sort_values("id", ignore_index=True)
        )

    sample = collect_sample(population, 1)
    assert sample.draw_no.tolist() == [*range(1, 21)] * 200 + [1, 2, 3]
    assert sample.sample_weight.sum() == 20_003
    assert ((sample.id % 100 + 0.5) / 100).mean() == pytest.approx(0.5, abs=0.015)
    assert sample.equals(collect_sample(population.repartition(3), 1))
    assert not sample.equals(collect_sample(population, 2))


def test_balanced_sample_draws_distinct_observations_from_every_stratum(
    spark, odd_sample
):
    sql = expand_query(
        "SELECT DISTINCT zipcode, bundle, obs_id, demeaned_price FROM relative_prices"
    )
    population = connect_duckdb(odd_sample).sql(sql).df()
    sizes = population.groupby(["zipcode", "bundle"]).size()
    sample = reports.balanced_zone_sample(spark, odd_sample).toPandas()
    strata = sample.groupby(["zipcode", "bundle"])
    assert sizes.max() > 20
    assert strata.n_members.max().equals(sizes)
    assert strata.obs_id.nunique().equals(sizes.clip(upper=20))
    joined = sample.merge(
        population, on=["zipcode", "bundle", "obs_id"], validate="one_to_one"
    )
    assert joined.demeaned_price_y.tolist() == pytest.approx(
        sample.demeaned_price.tolist()
    )


def test_sample_by_id_respects_fraction_and_keeps_all_rows_per_id(spark):
    df = spark.range(40_000).selectExpr("id div 2 AS id")
    id_counts = sample_by_id(df, "id", 0.1, seed=0).groupBy("id").count().toPandas()
    assert len(id_counts) == pytest.approx(2000, rel=0.07)
    assert set(id_counts["count"]) == {2}


def test_preview_with_fraction_one_matches_full_correlation(spark, odd_sample):
    preview = robustness.sampled_correlation_preview(spark, odd_sample, fraction=1.0)
    assert_matches_sql(
        preview.drop("n_prices"),
        odd_sample,
        get_definition_sql("price_income_correlation"),
    )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, sample):
    sql = "SELECT bundle, normalized_size_units, list(price ORDER BY price) FROM grouped_observations GROUP BY ALL"
    groups = {
        (bundle, unit): prices
        for bundle, unit, prices in connect_duckdb(sample)
        .sql(expand_query(sql))
        .fetchall()
    }
    quantiles = reports.approx_price_quantiles(spark, sample).collect()
    assert len(quantiles) == 7 * len(groups)
    for bundle, unit, percent, n, price in quantiles:
        prices = groups[bundle, unit]
        min_rank = bisect_left(prices, price) + 1
        max_rank = bisect_right(prices, price)
        tolerance = 0.005 * n + 1
        assert n == len(prices) and min_rank <= max_rank
        assert min_rank - tolerance <= percent / 100 * n <= max_rank + tolerance


def test_distinct_counts_are_exact_at_low_cardinality_and_approximate_at_high_cardinality(
    spark,
):
    high_cardinality = spark.range(90_000).selectExpr(
        "concat('32.7', 3 + id % 5) AS loc_lat",
        "string(id % 30011) AS spec_uuid",
        "id % 50 AS place_id",
    )
    rows = [("32.72", uuid, None) for uuid in ("", "a", "A", None)]
    low_cardinality = make_df(
        spark, "loc_lat string, spec_uuid string, place_id bigint", rows
    )
    observations = high_cardinality.union(low_cardinality).selectExpr(
        "*", "'-117.16' AS loc_long", "'1' AS normalized_price"
    )

    def collect_counts(df):
        return sorted(
            reports.approx_zone_variety(
                spark, {**make_inputs(spark, ROWS), "observations": df}
            ).collect()
        )

    baseline = collect_counts(observations)
    with_duplicates = collect_counts(observations.union(observations).repartition(3))
    assert list(map(tuple, baseline)) == [
        (92101, 4, 3, 0),
        (92102, 90_000, pytest.approx(30_011, rel=0.05), 50),
    ]
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in baseline]
