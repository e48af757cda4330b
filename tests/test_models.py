"""Tests for the fitted models, using reference solutions where available and held-out data otherwise."""

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfatlas.models.completion import impute_price_index
from shelfatlas.models.fixed_effects import estimate_zone_price_levels
from shelfatlas.models.income import estimate_log_income
from shelfatlas.models.product_names import classify_names
from shelfatlas.models.robust_lines import fit_huber_regression
from shelfatlas.models.segments import segment_profiles
from shelfatlas.plans import learning
from shelfatlas.sources.tables import SCHEMAS, load_table
from tests.helpers import assert_rows_equal, make_df, make_points

INDEX_SCHEMA = "zipcode bigint, bundle string, n_prices bigint, food_metric double"


def huber_loss(x, y, slope, intercept) -> float:
    abs_residuals = np.abs(y - intercept - slope * x)
    return float(
        np.where(
            abs_residuals <= 0.1, abs_residuals**2 / 2, 0.1 * (abs_residuals - 0.05)
        ).sum()
    )


def test_huber_regression_minimizes_loss(spark):
    rng = np.random.default_rng(11)
    x = rng.lognormal(11, 1, 200)
    groups = {
        "heavy tails": (x, 1 + x * 1e-6 + rng.standard_cauchy(200) / 20),
        "all far off": (x[:6], rng.normal(0, 5, 6)),
        "exact": (x[:3], 2 - x[:3] * 1e-5),
    }
    points_df = make_points(
        spark, {**groups, "pair": ([1, 2], [1, 2]), "flat": ([1, 2, 3], [1, 1, 1])}
    )
    fits = fit_huber_regression(points_df, 0.1).collect()
    assert {fit.bundle for fit in fits} == set(groups)
    for fit in fits:
        x, y = groups[fit.bundle]
        reference = np.polyfit(x, y, 1)
        for _ in range(3000):
            reference = np.polyfit(
                x,
                y,
                1,
                w=np.sqrt(0.1 / np.maximum(0.1, np.abs(y - np.polyval(reference, x)))),
            )
        assert fit.huber_loss == pytest.approx(
            huber_loss(x, y, fit.slope, fit.intercept), rel=1e-9
        )
        assert fit.huber_loss <= huber_loss(x, y, *reference) * (1 + 1e-9) + 1e-15


def test_zone_effects_match_direct_least_squares_solution(spark):
    rng = np.random.default_rng(12)
    sales = [(int(rng.integers(5)), int(rng.integers(8))) for _ in range(60)]
    sales += [(5, 8), (6, 8), (6, 8), (6, 9), (7, 9), (8, 10), (8, 10)]
    components = np.array([0, 0, 0, 0, 0, 5, 5, 5, 8])
    zones, items = np.array(sales).T
    prices = rng.lognormal(items - 5, 0.5)

    effects = np.linalg.lstsq(
        np.hstack([np.eye(9)[zones], np.eye(11)[items]]), np.log(prices)
    )[0][:9]
    levels = [
        float(np.exp(effects[z] - effects[components == components[z]].mean()))
        for z in range(9)
    ]
    rows = [
        (zone, str(item // 2), "gG"[item % 2], price)
        for (zone, item), price in zip(sales, prices)
    ]
    schema = (
        "zipcode bigint, spec_uuid string, normalized_size_units string, price double"
    )
    result_df = estimate_zone_price_levels(make_df(spark, schema, rows))
    assert_rows_equal(
        result_df,
        zip(range(9), components.tolist(), np.bincount(zones).tolist(), levels),
        tolerance=1e-8,
    )


def test_zone_effects_converge_when_observations_are_skewed_to_one_zone(spark):
    item_exprs = ["'a' AS spec_uuid", "'g' AS normalized_size_units"]
    df = spark.range(20_000_000).selectExpr(
        "least(id, 1) AS zipcode", *item_exprs, "if(id = 0, 0.004D, 0.001D) AS price"
    )
    assert_rows_equal(
        estimate_zone_price_levels(df),
        [(0, 0, 1, 2.0), (1, 0, 19_999_999, 0.5)],
        tolerance=1e-8,
    )


def test_price_model_beats_unit_mean_baseline_without_data_leakage(spark, odd_sample):
    inputs = {name: load_table(spark, odd_sample, name) for name in SCHEMAS}
    result_pdf = learning.price_model(spark, inputs).toPandas()
    units_pdf = (
        inputs["observations"]
        .selectExpr("obs_id", "normalized_size_units AS unit")
        .distinct()
        .toPandas()
    )
    unit_means = result_pdf.merge(units_pdf).groupby("unit").log_price.transform("mean")
    assert result_pdf.obs_id.is_unique and (result_pdf.obs_id % 5 == 0).all()
    assert np.isfinite(result_pdf.predicted_log_price).all()
    mae = (result_pdf.log_price - result_pdf.predicted_log_price).abs().mean()
    assert mae < 0.5 * (result_pdf.log_price - unit_means).abs().mean()

    altered_price = F.when(
        F.col("obs_id").isin(result_pdf.obs_id.tolist()), "123"
    ).otherwise(F.col("normalized_price"))
    inputs["observations"] = inputs["observations"].withColumn(
        "normalized_price", altered_price
    )
    rerun_df = learning.price_model(spark, inputs).select(
        "obs_id", "predicted_log_price"
    )
    assert_rows_equal(
        rerun_df,
        zip(result_pdf.obs_id.tolist(), result_pdf.predicted_log_price.tolist()),
    )


def test_classifier_is_accurate_on_held_out_products(spark, odd_sample):
    result_pdf = learning.bundle_classifier(spark, odd_sample).toPandas()
    test_pdf = result_pdf[result_pdf.row_kind == "test"]
    unlabelled_pdf = result_pdf[result_pdf.row_kind == "new"]
    assert result_pdf.spec_uuid.is_unique
    assert (
        len(test_pdf) > 300
        and (test_pdf.predicted_bundle == test_pdf.true_bundle).mean() > 0.9
    )
    assert (
        len(unlabelled_pdf)
        and unlabelled_pdf.true_bundle.isna().all()
        and set(unlabelled_pdf.predicted_bundle) <= set(test_pdf.true_bundle)
    )


def test_classifier_ignores_case_padding_and_unicode_form(spark):
    train_rows = [
        ("crème", "dairy"),
        ("Weißbrot", "bakery"),
        ("leek", "greens"),
        ("kale", "greens"),
    ]
    decomposed = unicodedata.normalize("NFD", " CRÈME\t")
    expected = [
        (decomposed, "dairy"),
        ("WEISSBROT", "bakery"),
        ("", "greens"),
        ("42", "greens"),
    ]
    products_df = make_df(spark, "name string", [(name,) for name, _ in expected])
    assert_rows_equal(
        classify_names(
            make_df(spark, "name string, bundle string", train_rows), products_df
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("n_distinct", "n_copies"), [(300, 0), (5, 200), (3, 5), (2, 0), (1, 1)]
)
def test_segmentation_converges_and_caps_k_at_distinct_profile_count(
    spark, n_distinct, n_copies
):
    profiles = np.random.default_rng(13).lognormal(0, 0.3, (n_distinct, 4))
    profiles = np.vstack([profiles, *[profiles[0]] * n_copies])
    df = spark.createDataFrame(
        enumerate(profiles.tolist()), "zipcode bigint, profile array<double>"
    ).coalesce(2)
    result_pdf = segment_profiles(df, 5, seed=0).toPandas().sort_values("zipcode")

    segments = result_pdf.segment.to_numpy()
    assert list(dict.fromkeys(segments)) == list(range(1, min(5, n_distinct) + 1))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )
    distances = np.linalg.norm(profiles[:, np.newaxis] - centroids, axis=2)
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(profiles)), segments - 1], abs=1e-9
    )
    assert (distances.argmin(axis=1) == segments - 1).mean() >= 0.99


def test_income_model_beats_mean_baseline_on_held_out_zones(spark, large_sample):
    result_pdf = learning.zone_income_model(spark, large_sample).toPandas()
    train_pdf = result_pdf[result_pdf.row_kind == "train"]
    test_pdf = result_pdf[result_pdf.row_kind == "test"]
    assert np.isfinite(result_pdf.predicted_log_income).all()
    assert (result_pdf.row_kind == "new").equals(result_pdf.log_income.isna())
    assert (test_pdf.zipcode % 5 == 0).all() and (train_pdf.zipcode % 5 != 0).all()
    error = np.linalg.norm(test_pdf.log_income - test_pdf.predicted_log_income)
    assert error < 0.9 * np.linalg.norm(
        test_pdf.log_income - train_pdf.log_income.mean()
    )


@pytest.mark.parametrize(
    ("known", "estimate"), [([], None), ([(1, 4.0)], 4.0), ([(1, 4.0), (2, 6.0)], 5.0)]
)
def test_estimate_log_income_handles_empty_or_tiny_training_set(spark, known, estimate):
    index_df = make_df(
        spark, INDEX_SCHEMA, [(1, "a", 1, 0.9), (2, "a", 1, 0.9), (3, "b", 1, -2.0)]
    )
    estimates_df = estimate_log_income(
        index_df, make_df(spark, "zipcode bigint, log_income double", known)
    )
    assert_rows_equal(estimates_df, [(zipcode, estimate) for zipcode in (1, 2, 3)])


def test_impute_price_index_recovers_missing_metrics_and_preserves_observed(spark):
    rng = np.random.default_rng(14)
    level, wealth = rng.normal(0, 0.1, (2, 600, 1))
    true_metrics = (
        1 + level + wealth * np.array([2, -2] * 5) + rng.normal(0, 0.02, (600, 10))
    )
    is_observed = rng.random(true_metrics.shape) < 0.8
    index_df = make_df(
        spark,
        INDEX_SCHEMA,
        [(int(z), str(b), 30, true_metrics[z, b]) for z, b in np.argwhere(is_observed)],
    )
    zone_rows = [
        (zipcode, "CA", None if zipcode % 9 else "A") for zipcode in range(601)
    ]
    zones_df = make_df(spark, "zipcode bigint, state string, city string", zone_rows)

    result_pdf = impute_price_index(index_df, zones_df).toPandas()
    metrics = result_pdf.pivot(
        index="zipcode", columns="bundle", values="food_metric"
    ).to_numpy()
    assert (
        np.isfinite(metrics).all()
        and result_pdf.is_predicted.sum() == (~is_observed).sum() + 10
    )
    assert np.array_equal(metrics[:600][is_observed], true_metrics[is_observed])
    assert (
        np.abs(metrics[:600] - true_metrics)[~is_observed].mean()
        < 0.6 * np.abs(1 - true_metrics)[~is_observed].mean()
    )
