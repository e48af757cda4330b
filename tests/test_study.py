"""Tests for the study pipeline, using the worked example."""

import csv

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfatlas.plans import maps, quality, study
from shelfatlas.plans.stages import Study
from shelfatlas.sources.files import read_lines
from shelfatlas.sources.zone_values import zone_values
from tests.helpers import assert_rows_equal, make_inputs, make_observation, table
from tests.worked_example import COEFFICIENTS, MEAT, ROWS


@pytest.fixture
def inputs(spark):
    return make_inputs(spark, ROWS)


def test_coefficients_are_written_as_standard_csv(spark, inputs, tmp_path):
    assert_rows_equal(
        study.price_income_correlation(spark, inputs, output=str(tmp_path / "out")),
        COEFFICIENTS,
    )
    csv_rows = [
        row
        for path in (tmp_path / "out").glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert_rows_equal(
        [
            (
                row["bundle"],
                int(row["n_zones"]),
                float(row["pearson_r"]) if row["pearson_r"] else None,
            )
            for row in csv_rows
        ],
        COEFFICIENTS,
    )


def test_existing_output_directory_is_not_overwritten(spark, inputs, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        study.price_income_correlation(spark, inputs, output=str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_missing_input_error_includes_table_name(spark, inputs):
    del inputs["gazetteer"]
    with pytest.raises(ValueError, match="gazetteer"):
        study.assign_zone(spark, inputs)


def test_correlation_is_invariant_to_row_order_duplicate_zones_and_unit_scale(
    spark, inputs
):
    scaled_price = "if(normalized_size_units = 'g', string(try_cast(normalized_price AS double) * 1000), normalized_price)"
    inputs["observations"] = (
        inputs["observations"]
        .withColumn("normalized_price", F.expr(scaled_price))
        .repartition(5)
    )
    inputs["zone_lines"] = inputs["zone_lines"].union(
        table(spark, "zone_lines", [("more.csv", 0, " 092102 ,again")])
    )
    assert_rows_equal(study.price_income_correlation(spark, inputs), COEFFICIENTS)


def test_zero_mean_prices_are_excluded_despite_floating_point_error(spark, inputs):
    common_fields = {
        "loc_lat": "32.7211",
        "loc_long": "-117.1633",
        "normalized_size_units": "g",
        "spec_uuid": "v",
    }
    rows = [
        make_observation(i, normalized_price=price, **common_fields)
        for i, price in enumerate(["0.1", "0.2", "-0.3"])
    ]
    inputs["observations"] = table(spark, "observations", rows)
    assert_rows_equal(study.zone_price_index(spark, inputs), [])


def test_state_and_bundle_filters_are_parameterized(spark, inputs):
    assert_rows_equal(
        study.bundle_scatter_points(spark, inputs, bundle=MEAT, state="NV"),
        [(92101, 999.0, 1.5)],
    )
    assert_rows_equal(
        study.bundle_scatter_points(spark, inputs, bundle="' OR '1' = '1"), []
    )


def test_query_stages_supports_bound_parameters(spark, inputs):
    sql = "SELECT zipcode, weighted_agi, food_metric FROM zone_bundle_table WHERE bundle = :bundle"
    expected = [(92101, 100.0, 1.5), (92102, 200.0, 1.0), (92103, 300.0, 0.5)]
    assert_rows_equal(
        study.query_stages(spark, inputs, sql, {"bundle": MEAT}), expected
    )


def test_sorted_table_is_written_in_order_with_nested_schema(spark, inputs, tmp_path):
    study.sorted_bundle_table(spark, inputs, output=str(tmp_path / "sorted"))
    part_files = sorted((tmp_path / "sorted").glob("*.parquet"))
    written_rows = [
        row for path in part_files for row in spark.read.parquet(str(path)).collect()
    ]
    assert [row.sort_position for row in written_rows] == list(range(1, 10))
    assert_rows_equal(
        spark.sql("SELECT zone FROM sorted_bundle_table WHERE bundle = 'dairy'"),
        [((92101, 100.0, 1.0),)],
    )


def test_dropped_observations_are_quarantined_with_outcome(spark, inputs, tmp_path):
    funnel_df = quality.observation_loss_funnel(
        spark, inputs, quarantine=str(tmp_path / "dropped")
    )
    assert funnel_df.filter("outcome = 'used'").first().n_rows == 10
    outcomes = [
        "no_income",
        "shifted",
        "bad_price",
        "no_unit",
        "unknown_product",
        "no_coordinates",
        "no_zone",
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "dropped")).select(
        "obs_id", "outcome"
    )
    assert_rows_equal(quarantined_df, zip([3, *range(11, 17)], outcomes))


def test_exported_zone_values_round_trip_through_map_reader(spark, inputs, tmp_path):
    maps.export_zone_values(
        spark, inputs, figure="food_metric", output=str(tmp_path / "values")
    )
    values_df = zone_values(read_lines(spark, str(tmp_path / "values")))
    assert_rows_equal(
        values_df, [("92101", 0.25, 1), ("92102", 0.75, 1), ("92103", 0.5, 1)]
    )


def test_study_scans_observations_once_with_column_pruning_and_no_python_udfs(
    spark, small_sample, capsys
):
    stages = Study(spark, small_sample)
    stages.totals_of(stages.priced).explain("formatted")
    plan = capsys.readouterr().out
    columns = [
        "loc_lat",
        "loc_long",
        "normalized_price",
        "normalized_size_units",
        "spec_uuid",
    ]
    assert plan.count("observations.parquet") == 1
    assert (
        f"ReadSchema: struct<{','.join(f'{name}:string' for name in columns)}>" in plan
    )
    assert not any(
        slow_operator in plan
        for slow_operator in ("NestedLoop", "Cartesian", "EvalPython", "Window")
    )

    stages.points.explain("formatted")
    assert "observations.parquet" not in capsys.readouterr().out


def test_shuffle_keys_exclude_nondeterministic_float_sums(
    spark, inputs, no_broadcast, capsys
):
    stages = Study(spark, inputs)
    stages.totals_of(stages.priced).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("price_sum" in shuffle for shuffle in shuffles)
