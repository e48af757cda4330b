"""Tests for upserting deliveries into the observations table and a stored price index."""

from datetime import datetime

import pytest

from shelfatlas.operators import prices
from shelfatlas.operators.corrections import upsert_changes
from shelfatlas.plans.maintenance import StoredPriceIndex, merge_observation_deliveries
from shelfatlas.plans.study import zone_price_index
from shelfatlas.sources.tables import OBSERVATION_COLUMNS, resolve_input
from tests.helpers import (
    assert_rows_equal,
    make_inputs,
    numbered_lines,
    make_observation,
    rows_per_task,
    rows_scanned,
    settings,
    table,
    replicate_with_ids,
)
from tests.worked_example import ROWS

CSV_HEADER = "obs_id,received_at,loc_lat,loc_long,normalized_price,normalized_size_units,spec_uuid"


def test_merge_observation_deliveries_is_idempotent(spark, odd_sample, tmp_path):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    merge_observation_deliveries(spark, odd_sample, first_path)
    rerun_inputs = {
        "observations": first_path,
        "observation_lines": resolve_input(odd_sample, "observation_lines"),
    }
    assert_rows_equal(
        merge_observation_deliveries(spark, rerun_inputs, second_path)
        .select("merge_action")
        .distinct(),
        [("kept",)],
    )
    first_df, second_df = (
        spark.read.parquet(path).drop("merge_action")
        for path in (first_path, second_path)
    )
    assert dict(first_df.dtypes) == OBSERVATION_COLUMNS
    assert_rows_equal(second_df, first_df)


def test_upsert_bounds_partition_size_and_deduplicates_skewed_ids(spark):
    def make_observations_df(day: int, ids_expr: str):
        row = make_observation(
            0, received_at=datetime(2025, 1, day), normalized_price=str(day)
        )
        return replicate_with_ids(table(spark, "observations", [row]), ids_expr)

    target_df = make_observations_df(
        2, "concat(sequence(0L, 19999), array_repeat(7L, 5000), array_repeat(8L, 5000))"
    )
    changes_df = make_observations_df(3, "array(6L, 7L, 20000L)").union(
        make_observations_df(1, "array(8L, 9L)")
    )
    with settings(spark, {"spark.shelfatlas.sortRows": 1000}):
        merged_df = upsert_changes(
            target_df,
            changes_df.selectExpr("*", "'late' AS file_name", "obs_id AS line_no"),
        )
        partition_sizes = rows_per_task(merged_df)
    assert sum(partition_sizes) == 20_001
    assert max(partition_sizes) <= 1000
    assert_rows_equal(
        merged_df.filter("obs_id IN (6, 7, 8, 9, 20000)").select(
            "obs_id", "merge_action", "normalized_price"
        ),
        [
            (6, "updated", "3"),
            (7, "updated", "3"),
            (8, "kept", "2"),
            (9, "kept", "2"),
            (20000, "inserted", "3"),
        ],
    )


def test_stored_index_applies_successive_corrections_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        CSV_HEADER,
        "0,2025-01-02 00:00:00,32.7811,-117.1633,1e200,g,v",
        "8,2025-01-02 00:00:00,0,0,5,ml,d",
        "11,2025-01-02 00:00:00,32.7211,-117.1633,2.5,g,f",
        "50,2025-01-02 00:00:00,32.8511,-117.2133,3,g,m",
    ]
    second_batch = [
        CSV_HEADER,
        "0,2025-01-03 00:00:00,32.8511,-117.2133,4,piece,m",
        "8,2025-01-01 00:00:00,32.7211,-117.1633,5,ml,d",
        "50,2025-01-03 00:00:00,32.8511,-117.2133,9,g,m",
    ]
    first_batch, second_batch = (
        table(spark, "observation_lines", numbered_lines(files))
        for files in ({"1": first_batch}, {"2": second_batch})
    )
    inputs = make_inputs(spark, ROWS)

    def open_index() -> StoredPriceIndex:
        return StoredPriceIndex(spark, inputs, str(tmp_path))

    open_index().build(inputs["observations"].union(inputs["observations"]))
    open_index().apply(first_batch)
    rows_before_failure = open_index().read().collect()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(prices, "price_index", lambda totals: 1 / 0)
        open_index().apply(second_batch)
    assert_rows_equal(open_index().read(), rows_before_failure)

    open_index().apply(second_batch)
    open_index().apply(first_batch.union(second_batch))
    assert len(list(tmp_path.glob("version-*"))) == 3
    merged_df = merge_observation_deliveries(
        spark, {**inputs, "observation_lines": first_batch.union(second_batch)}
    )
    assert_rows_equal(
        open_index().read(),
        zone_price_index(spark, {**inputs, "observations": merged_df}),
    )


def test_correction_scans_only_affected_part_of_ledger(spark, tmp_path, key_reads):
    inputs = make_inputs(spark, ROWS)
    index = StoredPriceIndex(spark, inputs, str(tmp_path))
    index.build(
        replicate_with_ids(
            table(spark, "observations", ROWS["observations"][:1]),
            "sequence(0L, 399999)",
        )
    )
    lines = [
        CSV_HEADER,
        *(
            f"{obs_id},2025-01-02 00:00:00,32.7811,-117.1633,1,g,v"
            for obs_id in (77, 400_000)
        ),
    ]
    index.apply(table(spark, "observation_lines", numbered_lines({"late": lines})))
    assert_rows_equal(
        index.read(),
        [(92101, "vegetables", 399_999, 1.0), (92102, "vegetables", 2, 1.0)],
    )
    (ledger_df,) = key_reads
    assert rows_scanned(ledger_df) <= 400_000 / 10
    assert [
        len(spark.read.parquet(str(folder)).head(3))
        for folder in sorted(tmp_path.glob("ledger/*"))
    ] == [3, 2]


def test_apply_raises_when_index_is_not_built(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredPriceIndex(spark, make_inputs(spark, ROWS), str(tmp_path)).apply(
            table(spark, "observation_lines", [])
        )
