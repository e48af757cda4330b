"""Streaming jobs match their SQL definitions regardless of batching, restarts and failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfatlas.catalog import JOBS
from shelfatlas.definitions import get_definition_sql
from shelfatlas.sources.tables import SCHEMAS, resolve_input
from shelfatlas.streaming.workspace import TriggerOptions, Workspace
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_inputs,
    rows_scanned,
    replicate_with_ids,
    write_tables,
)
from tests.worked_example import ROWS

STREAMED_TABLE = {
    "stream_delivery_ingest": "observation_lines",
    "stream_enrich_observations": "observations",
    "stream_price_income_correlation": "observations",
    "stream_weekly_prices": "observations",
    "stream_latest_shelf_price": "observations",
}


def split_into_three_batches(data_dir: str, table_name: str) -> list:
    """Split a table into three batches, shuffling observations and assigning whole delivery files in reverse order."""
    rows = pq.read_table(resolve_input(data_dir, table_name))
    if table_name == "observation_lines":
        file_names = sorted(set(rows["file_name"].to_pylist()), reverse=True)
        return [
            rows.filter(pc.field("file_name").isin(file_names[i::3])) for i in range(3)
        ]
    shuffled_indices = random.Random(15).sample(range(len(rows)), len(rows))
    return [rows.take(shuffled_indices[i::3]) for i in range(3)]


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, odd_sample, tmp_path, monkeypatch, name
):
    table_name = STREAMED_TABLE[name]
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    inputs = {
        **{input_name: resolve_input(odd_sample, input_name) for input_name in SCHEMAS},
        table_name: str(source_dir),
    }
    *initial_batches, late_batch = split_into_three_batches(odd_sample, table_name)
    original_run = Workspace.run

    def run_and_fail(workspace, stream, handle_batch):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up failure")

        original_run(workspace, stream, handle_and_fail)

    def run_job():
        return JOBS[name](
            spark,
            inputs,
            workspace=str(tmp_path / "work"),
            pace=TriggerOptions(files_per_batch=1),
        )

    for batch_index, rows in enumerate(initial_batches):
        pq.write_table(rows, source_dir / f"{batch_index}.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Workspace, "run", run_and_fail)
        run_job()
    pq.write_table(late_batch, source_dir / "late.parquet")
    assert_matches_sql(run_job(), odd_sample, get_definition_sql(name))


def test_ingest_is_idempotent_and_writes_plain_parquet(spark, odd_sample, tmp_path):
    first_run = JOBS["stream_delivery_ingest"](
        spark, odd_sample, workspace=str(tmp_path)
    ).collect()
    assert_rows_equal(
        JOBS["stream_delivery_ingest"](spark, odd_sample, workspace=str(tmp_path)),
        first_run,
    )
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == sum(
        row.n_accepted for row in first_run
    )
    reason_counts = (
        spark.read.parquet(str(tmp_path / "quarantine")).groupBy("reason").count()
    )
    assert_rows_equal(
        reason_counts,
        [
            (reason, sum(row[f"n_{reason}"] for row in first_run))
            for reason in ("shifted", "bad_price")
        ],
    )


def test_late_duplicate_is_dropped_without_full_key_scan(spark, tmp_path, key_reads):
    source_dir = str(tmp_path / "inbox")
    template_df = make_inputs(spark, ROWS)["observations"].filter("obs_id = 0")
    inputs = {**make_inputs(spark, ROWS), "observations": source_dir}
    for ids_expr in ("sequence(0L, 399999)", "array(77L, 400000, 400001)"):
        replicate_with_ids(template_df, ids_expr).write.mode("append").parquet(
            source_dir
        )
        enriched_df = JOBS["stream_enrich_observations"](
            spark, inputs, workspace=str(tmp_path / "work")
        )
    assert enriched_df.count() == 400_002
    (seen_keys_df,) = key_reads
    assert rows_scanned(seen_keys_df) <= 400_000 / 10


def test_delivery_without_header_fails_the_stream(spark, tmp_path):
    inputs = write_tables(tmp_path, {"observation_lines": [("torn.csv", 7, "1,2")]})
    with pytest.raises(
        StreamingQueryException, match="torn.csv arrived without its header"
    ):
        JOBS["stream_delivery_ingest"](spark, inputs)


def test_running_stream_publishes_coefficients_after_every_batch(
    spark, odd_sample, tmp_path
):
    inputs = {
        **{name: resolve_input(odd_sample, name) for name in SCHEMAS},
        "observations": str(tmp_path),
    }
    point_counts = []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_price_income_correlation"],
            spark,
            inputs,
            pace=TriggerOptions(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_index, rows in enumerate(
                split_into_three_batches(odd_sample, "observations")[:2]
            ):
                pq.write_table(rows, tmp_path / "_arriving")
                (tmp_path / "_arriving").rename(tmp_path / f"{batch_index}.parquet")
                while (
                    sum(progress.numInputRows > 0 for progress in query.recentProgress)
                    <= batch_index
                ):
                    query.processAllAvailable()
                point_counts.append(
                    spark.sql("SELECT sum(n_zones) FROM current_correlation").first()[0]
                )
        finally:
            query.stop()
    assert (
        0
        < point_counts[0]
        < point_counts[1]
        == future.result().groupBy().sum("n_zones").first()[0]
    )
