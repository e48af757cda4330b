"""Tests for scratch space, atomic publishing and incremental batch tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.storage.batch_tables import AppendTable, MergeTable
from shelfatlas.storage.folders import Folder
from shelfatlas.storage.scratch import (
    IterationTable,
    checkpoint,
    scratch_root,
    store,
    temporary_tables,
)
from tests.helpers import assert_rows_equal, make_df


def mock_session(master: str, conf: dict) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_requires_configured_checkpoint_dir_on_cluster():
    cluster_session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    scratch_root(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(mock_session("yarn", {}))


def test_scratch_root_needs_no_config_in_local_mode(spark):
    local_session = mock_session("local[2]", {})
    scratch_root(local_session)
    (checkpoint_dir,) = local_session.sparkContext.setCheckpointDir.call_args.args
    assert checkpoint_dir.startswith("file:") and Folder(spark, checkpoint_dir).exists()


def test_publishing_is_atomic_and_rejects_overwrite(spark, tmp_path):
    folder = Folder(spark, tmp_path) / "result"
    with pytest.raises(RuntimeError), folder.publishing() as path:
        spark.range(5).write.parquet(path)
        raise RuntimeError("made-up failure")
    assert Folder(spark, tmp_path).names() == []

    with folder.publishing() as path:
        spark.range(2).write.parquet(path)
    assert spark.read.parquet(folder.path).count() == 2
    with pytest.raises(FileExistsError), folder.publishing():
        pass


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), "id bigint")
    assert_rows_equal(table.read(), [])
    for batch_id in (9, 9, 10):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows_equal(table.read(), [(9,), (10,)])
    assert_rows_equal(table.read_latest(), [(10,)])


def test_upsert_is_idempotent_per_batch_and_compacts_folders(spark, tmp_path):
    schema = "key string, n bigint"
    table = MergeTable(
        Folder(spark, tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 6, 6):
        table.upsert(
            batch_id,
            make_df(
                spark, schema, [("all", 1), ("all", 1), (str(batch_id % 2), batch_id)]
            ),
        )
    assert_rows_equal(table.read(), [("all", 14), ("0", 12), ("1", 9)])
    active_folders = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert len(active_folders) <= 3
    assert len(table.superseded()) == 7 - len(
        active_folders
    ) and active_folders.isdisjoint(table.superseded())


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, tmp_path):
    table = MergeTable(
        Folder(spark, tmp_path), "id bigint", DataFrame.distinct, sorted_by="id"
    )
    table.upsert(0, spark.range(200_000))
    for batch_id, key in enumerate([-(2**63), 2**63 - 1, -7, -7], start=1):
        table.upsert(batch_id, make_df(spark, "id bigint", [(key,)]))
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert "batches-0000000000-0000000000" in folders and len(folders) <= 3

    keys = [(-(2**63),), (-7,), (2**63 - 1,)]
    assert_rows_equal(table.read_keys(make_df(spark, "id bigint", keys)), keys)
    assert_rows_equal(table.read_keys(spark.range(0)), [])


def test_iteration_table_retains_only_latest_version(spark):
    def list_iteration_tables() -> set[str]:
        return {
            name
            for name in Folder(spark, scratch_root(spark)).names()
            if name.startswith("loop")
        }

    initial_tables = list_iteration_tables()
    table = IterationTable()
    df = spark.range(1)
    for _ in range(4):
        df = table.replace(df.selectExpr("id + 1 AS id"))
    assert_rows_equal(df, [(4,)])
    assert (
        initial_tables < list_iteration_tables()
        and len(list_iteration_tables() - initial_tables) == 1
    )


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    existing_df = store(spark.range(3))
    with temporary_tables():
        temp_df = store(existing_df.selectExpr("2 * id AS id"))
        checkpointed_df = checkpoint(temp_df)
    assert not any(Folder(spark, file).exists() for file in temp_df.inputFiles())
    assert_rows_equal(
        checkpointed_df.union(existing_df).union(store(spark.range(1))),
        [(n,) for n in (0, 2, 4, 0, 1, 2, 0)],
    )
