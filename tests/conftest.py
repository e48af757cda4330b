"""Shared pytest fixtures for the Spark session and sample datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfatlas.session import build_session
from shelfatlas.settings import BLOCK_LINES, BROADCAST_BYTES, TASK_ROWS
from shelfatlas.storage.batch_tables import MergeTable
from tests.helpers import settings, write_tables
from tests.odd_rows import EDGE_CASE_ROWS

# The tests run many short queries, which finish before the JVM's optimising JIT compiler would pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_sample(small_sample, tmp_path_factory) -> str:
    """Return the path to a copy of the small sample with hand-written edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, on_top_of=small_sample
    )


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable broadcast joins so that every join runs as if both sides were large."""
    with settings(
        spark, {BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def key_reads(monkeypatch) -> list[DataFrame]:
    """Record the DataFrame returned by each ``MergeTable.read_keys`` call."""
    results = []
    original_read_keys = MergeTable.read_keys

    def spy_read_keys(table: MergeTable, keys: DataFrame) -> DataFrame:
        results.append(original_read_keys(table, keys))
        return results[-1]

    monkeypatch.setattr(MergeTable, "read_keys", spy_read_keys)
    return results


@pytest.fixture(params=["whole", "split"])
def any_split(request, spark) -> Iterator[None]:
    """Run the test with default limits, then with low limits that split sheets, rings and graphs across tasks."""
    with settings(
        spark,
        {BLOCK_LINES.key: 3, TASK_ROWS.key: 24} if request.param == "split" else {},
    ):
        yield
