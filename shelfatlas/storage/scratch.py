"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR, None) or _local_scratch_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _local_scratch_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfatlas-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that multiple downstream steps can reuse it without recomputation."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table.

    This has more setup overhead than :func:`checkpoint`, but is faster to read for large data and resets the size
    estimate. Iterative jobs need that: a checkpoint inherits its plan's estimate, which each join squares.
    """
    return _ScratchTable(df, "table").rows


class _ScratchTable:
    """A DataFrame written to a new scratch directory. The table can only delete the directory it created."""

    def __init__(self, df: DataFrame, prefix: str):
        self._spark = df.sparkSession
        self._path = scratch_path(self._spark, prefix)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)
        if cleanup := _cleanup.get():
            cleanup.callback(self.remove)

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete scratch tables created in the block. Use :func:`checkpoint` for results needed afterward."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on the returned DataFrame computes without an extra pass."""
    metrics = Observation()
    return (
        df.observe(
            metrics, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        ),
        metrics,
    )


def store_with_metrics(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` with :func:`store`, and return it with the aggregate metrics."""
    df, metrics = observe_metrics(df, **aggregates)
    return store(df), metrics.get


class IterationTable:
    """A scratch table rewritten on each iteration of a loop. Only the latest version is retained and readable."""

    def __init__(self):
        self._latest: _ScratchTable | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as :func:`store` does, then delete this table's previous version."""
        previous, self._latest = self._latest, _ScratchTable(df, "loop")
        if previous:
            previous.remove()
        return self._latest.rows

    def replace_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Call :meth:`replace`, and return the new version with the aggregate metrics."""
        df, metrics = observe_metrics(df, **aggregates)
        return self.replace(df), metrics.get
