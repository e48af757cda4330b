"""Streaming reads of input tables, and the workspace that stores a streaming job's checkpoint and tables."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfatlas.sources.tables import SCHEMAS, Inputs, resolve_input
from shelfatlas.storage.folders import Folder
from shelfatlas.storage.scratch import scratch_path


class TriggerOptions(NamedTuple):
    """Trigger settings for a stream. The default processes all available data in one micro-batch and then stops."""

    files_per_batch: int | None = None
    # Processing-time interval, such as "1 minute". If set, the query polls for new files until it is stopped.
    interval: str | None = None


class Workspace:
    """A streaming job's directory. Its ``progress`` checkpoint and its tables must be kept or deleted together."""

    def __init__(self, spark: SparkSession, path: str | None, pace: TriggerOptions):
        self._spark = spark
        self._folder = Folder(spark, path or scratch_path(spark, "stream"))
        self._pace = TriggerOptions(*pace)

    def __truediv__(self, name: str) -> Folder:
        return self._folder / name

    def read(self, inputs: Inputs, table_name: str) -> DataFrame:
        """Read a table's Parquet files as a stream. ``inputs`` may also supply any streaming DataFrame."""
        source = resolve_input(inputs, table_name)
        if isinstance(source, DataFrame):
            return source
        reader = self._spark.readStream.schema(SCHEMAS[table_name])
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        if Folder(self._spark, source).is_file():
            # The file source requires a directory or a glob, so use a glob that matches only this file.
            source = re.sub(r"[^/]+$", r"{\g<0>}", source)
        return reader.parquet(source)

    def run(
        self, stream: DataFrame, handle_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its ID to ``handle_batch``, which must tolerate a replay of the last batch."""
        interval = self._pace.interval
        writer = stream.writeStream.foreachBatch(handle_batch).option(
            "checkpointLocation", (self / "progress").path
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer.start().awaitTermination()
