"""Directory operations and atomic publishing on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark ignores files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def absolute_path(self) -> str:
        """Return the absolute path, without a scheme or host."""
        return self._system.makeQualified(self._handle).toUri().getPath()

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        paths = (
            self._paths(self._system.listStatus(self._handle)) if self.exists() else []
        )
        return sorted(
            name
            for path in paths
            if not (name := path.rpartition("/")[2]).startswith(HIDDEN_PREFIXES)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the full paths that match."""
        return self._paths(self._system.globStatus(self._handle))

    def _paths(self, file_statuses) -> list[str]:
        """Return the paths in a listing, fetched from the JVM in one call instead of several per entry."""
        if not file_statuses:
            return []
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(file_statuses)
        return (
            self.spark._jvm.scala.Predef.genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to this directory if the block succeeds.

        Readers never see a partial write, and a failed attempt never blocks a retry.
        Like Spark's streaming checkpoints, this requires a file system with atomic renames.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} exists already.")
        parent = self._system.makeQualified(self._handle).getParent().toString()
        staging_dir = Folder(self.spark, f"{parent}/_attempt-{uuid.uuid4().hex}")
        yield staging_dir.path
        if self.exists() or not self._system.rename(staging_dir._handle, self._handle):
            raise OSError(f"Could not publish {staging_dir.path} as {self.path}.")
