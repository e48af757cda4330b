"""Single-writer Parquet tables with exactly-once batch writes.

Each batch is committed atomically as a directory. After a failure, a stream replays its last batch with the same
batch ID; the write is skipped if that batch is already committed. Nothing is overwritten or deleted.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfatlas.storage.folders import Folder

# Approximate maximum number of range predicates in a key lookup.
_KEY_RANGES = 128


class _BatchTable:
    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def _write(self, name: str, df: DataFrame) -> None:
        with (self.folder / name).publishing() as path:
            df.to(self.schema).write.parquet(path)

    def _read(self, names: list[str]) -> DataFrame:
        spark = self.folder.spark
        if not names:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(
            *(f"{self.folder.path}/{name}" for name in names)
        )


class AppendTable(_BatchTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        if not (self.folder / self._name(batch_id)).exists():
            self._write(self._name(batch_id), df)

    def read(self, first_batch: int = 0) -> DataFrame:
        """Read all batches from ``first_batch`` onward."""
        return self._read(
            [name for name in self.folder.names() if name >= self._name(first_batch)]
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest batch."""
        return self._read(self.folder.names()[-1:])

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"batch={batch_id:010d}"


class _BatchRange(NamedTuple):
    """The batches from ``first`` to ``last`` inclusive, compacted into one directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:010d}-{self.last:010d}"


class MergeTable(_BatchTable):
    """A table with one row per key, into which each batch is upserted. Query it through :meth:`read`.

    ``merge_fn`` reduces rows to one per key and must be associative and commutative. Directories are compacted
    once the newer ones total half the size of an older one. A small batch therefore does not rewrite a large
    directory, and both read and write amplification grow logarithmically with the table's size.

    If ``sorted_by`` names an integer key, rows are stored sorted by that key to support :meth:`read_keys`.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        sorted_by: str | None = None,
    ):
        super().__init__(folder, schema)
        self._merge = merge_fn
        self._sorted_by = sorted_by

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if no batch has been committed."""
        return max(
            (batch_range.last + 1 for batch_range in self._live_spans()), default=0
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        if batch_id < self.next_batch():
            return
        to_compact = self._due_for_compaction()
        merged = self._merge(
            df.to(self.schema).union(
                self._read([batch_range.name for batch_range in to_compact])
            )
        )
        merged_range = _BatchRange(
            to_compact[0].first if to_compact else batch_id, batch_id
        )
        self._write(
            merged_range.name,
            merged.orderBy(self._sorted_by) if self._sorted_by else merged,
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. ``where`` filters stored rows before the merge, so it is pushed down to the file scan."""
        names = [batch_range.name for batch_range in self._live_spans()]
        df = self._read(names) if where is None else self._read(names).filter(where)
        return self._merge(df).to(self.schema) if len(names) > 1 else df

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows with the given keys, possibly including keys between them. ``keys`` is evaluated twice.

        The keys are covered by a bounded number of tight ranges, enabling data skipping via Parquet statistics.
        """
        key = self._sorted_by
        min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return self._read([])
        bucket = F.expr(f"`{key}` div {(max_key - min_key) // _KEY_RANGES + 1}L")
        ranges = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return self.read(
            F.expr(
                " OR ".join(
                    f"(`{key}` >= {lower}L AND `{key}` <= {upper}L)"
                    for _, lower, upper in ranges
                )
            )
        )

    def superseded(self) -> list[str]:
        """Return the paths of directories superseded by compaction, which a retention job may delete."""
        active_names = {batch_range.name for batch_range in self._live_spans()}
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if name not in active_names
        ]

    def _due_for_compaction(self) -> list[_BatchRange]:
        """Return the latest batch ranges if there are several and none exceeds twice the total size of newer ones."""
        candidates, total_bytes = [], 0
        for batch_range in reversed(self._live_spans()):
            size = (self.folder / batch_range.name).n_bytes()
            if candidates and size > 2 * total_bytes:
                break
            candidates = [batch_range, *candidates]
            total_bytes = total_bytes + size
        return candidates if len(candidates) > 1 else []

    def _live_spans(self) -> list[_BatchRange]:
        """Return the batch ranges that make up the current table, oldest first."""
        batch_ranges = (
            _BatchRange(*map(int, name.split("-")[1:])) for name in self.folder.names()
        )
        active_ranges: list[_BatchRange] = []
        for batch_range in sorted(
            batch_ranges, key=lambda batch_range: batch_range.last
        ):
            active_ranges = [
                earlier for earlier in active_ranges if earlier.last < batch_range.first
            ] + [batch_range]
        return active_ranges
