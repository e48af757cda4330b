"""Readers for raw text and CSV input files.

A path may be a file, a directory or a glob. File names are relative to that directory, or to the last directory
before the glob. Spark part files in a ``file_name=<name>`` partition are read as a single file with that name.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, takewhile
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfatlas.operators.joins import Lookup
from shelfatlas.sources.delimited import parse_named_fields
from shelfatlas.sources.deliveries import with_types
from shelfatlas.sources.sinks import CSV_DIALECT, UNUSED_NULL_MARKER
from shelfatlas.sources.tables import OBSERVATION_COLUMNS
from shelfatlas.storage.folders import HIDDEN_PREFIXES, Folder
from shelfatlas.storage.scratch import store

# A map sheet consists of two files: <stem>a.dat holds the polygon names and <stem>.dat holds the geometries.
_NAMES_SUFFIX = "a.dat"
_RINGS_SUFFIX = ".dat"

# Hidden files that contain no data: commit markers, checksums and Finder metadata.
_MARKER_FILES = re.compile(r"_SUCCESS|_(started|committed)_.*|\..*\.crc|\.DS_Store")


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file URI, input split offset, and a counter that is consecutive within the split."""
    _check_no_hidden_files(Folder(spark, path))
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("counter"),
        F.col("value").alias("line"),
    )


def _check_no_hidden_files(source: Folder) -> None:
    """Raise if the source contains hidden data files, which Spark would silently skip."""
    paths_by_depth = (
        Folder(source.spark, source.path + "/*" * depth).matches() for depth in count()
    )
    for paths in takewhile(bool, paths_by_depth):
        for path in paths:
            name = path.rpartition("/")[2]
            is_skipped = name.startswith(
                HIDDEN_PREFIXES
            ) and not _MARKER_FILES.fullmatch(name)
            if is_skipped and Folder(source.spark, path).n_bytes():
                raise ValueError(
                    f"Spark cannot read {path}, as its name starts with '{name[0]}'; rename or move it."
                )


def _file_name(spark: SparkSession, path: str) -> Column:
    """Derive the ``file_name`` column from ``uri``."""
    literal_prefix = re.split(r"[*?\[{]", path)[0]
    is_directory = literal_prefix == path and not Folder(spark, path).is_file()
    root = (
        Folder(spark, path if is_directory else dirname(literal_prefix) or ".")
        .absolute_path()
        .rstrip("/")
    )
    relative_path = F.substr(
        _percent_decode(F.regexp_replace("uri", "^[^:/]+:(//[^/]*)?", "")),
        F.lit(len(root) + 2),
    )
    partition_value = F.regexp_extract(
        relative_path, r"\Afile_name=([^/]+)/part-[^/]+\z", 1
    )
    return (
        F.when(partition_value != "", _percent_decode(partition_value))
        .otherwise(relative_path)
        .alias("file_name")
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single ``line`` column, for formats that need neither file names nor line numbers."""
    return _scan_lines(spark, path).select("line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)``.

    A large file is read by many tasks. Each numbers its own split, and offsets come from cumulative row counts.
    """
    lines = store(_scan_lines(spark, path))
    split_keys = ["uri", "split"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.min("counter").alias("first"), F.count("*").alias("n_rows")
    )
    cumulative_lines = F.sum("n_rows").over(
        Window.partitionBy("file_name").orderBy(F.length("uri"), *split_keys)
    )
    line_offset = cumulative_lines - F.col("n_rows") - F.col("first")
    offsets = Lookup(
        split_stats.select("*", _file_name(spark, path)).withColumn(
            "shift", line_offset
        ),
        split_keys,
    )
    return offsets.join(lines, counts=offsets.rows).selectExpr(
        "file_name", "counter + shift AS line_no", "line"
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the requested columns from CSV files as strings. Empty fields are null.

    Each file or part file is parsed with its own header, whereas Spark's CSV reader applies one column order to
    all. Each line is one record, so large files are splittable and an unbalanced quote affects only its own record.
    """
    lines = _scan_lines(spark, path).withColumnRenamed("uri", "file_name")
    headers = (
        lines.filter("split = 0")
        .groupBy("file_name")
        .agg(F.min_by("line", "counter").alias("header"))
    )
    return parse_named_fields(lines.select("file_name", "line"), headers, columns).drop(
        "file_name"
    )


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed CSV table as strings. Unquoted empty fields are null, and quoted fields may span lines.

    The read fails if the files have mismatched headers.
    """
    _check_no_hidden_files(Folder(spark, path))
    reader = spark.read.options(**CSV_DIALECT)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, nullValue=UNUSED_NULL_MARKER
    )


def read_boundary_files(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read map sheets into the ``boundary_name_lines`` and ``boundary_ring_lines`` inputs.

    A file's name alone is ambiguous, because a stem may itself end in "a". Only complete file pairs are included.
    """
    lines = read_lines(spark, path)

    def extract_stem(suffix: str) -> Column:
        name = F.col("file_name")
        return F.when(
            name.endswith(suffix), F.left(name, F.length(name) - len(suffix))
        ).alias("stem")

    files = lines.filter("line_no = 0")
    sheets = Lookup(
        files.select(extract_stem(_NAMES_SUFFIX)).join(
            files.select(extract_stem(_RINGS_SUFFIX)), "stem"
        ),
        ["stem"],
    )
    return {
        table: sheets.join(
            lines.select(extract_stem(suffix), "line_no", "line"), "left_semi"
        )
        for table, suffix in [
            ("boundary_name_lines", _NAMES_SUFFIX),
            ("boundary_ring_lines", _RINGS_SUFFIX),
        ]
    }


class RawFiles(Mapping):
    """Job inputs backed by raw files. Each table is loaded lazily on first access.

    ``observations`` and ``taxonomy`` are paths to CSV files with headers; ``zones``, ``income``, ``values`` and
    ``boundaries`` to text files; and ``gazetteer`` to a Parquet table. Pass the ones the job needs.

    With ``staged``, files are materialized in scratch tables so their lines are numbered and parsed only once.
    Disable it for jobs, such as the study, that read each input once and do not need line numbers.
    """

    # Maps each table to the keyword argument that supplies its path.
    SOURCES = {
        "observations": "observations",
        "observation_lines": "observations",
        "taxonomy": "taxonomy",
        "zone_lines": "zones",
        "income_lines": "income",
        "gazetteer": "gazetteer",
        "zone_value_lines": "values",
        "boundary_name_lines": "boundaries",
        "boundary_ring_lines": "boundaries",
    }

    def __init__(self, spark: SparkSession, staged: bool = True, **paths: str | None):
        if unknown := paths.keys() - self.SOURCES.values():
            raise TypeError(f"Unknown inputs: {sorted(unknown)}.")
        self._spark, self._staged = spark, staged
        self._paths = {
            table: str(paths[source])
            for table, source in self.SOURCES.items()
            if paths.get(source)
        }
        self._opened: dict[str, DataFrame | str] = {}

    def __getitem__(self, table: str) -> DataFrame | str:
        if table not in self._opened:
            self._opened |= self._open(table, self._paths[table])
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._paths)

    def __len__(self) -> int:
        return len(self._paths)

    def _open(self, table: str, path: str) -> dict[str, DataFrame | str]:
        match table:
            case "observations":
                records = with_types(
                    read_csv(self._spark, path, list(OBSERVATION_COLUMNS))
                )
                return {table: store(records) if self._staged else records}
            case "taxonomy":
                return {table: read_csv_table(self._spark, path)}
            case "gazetteer":
                return {table: path}
            case "boundary_name_lines" | "boundary_ring_lines":
                return read_boundary_files(self._spark, path)
            case "zone_lines" | "income_lines" if not self._staged:
                return {table: read_text(self._spark, path)}
        return {table: read_lines(self._spark, path)}
