"""Assertion helpers and test data builders."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfatlas.sources.tables import OBSERVATION_COLUMNS, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows Spark reads from files to compute ``df``, after statistics-based data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
    scans = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def rows_per_task(df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def _to_nested_tuples(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple):
    """Sort by the exact-valued columns first, so that floating-point error cannot misalign the compared rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return type(a) is type(b) and a == b


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            map(
                _to_nested_tuples,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _is_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, expected {len(expected)}: {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run in DuckDB over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    scalar_types = [
        [dtype for dtype in table.schema.types if not dtype.num_fields]
        for table in (actual, expected)
    ]
    assert scalar_types[0] == scalar_types[1]
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[name], rows)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows with a flat schema."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(
    output_dir: Path,
    rows_by_table: Mapping[str, Iterable[tuple]],
    on_top_of: str | None = None,
) -> str:
    """Write all input tables as Parquet, prepending the rows from the ``on_top_of`` directory if it is given."""
    for name, schema in SCHEMAS.items():
        data = arrow_table(schema, rows_by_table.get(name, []))
        if on_top_of:
            data = pa.concat_tables(
                [pq.read_table(f"{on_top_of}/{name}.parquet", schema=data.schema), data]
            )
        pq.write_table(data, output_dir / f"{name}.parquet")
    return str(output_dir)


def numbered_lines(files: Mapping[str, Iterable[str]]) -> list[tuple[str, int, str]]:
    """Convert each file's lines to ``(name, line_no, line)`` rows for a line table."""
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def make_observation(obs_id: int, **values) -> tuple:
    """Build a row of the observations table. Unspecified columns are null."""
    assert values.keys() <= OBSERVATION_COLUMNS.keys()
    return tuple({"obs_id": obs_id, **values}.get(name) for name in OBSERVATION_COLUMNS)


def replicate_with_ids(observations: DataFrame, ids_expr: str) -> DataFrame:
    """Replicate each observation once per ID in the SQL array expression ``ids_expr``."""
    return observations.selectExpr(
        f"explode({ids_expr}) AS obs_id", "* EXCEPT (obs_id)"
    )


def make_sheet(stem: str, polygons: Iterable[tuple]) -> dict[str, list[tuple]]:
    """Build rows for both boundary tables from ``(name, outer ring, hole, ...)`` polygons, with IDs starting at 1."""
    name_lines, ring_lines = [], []
    for polygon_id, (name, *rings) in enumerate(polygons, start=1):
        name_lines += [str(polygon_id), "", f'"{name}"', "", "", ""]
        for ring_no, ring in enumerate(rings):
            ring_lines += [
                "-99999" if ring_no else f"{polygon_id} 0 0",
                *(f"{lon} {lat}" for lon, lat in ring),
                "END",
            ]
    return {
        "boundary_name_lines": numbered_lines({stem: name_lines}),
        "boundary_ring_lines": numbered_lines({stem: ring_lines}),
    }


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return a closed rectangular ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_inputs(
    spark: SparkSession, rows_by_table: Mapping[str, Iterable[tuple]]
) -> dict[str, DataFrame]:
    return {name: table(spark, name, rows) for name, rows in rows_by_table.items()}


def make_points(
    spark: SparkSession, bundles: Mapping[str, tuple[Iterable, Iterable]]
) -> DataFrame:
    """Create data points from each bundle's ``(incomes, food metrics)`` series, with ZIPs numbered from 0."""
    rows = [
        (name, zipcode, float(x), float(y))
        for name, series in bundles.items()
        for zipcode, (x, y) in enumerate(zip(*series))
    ]
    return make_df(
        spark,
        "bundle string, zipcode bigint, weighted_agi double, food_metric double",
        rows,
    )
