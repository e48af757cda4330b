"""Input tables and their explicit schemas. Schema inference is never used."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

# Job inputs: a directory of <table>.parquet, or a mapping from table name to Parquet path or DataFrame.
Inputs = str | PathLike | Mapping[str, str | DataFrame]

OBSERVATION_COLUMNS = {
    "obs_id": "bigint",
    "observed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "place_id": "bigint",
    "place_name": "string",
    "loc_lat": "string",
    "loc_long": "string",
    "size": "string",
    "size_units": "string",
    "normalized_price": "string",
    "normalized_size_units": "string",
    "spec_uuid": "string",
    "spec_product": "string",
}

_FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
_SHEET_LINES_SCHEMA = "stem string, line_no bigint, line string"

SCHEMAS = {
    "observations": ", ".join(
        f"{name} {data_type}" for name, data_type in OBSERVATION_COLUMNS.items()
    ),
    "taxonomy": "uuid string, product string, bundle string",
    "gazetteer": "zipcode string, city string, state string, latitude double, longitude double",
    "observation_lines": _FILE_LINES_SCHEMA,
    "zone_lines": _FILE_LINES_SCHEMA,
    "income_lines": _FILE_LINES_SCHEMA,
    "zone_value_lines": _FILE_LINES_SCHEMA,
    "boundary_name_lines": _SHEET_LINES_SCHEMA,
    "boundary_ring_lines": _SHEET_LINES_SCHEMA,
}


def resolve_input(inputs: Inputs, table: str) -> str | DataFrame:
    """Resolve a table name to its path or DataFrame in ``inputs``."""
    if not isinstance(inputs, Mapping):
        return f"{inputs}/{table}.parquet"
    if table not in inputs:
        raise ValueError(
            f"This job needs the input '{table}'; it was given {sorted(inputs)}."
        )
    return inputs[table]


def load_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Load an input table as a DataFrame."""
    source = resolve_input(inputs, table)
    return (
        source
        if isinstance(source, DataFrame)
        else spark.read.schema(SCHEMAS[table]).parquet(source)
    )
