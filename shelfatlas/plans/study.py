"""Core study jobs: correlate prices with income across ZIP codes for each food bundle."""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.operators import prices
from shelfatlas.operators.correlation import correlate, count_signs
from shelfatlas.operators.ordering import with_cumulative_counts
from shelfatlas.operators.prices import UNIT_COLUMN
from shelfatlas.plans.loading import clean_observations, observation_csv_load
from shelfatlas.plans.stages import DEFAULT_STATE, Study
from shelfatlas.sources.files import RawFiles
from shelfatlas.sources.sinks import publish_view, save_csv, save_table
from shelfatlas.sources.tables import Inputs

_POINT_COLUMNS = ["zipcode", "weighted_agi", "food_metric"]
_FINAL_TABLE_COLUMNS = ["zipcode", "bundle", "weighted_agi", "food_metric"]
_ASSIGNED_COLUMNS = [
    "obs_id",
    "loc_lat",
    "loc_long",
    "spec_uuid",
    UNIT_COLUMN,
    "price",
    "zipcode",
]
_RELATIVE_PRICE_COLUMNS = [
    "obs_id",
    "zipcode",
    "spec_uuid",
    "bundle",
    UNIT_COLUMN,
    "price",
    "avg_nprice",
    "demeaned_price",
]
_PAIR_COLUMNS = [
    "obs_id",
    "zipcode",
    "bundle",
    "returns",
    "agi",
    "agi_x_returns",
    "demeaned_price",
]

# Tables available to SQL queries: the study's stages, plus source and intermediate tables.
_STAGE_TABLES: dict[str, Callable[[Study], DataFrame]] = {
    "income_records": lambda study: study.income_records,
    "zone_centroids": lambda study: study.centroids,
    "clean_observations": lambda study: clean_observations(study.spark, study.inputs),
    "assign_zone": lambda study: study.assigned.select(*_ASSIGNED_COLUMNS),
    "bundle_unit_mean_price": lambda study: prices.mean_prices(study.totals),
    "relative_prices": lambda study: study.relative_prices.select(
        *_RELATIVE_PRICE_COLUMNS
    ),
    "zone_weighted_income": lambda study: study.zone_income,
    "zone_price_index": lambda study: study.price_index,
    "zone_bundle_table": lambda study: study.points.select(*_FINAL_TABLE_COLUMNS),
}
_TABLES = _STAGE_TABLES | {
    "taxonomy": lambda study: study.table("taxonomy"),
    "observation_csv_load": lambda study: observation_csv_load(
        study.spark, study.inputs
    ),
    "bundled_observations": lambda study: study.bundled.select(
        *_ASSIGNED_COLUMNS, "bundle"
    ),
    "income_price_pairs": lambda study: study.income_price_pairs.select(*_PAIR_COLUMNS),
    "observations": lambda study: study.table("observations"),
}


def price_income_correlation(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    output: str | None = None,
) -> DataFrame:
    """Run the full study, write each bundle's coefficient to ``output`` as CSV and return the saved rows.

    Each bundle has one data point (weighted income, food metric) per listed ZIP in the state.
    """
    return save_csv(correlate(Study(spark, inputs, state).points), output)


def correlation_from_files(
    spark: SparkSession,
    *,
    observations: str,
    taxonomy: str,
    zones: str,
    income: str,
    gazetteer: str,
    state: str = DEFAULT_STATE,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`price_income_correlation` directly on the raw input files.

    ``observations`` and ``taxonomy`` are paths to CSV files with headers, ``zones`` and ``income`` to text files,
    and ``gazetteer`` to a Parquet table.
    """
    paths = {
        "observations": observations,
        "taxonomy": taxonomy,
        "zones": zones,
        "income": income,
    }
    return price_income_correlation(
        spark,
        RawFiles(spark, staged=False, gazetteer=gazetteer, **paths),
        state,
        output,
    )


def correlation_signs(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Count the bundles whose price-income correlation is negative, positive or neither."""
    return count_signs(correlate(Study(spark, inputs, state).points))


def zone_bundle_table(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Publish the final table of weighted income and food metric per ZIP and bundle as ``zone_bundle_table``."""
    return publish_view(
        Study(spark, inputs, state).points.select(*_FINAL_TABLE_COLUMNS),
        "zone_bundle_table",
    )


def sorted_bundle_table(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    output: str | None = None,
) -> DataFrame:
    """Write the final table sorted by bundle and ZIP to enable data skipping when filtering by bundle.

    The table is published as ``sorted_bundle_table``, with each ZIP's metrics nested in the ``zone`` struct. The
    returned rows are read from that view with the struct flattened.
    """
    points = Study(spark, inputs, state).points.select(*_FINAL_TABLE_COLUMNS)
    nested = with_cumulative_counts(points, [], ["bundle", "zipcode"]).select(
        F.expr("n_before + 1 AS sort_position"),
        "bundle",
        F.struct(*_POINT_COLUMNS).alias("zone"),
    )
    table = publish_view(
        save_table(nested.orderBy("sort_position"), output), "sorted_bundle_table"
    )
    return table.select("sort_position", "bundle", "zone.*")


def bundle_scatter_points(
    spark: SparkSession,
    inputs: Inputs,
    bundle: str = "vegetables",
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Return one bundle's scatter plot points, with ZIP as the label, income as x and the food metric as y."""
    return Study(spark, inputs, state, only_bundle=bundle).points.select(
        *_POINT_COLUMNS
    )


def bundle_catalog(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """List every bundle label, valid or not, with its product and ZIP counts and whether it appears in the result."""
    study = Study(spark, inputs, state)
    labelled_products = study.table("taxonomy").filter("bundle IS NOT NULL")
    product_counts = labelled_products.groupBy("bundle").agg(
        F.count_distinct("uuid").alias("n_products")
    )
    return product_counts.join(
        study.points.groupBy("bundle").count(), "bundle", "left"
    ).selectExpr(
        "bundle",
        "n_products",
        "coalesce(count, 0) AS n_zones",
        "count IS NOT NULL AS in_result",
    )


def assign_zone(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each priced observation the lowest ZIP whose rounded centroid is a substring of its coordinates, or null."""
    return Study(spark, inputs).assigned.select(*_ASSIGNED_COLUMNS)


def bundle_unit_mean_price(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the count and mean of ZIP-matched prices per bundle and unit."""
    study = Study(spark, inputs)
    return prices.mean_prices(study.totals_of(study.priced))


def relative_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Divide each ZIP-matched price by the mean for its bundle and unit, making prices comparable across units."""
    return Study(spark, inputs).relative_prices.select(*_RELATIVE_PRICE_COLUMNS)


def zone_weighted_income(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute adjusted gross income per listed ZIP in the state, weighted by the number of tax returns."""
    return Study(spark, inputs, state).zone_income


def zone_price_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the food metric (mean relative price) per ZIP and bundle, including ZIPs without income data."""
    return Study(spark, inputs).price_index


def income_price_pairs(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Join every income record to every relative price in the same ZIP, for record-level exports."""
    return Study(spark, inputs, state).income_price_pairs.select(*_PAIR_COLUMNS)


def _publish_tables(study: Study, table_names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: publish_view(_TABLES[name](study), name) for name in table_names}


def named_stage_tables(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Publish the study's nine stages as views named after their jobs and return their row counts."""
    tables = _publish_tables(Study(spark, inputs, state), _STAGE_TABLES)
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def bundle_trace(
    spark: SparkSession,
    inputs: Inputs,
    bundle: str = "vegetables",
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Publish thirteen study tables and count the total rows, distinct ZIPs and rows for ``bundle`` in each.

    The tables are the nine stages, ``taxonomy``, ``observation_csv_load``, ``bundled_observations`` and
    ``income_price_pairs``. A count is null if the table lacks the required column.
    """
    metrics = {
        "n_zones": ("zipcode", F.count_distinct("zipcode")),
        "n_bundle_rows": ("bundle", F.count_if(F.col("bundle") == bundle)),
    }

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        counts = {
            alias: expr if column in df.columns else F.lit(None)
            for alias, (column, expr) in metrics.items()
        }
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            *(expr.cast("bigint").alias(alias) for alias, expr in counts.items()),
        )

    tables = _publish_tables(
        Study(spark, inputs, state),
        (name for name in _TABLES if name != "observations"),
    )
    return reduce(DataFrame.union, map(profile_table, tables, tables.values()))


def query_stages(
    spark: SparkSession,
    inputs: Inputs,
    sql: str,
    args: Mapping[str, object] | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Run a SQL query over ``observations`` and the :func:`bundle_trace` tables, building only those it references.

    ``args`` binds the query's ``:name`` parameters.
    """
    tokens = set(re.findall(r"\w+", f"{sql} {args}".lower()))
    _publish_tables(Study(spark, inputs, state), tokens & _TABLES.keys())
    return spark.sql(sql, args=dict(args or {}))


def bundle_drill_down(
    spark: SparkSession,
    inputs: Inputs,
    bundle: str = "vegetables",
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Query the stage tables for one bundle's data points, with their centroids and underlying record counts."""
    sql = """
        SELECT zipcode, latitude, longitude, n_records, weighted_agi, n_prices, food_metric
        FROM zone_price_index JOIN zone_weighted_income USING (zipcode) JOIN zone_centroids USING (zipcode)
        WHERE bundle = :bundle"""
    return query_stages(spark, inputs, sql, {"bundle": bundle}, state)
