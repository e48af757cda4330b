"""Intermediate steps between the named stages, exposed as jobs for tracing a metric back to its source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.operators import prices, rings, shading
from shelfatlas.operators.cleaning import SHIFTED_PRICE
from shelfatlas.operators.joins import join_lookup, union_with_labels
from shelfatlas.operators.prices import PRICE_GROUP_KEYS, UNIT_COLUMN
from shelfatlas.operators.rings import POLYGON_KEYS, Viewport
from shelfatlas.plans.loading import zone_values
from shelfatlas.plans.maps import CALIFORNIA
from shelfatlas.plans.stages import DEFAULT_STATE, Boundaries, Study
from shelfatlas.sources import income as income_files
from shelfatlas.sources import zones as zone_files
from shelfatlas.sources.delimited import is_header
from shelfatlas.sources.tables import Inputs, load_table

_BUNDLED_COLUMNS = ["obs_id", "zipcode", "spec_uuid", *PRICE_GROUP_KEYS, "price"]


def _flagged_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    markers = {
        "income_lines": income_files.HEADER_MARKER,
        "zone_lines": zone_files.HEADER_MARKER,
    }
    tables = {
        name: load_table(spark, inputs, name).withColumn("header", is_header(text))
        for name, text in markers.items()
    }
    return union_with_labels("source_table", tables)


def header_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the income and zone-list lines dropped as headers, including data lines that contain the header marker."""
    return _flagged_lines(spark, inputs).filter("header").drop("header")


def data_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the non-header income and zone-list lines, preserving duplicates."""
    return _flagged_lines(spark, inputs).filter("NOT header").drop("header")


def state_income_records(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the valid income records for one state."""
    return Study(spark, inputs, state).state_records


def listed_income_records(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the state's valid income records for listed ZIPs, which are exactly those used by the study."""
    study = Study(spark, inputs, state)
    return join_lookup(study.state_records, study.listed_zones, ["zipcode"]).select(
        *study.state_records.columns
    )


def weighted_income_by_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute weighted income per state and ZIP, including unlisted ZIPs. State spellings are not normalized."""
    return Study(spark, inputs).income_by_state


def unshifted_observations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return observations whose unparsed price is neither null nor the marker of a column-shifted row."""
    observations = load_table(spark, inputs, "observations").filter(
        F.col("normalized_price") != SHIFTED_PRICE
    )
    return observations.drop("observed_at", "received_at", "place_id", "place_name")


def located_observations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the priced observations that were assigned a ZIP by text matching."""
    return Study(spark, inputs).located.select(
        "obs_id", "zipcode", "spec_uuid", "spec_product", UNIT_COLUMN, "price"
    )


def observation_bundles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per ZIP-matched observation and matching taxonomy row, keeping null bundles and units."""
    return Study(spark, inputs).bundled.select(*_BUNDLED_COLUMNS)


def prices_beside_means(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join each price to the mean for its bundle and unit, including zero-mean groups that are dropped downstream."""
    located = Study(spark, inputs).located_prices
    means = prices.mean_prices(located.totals)
    joined = join_lookup(
        located.rows, means, PRICE_GROUP_KEYS, counts=prices.totals_to_row_counts(means)
    )
    return joined.select(*_BUNDLED_COLUMNS, "avg_nprice")


def income_pair_sums(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute control totals per ZIP and bundle for the income-price pair export, without materializing the pairs."""
    study = Study(spark, inputs, state)
    income_totals = study.state_records.groupBy("zipcode").agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("sum(returns) AS sum_returns"),
        F.expr("sum(agi * returns) AS sum_agi_x_returns"),
    )
    scaled_exprs = (
        f"n_prices * {column} AS {column}" for column in income_totals.columns[1:]
    )
    return study.price_index.join(income_totals, "zipcode").selectExpr(
        "zipcode", "bundle", *scaled_exprs
    )


def taxonomy_bundles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct bundle labels in the taxonomy, including invalid labels and null."""
    return load_table(spark, inputs, "taxonomy").select("bundle").distinct()


def polygons_in_view(
    spark: SparkSession, inputs: Inputs, viewport: Sequence[float] = CALIFORNIA
) -> DataFrame:
    """Return the name and bounds of each polygon whose bounding box intersects the viewport."""
    bounds = (
        Boundaries(spark, inputs)
        .pieces.groupBy(*POLYGON_KEYS, "name")
        .agg(*rings.outer_ring_bbox_aggregates())
    )
    return bounds.filter(Viewport(*viewport).touches_bounds())


def polygon_shades(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the value and shade of every named polygon, without geometry, for recolouring an existing map."""
    names = Boundaries(spark, inputs).names.withColumnRenamed("name", "zipcode")
    return shading.shade_by_value(names, zone_values(spark, inputs)).select(
        *names.columns, "zone_value", "shade"
    )


def largest_zone_value(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the maximum zone value, which maps to the darkest shade at the top of the colour bar."""
    return zone_values(spark, inputs).agg(F.max("zone_value").alias("max_value"))
