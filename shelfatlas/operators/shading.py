"""Choropleth shading. A shade is a value divided by the maximum over all values, drawn or not; null if that is zero."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.joins import Lookup


def shade_by_value(polygons: DataFrame, zone_values: DataFrame) -> DataFrame:
    """Add ``zone_value`` (0 if missing) and its ``shade`` to each polygon, joining on ``zipcode``."""
    lookup = Lookup(zone_values.select("zipcode", "zone_value"), ["zipcode"])
    max_value = lookup.rows.agg(F.max("zone_value")).scalar()
    joined_df = lookup.join(polygons, "left").fillna(0.0, ["zone_value"])
    return joined_df.withColumn("shade", F.try_divide("zone_value", max_value))


def shade_by_bundle(
    polygons: DataFrame, metrics: DataFrame, shade_columns: Mapping[str, str]
) -> DataFrame:
    """Return every polygon once per bundle in ``metrics``, with its ZIP's metrics (0 if missing) and their shades.

    ``shade_columns`` maps each metric column to the name of its shade column.
    """
    lookup = Lookup(
        metrics.select("bundle", "zipcode", *shade_columns), ["bundle", "zipcode"]
    )
    maxima = lookup.rows.groupBy("bundle").agg(
        *(F.max(metric).alias(f"max_{metric}") for metric in shade_columns)
    )
    # There is one legend per bundle label, so the array size is bounded by the taxonomy.
    legends = maxima.agg(F.collect_list(F.struct("*"))).scalar()
    layers = polygons.withColumn("legends", legends).select(
        *polygons.columns, F.inline("legends")
    )
    joined_df = lookup.join(layers, "left").fillna(0.0, list(shade_columns))
    return joined_df.withColumns(
        {
            shade: F.try_divide(metric, f"max_{metric}")
            for metric, shade in shade_columns.items()
        }
    )
