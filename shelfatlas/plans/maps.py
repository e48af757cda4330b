"""Jobs that produce map data. Rendering is left to a plotting tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.functions.coordinates import is_valid_coordinate, z_order
from shelfatlas.functions.text import pad_zipcode
from shelfatlas.operators import neighbourhood, prices, raster, rings, shading
from shelfatlas.operators.cleaning import with_coordinates
from shelfatlas.operators.correlation import correlate
from shelfatlas.operators.gaps import impute_from_neighbours
from shelfatlas.operators.grids import build_price_pyramid
from shelfatlas.operators.joins import Lookup
from shelfatlas.operators.rings import POLYGON_KEYS, Viewport
from shelfatlas.operators.simplify import simplify_rings
from shelfatlas.plans.loading import zone_values
from shelfatlas.plans.stages import DEFAULT_STATE, Boundaries, Study
from shelfatlas.plans.study import bundle_scatter_points
from shelfatlas.sources.files import RawFiles, read_lines
from shelfatlas.sources.sinks import save_csv, save_table
from shelfatlas.sources.tables import Inputs, resolve_input
from shelfatlas.storage.scratch import checkpoint, scratch_path

CALIFORNIA = Viewport(min_lon=-125.0, max_lon=-114.0, min_lat=32.0, max_lat=42.5)


def _visible_polygons(pieces: DataFrame, viewport: Sequence[float]) -> DataFrame:
    """Return ``name``, ``zipcode``, bounding box and piece count (``n_rows``) per polygon overlapping the viewport."""
    bounds = pieces.groupBy(*POLYGON_KEYS, "name", "zipcode").agg(
        *rings.outer_ring_bbox_aggregates(), F.count("*").alias("n_rows")
    )
    return bounds.filter(Viewport(*viewport).touches_bounds())


def _shaded_pieces(
    spark: SparkSession, inputs: Inputs, viewport: Sequence[float]
) -> tuple[DataFrame, Lookup]:
    """Return the visible polygons' pieces and a lookup of each polygon's name (as ``zipcode``), value and shade."""
    pieces = Boundaries(spark, inputs).pieces
    visible = _visible_polygons(pieces, viewport).withColumn("zipcode", F.col("name"))
    shade_lookup = Lookup(
        shading.shade_by_value(visible, zone_values(spark, inputs)), POLYGON_KEYS
    )
    return shade_lookup.join(pieces, "left_semi", shade_lookup.rows), shade_lookup


def zone_value_map(
    spark: SparkSession, inputs: Inputs, viewport: Sequence[float] = CALIFORNIA
) -> DataFrame:
    """Return polygons overlapping the viewport, each with its ZIP's value and a ``shade`` relative to the maximum."""
    pieces, shade_lookup = _shaded_pieces(spark, inputs, viewport)
    polygons = shade_lookup.join_even(rings.assemble_polygons(pieces))
    return polygons.select(
        *POLYGON_KEYS, "zipcode", "polygon", "exclusions", "zone_value", "shade"
    )


def zone_value_map_from_files(
    spark: SparkSession,
    *,
    boundaries: str,
    values: str,
    viewport: Sequence[float] = CALIFORNIA,
) -> DataFrame:
    """Run :func:`zone_value_map` on the raw text files."""
    return zone_value_map(
        spark, RawFiles(spark, boundaries=boundaries, values=values), viewport
    )


def zone_map_raster(
    spark: SparkSession,
    inputs: Inputs,
    viewport: Sequence[float] = CALIFORNIA,
    pixels_per_degree: int = 256,
) -> DataFrame:
    """Rasterize the value map, returning each covered pixel with its polygon and shade.

    Pixels are indexed from the north-west corner. Holes are not masked. Instead, the polygon with the smallest
    bounding box is drawn on top, so enclaves stay visible.
    """
    pieces, shade_lookup = _shaded_pieces(spark, inputs, viewport)
    spans = shade_lookup.join_even(
        raster.compute_scanline_spans(pieces, Viewport(*viewport), pixels_per_degree)
    )
    bbox_area = F.expr("(max_lon - min_lon) * (max_lat - min_lat)")
    return raster.select_visible_pixels(
        spans, bbox_area, [*POLYGON_KEYS, "zipcode", "shade"]
    )


def study_report(
    spark: SparkSession,
    inputs: Inputs,
    bundle: str = "vegetables",
    state: str = DEFAULT_STATE,
    viewport: Sequence[float] = CALIFORNIA,
    output: str | None = None,
) -> DataFrame:
    """Write all study outputs in one run and return one bundle's points, read back from the saved files.

    Every bundle's ``coefficients``, the selected bundle's scatter ``points`` and their income ``values`` are written
    to ``output`` as CSV, and the ``map`` of those values as Parquet. Each returned point includes the bundle's
    correlation coefficient and its ZIP's polygon count and shade.
    """
    output = output or scratch_path(spark, "report")
    all_points = checkpoint(Study(spark, inputs, state).points)
    coefficients = save_csv(correlate(all_points), f"{output}/coefficients")
    is_selected_bundle = F.col("bundle") == bundle
    points = save_csv(
        all_points.filter(is_selected_bundle).select(
            "zipcode", "weighted_agi", "food_metric"
        ),
        f"{output}/points",
    )
    save_csv(_as_zone_values(points, "weighted_agi"), f"{output}/values")
    boundary_inputs = {
        name: resolve_input(inputs, name)
        for name in ("boundary_name_lines", "boundary_ring_lines")
    }
    polygons = zone_value_map(
        spark,
        {**boundary_inputs, "zone_value_lines": read_lines(spark, f"{output}/values")},
        viewport,
    )

    polygon_stats = save_table(polygons, f"{output}/map").groupBy(
        F.col("zipcode").alias("name")
    )
    polygon_stats = polygon_stats.agg(
        F.count("*").alias("n_polygons"), F.max("shade").alias("shade")
    )
    return points.join(
        polygon_stats, pad_zipcode("zipcode") == F.col("name"), "left"
    ).select(
        *points.columns,
        coefficients.filter(is_selected_bundle)
        .agg(F.max("pearson_r"))
        .scalar()
        .alias("pearson_r"),
        F.expr("nvl(n_polygons, 0) AS n_polygons"),
        "shade",
    )


def _as_zone_values(points: DataFrame, figure: str) -> DataFrame:
    return points.select(
        pad_zipcode("zipcode").alias("zipcode"), F.col(figure).alias("zone_value")
    )


def export_zone_values(
    spark: SparkSession,
    inputs: Inputs,
    bundle: str = "vegetables",
    figure: str = "weighted_agi",
    state: str = DEFAULT_STATE,
    output: str | None = None,
) -> DataFrame:
    """Save a bundle's ``weighted_agi`` or ``food_metric`` as value files for the map job; return the saved rows.

    ZIPs are padded to five digits to match the polygon names.
    """
    return save_csv(
        _as_zone_values(bundle_scatter_points(spark, inputs, bundle, state), figure),
        output,
    )


def bundle_metric_maps(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    viewport: Sequence[float] = CALIFORNIA,
) -> DataFrame:
    """Compute the income and food metric shades of the visible polygons for every bundle."""
    visible = _visible_polygons(Boundaries(spark, inputs).pieces, viewport)
    shade_columns = {"weighted_agi": "agi_shade", "food_metric": "food_shade"}
    shaded = shading.shade_by_bundle(
        visible, Study(spark, inputs, state).points, shade_columns
    )
    return shaded.select(
        "bundle", *POLYGON_KEYS, "name", *shade_columns, *shade_columns.values()
    )


def fill_map_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute missing values for mapped ZIPs from their neighbours, so that they are not shaded as zero."""
    boundaries = Boundaries(spark, inputs)
    zone_names = boundaries.zone_pieces.groupBy("zipcode", "name").agg(
        F.min(z_order("origin.lon", "origin.lat")).alias("place")
    )
    values = zone_values(spark, inputs).selectExpr("zipcode AS name", "zone_value")
    zones = zone_names.join(values, "name", "left").groupBy("zipcode")
    zones = zones.agg(
        F.max("zone_value").alias("zone_value"), F.min("place").alias("place")
    )
    return impute_from_neighbours(zones, boundaries.neighbours, locality=["place"])


def polygon_measures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each polygon's bounding box, centroid and area, for placing labels and computing densities."""
    return rings.measure_polygons(Boundaries(spark, inputs).pieces, ["name"])


def simplify_boundaries(
    spark: SparkSession, inputs: Inputs, tolerance: float = 0.0005
) -> DataFrame:
    """Simplify each ring to within ``tolerance`` degrees for faster rendering, and return the retained vertices."""
    return simplify_rings(Boundaries(spark, inputs).pieces, tolerance)


def zone_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the pairs of ZIPs whose polygons share an edge."""
    return Boundaries(spark, inputs).neighbours


def price_spatial_autocorrelation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the spatial autocorrelation of prices between adjacent ZIPs for each bundle.

    The higher it is, the less ZIPs can be treated as independent samples.
    """
    return neighbourhood.spatial_autocorrelation(
        Study(spark, inputs).price_index, Boundaries(spark, inputs).neighbours
    )


def expensive_zone_regions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find contiguous regions of ZIPs in which a bundle costs more than average."""
    return neighbourhood.find_high_price_regions(
        Study(spark, inputs).price_index, Boundaries(spark, inputs).neighbours
    )


def price_heat_grid(
    spark: SparkSession, inputs: Inputs, zooms: Sequence[int] = (0, 2, 4, 6)
) -> DataFrame:
    """Compute the food metric per grid cell, bundle and zoom level from all observations with valid coordinates."""
    study = Study(spark, inputs)
    geolocated = with_coordinates(study.priced).filter(
        is_valid_coordinate("lon", "lat")
    )
    return build_price_pyramid(
        prices.join_price_groups(geolocated, study.bundles), zooms
    )
