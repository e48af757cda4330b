"""Derive polygons, edges, measurements and adjacency from the ring chunks read by :mod:`shelfatlas.sources.boundaries`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.coordinates import KM_PER_DEGREE

POLYGON_KEYS = ["stem", "polygon_id"]
RING_KEYS = [*POLYGON_KEYS, "ring_no"]

# Relative error bound for parsing a decimal coordinate and applying a few floating-point operations.
COORDINATE_TOLERANCE = 2.0**-50


class Viewport(NamedTuple):
    """The visible extent of a map, in degrees."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float

    def touches_bounds(self) -> Column:
        """Test whether a row's bounding box, in columns named after these fields, overlaps or touches the viewport."""
        return (
            (F.col("max_lon") >= self.min_lon)
            & (F.col("min_lon") <= self.max_lon)
            & (F.col("max_lat") >= self.min_lat)
            & (F.col("min_lat") <= self.max_lat)
        )


def collect_ring_vertices() -> Column:
    """Return an aggregate that collects the vertices of a ring's chunks in order."""
    return F.expr(
        "flatten(sort_array(collect_list((first_vertex_no, vertices))).vertices)"
    ).alias("vertices")


def outer_ring_bbox_aggregates() -> list[Column]:
    """Return aggregates over a polygon's chunks for its outer ring's bounding box, null if the ring is empty."""
    return [
        F.expr(
            f"{bound}(if(ring_no = 0, array_{bound}(vertices.{axis}), NULL)) AS {bound}_{axis}"
        )
        for axis in ("lon", "lat")
        for bound in ("min", "max")
    ]


def assemble_polygons(chunks: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return one row per polygon with its outer ring (``polygon``) and holes (``exclusions``).

    This is the only step that collects an entire polygon into one row, for outputs that need complete polygons.
    """
    keys = [*POLYGON_KEYS, *attributes]
    rings = (
        chunks.repartition(*POLYGON_KEYS)
        .groupBy(*keys, "ring_no")
        .agg(collect_ring_vertices())
    )
    polygons = rings.groupBy(*keys).agg(
        F.expr("sort_array(collect_list((ring_no, vertices))).vertices AS rings")
    )
    return polygons.selectExpr(
        *keys, "rings[0] AS polygon", "slice(rings, 2, size(rings)) AS exclusions"
    )


def _consecutive_vertex_pairs(chunks: DataFrame) -> DataFrame:
    """Pair each vertex ``a`` with the next vertex ``b`` in its closed ring. An empty chunk yields nulls."""
    successors = "slice(array_append(vertices, next_vertex), 2, size(vertices))"
    return chunks.selectExpr(
        "*", f"inline_outer(arrays_zip(vertices, {successors})) AS (a, b)"
    )


def ring_edges(chunks: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return the edges ``(x1, y1, x2, y2)`` of every closed ring, excluding zero-length edges.

    Edges are oriented south to north, or west to east if horizontal, so a shared edge is identical in both polygons.
    """
    vertex_pairs = _consecutive_vertex_pairs(chunks)
    is_forward = "a.lat < b.lat OR (a.lat = b.lat AND a.lon < b.lon)"
    return vertex_pairs.filter("a.lon != b.lon OR a.lat != b.lat").selectExpr(
        *keep_columns,
        f"if({is_forward}, a.lon, b.lon) AS x1",
        "least(a.lat, b.lat) AS y1",
        f"if({is_forward}, b.lon, a.lon) AS x2",
        "greatest(a.lat, b.lat) AS y2",
    )


def deduplicate_polygons(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate polygons with identical edges per ``keys``, keeping the lowest ``(stem, polygon_id)``."""
    edges = ring_edges(chunks, [*keys, *POLYGON_KEYS])
    digests = (
        F.sum(F.xxhash64(F.lit(seed), "x1", "y1", "x2", "y2").cast("decimal(20, 0)"))
        for seed in range(2)
    )
    fingerprints = edges.groupBy(*keys, *POLYGON_KEYS).agg(
        F.array(*digests).alias("shape")
    )
    return (
        fingerprints.groupBy(*keys, "shape")
        .agg(F.min(F.struct(*POLYGON_KEYS)).alias("first"))
        .select(*keys, "first.*")
    )


def measure_polygons(
    chunks: DataFrame, attributes: Sequence[str] = (), min_area: float = 1e-12
) -> DataFrame:
    """Compute each polygon's bounding box, centroid and ``area_km2``, using the shoelace formula and subtracting holes.

    A polygon smaller than ``min_area`` square degrees gets area 0 and a null centroid.
    """
    keys = [*POLYGON_KEYS, *attributes]
    # Use offsets from the ring's first vertex; products of absolute coordinates would lose precision for small areas.
    edge_terms = _consecutive_vertex_pairs(chunks).selectExpr(
        *keys,
        "ring_no",
        "origin.*",
        "if(ring_no = 0, a, NULL) AS outer_vertex",
        *(
            f"{endpoint}.{axis} - origin.{axis} AS {endpoint}_{axis}"
            for endpoint in "ab"
            for axis in ("lon", "lat")
        ),
        "a_lon * b_lat - b_lon * a_lat AS cross",
    )
    rings = edge_terms.groupBy(*keys, "ring_no", "lon", "lat").agg(
        *(
            F.expr(f"{bound}(outer_vertex.{axis}) AS {bound}_{axis}")
            for axis in ("lon", "lat")
            for bound in ("min", "max")
        ),
        *(
            F.expr(f"sum((a_{axis} + b_{axis}) * cross) / 6 AS moment_{axis}")
            for axis in ("lon", "lat")
        ),
        F.expr("sum(cross) / 2 AS area"),
        F.expr("sum(abs(a_lon - b_lon) + abs(a_lat - b_lat)) AS perimeter"),
    )
    has_area = f"abs(area) > {COORDINATE_TOLERANCE} * hypot(lon, lat) * perimeter"
    sign = f"if({has_area}, signum(area), 0) * if(ring_no = 0, 1, -1)"
    polygons = rings.groupBy(*keys).agg(
        *(F.max(bound).alias(bound) for bound in Viewport._fields),
        F.expr(f"sum({sign} * area) AS area"),
        *(
            F.expr(f"sum({sign} * (moment_{axis} + area * {axis})) AS moment_{axis}")
            for axis in ("lon", "lat")
        ),
    )
    meets_min_area = f"area >= {min_area}"
    return polygons.selectExpr(
        *keys,
        *Viewport._fields,
        f"if({meets_min_area}, moment_lon / area, NULL) AS centroid_lon",
        f"if({meets_min_area}, moment_lat / area, NULL) AS centroid_lat",
        f"if({meets_min_area}, area * pow({KM_PER_DEGREE}D, 2) * cos(radians(moment_lat / area)), 0D) AS area_km2",
    )


def find_shared_borders(chunks: DataFrame) -> DataFrame:
    """Return ``(zipcode_a, zipcode_b, n_shared_edges)`` for ZIPs whose rings share an edge.

    Edges are first counted per set of ZIPs sharing them, so pairs are generated once per border, not per edge.
    """
    edge_zipcodes = (
        ring_edges(chunks, ["zipcode"])
        .groupBy("x1", "y1", "x2", "y2")
        .agg(F.sort_array(F.collect_set("zipcode")).alias("zipcodes"))
    )
    borders = edge_zipcodes.filter("size(zipcodes) > 1").groupBy("zipcodes").count()
    return (
        borders.selectExpr("*", "posexplode(zipcodes) AS (place, zipcode_a)")
        .selectExpr(
            "zipcode_a",
            "explode(slice(zipcodes, place + 2, size(zipcodes))) AS zipcode_b",
            "count",
        )
        .groupBy("zipcode_a", "zipcode_b")
        .agg(F.sum("count").alias("n_shared_edges"))
    )
