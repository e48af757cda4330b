"""Scanline polygon rasterisation. Each edge is processed once per pixel row, with no point-in-polygon tests."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.rings import POLYGON_KEYS, Viewport, ring_edges
from shelfatlas.settings import SHUFFLE_PARTITIONS


def compute_scanline_spans(
    chunks: DataFrame, viewport: Viewport, pixels_per_degree: int
) -> DataFrame:
    """Return spans ``(pixel_y, first_x, last_x)`` of the pixels whose centres lie in each polygon's outer ring.

    Spans are clipped to whole pixels inside the viewport. A polygon has at most one span per two image pixels.
    """

    def degrees_to_pixels(degrees: float) -> int:
        return math.floor(round(degrees * pixels_per_degree, 6))

    def count_pixel_centres(degrees: Column, max_pixels: int) -> Column:
        """Count the pixel centres within ``degrees`` of the viewport's edge, capped at ``max_pixels``."""
        return F.floor(
            F.greatest(
                F.lit(0), F.least(F.lit(max_pixels), degrees * pixels_per_degree + 0.5)
            )
        ).cast("int")

    width = degrees_to_pixels(viewport.max_lon - viewport.min_lon)
    height = degrees_to_pixels(viewport.max_lat - viewport.min_lat)
    top, bottom = (
        count_pixel_centres(viewport.max_lat - F.col(y_column), height)
        for y_column in ("y2", "y1")
    )
    lat = viewport.max_lat - (F.col("pixel_y") + 0.5) / pixels_per_degree
    lon = F.col("x1") + (lat - F.col("y1")) / F.expr("y2 - y1") * F.expr("x2 - x1")
    # Even-odd rule: a scanline enters or exits the ring at each pixel with an odd number of crossings just west of it.
    transitions = (
        ring_edges(chunks.filter("ring_no = 0"), POLYGON_KEYS)
        .withColumn(
            "pixel_y", F.explode(F.when(top < bottom, F.sequence(top, bottom - 1)))
        )
        .groupBy(
            *POLYGON_KEYS,
            "pixel_y",
            count_pixel_centres(lon - viewport.min_lon, width).alias("turn"),
        )
        .count()
        .filter("count % 2 = 1")
    )
    scanlines = transitions.groupBy(*POLYGON_KEYS, "pixel_y").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    spans_sql = "transform(sequence(1, size(turns) - 1, 2), i -> (turns[i - 1] AS first_x, turns[i] - 1 AS last_x))"
    return scanlines.selectExpr(*POLYGON_KEYS, "pixel_y", f"inline({spans_sql})")


def select_visible_pixels(
    spans: DataFrame, depth: Column, attributes: Sequence[str]
) -> DataFrame:
    """Return each covered pixel with the ``attributes`` of its lowest-``depth`` span, breaking ties by lowest attributes.

    Spans are repartitioned by pixel row before they are exploded into pixels.
    """
    layered_spans = spans.select(
        "pixel_y",
        "first_x",
        "last_x",
        F.struct(depth.alias("depth"), *attributes).alias("layer"),
    )
    return (
        layered_spans.repartition(
            SHUFFLE_PARTITIONS.value(spans.sparkSession), "pixel_y"
        )
        .selectExpr("explode(sequence(first_x, last_x)) AS pixel_x", "pixel_y", "layer")
        .groupBy("pixel_x", "pixel_y")
        .agg(F.min("layer").alias("layer"))
        .select("pixel_x", "pixel_y", *(f"layer.{name}" for name in attributes))
    )
