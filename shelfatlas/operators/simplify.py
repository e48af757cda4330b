"""Simplify rings with the Douglas-Peucker algorithm.

A *span* runs between two kept vertices. It is split recursively at the vertex farthest from the segment joining
them, while that distance exceeds the tolerance. Spans are independent, so those that fit in one task are
simplified in NumPy, and longer ones are first split with Spark aggregations until they fit.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.joins import join_lookup
from shelfatlas.operators.rings import RING_KEYS, collect_ring_vertices
from shelfatlas.settings import TASK_ROWS
from shelfatlas.storage.scratch import store, store_with_metrics

# A ring is left unchanged if simplifying it would leave fewer vertices than this.
_MIN_VERTICES = 4

# Distances within this tolerance of the maximum count as ties, which are broken by lowest vertex index.
_TIE_TOLERANCE = 1e-12

_SPAN_KEYS = ["ring_id", "start", "end"]
_VERTEX_COLUMNS = ["vertex_no", "lon", "lat"]


def simplify_rings(chunks: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per kept vertex with its ring keys, original ``vertex_no``, ``lon`` and ``lat``."""
    rows_per_task = TASK_ROWS.value(chunks.sparkSession)
    is_long = F.col("n_vertices") > rows_per_task
    chunks, metrics = store_with_metrics(chunks, long_pieces=F.count_if(is_long))
    simplified = _simplify_short_rings(chunks.filter(~is_long), tolerance)
    if metrics["long_pieces"]:
        simplified = simplified.unionByName(
            _simplify_long_rings(chunks.filter(is_long), tolerance, rows_per_task)
        )
    return simplified


def _simplify_short_rings(chunks: DataFrame, tolerance: float) -> DataFrame:
    rings = (
        chunks.filter("n_vertices > 0").groupBy(*RING_KEYS).agg(collect_ring_vertices())
    )
    indices_sql = (
        f"if(size(kept) < {_MIN_VERTICES}, sequence(0, size(vertices) - 1), kept)"
    )
    return rings.withColumn("kept", _kept_vertex_indices(tolerance)).selectExpr(
        *RING_KEYS,
        f"inline(transform({indices_sql}, i -> (i AS vertex_no, vertices[i].lon AS lon, vertices[i].lat AS lat)))",
    )


def _simplify_long_rings(
    chunks: DataFrame, tolerance: float, rows_per_task: int
) -> DataFrame:
    vertices = chunks.selectExpr(
        "*", "posexplode(vertices) AS (place, vertex)"
    ).selectExpr(
        *RING_KEYS,
        "ring_id",
        "n_vertices",
        "int(first_vertex_no + place) AS vertex_no",
        "vertex.*",
    )
    vertices = store(vertices.repartition("ring_id", "vertex_no"))
    kept_vertices = store(_kept_inner_vertices(vertices, tolerance, rows_per_task))
    with_count = join_lookup(
        vertices, kept_vertices.groupBy("ring_id").count(), ["ring_id"], "left"
    )
    flagged_vertices = with_count.join(
        kept_vertices.withColumn("is_kept", F.lit(True)),
        ["ring_id", "vertex_no"],
        "left",
    )
    should_keep = f"is_kept OR vertex_no IN (0, n_vertices - 1) OR 2 + coalesce(count, 0) < {_MIN_VERTICES}"
    return flagged_vertices.filter(should_keep).select(*RING_KEYS, *_VERTEX_COLUMNS)


def _kept_inner_vertices(
    vertices: DataFrame, tolerance: float, rows_per_task: int
) -> DataFrame:
    """Return ``(ring_id, vertex_no)`` for the kept vertices, excluding each ring's first and last."""
    points = vertices.select("ring_id", F.struct(*_VERTEX_COLUMNS).alias("point"))
    endpoints = points.groupBy("ring_id").agg(
        F.min("point").alias("start"), F.max("point").alias("end")
    )
    is_inner = "start.vertex_no < point.vertex_no AND point.vertex_no < end.vertex_no"
    is_long = F.expr(f"end.vertex_no - start.vertex_no >= {rows_per_task}")

    pending = join_lookup(points, endpoints, ["ring_id"]).filter(is_inner)
    n_pending = None
    split_dfs, short_span_dfs = [], []
    while n_pending != 0:
        splits = store(_farthest_points(pending, tolerance))
        subspans = join_lookup(pending, splits, _SPAN_KEYS).selectExpr(
            "ring_id",
            "point",
            "if(point < split, start, split) AS start",
            "if(point < split, split, end) AS end",
        )
        subspans, metrics = store_with_metrics(
            subspans.filter(is_inner), long=F.count_if(is_long)
        )
        split_dfs.append(splits.select("ring_id", "split.vertex_no"))
        short_span_dfs.append(subspans.filter(~is_long))
        pending = subspans.filter(is_long)
        n_pending = metrics["long"]

    span_vertices = F.expr(
        "concat(array(start), sort_array(collect_list(point)), array(end)) AS vertices"
    )
    simplified_spans = (
        reduce(DataFrame.union, short_span_dfs)
        .groupBy(*_SPAN_KEYS)
        .agg(span_vertices)
        .withColumn("kept", _kept_vertex_indices(tolerance))
        .selectExpr(
            "ring_id",
            "explode(transform(slice(kept, 2, size(kept) - 2), i -> start.vertex_no + i))",
        )
    )
    return reduce(DataFrame.union, [*split_dfs, simplified_spans])


def _farthest_points(points: DataFrame, tolerance: float) -> DataFrame:
    """Return each span's farthest point as ``split``, omitting spans within the tolerance."""
    offsets = points.selectExpr(
        "*",
        "end.lon - start.lon AS span_x",
        "end.lat - start.lat AS span_y",
        "point.lon - start.lon AS x",
        "point.lat - start.lat AS y",
    )
    projection = "least(1, greatest(0, try_divide(x * span_x + y * span_y, span_x * span_x + span_y * span_y)))"
    distances = offsets.selectExpr(
        *_SPAN_KEYS,
        "point",
        f"hypot(x - {projection} * span_x, y - {projection} * span_y) AS distance",
    )
    max_distances = (
        distances.groupBy(*_SPAN_KEYS)
        .agg(F.max("distance").alias("peak"))
        .filter(F.col("peak") > tolerance)
    )
    candidates = join_lookup(distances, max_distances, _SPAN_KEYS).filter(
        f"distance >= peak - {_TIE_TOLERANCE}"
    )
    return candidates.groupBy(*_SPAN_KEYS).agg(F.min("point").alias("split"))


def _kept_vertex_indices(tolerance: float) -> Column:
    """Return the indices to keep from the ``vertices`` array, which must be non-empty."""

    @F.arrow_udf("array<int>")
    def douglas_peucker(lon: pa.Array, lat: pa.Array) -> pa.Array:
        offsets = np.append(0, lon.value_lengths().to_numpy().cumsum())
        kept_indices = np.flatnonzero(
            keep_mask(
                lon.flatten().to_numpy(), lat.flatten().to_numpy(), offsets, tolerance
            )
        )
        kept_offsets = np.searchsorted(kept_indices, offsets)
        local_indices = kept_indices - np.repeat(offsets[:-1], np.diff(kept_offsets))
        return pa.ListArray.from_arrays(
            kept_offsets.astype("int32"), local_indices.astype("int32")
        )

    return douglas_peucker("vertices.lon", "vertices.lat")


def keep_mask(
    lon: np.ndarray, lat: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of vertices to keep in concatenated polylines, where line ``i`` is ``offsets[i]:offsets[i + 1]``.

    Each iteration splits the pending spans of all lines in one vectorised pass.
    """
    mask = np.zeros(len(lon), dtype=bool)
    starts, ends = offsets[:-1], offsets[1:] - 1
    mask[starts] = mask[ends] = True
    while (has_inner := ends - starts > 1).any():
        starts, ends = starts[has_inner], ends[has_inner]
        n_inner = ends - starts - 1
        span_offsets = n_inner.cumsum() - n_inner
        start = np.repeat(starts, n_inner)
        end = np.repeat(ends, n_inner)
        inner = start + 1 + np.arange(n_inner.sum()) - np.repeat(span_offsets, n_inner)

        dist = _distance_to_segment(
            lon[inner] - lon[start],
            lat[inner] - lat[start],
            lon[end] - lon[start],
            lat[end] - lat[start],
        )
        max_dist = np.maximum.reduceat(dist, span_offsets)
        farthest = np.minimum.reduceat(
            np.where(dist >= np.repeat(max_dist, n_inner) - _TIE_TOLERANCE, inner, end),
            span_offsets,
        )

        should_split = max_dist > tolerance
        splits = farthest[should_split]
        mask[splits] = True
        starts = np.append(starts[should_split], splits)
        ends = np.append(splits, ends[should_split])
    return mask


def _distance_to_segment(
    x: np.ndarray, y: np.ndarray, span_x: np.ndarray, span_y: np.ndarray
) -> np.ndarray:
    """Return the distance from ``(x, y)`` to the segment between the origin and ``(span_x, span_y)``."""
    squared_length = span_x * span_x + span_y * span_y
    projection = np.divide(
        x * span_x + y * span_y,
        squared_length,
        out=np.zeros_like(x),
        where=squared_length > 0,
    )
    projection = projection.clip(0, 1)
    return np.hypot(x - projection * span_x, y - projection * span_y)
