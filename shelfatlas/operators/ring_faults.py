"""Detect degenerate, unclosed and self-intersecting rings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.operators.rings import COORDINATE_TOLERANCE, RING_KEYS, ring_edges
from shelfatlas.settings import SHUFFLE_PARTITIONS
from shelfatlas.storage.scratch import store

_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
_TILE_KEYS = ["ring_id", "level", "tile_x", "tile_y"]
_TILE_SIZE_SQL = "pow(4, level) AS tile_size"

_DENSE_PAIR_THRESHOLD = 4096
_EDGES_PER_PART = 1024


def find_invalid_rings(chunks: DataFrame) -> DataFrame:
    """Return one row per ring and ``fault``: either 'too_few_vertices', or any of 'unclosed' and 'self_crossing'."""
    # Three distinct vertices per chunk are enough to check whether the ring has at least three.
    rings = chunks.groupBy("ring_id", *RING_KEYS, "n_vertices").agg(
        F.expr(
            f"size(array_distinct(flatten(collect_list({_take_three_distinct_sql('vertices')})))) < 3 AS too_few_vertices"
        ),
        F.expr(
            "bool_or(first_vertex_no + size(vertices) = n_vertices AND try_element_at(vertices, -1) != origin)"
        ).alias("unclosed"),
    )
    faults_sql = """
        CASE WHEN too_few_vertices THEN array('too_few_vertices')
             ELSE array_compact(array(if(unclosed, 'unclosed', NULL), if(crosses, 'self_crossing', NULL))) END"""
    flagged_rings = rings.join(
        _find_self_intersecting_rings(chunks).withColumn("crosses", F.lit(True)),
        "ring_id",
        "left",
    )
    return flagged_rings.selectExpr(
        *RING_KEYS, f"explode({faults_sql}) AS fault", "n_vertices"
    )


def _take_three_distinct_sql(vertices_column: str) -> str:
    """Build SQL to take up to three distinct array elements in one pass; ``array_distinct`` is quadratic on structs."""
    merge_sql = "if(size(found) = 3 OR array_contains(found, v), found, concat(found, array(v)))"
    return f"aggregate({vertices_column}, cast(array() AS array<struct<lon: double, lat: double>>), (found, v) -> {merge_sql})"


def _find_self_intersecting_rings(chunks: DataFrame) -> DataFrame:
    """Return the ``ring_id`` of each ring in which two edges cross at a point interior to both."""
    intersections = find_candidate_edge_pairs(chunks).filter(
        f"{_straddles_sql('a', 'b')} AND {_straddles_sql('b', 'a')}"
    )
    return intersections.select("ring_id").distinct()


def find_candidate_edge_pairs(chunks: DataFrame) -> DataFrame:
    """Return a superset of each ring's crossing edge pairs, with columns ``a_x1`` to ``b_y2``.

    Edges are paired only if they share a tile in a hierarchical grid. Each edge is indexed in tiles of about its
    own length and probes that level and coarser ones, so one unusually long edge cannot force the short ones
    into a single tile. Dense tiles are split into strips, and strips that remain dense are salted across tasks.
    """
    edges = ring_edges(chunks, ["ring_id"]).distinct()
    edges = store(
        edges.selectExpr(
            "*", "ceil(log(4, greatest(abs(x2 - x1), y2 - y1))) AS own_level"
        )
    )
    levels = edges.groupBy("ring_id").agg(F.collect_set("own_level").alias("levels"))
    # An edge's bounding box overlaps at most four tiles per level.
    tiled_edges = (
        join_lookup(edges, levels, ["ring_id"])
        .selectExpr(
            "*", "explode(filter(levels, level -> level >= own_level)) AS level"
        )
        .selectExpr("*", _TILE_SIZE_SQL)
        .selectExpr(
            "*",
            "explode(sequence(floor(x1 / tile_size), floor(x2 / tile_size))) AS tile_x",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(y1 / tile_size), floor(y2 / tile_size))) AS tile_y",
        )
        .selectExpr(
            *_TILE_KEYS,
            *_ENDPOINT_COLUMNS,
            "tile_size",
            "level = own_level AS is_filed",
        )
    )
    strip_edges = _assign_edges_to_strips(tiled_edges)
    strip_keys = [*_TILE_KEYS, "strip"]
    dense_strips = Lookup(_find_dense_groups(strip_edges, strip_keys), strip_keys)
    strip_edges = dense_strips.join(strip_edges, "left", dense_strips.rows)
    n_salts = {
        "a": f"ceil(nvl(n_rows, 1) / {_EDGES_PER_PART})",
        "b": f"ceil(nvl(n_filed, 1) / {_EDGES_PER_PART})",
    }
    join_keys = [*strip_keys, "a_part", "b_part"]

    def salt_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = df.selectExpr(
            *strip_keys,
            *(f"{name} AS {side}_{name}" for name in _ENDPOINT_COLUMNS),
            f"pmod(xxhash64({', '.join(_ENDPOINT_COLUMNS)}), {n_salts[side]}) AS {side}_part",
            f"explode(sequence(0, {n_salts[other_side]} - 1)) AS {other_side}_part",
        )
        # Small inputs can produce many pairs, so set the partition count explicitly instead of relying on AQE.
        return salted_df.repartition(
            SHUFFLE_PARTITIONS.value(chunks.sparkSession), *join_keys
        )

    # Edges that share a tile are at most a few tile widths apart, which bounds the rounding error of their cross products.
    error_bound = f"{4 * COORDINATE_TOLERANCE} * tile_size * (greatest(abs(b_x1), abs(b_y1)) + 2 * tile_size)"
    indexed_edges = salt_join_side(strip_edges.filter("is_filed"), "b", "a")
    indexed_edges = indexed_edges.selectExpr(
        "*", _TILE_SIZE_SQL, f"try_divide(1, {error_bound}) AS per_noise"
    )
    return salt_join_side(strip_edges, "a", "b").join(
        indexed_edges.hint("merge"), join_keys
    )


def _find_dense_groups(
    edges: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return groups whose pair count, all edges (``n_rows``) times indexed edges (``n_filed``), exceeds the threshold."""
    groups = edges.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_filed").alias("n_filed"),
        *extra_aggs,
    )
    return groups.filter(f"double(n_rows) * n_filed > {_DENSE_PAIR_THRESHOLD}")


def _assign_edges_to_strips(edges: DataFrame) -> DataFrame:
    """Assign each edge to every ``strip`` of its tile that it passes through. A sparse tile is a single strip.

    Many long edges can share a tile without crossing only if they are roughly parallel. Strips are aligned with
    the edges' principal direction, and their width is a typical edge's deviation from that direction.
    """
    moments = {
        "xx": "(x2 - x1) * (x2 - x1)",
        "xy": "(x2 - x1) * (y2 - y1)",
        "yy": "(y2 - y1) * (y2 - y1)",
    }
    tiles = _find_dense_groups(
        edges,
        _TILE_KEYS,
        *(F.expr(f"avg({product}) AS {name}") for name, product in moments.items()),
    )
    rms_deviation = "sqrt(abs(xx + yy - hypot(xx - yy, 2 * xy)) / 2)"
    tiles = tiles.selectExpr(
        "*",
        _TILE_SIZE_SQL,
        "atan2(2 * xy, xx - yy) / 2 AS angle",
        f"greatest({rms_deviation}, tile_size / n_rows) AS width",
    )
    tiles = Lookup(
        tiles.filter("width > 0 AND width < tile_size").select(
            *_TILE_KEYS, "n_rows", "angle", "width"
        ),
        _TILE_KEYS,
    )

    def strip_offset_sql(x: str, y: str) -> str:
        return f"(({y} - tile_y * tile_size) * cos(angle) - ({x} - tile_x * tile_size) * sin(angle)) / width"

    # The margin is much larger than the rounding error, so an edge never misses a strip it barely touches.
    first_strip = "floor(least(a, b) - 0.01)"
    last_strip = "floor(greatest(a, b) + 0.01)"
    return (
        tiles.join(edges, "left", tiles.rows)
        .selectExpr(
            "*",
            f"{strip_offset_sql('x1', 'y1')} AS a",
            f"{strip_offset_sql('x2', 'y2')} AS b",
        )
        .selectExpr(
            *edges.columns,
            f"explode(nvl(sequence({first_strip}, {last_strip}), array(0L))) AS strip",
        )
    )


def _straddles_sql(edge: str, line: str) -> str:
    """Build SQL to test whether the endpoints of ``edge`` lie on opposite sides of ``line``, beyond rounding error."""

    def orientation_sql(x: str, y: str) -> str:
        cross_product = f"({line}_x2 - {line}_x1) * ({y} - {line}_y1) - ({line}_y2 - {line}_y1) * ({x} - {line}_x1)"
        return f"rint(({cross_product}) * per_noise)"

    return f"{orientation_sql(f'{edge}_x1', f'{edge}_y1')} * {orientation_sql(f'{edge}_x2', f'{edge}_y2')} < 0"
