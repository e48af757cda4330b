"""Point-in-polygon join of observations to ZIP polygons.

Uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of times. Nearly all
crossings are the same for every point in a fine grid cell, so they are counted once per *occupied cell* using
equi-joins. Each observation is then tested only against the few edges that are ambiguous for its cell. The cost of
indexing a cell does not depend on its number of observations, and a cell is joined only to the ring edges at its
latitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import evaluate_once
from shelfatlas.functions.coordinates import grid_cell
from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.operators.rings import POLYGON_KEYS, ring_edges
from shelfatlas.storage.scratch import checkpoint

_CELLS_PER_DEGREE = 1024
_CELL_KEYS = ["cell_x", "cell_y"]

_RAY_CROSSES_SQL = "e.y1 <= lat AND lat < e.y2 AND lon < e.x1 + (lat - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1)"
_INSIDE_RING_SQL = (
    f"(ring.crossings + size(filter(ring.doubtful, e -> {_RAY_CROSSES_SQL}))) % 2 = 1"
)
_INSIDE_POLYGON_SQL = (
    f"forall(polygon.rings, ring -> ({_INSIDE_RING_SQL}) = ring.is_outer)"
)
_CONTAINING_ZONES_SQL = f"array_union(covering_zones, filter(doubtful_polygons, polygon -> {_INSIDE_POLYGON_SQL}).zipcode)"


def with_containing_zone(df: DataFrame, ring_pieces: DataFrame) -> DataFrame:
    """Add the lowest ``zipcode`` whose polygon contains ``lon`` and ``lat``, and ``n_zones``, the number of such ZIPs.

    ``ring_pieces`` must have a ``zipcode`` column.
    """
    df = df.withColumns({"cell_x": _cell_index("lon"), "cell_y": _cell_index("lat")})
    cell_counts = checkpoint(df.groupBy(*_CELL_KEYS).agg(F.count("*").alias("n_rows")))
    spatial_index = _index_cells(cell_counts.drop("n_rows"), ring_pieces)
    zones = evaluate_once(F.expr(f"coalesce({_CONTAINING_ZONES_SQL}, array())"))
    joined = join_lookup(df, spatial_index, _CELL_KEYS, "left", cell_counts).withColumn(
        "zones", zones
    )
    return joined.select(
        *df.columns,
        F.array_min("zones").alias("zipcode"),
        F.size("zones").cast("bigint").alias("n_zones"),
    ).drop(*_CELL_KEYS)


def _cell_index(degrees: str) -> Column:
    return grid_cell(F.expr(degrees), _CELLS_PER_DEGREE)


def _grid_level_sql(extent: str) -> str:
    """Return SQL for the even grid level at which ``extent`` cells span only a few tiles of width 2^level."""
    return f"int(floor(log2({extent} + 1) / 2 + 0.5)) * 2"


def _tile_range_sql(low: str, high: str) -> str:
    """Return SQL that explodes the cell range ``low`` to ``high`` into tiles at the row's ``level``."""
    return f"explode(sequence(shiftright({low}, level), shiftright({high}, level)))"


def _index_cells(cells: DataFrame, ring_pieces: DataFrame) -> DataFrame:
    """Map each cell to the ZIPs that fully cover it and the polygons that may overlap it, with their edges to test."""
    edge_lookup = _index_edges_by_band(ring_pieces)
    probes = _find_candidate_rings(cells, ring_pieces, edge_lookup.rows).selectExpr(
        "*", "explode(edge_levels) AS level"
    )
    candidate_edges = edge_lookup.join(
        probes.selectExpr("*", "shiftright(cell_y, level) AS band")
    ).filter("cell_y BETWEEN south AND north AND cell_x <= east")
    always_crosses = "south < cell_y AND cell_y < north AND cell_x < west"
    rings = (
        candidate_edges.repartition(*_CELL_KEYS)
        .groupBy(*_CELL_KEYS, *POLYGON_KEYS, "zipcode", "ring_id", "is_outer")
        .agg(
            F.expr(f"count_if({always_crosses}) % 2 AS crossings"),
            F.expr(
                f"sort_array(collect_list(if({always_crosses}, NULL, (x1, y1, x2, y2)))) AS doubtful"
            ),
        )
        .filter("crossings = 1 OR size(doubtful) > 0")
    )
    polygons = (
        rings.groupBy(*_CELL_KEYS, *POLYGON_KEYS, "zipcode")
        .agg(
            F.expr("sort_array(collect_set((is_outer, crossings, doubtful))) AS rings")
        )
        .filter("array_contains(rings.is_outer, true)")
    )
    is_ambiguous = "size(flatten(rings.doubtful)) > 0"
    return polygons.groupBy(*_CELL_KEYS).agg(
        F.expr(
            f"collect_set(zipcode) FILTER (WHERE NOT {is_ambiguous} AND size(rings) = 1) AS covering_zones"
        ),
        F.expr(
            f"collect_set((zipcode, rings)) FILTER (WHERE {is_ambiguous}) AS doubtful_polygons"
        ),
    )


def _index_edges_by_band(ring_pieces: DataFrame) -> Lookup:
    """Index the non-horizontal edges by ring and by the latitude bands they overlap."""
    bounds = {
        "south": "y1",
        "north": "y2",
        "west": "least(x1, x2)",
        "east": "greatest(x1, x2)",
    }
    edges = (
        ring_edges(ring_pieces, ["ring_id"])
        .filter("y1 < y2")
        .withColumns({side: _cell_index(degrees) for side, degrees in bounds.items()})
        .selectExpr("*", f"{_grid_level_sql('north - south')} AS level")
        .selectExpr("*", f"{_tile_range_sql('south', 'north')} AS band")
    )
    return Lookup(edges, ["ring_id", "level", "band"])


def _find_candidate_rings(
    cells: DataFrame, ring_pieces: DataFrame, edges: DataFrame
) -> DataFrame:
    """Join each cell to the rings whose bounding box contains it. Rings are indexed by tiles of about their size."""
    bounding_boxes = edges.groupBy("ring_id").agg(
        *map(
            F.expr,
            [
                "min(west) AS x_low",
                "max(east) AS x_high",
                "min(south) AS y_low",
                "max(north) AS y_high",
            ],
        ),
        F.collect_set("level").alias("edge_levels"),
    )
    rings = ring_pieces.selectExpr(
        "ring_id", *POLYGON_KEYS, "zipcode", "ring_no = 0 AS is_outer"
    ).distinct()
    tile_lookup = Lookup(
        bounding_boxes.join(rings, "ring_id")
        .selectExpr(
            "*",
            f"{_grid_level_sql('greatest(x_high - x_low, y_high - y_low)')} AS level",
        )
        .selectExpr("*", f"{_tile_range_sql('x_low', 'x_high')} AS tile_x")
        .selectExpr("*", f"{_tile_range_sql('y_low', 'y_high')} AS tile_y"),
        ["level", "tile_x", "tile_y"],
    )
    # The grid has 2^19 cells per side, so there are at most eleven levels.
    levels = tile_lookup.rows.agg(F.collect_set("level")).scalar()
    probes = cells.withColumn("levels", levels).selectExpr(
        *_CELL_KEYS, "explode(levels) AS level"
    )
    return (
        tile_lookup.join(
            probes.selectExpr(
                "*",
                "shiftright(cell_x, level) AS tile_x",
                "shiftright(cell_y, level) AS tile_y",
            )
        )
        .filter("cell_x BETWEEN x_low AND x_high AND cell_y BETWEEN y_low AND y_high")
        .select(*_CELL_KEYS, *rings.columns, "edge_levels")
    )
