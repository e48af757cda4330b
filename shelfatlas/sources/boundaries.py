"""Parse line-based boundary files: one names file and one geometry file per map sheet (stem).

Parsing a line depends on the preceding lines, but a single sheet or ring may be too large for one task.
Sheets are therefore processed in blocks of lines, and only a one-row summary of each block is carried forward.

Geometries are returned as *ring pieces*: the vertices of one ring within one block. Their columns are

- ``stem``, ``polygon_id`` and ``ring_no``, which is 0 for the outer ring and numbers the holes from 1;
- ``ring_id``, a surrogate key for those three columns, valid only within one run;
- ``vertices``, in file order, and ``first_vertex_no``, the offset of the piece's first vertex in the ring;
- ``next_vertex``, the vertex that follows the piece in the closed ring;
- ``n_vertices`` and ``origin``, the vertex count and first vertex of the whole ring.

Every ring has at least one piece, even if the ring is empty.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfatlas.functions.columns import evaluate_once
from shelfatlas.functions.text import number, strip_quotes, words
from shelfatlas.operators.joins import Lookup
from shelfatlas.operators.rings import POLYGON_KEYS, RING_KEYS
from shelfatlas.settings import BLOCK_LINES
from shelfatlas.storage.scratch import store

# File format constants: the name record layout, the placeholder polygon ID, and the hole start marker.
_RECORD_LINES = 6
_ID_LINE = 0
_NAME_LINE = 2
_PLACEHOLDER_ID = "0"
_HOLE_MARKER = "-99999"
_OPENING_FIELDS = 3


def polygon_names(name_lines: DataFrame) -> DataFrame:
    """Return ``(stem, polygon_id, name)``, keeping the last complete record for each ID within a sheet."""
    line_offset = F.col("line_no") % _RECORD_LINES
    records = (
        name_lines.filter(line_offset.isin(_ID_LINE, _NAME_LINE))
        .groupBy("stem", F.expr(f"line_no div {_RECORD_LINES}").alias("record_no"))
        .agg(
            strip_quotes(F.max(F.when(line_offset == _ID_LINE, F.col("line")))).alias(
                "polygon_id"
            ),
            strip_quotes(F.max(F.when(line_offset == _NAME_LINE, F.col("line")))).alias(
                "name"
            ),
        )
        .filter(F.isnotnull("name") & (F.col("polygon_id") != _PLACEHOLDER_ID))
    )
    return records.groupBy(*POLYGON_KEYS).agg(
        F.max_by("name", "record_no").alias("name")
    )


def ring_pieces(ring_lines: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Return the ring pieces of every polygon. If a polygon ID is redefined, only its last geometry is kept.

    If ``names`` is given (one row per ``(stem, polygon_id)``), keep only matching polygons and add its columns.
    """
    pieces = store(_split_at_markers(ring_lines))
    piece_metadata = _assign_ring_ids(pieces.drop("vertices"))
    if names is not None:
        piece_metadata = piece_metadata.join(names, POLYGON_KEYS)
    # Vertices are excluded from every step that groups by sheet or ring, then joined back here on a unique key.
    return (
        Lookup(_add_ring_metadata(piece_metadata), ["piece_id"])
        .join_even(pieces.select("piece_id", "vertices"))
        .drop("piece_id")
    )


def _split_at_markers(ring_lines: DataFrame) -> DataFrame:
    """Split each block into pieces at polygon and hole start markers, and add block-local metadata to each."""
    block = F.expr(f"line_no div {BLOCK_LINES.value(ring_lines.sparkSession)}")
    n_fields = F.size("fields")
    first_field = F.get("fields", 0)
    parsed_lines = ring_lines.withColumn("fields", evaluate_once(words("line"))).select(
        "stem",
        "line_no",
        block.alias("block"),
        F.when(n_fields == _OPENING_FIELDS, first_field).alias("polygon_id"),
        ((n_fields == 1) & (first_field == _HOLE_MARKER)).alias("opens_hole"),
        number(first_field).alias("lon"),
        number(F.get("fields", 1)).alias("lat"),
    )
    block_window = Window.partitionBy("stem", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_marker = F.max(
        F.expr("if(polygon_id IS NOT NULL OR opens_hole, line_no, NULL)")
    )
    vertex_expr = "if(polygon_id IS NULL AND lon IS NOT NULL AND lat IS NOT NULL, (line_no, (lon, lat) AS point), NULL)"
    pieces = (
        parsed_lines.withColumn(
            "marker", last_marker.over(block_window.orderBy("line_no"))
        )
        .groupBy("stem", "block", "marker")
        .agg(
            F.max("polygon_id").alias("polygon_id"),
            F.count_if("opens_hole").alias("holes"),
            F.expr(f"sort_array(collect_list({vertex_expr})).point").alias("vertices"),
        )
    )
    last_polygon_start = F.max(
        F.expr(
            "if(polygon_id IS NOT NULL, (marker AS line_no, polygon_id, holes), NULL)"
        )
    )
    return pieces.withColumn(
        "holes", F.sum("holes").over(block_window.orderBy("marker"))
    ).select(
        "stem",
        "block",
        "holes",
        last_polygon_start.over(block_window.orderBy("marker")).alias("opening"),
        F.monotonically_increasing_id().alias("piece_id"),
        F.size("vertices").alias("length"),
        F.get("vertices", 0).alias("head"),
        "vertices",
    )


def _assign_ring_ids(pieces: DataFrame) -> DataFrame:
    """Assign ``polygon_id`` and ``ring_no`` to each piece, dropping orphaned pieces and superseded geometries."""
    preceding_window = (
        Window.partitionBy("stem")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sheet_polygon_start = F.col("opening").withField(
        "holes", F.expr("earlier_holes + opening.holes")
    )
    block_state = (
        pieces.groupBy("stem", "block")
        .agg(F.max("holes").alias("holes"), F.max("opening").alias("opening"))
        .withColumn(
            "earlier_holes", F.coalesce(F.sum("holes").over(preceding_window), F.lit(0))
        )
        .select(
            "stem",
            "block",
            "earlier_holes",
            F.max(sheet_polygon_start).over(preceding_window).alias("earlier_opening"),
        )
    )
    piece_metadata = (
        pieces.join(block_state, ["stem", "block"])
        .withColumn("opening", F.coalesce(sheet_polygon_start, "earlier_opening"))
        .selectExpr(
            "stem",
            "opening.polygon_id",
            "opening.line_no",
            "int(earlier_holes + holes - opening.holes) AS ring_no",
            "block",
            "piece_id",
            "length",
            "head",
        )
    )
    latest_starts = (
        pieces.select("stem", "opening.*")
        .groupBy(*POLYGON_KEYS)
        .agg(F.max("line_no").alias("final"))
    )
    return (
        piece_metadata.join(latest_starts, POLYGON_KEYS)
        .filter("line_no >= final")
        .drop("line_no", "final")
    )


def _add_ring_metadata(piece_metadata: DataFrame) -> DataFrame:
    """Add ring-level metadata to each piece, derived from the lengths and first vertices of the ring's pieces."""
    ring_window = Window.partitionBy(*RING_KEYS).orderBy("block")
    full_ring_window = ring_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    origin = F.first("head", ignorenulls=True).over(full_ring_window)
    return piece_metadata.withColumns(
        {
            "ring_id": F.min("piece_id").over(full_ring_window),
            "first_vertex_no": F.sum("length").over(ring_window) - F.col("length"),
            "next_vertex": F.coalesce(
                F.expr(
                    f"lead(head) IGNORE NULLS OVER (PARTITION BY {', '.join(RING_KEYS)} ORDER BY block)"
                ),
                origin,
            ),
            "n_vertices": F.sum("length").over(full_ring_window),
            "origin": origin,
        }
    ).drop("block", "length", "head")
