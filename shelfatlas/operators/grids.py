"""Aggregations on a regular grid, independent of ZIP codes. Input rows must have valid ``lon`` and ``lat``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.coordinates import grid_cell
from shelfatlas.functions.statistics import weighted_mean
from shelfatlas.operators.components import with_connected_components
from shelfatlas.operators.prices import PRICE_GROUP_KEYS, price_index, aggregate_totals
from shelfatlas.storage.scratch import checkpoint

_CELL_KEYS = ["cell_x", "cell_y"]


def _with_cell(df: DataFrame, cells_per_degree: int) -> DataFrame:
    return df.withColumns(
        {
            cell: grid_cell(axis, cells_per_degree)
            for cell, axis in zip(_CELL_KEYS, ("lon", "lat"))
        }
    )


def build_price_pyramid(df: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Compute ``n_prices`` and ``food_metric`` per zoom level, bundle and cell, with 2^zoom cells per degree.

    Observations are aggregated once at the highest zoom level, then rolled up into coarser cells.
    """
    max_zoom = max(zooms)
    totals = checkpoint(
        aggregate_totals(_with_cell(df, 2**max_zoom), [*_CELL_KEYS, *PRICE_GROUP_KEYS])
    )
    return (
        price_index(totals, _CELL_KEYS)
        .withColumn("zoom", F.explode(F.lit(sorted(set(zooms)))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({cell}, {max_zoom} - zoom) AS {cell}")
                for cell in _CELL_KEYS
            ),
            "bundle",
        )
        .agg(
            F.sum("n_prices").alias("n_prices"),
            weighted_mean("food_metric", "n_prices").alias("food_metric"),
        )
    )


def find_hotspots(df: DataFrame, cells_per_degree: int, min_rows: int) -> DataFrame:
    """Return the cells with at least ``min_rows`` rows, each labelled with its hotspot.

    A hotspot is a connected component of adjacent dense cells, identified by its lowest-numbered cell.
    """
    # Cell IDs are column-major. Columns are padded so that a neighbour offset never wraps into the next one.
    column_height = 360 * cells_per_degree
    cell_counts = (
        _with_cell(df, cells_per_degree)
        .groupBy(*_CELL_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    dense_cells = checkpoint(
        cell_counts.filter(F.col("n_rows") >= min_rows).selectExpr(
            "*", f"cell_x * {column_height} + cell_y AS cell"
        )
    )
    forward_offsets = (
        f"array(1, {column_height - 1}, {column_height}, {column_height + 1})"
    )
    edges = (
        dense_cells.selectExpr("cell AS a", f"explode({forward_offsets}) AS step")
        .selectExpr("a", "a + step AS b")
        .join(dense_cells.selectExpr("cell AS b"), "b", "left_semi")
    )
    totals = {"hotspot_cells": F.count("*"), "hotspot_rows": F.sum("n_rows")}
    id_columns = {
        "hotspot_x": F.min_by("cell_x", "cell"),
        "hotspot_y": F.min_by("cell_y", "cell"),
    }
    return with_connected_components(
        dense_cells, edges, "cell", **id_columns, **totals
    ).select(*_CELL_KEYS, "n_rows", *id_columns, *totals)
