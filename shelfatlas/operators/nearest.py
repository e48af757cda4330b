"""Nearest-neighbour join of observations to ZIP centroids.

The search runs once per *occupied cell* of a fine grid, so its cost does not depend on the observations per cell.
It produces the candidate centroids that could be nearest to some point in the cell, usually just one.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import evaluate_once
from shelfatlas.functions.coordinates import (
    KM_PER_DEGREE,
    cartesian_km,
    great_circle_km,
    is_valid_coordinate,
)
from shelfatlas.operators.joins import join_lookup
from shelfatlas.storage.scratch import checkpoint

_CELLS_PER_DEGREE = 1024
_CELL_KEYS = ["cell_x", "cell_y"]
_CELL_RADIUS_KM = KM_PER_DEGREE / _CELLS_PER_DEGREE / math.sqrt(2)
_CUBE_KEYS = ["cube_x", "cube_y", "cube_z"]

# Distances that round to the same micrometre are treated as tied.
STEPS_PER_KM = 1e9


def with_nearest_zone(
    df: DataFrame, centroids: DataFrame, max_km: float = 5.0
) -> DataFrame:
    """Add ``zipcode`` and ``distance_km`` of the nearest centroid to rows with ``lon`` and ``lat``.

    Both are null if no centroid is within a great-circle distance of ``max_km``. Ties go to the lowest ZIP.
    """
    for cell, axis in zip(_CELL_KEYS, ("lon", "lat")):
        df = df.withColumn(
            cell,
            F.when(
                is_valid_coordinate("lon", "lat"),
                F.floor(F.col(axis) * _CELLS_PER_DEGREE),
            ),
        )
    cell_counts = checkpoint(df.groupBy(*_CELL_KEYS).agg(F.count("*").alias("n_rows")))
    candidates = _find_candidate_centroids(
        cell_counts.drop("n_rows"), centroids, max_km
    )

    def with_distance(site: Column) -> Column:
        distance = great_circle_km("lon", "lat", site["longitude"], site["latitude"])
        return F.struct(site["zipcode"].alias("zipcode"), distance.alias("distance_km"))

    def with_sort_key(site: Column) -> Column:
        return F.struct(F.rint(site["distance_km"] * STEPS_PER_KM), site.alias("site"))

    sites_in_range = F.filter(
        F.transform("shortlist", with_distance),
        lambda site: site["distance_km"] <= max_km,
    )
    nearest = F.array_min(F.transform(sites_in_range, with_sort_key))["site"]
    joined = join_lookup(df, candidates, _CELL_KEYS, "left", cell_counts).withColumn(
        "nearest", evaluate_once(nearest)
    )
    return joined.select(*df.columns, "nearest.*").drop(*_CELL_KEYS)


def _find_candidate_centroids(
    cells: DataFrame, centroids: DataFrame, max_km: float
) -> DataFrame:
    """For each cell, find the centroids no farther from its centre than the nearest one plus the cell's diameter.

    Cells are joined to centroids on a 3D Cartesian grid, which avoids special cases at the poles and the
    antimeridian. Chord distance gives the same ordering as great-circle distance.
    """
    search_radius = max_km + _CELL_RADIUS_KM
    cube_size = 2 * search_radius

    sites = (
        centroids.dropna()
        .groupBy("longitude", "latitude")
        .agg(F.min("zipcode").alias("zipcode"))
    )
    for axis, coord in zip("xyz", cartesian_km("longitude", "latitude")):
        cubes = F.sequence(
            F.floor((coord - search_radius) / cube_size),
            F.floor((coord + search_radius) / cube_size),
        )
        sites = sites.select(
            "*", coord.alias(f"site_{axis}"), F.explode(cubes).alias(f"cube_{axis}")
        )

    centre = cartesian_km(
        *((F.col(cell) + 0.5) / _CELLS_PER_DEGREE for cell in _CELL_KEYS)
    )
    for axis, coord in zip("xyz", centre):
        cells = cells.withColumns(
            {axis: coord, f"cube_{axis}": F.floor(coord / cube_size)}
        )

    chord_km = F.expr(
        "sqrt(pow(x - site_x, 2) + pow(y - site_y, 2) + pow(z - site_z, 2))"
    )
    min_distances = (
        cells.join(sites, _CUBE_KEYS)
        .groupBy(*cells.columns)
        .agg(F.min(chord_km).alias("closest"))
    )
    cutoff_km = F.least(F.col("closest") + 2 * _CELL_RADIUS_KM, F.lit(search_radius))
    candidates = min_distances.join(sites, _CUBE_KEYS).filter(chord_km <= cutoff_km)
    return candidates.groupBy(*_CELL_KEYS).agg(
        F.expr("collect_list((zipcode, longitude, latitude)) AS shortlist")
    )
