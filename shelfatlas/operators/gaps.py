"""Imputation of missing ZIP values by breadth-first propagation from ZIPs with known values.

ZIPs with missing values are split into partitions (the ``slice`` column) with a bounded number of edges. A task
imputes its entire partition, over any number of hops, from the known ZIPs and the current values of neighbours in
other partitions. A partition is recomputed whenever one of those neighbours changes. The number of iterations
therefore depends on how many partitions a value crosses, not on the number of hops.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.arrays import concat_ranges
from shelfatlas.operators.joins import join_lookup
from shelfatlas.operators.ordering import with_cumulative_counts
from shelfatlas.settings import TASK_ROWS
from shelfatlas.storage.scratch import IterationTable, checkpoint, store

_EDGE_COLUMNS = ["slice", "zipcode", "neighbour", "neighbour_slice"]
_IMPUTED_SCHEMA = "slice bigint, zipcode bigint, hops int, zone_value double"
_UNREACHED = np.iinfo(np.int32).max


def impute_from_neighbours(
    zones: DataFrame, neighbours: DataFrame, locality: Sequence[str] = ()
) -> DataFrame:
    """Impute null ``zone_value`` entries and add ``hops`` to the nearest known ZIP, or null if none is reachable.

    Each ZIP gets the mean of its neighbours that are one hop closer. ``neighbours`` lists each pair once, as
    ``zipcode_a`` and ``zipcode_b``. ``locality`` names columns of ``zones`` that sort nearby ZIPs together.
    """
    zones = checkpoint(zones)
    links = _build_partitioned_edges(zones, neighbours, locality)
    local_edges = links.filter("neighbour_slice IS NULL OR neighbour_slice = slice")
    boundary_edges = links.filter("neighbour_slice != slice")
    boundary_table = IterationTable()
    imputed_table = IterationTable()
    imputed = imputed_table.replace(_fill_slices(local_edges))
    while True:
        boundary_edges, metrics = boundary_table.replace_measured(
            _update_boundary_edges(boundary_edges, imputed),
            changes=F.count_if("changed"),
        )
        if not metrics["changes"]:
            break
        stale_partitions = boundary_edges.filter("changed").select("slice").distinct()
        recomputed = _fill_slices(
            local_edges.unionByName(boundary_edges.drop("changed")).join(
                stale_partitions, "slice", "left_semi"
            )
        )
        imputed = imputed_table.replace(
            imputed.join(stale_partitions, "slice", "left_anti").unionByName(recomputed)
        )

    known = zones.filter("zone_value IS NOT NULL").selectExpr(
        "zipcode", "0 AS hops", "zone_value"
    )
    return zones.select("zipcode").join(
        known.unionByName(imputed.drop("slice")), "zipcode", "left"
    )


def _build_partitioned_edges(
    zones: DataFrame, neighbours: DataFrame, locality: Sequence[str]
) -> DataFrame:
    """Assign each ZIP with a missing value to a ``slice`` and return one edge per ``neighbour``.

    Each neighbour has either its own ``neighbour_slice`` or a known value at 0 hops.
    """
    bidirectional_sql = (
        "stack(2, zipcode_a, zipcode_b, zipcode_b, zipcode_a) AS (zipcode, neighbour)"
    )
    links = checkpoint(neighbours).selectExpr(bidirectional_sql)
    missing = zones.filter("zone_value IS NULL").join(
        links.groupBy("zipcode").count(), "zipcode"
    )
    zone_partitions = with_cumulative_counts(
        missing, [], [*locality, "zipcode"], "count"
    ).selectExpr(
        "zipcode", f"n_before div {TASK_ROWS.value(zones.sparkSession)} AS slice"
    )
    neighbour_state = zones.join(zone_partitions, "zipcode", "left").selectExpr(
        "zipcode AS neighbour",
        "slice AS neighbour_slice",
        "nvl2(zone_value, 0, NULL) AS hops",
        "zone_value",
    )
    return store(
        join_lookup(
            join_lookup(links, zone_partitions, ["zipcode"]),
            neighbour_state,
            ["neighbour"],
        )
    )


def _update_boundary_edges(boundary_edges: DataFrame, imputed: DataFrame) -> DataFrame:
    """Refresh each edge's neighbour state, setting ``changed`` if it differs and can affect the edge's ZIP."""
    neighbour_state = imputed.selectExpr(
        "zipcode AS neighbour", "hops AS new_hops", "zone_value AS new_value"
    )
    current_hops = imputed.selectExpr("zipcode", "hops AS own_hops")
    has_changed = "NOT (hops <=> new_hops AND zone_value <=> new_value) AND (own_hops IS NULL OR new_hops < own_hops)"
    return (
        boundary_edges.join(neighbour_state, "neighbour", "left")
        .join(current_hops, "zipcode", "left")
        .selectExpr(
            *_EDGE_COLUMNS,
            f"{has_changed} AS changed",
            "new_hops AS hops",
            "new_value AS zone_value",
        )
    )


def _fill_slices(links: DataFrame) -> DataFrame:
    return links.groupBy("slice").applyInArrow(_impute_partition, _IMPUTED_SCHEMA)


def _impute_partition(links: pa.Table) -> pa.Table:
    """Impute one partition by vectorized breadth-first search. External neighbours are seeded at their hop count."""
    # Sort for deterministic floating-point sums, so a partition's result only changes if its boundary edges do.
    links = links.sort_by([("neighbour", "ascending"), ("zipcode", "ascending")])
    zipcodes, endpoints = np.unique(
        [links[end].to_numpy() for end in ("neighbour", "zipcode")], return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    edge_offsets = np.searchsorted(src, np.arange(len(zipcodes) + 1))
    hops = np.full(len(zipcodes), _UNREACHED, np.int32)
    values = np.zeros(len(zipcodes))
    hops[src] = links["hops"].fill_null(_UNREACHED).to_numpy()
    values[src] = links["zone_value"].fill_null(0).to_numpy()
    is_missing = hops == _UNREACHED

    seeds = np.argsort(hops, kind="stable")
    seed_hops = np.append(hops[seeds], _UNREACHED)
    frontier, level = seeds[:0], seed_hops[0]
    while level < _UNREACHED:
        start, stop = np.searchsorted(seed_hops, [level, level + 1])
        frontier = np.union1d(frontier, seeds[start:stop])
        out_edges = concat_ranges(
            edge_offsets[frontier], edge_offsets[frontier + 1] - edge_offsets[frontier]
        )
        out_edges = out_edges[hops[dst[out_edges]] == _UNREACHED]
        frontier, frontier_indices = np.unique(dst[out_edges], return_inverse=True)
        hops[frontier] = level + 1
        values[frontier] = np.bincount(
            frontier_indices, values[src[out_edges]]
        ) / np.bincount(frontier_indices)
        level = level + 1 if len(frontier) else seed_hops[stop]

    reached = np.flatnonzero(is_missing & (hops < _UNREACHED))
    imputed = {
        "zipcode": zipcodes[reached],
        "hops": hops[reached],
        "zone_value": values[reached],
    }
    return pa.table({"slice": pa.repeat(links["slice"][0], len(reached)), **imputed})
