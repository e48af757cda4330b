"""Tests for connected components and gap imputation, checked against breadth-first search on small graphs."""

import random
from collections import defaultdict
from statistics import fmean

from pyspark.sql import functions as F

from shelfatlas.operators import gaps
from shelfatlas.operators.components import with_connected_components
from shelfatlas.plans.maps import fill_map_gaps
from shelfatlas.settings import TASK_ROWS
from tests.helpers import (
    assert_rows_equal,
    box,
    make_df,
    make_inputs,
    numbered_lines,
    settings,
    make_sheet,
)


def adjacency(edges) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def reachable(start: int, neighbours) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - visited
    return visited


def test_connected_components_of_chain_star_random_and_edgeless_graphs(
    spark, any_split
):
    rng = random.Random(9)
    nodes = [2**62 + 1, -(2**62), *rng.sample(range(1000), 58)]
    graphs = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [(nodes[5], node) for node in nodes[:40]],
        "scattered": [tuple(rng.choices(nodes, k=2)) for _ in range(30)] * 2,
        "bare": [],
    }
    expected = []
    for name, edges in graphs.items():
        components = [reachable(node, adjacency(edges)) for node in nodes]
        expected += [
            (name, node, min(component), len(component))
            for node, component in zip(nodes, components)
        ]

    components_df = with_connected_components(
        make_df(spark, "graph string, id bigint", [row[:2] for row in expected]),
        make_df(
            spark,
            "graph string, a bigint, b bigint",
            [(name, *e) for name, edges in graphs.items() for e in edges],
        ),
        "id",
        ["graph"],
        size=F.count("*"),
    )
    assert_rows_equal(
        components_df.select("graph", "id", "component", "size"), expected
    )


def test_impute_from_neighbours_fills_gaps_breadth_first(spark, any_split):
    lattice = [
        (n, n + step)
        for n in range(16)
        for step in (1, 4)
        if n + step < 16 and (step == 4 or n % 4 < 3)
    ]
    chain = [(n, n + 1) for n in range(20, 28)]
    disconnected = [(40, 41)]
    rng = random.Random(3)
    random_edges = {
        tuple(sorted(rng.sample([13, 28, *range(60, 100)], 2))) for _ in range(55)
    }
    edges = [*lattice, *chain, *disconnected, *random_edges]
    neighbours = adjacency(edges)
    zones = [*neighbours, 50, 51]
    known_values = {0: 8.0, 3: 0.0, 13: -3.0, 20: 1.0, 28: 2.0, 50: 5.0}

    filled, frontier, hops = {}, known_values, 0
    while frontier:
        filled |= {zone: (hops, value) for zone, value in frontier.items()}
        neighbour_values = {
            zone: [frontier[n] for n in neighbours[zone] if n in frontier]
            for zone in zones
            if zone not in filled
        }
        frontier, hops = {
            zone: fmean(values) for zone, values in neighbour_values.items() if values
        }, hops + 1

    result_df = gaps.impute_from_neighbours(
        make_df(
            spark,
            "zipcode bigint, zone_value double",
            [(zone, known_values.get(zone)) for zone in zones],
        ),
        make_df(spark, "zipcode_a bigint, zipcode_b bigint", edges),
    )
    assert_rows_equal(
        result_df, [(zone, *filled.get(zone, (None, None))) for zone in zones]
    )


def test_fill_map_gaps_propagates_value_along_long_chain(spark):
    chain = [(str(n), box(n, 0, n + 1, 1)) for n in range(1, 301)]
    rows = make_sheet(
        "s",
        [
            *chain,
            ("01", box(0, 5, 1, 6)),
            ("500", box(301, 1, 302, 2)),
            ("lake", box(0, 0, 1, 1)),
        ],
    )
    rows["zone_value_lines"] = numbered_lines(
        {"values.csv": ["zip,value", "1,3", "01,4", "002,9", "lake,9"]}
    )
    expected = [(n, n - 1, 4.0) for n in range(1, 301)] + [(500, None, None)]
    assert_rows_equal(fill_map_gaps(spark, make_inputs(spark, rows)), expected)


def test_fill_map_gaps_iterations_scale_with_partitions_crossed_not_hops(
    spark, monkeypatch
):
    zipcodes = random.Random(5).sample(range(1000), 300)
    rows = make_sheet(
        "s",
        [
            (zipcode, box(n / 4, 0, (n + 1) / 4, 1))
            for n, zipcode in enumerate(zipcodes)
        ],
    )
    rows["zone_value_lines"] = numbered_lines(
        {"values.csv": ["zip,value", f"{zipcodes[0]},3"]}
    )
    edge_counts, original_fill = [], gaps._fill_slices
    monkeypatch.setattr(
        gaps,
        "_fill_slices",
        lambda df: edge_counts.append(df.count()) or original_fill(df),
    )
    with settings(spark, {TASK_ROWS.key: 100}):
        assert_rows_equal(
            fill_map_gaps(spark, make_inputs(spark, rows)),
            [(z, n, 3.0) for n, z in enumerate(zipcodes)],
        )
    assert len(edge_counts) == 6 and max(edge_counts[1:]) <= 100
