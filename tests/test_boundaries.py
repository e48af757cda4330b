"""Test boundary file parsing and polygon ring measurement, validation and simplification."""

import math
import random

import pytest

from shelfatlas.catalog import JOBS
from shelfatlas.definitions import get_definition_sql
from shelfatlas.operators.ring_faults import find_candidate_edge_pairs
from shelfatlas.plans import loading, maps, quality
from shelfatlas.plans.stages import Boundaries
from shelfatlas.settings import BLOCK_LINES
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    box,
    make_inputs,
    numbered_lines,
    rows_per_task,
    settings,
    make_sheet,
    write_tables,
)


def test_polygon_preserves_file_order_of_vertices_and_holes(spark, any_split):
    names = [
        "0",
        "",
        "none",
        "",
        "",
        "",
        " 1",
        "",
        '"92101"',
        "",
        "",
        "",
        "2",
        "",
        "unused",
    ]
    discarded = ["9 9", "1 0 0", "8 8"]
    redefined = [
        "1 5 5",
        "3 4",
        "",
        "0.1E+01\t2",
        "x 1",
        "END",
        "-99999",
        "-99999",
        "6 7 0 0",
    ]
    ring_lines = [*discarded, *redefined, "0 0 0", "1 1"]
    rows = {
        "boundary_name_lines": numbered_lines({"s": names}),
        "boundary_ring_lines": numbered_lines({"s": ring_lines}),
    }
    expected = ("s", "1", "92101", [(3.0, 4.0), (1.0, 2.0)], [[], [(6.0, 7.0)]])
    assert_rows_equal(
        loading.boundary_polygons(spark, make_inputs(spark, rows)), [expected]
    )


@pytest.fixture(scope="module")
def scrambled_sheets(tmp_path_factory) -> str:
    """Write random boundary sheets on a coarse grid so that polygon IDs repeat and rings touch and intersect."""
    rng = random.Random(5)

    def random_line() -> str:
        vertex = f"{rng.randrange(4) / 10} {32 + rng.randrange(4) / 10}"
        return rng.choices(
            [vertex, f"{rng.randrange(25)} 0 0", "-99999", "END", "", "* *"],
            [30, 3, 2, 3, 3, 3],
        )[0]

    names = [
        text
        for polygon_id in range(22)
        for text in (str(polygon_id), "", str(polygon_id % 9), "", "", "")
    ]
    rows = {
        "boundary_name_lines": numbered_lines(dict.fromkeys("abc", names)),
        "boundary_ring_lines": numbered_lines(
            {stem: [random_line() for _ in range(500)] for stem in "abcd"}
        ),
    }
    return write_tables(tmp_path_factory.mktemp("sheets"), rows)


@pytest.mark.parametrize(
    "name",
    [
        "boundary_polygons",
        "polygon_measures",
        "zone_neighbours",
        "boundary_ring_faults",
    ],
)
def test_rings_spanning_multiple_blocks_match_sql_definition(
    spark, scrambled_sheets, name
):
    with settings(spark, {BLOCK_LINES.key: 2}):
        assert_matches_sql(
            JOBS[name](spark, scrambled_sheets),
            scrambled_sheets,
            get_definition_sql(name),
        )


def test_hole_shifts_centroid_regardless_of_winding_order(spark):
    outer = box(0, 59, 4, 61)
    hole = box(0.5, 59.5, 1.5, 60.5)
    rows = make_sheet("s", [("a", outer, hole), ("b", outer[::-1], hole[:-1])])
    measures = maps.polygon_measures(spark, make_inputs(spark, rows))
    expected = (0.0, 4.0, 59.0, 61.0, 15 / 7, 60.0, 7 * 111.195**2 / 2)
    assert_rows_equal(
        measures, [("s", "1", "a", *expected), ("s", "2", "b", *expected)]
    )


def test_detects_self_intersection_from_outlier_vertex_among_short_edges(spark):
    circle = [
        (math.cos(n * math.tau / 2000) / 100, math.sin(n * math.tau / 2000) / 100)
        for n in range(2000)
    ]
    valid, intersecting = (
        [outlier, *circle[1:], outlier] for outlier in [(170.0, 0.1), (-170.0, 0.1)]
    )
    faults = quality.boundary_ring_faults(
        spark, make_inputs(spark, make_sheet("s", [("a", valid), ("b", intersecting)]))
    )
    assert_rows_equal(faults, [("s", "2", 0, "self_crossing", 2001)])


def distance_to_segment(point, start, end) -> float:
    point = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    return abs(
        point - (min(1, max(0, (point / segment).real)) * segment if segment else 0)
    )


def reference_douglas_peucker(ring, first: int, last: int) -> list[int]:
    distances = {
        n: distance_to_segment(ring[n], ring[first], ring[last])
        for n in range(first + 1, last)
    }
    max_distance = max(distances.values(), default=0)
    if max_distance <= 0.0005:
        return []
    split = min(
        n for n, distance in distances.items() if distance >= max_distance - 1e-12
    )
    return [
        *reference_douglas_peucker(ring, first, split),
        split,
        *reference_douglas_peucker(ring, split, last),
    ]


def test_simplified_rings_match_reference_douglas_peucker(spark, any_split):
    rng = random.Random(6)

    def make_noisy_circle(n: int) -> list[tuple[float, float]]:
        circle = [
            (math.cos(step * math.tau / n) / 100, math.sin(step * math.tau / n) / 100)
            for step in range(n)
        ]
        return [(rng.gauss(x - 117, 3e-4), rng.gauss(y + 32, 3e-4)) for x, y in circle]

    outer = make_noisy_circle(90)
    zigzag = [(n / 100, n % 2 / 100) for n in range(27)]
    collinear = [(n / 100, 0.0) for n in range(40)]
    triangle = [(n / 100, min(n, 30 - n) / 100) for n in range(31)]
    tiny_box = box(0.0, 0.0, 1e-4, 1e-4)
    polygons = [
        ("a", outer + outer[:1], [], make_noisy_circle(12)),
        ("b", zigzag, collinear, triangle),
        ("c", [(1.0, 1.0)], tiny_box),
    ]

    expected = []
    for polygon_id, (_, *rings) in enumerate(polygons, start=1):
        for ring_no, ring in enumerate(rings):
            simplified_indices = [
                0,
                *reference_douglas_peucker(ring, 0, len(ring) - 1),
                len(ring) - 1,
            ]
            indices = (
                simplified_indices if len(simplified_indices) > 3 else range(len(ring))
            )
            expected += [("s", str(polygon_id), ring_no, n, *ring[n]) for n in indices]
    assert_rows_equal(
        maps.simplify_boundaries(spark, make_inputs(spark, make_sheet("s", polygons))),
        expected,
        tolerance=0,
    )


def pairs_per_task(spark, ring) -> list[int]:
    return rows_per_task(
        find_candidate_edge_pairs(
            Boundaries(
                spark, make_inputs(spark, make_sheet("s", [("ring", ring)]))
            ).pieces
        )
    )


def test_detects_self_intersection_in_dense_zigzag_without_comparing_all_edge_pairs(
    spark,
):
    def make_zigzag_ring(shifted_index: int | None) -> list:
        zigzag = [
            ((n + 2.5 * (n == shifted_index)) * 1e-5, n % 2 * 0.9)
            for n in range(32_000)
        ]
        unrotated = [*zigzag, (0.33, -0.1), (0, -0.1), zigzag[0]]
        return [
            (-117 + 0.8 * x - 0.6 * y, 33 + 0.6 * x + 0.8 * y) for x, y in unrotated
        ]

    inputs = make_inputs(
        spark,
        make_sheet(
            "s", [("sound", make_zigzag_ring(None)), ("bent", make_zigzag_ring(20_001))]
        ),
    )
    assert_rows_equal(
        quality.boundary_ring_faults(spark, inputs),
        [("s", "2", 0, "self_crossing", 32_003)],
    )
    pair_counts = pairs_per_task(spark, make_zigzag_ring(None))
    assert sum(pair_counts) < 32_000**2 / 20 and max(pair_counts) < sum(pair_counts) / 4


def test_edge_pairs_are_distributed_across_tasks_when_strips_cannot_separate_edges(
    spark,
):
    polar_coords = [(0.01 + 0.3 * (n % 2), n * math.tau / 4000) for n in range(4000)]
    pair_counts = pairs_per_task(
        spark,
        [
            (0.5 + r * math.cos(angle), 0.5 + r * math.sin(angle))
            for r, angle in polar_coords
        ],
    )
    assert max(pair_counts) < sum(pair_counts) / 3
