"""Tests for map rasterization, checked against a brute-force point-in-polygon test of every pixel."""

import random
from itertools import product

import pytest

from shelfatlas.plans.maps import zone_map_raster
from tests.helpers import (
    assert_rows_equal,
    box,
    make_inputs,
    numbered_lines,
    make_sheet,
)

WINDOW = (-1, 4, 0, 3.1)
PIXELS_PER_DEGREE = 8


def ring_contains(ring, lon, lat):
    edges = [
        (a, b)
        for a, b in zip(ring, ring[1:] + ring[:1])
        if (a[1] > lat) != (b[1] > lat)
    ]
    return (
        sum(lon < a[0] + (lat - a[1]) / (b[1] - a[1]) * (b[0] - a[0]) for a, b in edges)
        % 2
    )


def box_area(ring):
    lons, lats = zip(*ring)
    return (max(lons) - min(lons)) * (max(lats) - min(lats))


@pytest.mark.parametrize("direction", [1, -1])
def test_pixel_uses_covering_polygon_with_smallest_bounding_box(spark, direction):
    rng = random.Random(4)
    random_rings = [
        [(rng.uniform(-2, 5), rng.uniform(-1, 4)) for _ in range(rng.randint(3, 9))]
        for _ in range(5)
    ]
    rings = [
        box(0, 0, 2, 2),
        box(0, 0, 2, 2),
        box(1, 1, 1.5, 1.5),
        box(9, 9, 10, 10),
        [(0, 0)],
        [],
        *random_rings,
    ]
    rings += [[(3.3, 0.2), (1e12, 0.7), (3.3, 1.2)], box(-1, 3, 0, 3.1)]
    rows = make_sheet(
        "s",
        [
            (f"z{n}", ring[::direction], box(0.2, 0.2, 0.8, 0.8))
            for n, ring in enumerate(rings, start=1)
        ],
    )
    rows["zone_value_lines"] = numbered_lines(
        {"values": ["zip,value", "z1,4", "z3,-1"]}
    )

    expected = []
    for x, y in product(range(40), range(24)):
        centre = (
            WINDOW[0] + (x + 0.5) / PIXELS_PER_DEGREE,
            WINDOW[3] - (y + 0.5) / PIXELS_PER_DEGREE,
        )
        if candidates := [
            (box_area(ring), str(n))
            for n, ring in enumerate(rings, start=1)
            if ring_contains(ring, *centre)
        ]:
            polygon_id = min(candidates)[1]
            expected.append(
                (
                    x,
                    y,
                    "s",
                    polygon_id,
                    f"z{polygon_id}",
                    {"1": 1.0, "3": -0.25}.get(polygon_id, 0.0),
                )
            )
    assert_rows_equal(
        zone_map_raster(spark, make_inputs(spark, rows), WINDOW, PIXELS_PER_DEGREE),
        expected,
    )
