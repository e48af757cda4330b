"""Tests for nearest-centroid and point-in-polygon zone assignment, checked against brute-force search."""

import math
import random

import pytest

from shelfatlas.operators.containment import with_containing_zone
from shelfatlas.operators.nearest import with_nearest_zone
from shelfatlas.plans.stages import Boundaries
from tests.helpers import assert_rows_equal, box, make_df, make_inputs, make_sheet


def distance_km(lon_a, lat_a, lon_b, lat_b) -> float:
    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            math.dist(to_unit_vector(lon_a, lat_a), to_unit_vector(lon_b, lat_b)) / 2
        )
    )


@pytest.mark.parametrize("max_km", [0.3, 5.0, 400.0])
def test_nearest_zone_handles_dense_clusters_pole_and_antimeridian(spark, max_km):
    rng = random.Random(7)
    areas = [
        (-117, 32, 0.2, 0.2),
        (-117, 32, 0.002, 0.002),
        (180, -17, 0.1, 0.1),
        (0, 89.95, 180, 0.05),
        (10, 50, 6, 6),
    ]

    def sample_point() -> tuple[float, float]:
        lon, lat, width, height = rng.choice(areas)
        return (lon + rng.uniform(-width, width) + 180) % 360 - 180, lat + rng.uniform(
            -height, height
        )

    centroid_coords = [sample_point() for _ in range(150)]
    centroids = [
        (zipcode, *coords)
        for zipcode, coords in enumerate(centroid_coords + centroid_coords[:50])
    ]
    points = [sample_point() for _ in range(1500)] + centroid_coords[:5] * 2
    expected = []
    for point in points:
        distance, zipcode = min(
            (distance_km(*point, lon, lat), zipcode) for zipcode, lon, lat in centroids
        )
        expected.append(
            (*point, zipcode, distance) if distance <= max_km else (*point, None, None)
        )
    invalid_points = [(None, 32.0), (243.0, 32.0), (0.0, 90.01)]

    result_df = with_nearest_zone(
        make_df(spark, "lon double, lat double", points + invalid_points),
        make_df(
            spark,
            "zipcode bigint, longitude double, latitude double",
            [*centroids, (-1, None, None)],
        ),
        max_km,
    )
    assert_rows_equal(
        result_df,
        expected + [(*point, None, None) for point in invalid_points],
        tolerance=1e-7,
    )


def is_inside(point, ring) -> bool:
    """Check whether a point is inside a ring by the even-odd rule, casting the ray north (the library casts east)."""
    x, y = point
    edges = zip(ring, ring[1:] + ring[:1])
    crossings = [
        y1 + (x - x1) * (y2 - y1) / (x2 - x1)
        for (x1, y1), (x2, y2) in edges
        if (x1 <= x) != (x2 <= x)
    ]
    return sum(y < crossing_y for crossing_y in crossings) % 2 == 1


def contains(point, exterior, *holes) -> bool:
    return is_inside(point, exterior) and not any(
        is_inside(point, hole) for hole in holes
    )


def test_containing_zone_handles_varied_polygon_sizes_and_shapes(spark, any_split):
    rng = random.Random(8)

    def sample_points(n: int, size: float) -> list[tuple[float, float]]:
        return [(rng.uniform(-size, size), rng.uniform(-size, size)) for _ in range(n)]

    sizes = [0.0004, 0.01, 1, 80, 1000]
    polygons = [
        (
            rng.randrange(1, 12),
            sample_points(9, size),
            sample_points(4, size),
            sample_points(3, size),
        )
        for size in sizes * 3
    ]
    polygons += [
        polygons[0],
        (12, box(-0.25, -0.25, 0.5, 0.5), []),
        (13, [], box(-1, -1, 1, 1)),
        (14, sample_points(2, 1)),
    ]
    points = [point for size in sizes for point in sample_points(300, size)] + [
        (-0.3, 0.5),
        (0.0, 0.0),
        (0.0, 0.0),
    ]
    expected = []
    for point in points:
        zones = {zipcode for zipcode, *rings in polygons if contains(point, *rings)}
        expected.append((*point, min(zones, default=None), len(zones)))

    polygons_df = Boundaries(
        spark, make_inputs(spark, make_sheet("s", polygons))
    ).zone_pieces
    result_df = with_containing_zone(
        make_df(spark, "lon double, lat double", [*points, (None, 0.0)]), polygons_df
    )
    assert_rows_equal(result_df, [*expected, (None, 0.0, None, 0)])
