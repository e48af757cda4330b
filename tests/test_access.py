"""Test within-radius shop counts and nearest-shop lookups against a brute-force search."""

import random
import statistics

import pytest
from pyspark.sql import DataFrame

from shelfatlas.operators.access import build_shop_offers, with_shop_access
from shelfatlas.operators.prices import product_bundles
from tests.helpers import assert_rows_equal, make_df, settings, table
from tests.test_locating import distance_km

ZONES_SCHEMA = "longitude double, latitude double, zipcode bigint"
OFFERS_SCHEMA = "place_id bigint, lon double, lat double, bundle string"
VISITS_SCHEMA = (
    "obs_id bigint, place_id bigint, lon double, lat double, spec_uuid string"
)


def brute_force_search(
    zones: list[tuple], offers: list[tuple], radius_km: float
) -> list[tuple]:
    rows = []
    for *site, zipcode in zones:
        for bundle in {offer[-1] for offer in offers}:
            shops = [
                (distance_km(*site, lon, lat), shop)
                for shop, lon, lat, offer_bundle in offers
                if offer_bundle == bundle
            ]
            distance, nearest = min(shops)
            rows.append(
                (
                    *site,
                    zipcode,
                    bundle,
                    sum(km <= radius_km for km, _ in shops),
                    nearest,
                    distance,
                )
            )
    return rows


def rows_shuffled(df: DataFrame) -> int:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()

    def sum_shuffle_writes(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return sum(
            sum_shuffle_writes(children.apply(n)) for n in range(children.size())
        ) + (metric.isDefined() and metric.get().value())

    return sum_shuffle_writes(replanned_df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("joins", ["broadcast", "no_broadcast"])
def test_shop_access_handles_dense_polar_antimeridian_and_remote_locations(
    spark, request, joins
):
    if joins == "no_broadcast":
        request.getfixturevalue(joins)
    rng = random.Random(3)
    regions = [
        (-117, 32, 0.1, 0.1),
        (180, -17, 0.2, 0.2),
        (0, 89.9, 180, 0.1),
        (10, 50, 3, 3),
        (0, 0, 180, 89),
    ]

    def random_point(candidate_regions: list[tuple]) -> tuple[float, float]:
        lon, lat, width, height = rng.choice(candidate_regions)
        return (lon + rng.uniform(-width, width) + 180) % 360 - 180, lat + rng.uniform(
            -height, height
        )

    shops = [random_point(regions) for _ in range(300)]
    shops = list(enumerate(shops + shops[:60], start=-100))
    offers = [(shop, *coords, "milk") for shop, coords in shops] + [
        (shop, *coords, "fish") for shop, coords in shops[::12]
    ]
    offers += [(1000 + n, *random_point(regions[:1]), "figs") for n in range(80)]
    offers += [(shop, 63.0, -32.0, "") for shop in (2**63 - 1, 2**63 - 2)] + [
        (-(2**63), 63.0, -32.000001, "")
    ]
    sites = [random_point(regions) for _ in range(500)]
    zones = [
        (*site, zipcode) for zipcode, site in enumerate([*sites, sites[0], shops[0][1]])
    ]

    result = with_shop_access(
        make_df(spark, ZONES_SCHEMA, zones), make_df(spark, OFFERS_SCHEMA, offers), 5.0
    )
    assert_rows_equal(result, brute_force_search(zones, offers, 5.0), tolerance=1e-7)


def test_site_shop_pairs_are_not_shuffled(spark, monkeypatch):
    rng = random.Random(4)
    zones = [
        (rng.uniform(-117, -116), rng.uniform(32, 33), zipcode)
        for zipcode in range(2000)
    ]
    offers = [
        (shop, rng.uniform(-115.9, -114), rng.uniform(31.5, 33.5), "milk")
        for shop in range(400)
    ]
    shuffle_counts = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def instrumented_write(df: DataFrame):
        shuffle_counts.append(rows_shuffled(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(instrumented_write))
    result = with_shop_access(
        make_df(spark, ZONES_SCHEMA, zones), make_df(spark, OFFERS_SCHEMA, offers), 5.0
    )
    assert sum(shuffle_counts) + rows_shuffled(result) <= 15 * len(zones)
    assert_rows_equal(result, brute_force_search(zones, offers, 5.0), tolerance=1e-7)


def test_shop_location_is_median_of_distinct_visits_for_large_and_small_groups(spark):
    rng = random.Random(5)
    n_visits = {1: 1, 2: 2, 3: 3, 4: 4, 5: 120, 6: 121}
    shops = [shop for shop, n in n_visits.items() for _ in range(n)]
    visits = [
        (obs_id, shop, rng.random(), rng.random(), rng.choice("abcd"))
        for obs_id, shop in enumerate(shops)
    ]
    products = [
        ("a", None, "milk"),
        ("b", None, "milk"),
        ("b", None, "fish"),
        ("c", None, "figs"),
        ("d", None, None),
    ]
    expected = set()
    for shop in n_visits:
        _, _, lons, lats, observed_uuids = zip(
            *(visit for visit in visits if visit[1] == shop)
        )
        bundles = (
            bundle for uuid, _, bundle in products if uuid in observed_uuids and bundle
        )
        expected |= {
            (shop, bundle, statistics.median(lons), statistics.median(lats))
            for bundle in bundles
        }

    visits_df = make_df(spark, VISITS_SCHEMA, visits + visits[::2])
    with settings(spark, {"spark.shelfatlas.sortRows": 100}):
        assert_rows_equal(
            build_shop_offers(
                visits_df, product_bundles(table(spark, "taxonomy", products))
            ),
            expected,
        )
