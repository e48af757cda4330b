"""Shop access metrics per bundle: the number of shops within a radius and the nearest shop at any distance.

*Sites* are rows of ``longitude`` and ``latitude``. *Offers* are rows of a shop's ``place_id``, ``lon`` and ``lat``
and one ``bundle`` that it sells. They are joined on a 3D grid of cubes, which needs no special handling at the poles
or the antimeridian; chord distance ranks shops in the same order as great-circle distance.

Site-offer pairs far outnumber either input, so they are filtered and aggregated in the task that generates them
and are never sorted or shuffled.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName, as_column
from shelfatlas.functions.coordinates import (
    EARTH_RADIUS_KM,
    cartesian_km,
    great_circle_km,
    z_order,
)
from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.operators.nearest import STEPS_PER_KM
from shelfatlas.operators.ordering import exact_median
from shelfatlas.operators.partitioning import split_hot_keys
from shelfatlas.operators.prices import join_bundles
from shelfatlas.storage.scratch import IterationTable, store

_SITE_KEYS = ["longitude", "latitude"]
_SITE_BUNDLE_KEYS = [*_SITE_KEYS, "bundle"]
_SHOP_COLUMNS = ["place_id", "lon", "lat"]
_CUBE_KEYS = ["cube_x", "cube_y", "cube_z"]

# Column names for Cartesian coordinates and for bounding boxes, given as (low, high) bounds per axis.
_SITE_AT, _SHOP_AT, _RIVAL_AT = (
    [f"{name}_{axis}" for axis in "xyz"] for name in ("site", "shop", "rival")
)
_SITE_BOX, _SHOP_BOX = (
    [(f"{axis}_low", f"{axis}_high") for axis in point]
    for point in (_SITE_AT, _SHOP_AT)
)

# An *area* is the set of sites in one cube with no shop for a bundle within the radius.
# A *search* pairs an area with one cube of candidate shops.
_BUNDLE_AREA_KEYS = ["bundle", "area"]
_BUNDLE_CUBE_KEYS = ["bundle", "cube"]
_SEARCH_COLUMNS = [
    *_BUNDLE_AREA_KEYS,
    "cube",
    *(bound for bounds in _SITE_BOX for bound in bounds),
]

# Cube edge lengths for the coarse-to-fine search for distant shops. The first cube contains the whole Earth.
_CUBE_SIZES_KM = (32768, 1024, 128, 32)
_TOLERANCE_KM = 1e-6
_TOLERANCE_SQUARE_KM = 4 * EARTH_RADIUS_KM * _TOLERANCE_KM


def build_shop_offers(observations: DataFrame, bundles: Lookup) -> DataFrame:
    """Build offers, locating each shop at the median ``lon`` and ``lat`` of its deduplicated observations."""
    non_skewed, skewed = split_hot_keys(
        store(observations.select("obs_id", *_SHOP_COLUMNS, "spec_uuid")), "place_id"
    )
    shop_products = _aggregate_small_shop_products(non_skewed.distinct())
    if skewed is not None:
        shop_products = shop_products.unionByName(
            _aggregate_skewed_shop_products(store(skewed.distinct()))
        )
    return (
        join_bundles(shop_products, bundles)
        .select("place_id", "bundle", "lon", "lat")
        .dropna()
        .distinct()
    )


def _aggregate_small_shop_products(observations: DataFrame) -> DataFrame:
    """Return the median location and products of non-skewed shops.

    Each shop is a small fraction of one task's rows, which bounds the size of the collected arrays.
    """
    axes = ("lon", "lat")
    sorted_coords = (F.sort_array(F.collect_list(axis)).alias(axis) for axis in axes)
    shops = observations.groupBy("place_id").agg(
        *sorted_coords, F.collect_set("spec_uuid").alias("products")
    )
    median_template = (
        "(get({0}, int((size({0}) - 1) div 2)) + get({0}, int(size({0}) div 2))) / 2"
    )
    shops = shops.withColumns(
        {axis: F.expr(median_template.format(axis)) for axis in axes}
    )
    return shops.select(*_SHOP_COLUMNS, F.explode("products").alias("spec_uuid"))


def _aggregate_skewed_shop_products(observations: DataFrame) -> DataFrame:
    """Return the median location and products of shops with too many observations for one task."""
    medians = exact_median(
        observations.unpivot("place_id", ["lon", "lat"], "axis", "value"),
        ["place_id", "axis"],
        "value",
    )
    shops = (
        medians.groupBy("place_id").pivot("axis", ["lon", "lat"]).agg(F.first("median"))
    )
    return (
        observations.select("place_id", "spec_uuid").distinct().join(shops, "place_id")
    )


def with_shop_access(
    zones: DataFrame, offers: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per zone and offered ``bundle``, with ``n_shops``, the shop count within ``radius_km``.

    ``zones`` must have ``longitude`` and ``latitude`` columns. ``place_id`` and ``distance_km`` describe the
    nearest shop, with ties broken by lowest id.
    """
    zones = store(zones)
    shops = _aggregate_shops(offers)
    sites = zones.select(*_SITE_KEYS).distinct()
    nearby_matches = store(
        _find_nearest_shops(
            _join_shops_within_radius(sites, shops.drop(*_SHOP_AT), radius_km)
        )
    )
    # The size of this array is bounded by the taxonomy.
    all_bundles = (
        shops.select(F.explode("bundles").alias("bundle"))
        .agg(F.collect_set("bundle"))
        .scalar()
    )
    # Only missing bundles are shuffled as separate rows; a site's nearby bundles are shuffled as one array.
    nearby_bundles = nearby_matches.groupBy(*_SITE_KEYS).agg(
        F.collect_list("bundle").alias("in_reach")
    )
    missing_bundles = F.array_except("on_offer", F.coalesce("in_reach", F.array()))
    coverage = sites.join(nearby_bundles, _SITE_KEYS, "left").withColumn(
        "on_offer", all_bundles
    )
    distant_matches = _find_nearest_shops(
        _find_distant_candidates(
            coverage.select(*_SITE_KEYS, F.explode(missing_bundles).alias("bundle")),
            shops,
        )
    )
    return join_lookup(
        nearby_matches.unionByName(
            store(distant_matches.withColumn("n_shops", F.lit(0)))
        ),
        zones,
        _SITE_KEYS,
    ).select(
        *_SITE_KEYS,
        *zones.drop(*_SITE_KEYS).columns,
        *nearby_matches.drop(*_SITE_KEYS).columns,
    )


def _aggregate_shops(offers: DataFrame) -> DataFrame:
    """Return one row per shop with its ``bundles`` and Cartesian coordinates.

    Z-order partitioning co-locates nearby shops, which makes partial aggregation more effective.
    """
    shops = store(
        offers.groupBy(*_SHOP_COLUMNS).agg(F.collect_list("bundle").alias("bundles"))
    )
    partitioned = shops.repartitionByRange(z_order("lon", "lat"), "place_id")
    return store(
        partitioned.withColumns(dict(zip(_SHOP_AT, cartesian_km("lon", "lat"))))
    )


def _distance_km() -> Column:
    return great_circle_km("lon", "lat", *_SITE_KEYS)


def _find_nearest_shops(pairs: DataFrame) -> DataFrame:
    """Aggregate site-shop pairs into the shop count and nearest shop per site and bundle.

    Distance and id are packed into one exact decimal, since Spark would sort all pairs to find the minimum struct.
    """
    rank = F.expr(
        f"cast(rint(distance_km * {STEPS_PER_KM}D) AS bigint)::decimal(14, 0) * {2**64} + place_id"
    )
    ranked = pairs.withColumn("distance_km", _distance_km()).withColumn("rank", rank)
    nearest_aggs = (
        F.min_by(name, "rank").alias(name) for name in ("place_id", "distance_km")
    )
    return (
        ranked.withColumn("bundle", F.explode("bundles"))
        .groupBy(*_SITE_BUNDLE_KEYS)
        .agg(F.count("*").alias("n_shops"), *nearest_aggs)
    )


def _cube_index(coordinate: Column, cube_size: float) -> Column:
    return F.floor((coordinate + _CUBE_SIZES_KM[0] / 2) / cube_size)


def _cube_columns(point: tuple[Column, ...], cube_size: float) -> list[Column]:
    return [
        _cube_index(coordinate, cube_size).alias(name)
        for name, coordinate in zip(_CUBE_KEYS, point)
    ]


def _cube_id(point_cols: Sequence[str], cube_size: int) -> Column:
    x, y, z = (_cube_index(F.col(axis), cube_size) for axis in point_cols)
    return (x * _CUBE_SIZES_KM[0] + y) * _CUBE_SIZES_KM[0] + z


def _join_shops_within_radius(
    sites: DataFrame, shops: DataFrame, radius_km: float
) -> DataFrame:
    """Join sites to shops within ``radius_km``. Each site is exploded to the eight cubes its radius can overlap."""
    padded_radius = radius_km + _TOLERANCE_KM
    for name, coordinate in zip(_CUBE_KEYS, cartesian_km(*_SITE_KEYS)):
        index_bounds = (
            _cube_index(coordinate + offset, 2 * padded_radius)
            for offset in (-padded_radius, padded_radius)
        )
        sites = sites.withColumn(name, F.explode(F.sequence(*index_bounds)))
    indexed_shops = shops.select(
        "*", *_cube_columns(cartesian_km("lon", "lat"), 2 * padded_radius)
    )
    return join_lookup(sites, indexed_shops, _CUBE_KEYS).filter(
        _distance_km() <= radius_km
    )


def _find_distant_candidates(unmatched_sites: DataFrame, shops: DataFrame) -> DataFrame:
    """Return a small set of candidate shops, including the nearest, for each unmatched site and bundle.

    Uses branch and bound over nested cubes of both sites and shops, so nearby sites share one search.
    """
    unmatched_sites = store(unmatched_sites).withColumns(
        dict(zip(_SITE_AT, cartesian_km(*_SITE_KEYS)))
    )
    offers = shops.select(
        *_SHOP_COLUMNS, *_SHOP_AT, F.explode("bundles").alias("bundle")
    )

    searches_table = IterationTable()
    searches = unmatched_sites.selectExpr(
        "bundle", "0L AS area", "0L AS cube"
    ).distinct()
    for cube_sizes in pairwise(_CUBE_SIZES_KM):
        site_boxes = _compute_inner_bounding_boxes(
            unmatched_sites, _SITE_AT, _SITE_BOX, cube_sizes, "area"
        )
        shop_boxes = _compute_inner_bounding_boxes(
            offers,
            _SHOP_AT,
            _SHOP_BOX,
            cube_sizes,
            "cube",
            F.min("place_id").alias("place_id"),
        )
        searches = (
            searches.select(*_BUNDLE_AREA_KEYS, "cube")
            .join(site_boxes, _BUNDLE_AREA_KEYS)
            .withColumn("area", F.col("inner"))
        )
        candidate_boxes = _prune_candidate_boxes(
            searches.select(*_SEARCH_COLUMNS), shop_boxes, _SHOP_BOX, shops
        )
        searches = searches_table.replace(
            candidate_boxes.withColumn("cube", F.col("inner")).select(*_SEARCH_COLUMNS)
        )

    offers = offers.withColumn("cube", _cube_id(_SHOP_AT, _CUBE_SIZES_KM[-1]))
    offers = join_lookup(
        offers,
        searches.select(*_BUNDLE_CUBE_KEYS).distinct(),
        _BUNDLE_CUBE_KEYS,
        "left_semi",
    )
    candidate_shops = _prune_candidate_boxes(
        searches, offers, list(zip(_SHOP_AT, _SHOP_AT)), shops
    )
    unmatched_sites = unmatched_sites.withColumn(
        "area", _cube_id(_SITE_AT, _CUBE_SIZES_KM[-1])
    )
    pairs = join_lookup(
        unmatched_sites,
        candidate_shops.select(
            *_BUNDLE_AREA_KEYS, *_SHOP_COLUMNS, *_SHOP_AT, *_RIVAL_AT
        ),
        _BUNDLE_AREA_KEYS,
    )
    margin = _squared_distance(_SITE_AT, _SHOP_AT) - _squared_distance(
        _SITE_AT, _RIVAL_AT
    )
    return pairs.filter(margin <= _TOLERANCE_SQUARE_KM).select(
        *_SITE_KEYS, *_SHOP_COLUMNS, F.array("bundle").alias("bundles")
    )


def _compute_inner_bounding_boxes(
    df: DataFrame,
    point_cols: list[str],
    box_cols: list[tuple[str, str]],
    cube_sizes: tuple[int, int],
    outer_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the points' bounding box per bundle and ``inner`` cube, with the parent cube's id in ``outer_col``."""
    bounds = [
        agg_fn(axis).alias(name)
        for axis, names in zip(point_cols, box_cols)
        for agg_fn, name in zip((F.min, F.max), names)
    ]
    cube_ids = (
        _cube_id(point_cols, cube_size).alias(name)
        for cube_size, name in zip(cube_sizes, (outer_col, "inner"))
    )
    return df.groupBy("bundle", *cube_ids).agg(*bounds, *extra_aggs)


def _prune_candidate_boxes(
    searches: DataFrame,
    shop_boxes: DataFrame,
    box_cols: list[tuple[str, str]],
    shops: DataFrame,
) -> DataFrame:
    """Join each search to the shop bounding boxes in its cube that may contain the nearest shop to one of its sites.

    ``shop_boxes`` has one row per box, with the ``place_id`` of a representative shop. An area's reference shop
    (the ``rival_*`` columns) is the representative of the box nearest its center. A box is pruned if every point in
    the area's bounding box is closer to the reference shop than to that box. The margin in squared distance is a
    sum over the axes, and each term is smallest at one of the area's bounds.
    """
    box_lookup = Lookup(shop_boxes, _BUNDLE_CUBE_KEYS)
    centers = (
        [(F.col(low) + F.col(high)) / 2 for low, high in bounds]
        for bounds in (_SITE_BOX, box_cols)
    )
    reference_id = F.min_by("place_id", _squared_distance(*centers)).alias("rival_id")
    positions = shops.select("place_id", *_SHOP_AT).toDF("rival_id", *_RIVAL_AT)
    reference_shops = (
        box_lookup.join(searches)
        .groupBy(*_BUNDLE_AREA_KEYS)
        .agg(reference_id)
        .join(positions, "rival_id")
    )

    def axis_margin(
        site_coord: Column, low: str, high: str, reference_col: str
    ) -> Column:
        return _square(
            F.greatest(F.col(low) - site_coord, site_coord - F.col(high), F.lit(0.0))
        ) - _square(F.col(reference_col) - site_coord)

    min_margin = sum(
        F.least(
            *(
                axis_margin(F.col(site_bound), *shop_bounds, reference_col)
                for site_bound in site_bounds
            )
        )
        for site_bounds, shop_bounds, reference_col in zip(
            _SITE_BOX, box_cols, _RIVAL_AT
        )
    )
    counts = searches.withColumn("n_rows", F.lit(1))
    return box_lookup.join(
        searches.join(reference_shops, _BUNDLE_AREA_KEYS), counts=counts
    ).filter(min_margin <= _TOLERANCE_SQUARE_KM)


def _square(value: Column) -> Column:
    return value * value


def _squared_distance(a: Sequence[ColumnOrName], b: Sequence[ColumnOrName]) -> Column:
    return sum(_square(as_column(p) - as_column(q)) for p, q in zip(a, b))
