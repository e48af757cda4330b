"""Spatial analysis of adjacent ZIP codes. ``neighbours`` lists each pair once, as ``zipcode_a`` and ``zipcode_b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.statistics import has_variation, weighted_mean
from shelfatlas.operators.components import with_connected_components
from shelfatlas.operators.correlation import METRIC_DECIMALS
from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.storage.scratch import checkpoint


def _join_neighbour_metrics(price_index: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return ``metric_a`` and ``metric_b`` for each pair of neighbours and each bundle present in both ZIPs."""

    def select_metrics(suffix: str) -> DataFrame:
        return price_index.selectExpr(
            "bundle", f"zipcode AS zipcode_{suffix}", f"food_metric AS metric_{suffix}"
        )

    with_metric_a = join_lookup(
        checkpoint(neighbours), select_metrics("a"), ["zipcode_a"]
    )
    return join_lookup(with_metric_a, select_metrics("b"), ["bundle", "zipcode_b"])


def spatial_autocorrelation(price_index: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute Moran's I of the food metric per bundle, weighting all pairs of neighbours equally."""
    price_index = checkpoint(price_index)
    bundle_stats = Lookup(
        price_index.groupBy("bundle").agg(
            F.count("*").alias("n_zones"),
            F.avg("food_metric").alias("mean"),
            F.when(has_variation("food_metric"), F.var_pop("food_metric")).alias(
                "variance"
            ),
        ),
        ["bundle"],
    )
    pair_stats = (
        bundle_stats.join(_join_neighbour_metrics(price_index, neighbours))
        .groupBy("bundle")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("avg((metric_a - mean) * (metric_b - mean)) AS covariance"),
        )
    )
    return bundle_stats.rows.join(pair_stats, "bundle", "left").selectExpr(
        "bundle",
        "n_zones",
        "coalesce(n_pairs, 0) AS n_pairs",
        "covariance / variance AS morans_i",
    )


def find_high_price_regions(price_index: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the ZIPs where a bundle costs more than average, each labelled with its contiguous region of such ZIPs."""
    high_price_zones = checkpoint(
        price_index.filter(F.round("food_metric", METRIC_DECIMALS) > 1)
    )
    edges = _join_neighbour_metrics(high_price_zones, neighbours).selectExpr(
        "bundle", "zipcode_a AS a", "zipcode_b AS b"
    )
    totals = {
        "region_zones": F.count("*"),
        "region_food_metric": weighted_mean("food_metric", "n_prices"),
    }
    regions = with_connected_components(
        high_price_zones, edges, "zipcode", ["bundle"], **totals
    )
    return regions.selectExpr("bundle", "zipcode", "component AS region_id", *totals)
