"""Jobs that evaluate how observations are assigned to ZIPs: by text match, nearest centroid or point-in-polygon."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.functions.coordinates import is_valid_coordinate
from shelfatlas.operators import nearest, prices, text_match
from shelfatlas.operators.cleaning import with_coordinates
from shelfatlas.operators.containment import with_containing_zone
from shelfatlas.operators.correlation import correlate
from shelfatlas.operators.grids import find_hotspots
from shelfatlas.operators.joins import join_lookup, union_with_labels
from shelfatlas.operators.text_match import TOKEN_COLUMNS
from shelfatlas.plans.stages import DEFAULT_STATE, Boundaries, Study
from shelfatlas.sources.tables import Inputs
from shelfatlas.storage.scratch import checkpoint, store

DEFAULT_REACH_KM = 5.0


def _match_by_nearest_centroid(study: Study, df: DataFrame, max_km: float) -> DataFrame:
    return nearest.with_nearest_zone(with_coordinates(df), study.centroids, max_km)


def _match_by_polygon(study: Study, df: DataFrame) -> DataFrame:
    pieces = join_lookup(
        Boundaries(study.spark, study.inputs).zone_pieces,
        study.listed_zones,
        ["zipcode"],
    )
    return with_containing_zone(with_coordinates(df), pieces)


def nearest_zone(
    spark: SparkSession, inputs: Inputs, max_km: float = DEFAULT_REACH_KM
) -> DataFrame:
    """Return each priced observation with the nearest listed ZIP centroid within ``max_km`` and the distance to it."""
    study = Study(spark, inputs)
    return _match_by_nearest_centroid(study, study.priced, max_km).select(
        "obs_id", "zipcode", "distance_km"
    )


def polygon_zone(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each priced observation with the lowest listed ZIP that contains it and the number of containing ZIPs."""
    study = Study(spark, inputs)
    return _match_by_polygon(study, study.priced).select("obs_id", "zipcode", "n_zones")


def zone_match_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the precision and recall of text matching per ZIP, using the boundaries as ground truth."""
    study = Study(spark, inputs)
    polygon_matches = _match_by_polygon(study, study.priced).withColumnRenamed(
        "zipcode", "by_polygon"
    )
    position_counts = checkpoint(
        polygon_matches.groupBy(*text_match.position(), "by_polygon").count()
    )
    assignments = text_match.assign_zone(position_counts, study.centroids)
    match_counts = assignments.selectExpr(
        "stack(2, zipcode, count, 0L, if(zipcode = by_polygon, count, 0L), by_polygon, 0L, count, 0L)"
        " AS (zipcode, n_text, n_polygon, n_both)"
    )
    totals = (
        match_counts.dropna()
        .groupBy("zipcode")
        .agg(*(F.sum(c).alias(c) for c in ("n_text", "n_polygon", "n_both")))
    )
    return totals.selectExpr(
        "*",
        "try_divide(n_both, n_text) AS match_precision",
        "try_divide(n_both, n_polygon) AS match_recall",
    )


def correlation_by_match_method(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    max_km: float = DEFAULT_REACH_KM,
) -> DataFrame:
    """Compute the study's correlation coefficients for each ZIP matching ``method``: 'text', 'nearest' and 'polygon'."""
    study = Study(spark, inputs, state)
    grouped = prices.join_price_groups(study.priced, study.bundles)
    position_totals = store(
        prices.aggregate_totals(
            grouped, [*text_match.POSITION_COLUMNS, *prices.PRICE_GROUP_KEYS]
        )
    )
    assignments = {
        "text": text_match.assign_zone(position_totals, study.centroids),
        "nearest": _match_by_nearest_centroid(study, position_totals, max_km),
        "polygon": _match_by_polygon(study, position_totals),
    }
    method_totals = {
        name: prices.merge_totals(df.filter("zipcode IS NOT NULL"), prices.CELL_KEYS)
        for name, df in assignments.items()
    }
    index = prices.price_index(
        checkpoint(union_with_labels("method", method_totals)), scope=["method"]
    )
    return correlate(study.with_income(index), ["method", "bundle"])


def token_precision_sweep(
    spark: SparkSession, inputs: Inputs, precisions: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Count matched, ambiguous and unmatched observations for text matching at each decimal precision."""
    study = Study(spark, inputs)
    centroids = checkpoint(study.centroids)
    base_counts = checkpoint(
        study.priced.groupBy(*text_match.position(max(precisions))).agg(
            F.count("*").alias("n_rows")
        )
    )

    def compute_match_stats(decimals: int) -> DataFrame:
        positions = base_counts.groupBy(*text_match.position(decimals)).agg(
            F.sum("n_rows").alias("n_rows")
        )
        matches = text_match.token_matches(
            positions, text_match.with_tokens(centroids, decimals), decimals
        )
        assignments = matches.groupBy(*positions.columns).agg(
            F.min("zipcode").alias("winner"), F.max("last_zipcode").alias("last")
        )
        return assignments.selectExpr(
            f"{decimals} AS decimals",
            "coalesce(sum(n_rows), 0) AS n_matched",
            "coalesce(sum(if(winner != last, n_rows, 0)), 0) AS n_ambiguous",
            "count(DISTINCT winner) AS n_zones",
        )

    n_rows = base_counts.selectExpr("coalesce(sum(n_rows), 0)").scalar()
    return reduce(DataFrame.union, map(compute_match_stats, precisions)).select(
        "decimals",
        "n_matched",
        "n_ambiguous",
        (n_rows - F.col("n_matched")).alias("n_unmatched"),
        "n_zones",
    )


def zone_match_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count, per ZIP pair, the observations that match both ZIPs and are assigned to the lower one."""
    study = Study(spark, inputs)
    positions = study.priced.groupBy(*text_match.position()).count()
    matched_tokens = F.sort_array(F.collect_set(F.struct("zipcode", *TOKEN_COLUMNS)))
    match_counts = (
        text_match.token_matches(positions, study.centroids)
        .groupBy(*positions.columns)
        .agg(matched_tokens.alias("matches"))
        .selectExpr("count", "matches[0].zipcode AS winner_zipcode", "inline(matches)")
        .groupBy(
            "winner_zipcode",
            *TOKEN_COLUMNS,
            F.expr("zipcode = winner_zipcode AS same_tokens"),
        )
        .agg(F.sum("count").alias("n_rows"))
    )
    return (
        join_lookup(study.centroids, match_counts, TOKEN_COLUMNS)
        .filter("zipcode != winner_zipcode")
        .selectExpr(
            "winner_zipcode", "zipcode AS loser_zipcode", "n_rows", "same_tokens"
        )
    )


def shop_zones(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each shop's most frequently matched ZIP, a fallback for observations with invalid or missing coordinates.

    Of the shop's priced observations, ``n_agreeing`` matched that ZIP, ``n_elsewhere`` matched a different ZIP
    and ``n_unplaced`` were unmatched.
    """
    zone_counts = (
        Study(spark, inputs)
        .assigned.filter("place_id IS NOT NULL")
        .groupBy("place_id", "zipcode")
        .count()
    )
    shops = zone_counts.groupBy("place_id").agg(
        F.expr(
            "min_by((zipcode, count), nvl2(zipcode, (-count, zipcode), NULL)) AS winner"
        ),
        F.expr("sum(nvl2(zipcode, count, 0)) AS n_placed"),
        F.expr("sum(nvl2(zipcode, 0, count)) AS n_unplaced"),
    )
    n_agreeing = "coalesce(winner.count, 0)"
    return shops.selectExpr(
        "place_id",
        "winner.zipcode",
        f"{n_agreeing} AS n_agreeing",
        f"n_placed - {n_agreeing} AS n_elsewhere",
        "n_unplaced",
    )


def unmatched_hotspots(
    spark: SparkSession, inputs: Inputs, min_rows: int = 3, cells_per_degree: int = 64
) -> DataFrame:
    """Find contiguous areas where many observations are dropped because they match no ZIP's tokens."""
    unmatched = with_coordinates(
        Study(spark, inputs).assigned.filter("zipcode IS NULL")
    )
    return find_hotspots(
        unmatched.filter(is_valid_coordinate("lon", "lat")), cells_per_degree, min_rows
    )
