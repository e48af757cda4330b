"""Data quality jobs that report problems in the inputs and the resulting data loss in the study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.functions.coordinates import great_circle_km
from shelfatlas.functions.statistics import weighted_mean
from shelfatlas.functions.text import number
from shelfatlas.operators import cleaning, prices, text_match
from shelfatlas.operators.joins import join_lookup, union_with_labels
from shelfatlas.operators.prices import ITEM_KEYS, UNIT_COLUMN
from shelfatlas.operators.ring_faults import find_invalid_rings
from shelfatlas.operators.rings import (
    POLYGON_KEYS,
    deduplicate_polygons,
    measure_polygons,
)
from shelfatlas.operators.robust_prices import MAX_SCORE, find_price_outliers
from shelfatlas.plans.stages import DEFAULT_STATE, Boundaries, Study
from shelfatlas.sources.income import income_faults
from shelfatlas.sources.sinks import save_table
from shelfatlas.sources.tables import Inputs, load_table
from shelfatlas.sources.zone_values import zone_value_faults
from shelfatlas.sources.zones import zone_list_faults
from shelfatlas.storage.scratch import checkpoint, observe_metrics

# Possible outcomes for an observation, in the order the study evaluates them.
OUTCOMES = [
    "shifted",
    "bad_price",
    "no_coordinates",
    "no_zone",
    "unknown_product",
    "no_bundle",
    "no_unit",
    "zero_mean",
    "no_income",
    "used",
]


def rejected_input_lines(
    spark: SparkSession, inputs: Inputs, quarantine: str | None = None
) -> DataFrame:
    """Write invalid income, zone-list and zone-value lines to ``quarantine`` with a rejection reason; return them."""
    validators = {
        "income_lines": income_faults,
        "zone_lines": zone_list_faults,
        "zone_value_lines": zone_value_faults,
    }
    validated = {
        table: validate(load_table(spark, inputs, table))
        for table, validate in validators.items()
    }
    return save_table(
        union_with_labels("source_table", validated).filter("reason IS NOT NULL"),
        quarantine,
    )


def observation_loss_funnel(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    quarantine: str | None = None,
) -> DataFrame:
    """Count the observations that each step of the study drops, and write them to ``quarantine`` with the outcome."""
    count_exprs = {
        outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES
    }
    labelled, metrics = observe_metrics(
        _with_outcome(Study(spark, inputs, state)), **count_exprs
    )
    save_table(labelled.filter("outcome != 'used'"), quarantine)
    n_rows = F.lit([metrics.get[outcome] for outcome in OUTCOMES]).cast("array<bigint>")
    steps = spark.range(1).select(F.posexplode(n_rows).alias("place", "n_rows"))
    return steps.select(
        F.expr("place + 1 AS step_no"),
        F.get(F.lit(OUTCOMES), "place").alias("outcome"),
        "n_rows",
        F.try_divide("n_rows", F.lit(sum(metrics.get.values()))).alias("share"),
    )


def _with_outcome(study: Study) -> DataFrame:
    """Return one row per observation, labelled with the first applicable value in ``OUTCOMES``.

    The first pass aggregates the observations to derive the lookups and their hot keys. The second labels each row.
    """
    observations = study.table("observations")
    bundle_list = F.sort_array(F.collect_list("bundle")).alias("product_bundles")
    enriched = study.bundles.refilled(
        study.bundles.rows.groupBy("spec_uuid").agg(bundle_list)
    ).join(observations, "left")
    group_keys = [*text_match.position(), "product_bundles", UNIT_COLUMN]
    summary = prices.aggregate_totals(
        enriched.withColumn("price", number("normalized_price")),
        group_keys,
        F.count("*").alias("n_rows"),
    )
    summary = checkpoint(summary)
    matcher = text_match.ZoneMatcher(summary, study.centroids)
    summary = matcher.assign(summary)

    totals = summary.filter("zipcode IS NOT NULL AND n_prices > 0").withColumn(
        "bundle", F.explode("product_bundles")
    )
    means = prices.mean_prices(totals).filter("avg_nprice != 0")
    bundles_by_unit = means.groupBy(UNIT_COLUMN).agg(
        F.collect_set("bundle").alias("priced_bundles")
    )
    enriched = join_lookup(
        matcher.assign(enriched), bundles_by_unit, [UNIT_COLUMN], "left", summary
    )
    enriched = join_lookup(
        enriched,
        study.state_income.select("zipcode", "n_records"),
        ["zipcode"],
        "left",
        summary,
    )
    downstream_outcome = F.expr(f"""
        CASE WHEN loc_lat IS NULL OR loc_long IS NULL THEN 'no_coordinates'
             WHEN zipcode IS NULL THEN 'no_zone'
             WHEN product_bundles IS NULL THEN 'unknown_product'
             WHEN size(product_bundles) = 0 THEN 'no_bundle'
             WHEN {UNIT_COLUMN} IS NULL THEN 'no_unit'
             WHEN arrays_overlap(product_bundles, priced_bundles) IS NOT TRUE THEN 'zero_mean'
             WHEN n_records IS NULL THEN 'no_income'
             ELSE 'used' END""")
    return enriched.select(
        *observations.columns,
        F.coalesce(cleaning.price_rejection_reason(), downstream_outcome).alias(
            "outcome"
        ),
    )


def repair_shifted_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Realign and return the observations whose columns are shifted by one position."""
    return cleaning.repair_shifted(
        load_table(spark, inputs, "observations"), load_table(spark, inputs, "taxonomy")
    )


def product_taxonomy_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every product in the taxonomy or observations, with a ``status`` describing its taxonomy mapping."""
    taxonomy_counts = (
        load_table(spark, inputs, "taxonomy")
        .groupBy(F.col("uuid").alias("spec_uuid"))
        .agg(
            F.count("*").alias("n_taxonomy_rows"),
            F.count_distinct("bundle").alias("n_bundles"),
        )
    )
    observation_counts = (
        load_table(spark, inputs, "observations")
        .groupBy("spec_uuid")
        .agg(F.count("*").alias("n_observations"))
    )
    status = """
        CASE WHEN n_taxonomy_rows = 0 THEN 'unknown'
             WHEN n_bundles = 0 THEN 'no_bundle'
             WHEN n_bundles > 1 THEN 'conflict'
             WHEN n_taxonomy_rows > 1 THEN 'repeated'
             WHEN n_observations = 0 THEN 'unobserved'
             ELSE 'ok' END AS status"""
    return (
        taxonomy_counts.join(observation_counts, "spec_uuid", "full")
        .filter("spec_uuid IS NOT NULL")
        .fillna(0)
        .selectExpr("*", status)
    )


def zone_coverage(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Report input coverage and the number of missing bundles per listed ZIP, to help prioritize price collection."""
    study = Study(spark, inputs, state)
    shop_counts = text_match.aggregate_by_position(
        study.priced, study.centroids, ["place_id"], F.count("*").alias("n")
    )
    zone_counts = shop_counts.groupBy("zipcode").agg(
        F.sum("n").alias("n_observations"),
        F.count_distinct("place_id").alias("n_places"),
    )
    index = checkpoint(study.price_index)
    zones = (
        study.centroids.join(study.state_income, "zipcode", "left")
        .join(zone_counts, "zipcode", "left")
        .join(
            index.groupBy("zipcode").agg(F.count("*").alias("n_bundles")),
            "zipcode",
            "left",
        )
    )
    count_columns = ["n_observations", "n_places", "n_bundles"]
    return zones.fillna(0, count_columns).select(
        "zipcode",
        F.isnotnull("lat_token").alias("has_centroid"),
        F.isnotnull("n_records").alias("has_income"),
        *count_columns,
        (index.agg(F.count_distinct("bundle")).scalar() - F.col("n_bundles")).alias(
            "n_bundles_missing"
        ),
    )


def price_outliers(
    spark: SparkSession, inputs: Inputs, max_score: float = MAX_SCORE
) -> DataFrame:
    """Find prices far enough from their product's median to be likely data entry errors."""
    outliers = find_price_outliers(Study(spark, inputs).priced, max_score)
    return outliers.select(
        "obs_id", *ITEM_KEYS, "price", "median_price", "mad", "score"
    )


def double_submissions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find (shop, product, time) combinations that were priced under multiple IDs and are therefore double-counted."""
    natural_key = ["place_id", "spec_uuid", "observed_at"]
    submissions = (
        Study(spark, inputs)
        .priced.select(*natural_key, "obs_id", "price")
        .dropna()
        .distinct()
    )
    submission_stats = submissions.groupBy(*natural_key).agg(
        F.count("*").alias("n_ids"),
        F.min("obs_id").alias("first_obs_id"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return submission_stats.filter("n_ids > 1")


def frequent_products(
    spark: SparkSession, inputs: Inputs, min_share: float = 0.005
) -> DataFrame:
    """Find products with at least ``min_share`` of all observations. These dominate their bundle's mean price.

    Counts are exact: tasks already aggregate map-side, so a sketch would lose accuracy without saving any work.
    """
    observations = load_table(spark, inputs, "observations").filter(
        "spec_uuid IS NOT NULL"
    )
    counts = checkpoint(
        observations.groupBy("spec_uuid").agg(F.count("*").alias("n_estimate"))
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_estimate")).scalar())
    return with_total.filter(F.col("n_estimate") / F.col("n_total") >= min_share)


def boundary_ring_faults(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find degenerate, unclosed or self-intersecting rings to review before rendering or point-in-polygon matching."""
    return find_invalid_rings(Boundaries(spark, inputs).pieces)


def centroid_offsets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each listed ZIP's gazetteer centroid, its area-weighted polygon centroid and the distance between them.

    A large ``offset_km`` suggests an incorrect gazetteer centroid, and the polygon centroid can serve as a fallback
    for a missing one. Polygons that appear in multiple map sheets are deduplicated.
    """
    pieces = Boundaries(spark, inputs).zone_pieces
    polygons = (
        measure_polygons(pieces)
        .filter("area_km2 > 0")
        .join(deduplicate_polygons(pieces, ["zipcode"]), POLYGON_KEYS)
    )
    polygon_centroids = polygons.groupBy("zipcode").agg(
        weighted_mean("centroid_lat", "area_km2").alias("polygon_lat"),
        weighted_mean("centroid_lon", "area_km2").alias("polygon_lon"),
    )
    zones = (
        Study(spark, inputs)
        .centroids.drop(*text_match.TOKEN_COLUMNS)
        .join(polygon_centroids, "zipcode", "left")
    )
    return zones.withColumn(
        "offset_km",
        great_circle_km("longitude", "latitude", "polygon_lon", "polygon_lat"),
    )
