"""Descriptive price reports by income group, location and package size, plus price distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfatlas.functions.calendar import month_start
from shelfatlas.functions.coordinates import is_valid_coordinate
from shelfatlas.functions.statistics import weighted_mean
from shelfatlas.functions.text import number
from shelfatlas.operators import access, prices, text_match
from shelfatlas.operators.cleaning import with_coordinates
from shelfatlas.operators.correlation import INCOME_DECIMALS, METRIC_DECIMALS
from shelfatlas.operators.joins import join_lookup
from shelfatlas.operators.ordering import top_k_per_group, cumulative_value_counts
from shelfatlas.operators.prices import ITEM_KEYS, PRICE_GROUP_KEYS
from shelfatlas.operators.profiles import correlate_bundles
from shelfatlas.operators.sampling import stratified_sample
from shelfatlas.plans.stages import DEFAULT_STATE, Study
from shelfatlas.sources.tables import Inputs
from shelfatlas.storage.scratch import checkpoint, store

# Accuracy for percentile_approx; the relative rank error is about 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def income_quintile_prices(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Average the food metric per bundle and ZIP income quintile. Quintile 1 is the lowest; ties share a quintile."""
    points = checkpoint(Study(spark, inputs, state).points)
    points = points.withColumn("income", F.round("weighted_agi", INCOME_DECIMALS))
    income_counts = cumulative_value_counts(
        points.select("zipcode", "income").distinct(), [], "income"
    )
    quintiles = income_counts.selectExpr(
        "income", "int(1 + 5 * n_before div n_total) AS quintile"
    )
    return (
        join_lookup(points, quintiles, ["income"])
        .groupBy("bundle", "quintile")
        .agg(
            F.count("*").alias("n_zones"),
            F.avg("weighted_agi").alias("avg_weighted_agi"),
            F.avg("food_metric").alias("avg_food_metric"),
        )
    )


def food_affordability(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute each ZIP's basket price index across all its bundles and compare it with income.

    Bundles are weighted by their total price count. A ``burden`` above 1 means food is expensive relative to income.
    """
    study = Study(spark, inputs, state)
    price_index = checkpoint(study.price_index)
    weights = price_index.groupBy("bundle").agg(F.sum("n_prices").alias("weight"))
    baskets = (
        join_lookup(price_index, weights, ["bundle"])
        .groupBy("zipcode")
        .agg(
            F.count("*").alias("n_bundles"),
            weighted_mean("food_metric", "weight").alias("basket_index"),
        )
    )
    zones = checkpoint(
        study.with_income(baskets).selectExpr(
            "*", "sum_agi / sum_returns AS agi_per_return"
        )
    )
    overall_agi_per_return = zones.selectExpr(
        "try_divide(sum(sum_agi), sum(sum_returns))"
    ).scalar()
    return zones.withColumn("overall", overall_agi_per_return).selectExpr(
        *baskets.columns,
        "agi_per_return",
        "if(agi_per_return > 0 AND overall > 0, basket_index * overall / agi_per_return, NULL) AS burden",
    )


def food_access(
    spark: SparkSession,
    inputs: Inputs,
    reach_km: float = 5.0,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Report shop access and income per ZIP and bundle to identify food deserts.

    Each row has the number of shops within ``reach_km`` of the ZIP centroid and the nearest shop.
    """
    study = Study(spark, inputs, state)
    visits = with_coordinates(study.priced.filter("place_id IS NOT NULL")).filter(
        is_valid_coordinate("lon", "lat")
    )
    zones = study.centroids.select("zipcode", "longitude", "latitude").dropna()
    zones = zones.join(
        study.state_income.select("zipcode", "weighted_agi"), "zipcode", "left"
    )
    zone_access = access.with_shop_access(
        zones, access.build_shop_offers(visits, study.bundles), reach_km
    )
    return zone_access.select(
        "zipcode", "bundle", "n_shops", "place_id", "distance_km", "weighted_agi"
    )


def zone_price_extremes(
    spark: SparkSession, inputs: Inputs, k: int = 10, min_prices: int = 5
) -> DataFrame:
    """Return each bundle's ``k`` most and ``k`` least expensive ZIPs among those with ``min_prices`` or more prices."""
    candidates = Study(spark, inputs).price_index.filter(
        F.col("n_prices") >= min_prices
    )
    exploded = candidates.selectExpr(
        "*", "explode(map('dearest', -1, 'cheapest', 1)) AS (side, direction)"
    )
    sort_keys = [
        F.round("food_metric", METRIC_DECIMALS) * F.col("direction"),
        "zipcode",
    ]
    return top_k_per_group(exploded, ["bundle", "side"], sort_keys, k).selectExpr(
        "bundle", "side", "place AS price_rank", "zipcode", "n_prices", "food_metric"
    )


def bundle_pair_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute pairwise correlations between the bundles' price indexes across ZIPs."""
    return correlate_bundles(Study(spark, inputs).price_index)


def regional_price_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up each bundle's relative prices to city, state and total level, with exact counts."""
    study = Study(spark, inputs)
    totals = store(study.totals_of(study.priced, ["spec_uuid"]))
    places = study.places.select("zipcode", "state", "city").fillna("(unknown)")
    enriched_totals = join_lookup(
        prices.with_mean_price(totals, totals), places, ["zipcode"]
    )
    area_keys = ["bundle", "area_level", "state", "city"]

    def roll_up(df: DataFrame, *agg_exprs: Column) -> DataFrame:
        levels = [["bundle", "state", "city"], ["bundle", "state"], ["bundle"]]
        level_sql = "CASE WHEN grouping(state) = 1 THEN 'total' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END"
        return (
            df.groupingSets(levels, *levels[0])
            .agg(F.expr(level_sql).alias("area_level"), *agg_exprs)
            .fillna("(all)")
        )

    # Each ZIP belongs to one city, so ZIP counts are additive across levels; only products need a distinct count.
    zone_totals = enriched_totals.groupBy("bundle", "state", "city", "zipcode").agg(
        F.expr("sum(n_prices) AS n_prices"),
        F.expr("sum(price_sum / avg_nprice) AS relative_sum"),
    )
    metrics = roll_up(
        zone_totals,
        F.expr("sum(n_prices) AS n_prices"),
        F.expr("count(*) AS n_zones"),
        F.expr("sum(relative_sum) / sum(n_prices) AS food_metric"),
    )
    city_products = enriched_totals.select(
        "bundle", "state", "city", "spec_uuid"
    ).distinct()
    product_counts = roll_up(
        city_products, F.count_distinct("spec_uuid").alias("n_products")
    )
    return metrics.join(product_counts, area_keys).select(
        *area_keys, "n_prices", "n_zones", "n_products", "food_metric"
    )


def package_variant_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean unit price per product and package size, and its ratio to the mean across all sizes."""
    observations = Study(spark, inputs).priced.dropna(subset=[*ITEM_KEYS, "size_units"])
    # Pre-aggregate so that sizes are parsed once per distinct string instead of once per observation.
    raw_size_totals = prices.aggregate_totals(
        observations, [*ITEM_KEYS, "size", "size_units"]
    )
    package_keys = [*ITEM_KEYS, "pack_size", "size_units"]
    totals = (
        checkpoint(raw_size_totals)
        .withColumn("pack_size", number("size"))
        .filter("pack_size > 0")
    )
    products = prices.merge_totals(totals, ITEM_KEYS).select(
        *ITEM_KEYS, prices.mean_price().alias("product_price")
    )
    packages = prices.merge_totals(totals, package_keys).withColumn(
        "avg_price", prices.mean_price()
    )
    return join_lookup(packages, products, ITEM_KEYS).selectExpr(
        *package_keys,
        "n_prices",
        "avg_price",
        "try_divide(avg_price, product_price) AS price_ratio",
    )


def bundle_inflation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each bundle's month-over-month ``price_change`` and chained index ``price_level``.

    Only shelves (product-shop pairs) priced in both months are compared, so a change in sample composition is not
    mistaken for a change in prices. The change is the geometric mean of their price ratios.
    A month with no matched shelves has no known change, so a new chain starts after it. The level is relative to
    the chain's ``base_month``.
    """
    study = Study(spark, inputs)
    shelf_keys = ["place_id", *ITEM_KEYS]
    observations = study.priced.filter("price > 0").dropna(
        subset=[*shelf_keys, "observed_at"]
    )
    monthly_prices = observations.groupBy(
        *shelf_keys, month_start("observed_at").alias("month_start")
    ).agg(F.avg(F.ln("price")).alias("log_price"))
    previous = F.lag(F.struct("month_start", "log_price")).over(
        Window.partitionBy(*shelf_keys).orderBy("month_start")
    )
    pairs = monthly_prices.withColumn("earlier", previous).filter(
        "add_months(earlier.month_start, 1) = month_start"
    )
    bundles = prices.product_bundles(
        study.table("taxonomy").select("uuid", "bundle").dropna().distinct()
    )
    changes = (
        prices.join_bundles(pairs, bundles)
        .groupBy("bundle", "month_start")
        .agg(
            F.count("*").alias("n_shelves"),
            F.expr("exp(avg(log_price - earlier.log_price)) AS price_change"),
        )
    )
    bundle_window = Window.partitionBy("bundle").orderBy("month_start")
    prev_month = F.add_months("month_start", -1)
    is_chain_start = ~F.lag("month_start").over(bundle_window).eqNullSafe(prev_month)
    chains = changes.withColumn(
        "base_month", F.max(F.when(is_chain_start, prev_month)).over(bundle_window)
    )
    chain_window = Window.partitionBy("bundle", "base_month").orderBy("month_start")
    return chains.withColumn(
        "price_level", F.product("price_change").over(chain_window)
    )


def approx_price_quantiles(
    spark: SparkSession,
    inputs: Inputs,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the ZIP-matched prices per bundle and unit using a mergeable sketch."""
    quantiles = F.percentile_approx(
        "price", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    located = Study(spark, inputs).located_prices.rows
    aggregated = located.groupBy(*PRICE_GROUP_KEYS).agg(
        F.count("*").alias("n_prices"), quantiles.alias("prices")
    )
    exploded = aggregated.select(
        "*",
        F.inline(F.arrays_zip(F.lit(list(percents)), "prices")).alias("pct", "price"),
    )
    return exploded.select(*PRICE_GROUP_KEYS, "pct", "n_prices", "price")


def approx_zone_variety(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct products and shops in each ZIP's priced observations.

    Theta sketches are compact, independent of row order, exact up to 4,096 values and within about 1.6% above that.
    """
    study = Study(spark, inputs)
    columns = {"n_products": "spec_uuid", "n_places": "place_id"}
    # Hash the values first because the sketch ignores empty strings.
    sketches = (
        F.expr(f"theta_sketch_agg(nvl2({src}, xxhash64({src}), NULL)) AS {dst}")
        for dst, src in columns.items()
    )
    positions = text_match.aggregate_by_position(
        study.priced, study.centroids, [], F.count("*").alias("n"), *sketches
    )
    return positions.groupBy("zipcode").agg(
        F.sum("n").alias("n_observations"),
        *(F.theta_sketch_estimate(F.theta_union_agg(c)).alias(c) for c in columns),
    )


def balanced_zone_sample(
    spark: SparkSession, inputs: Inputs, size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``size`` observations per ZIP and bundle so that high-volume ZIPs do not dominate plots."""
    population = (
        Study(spark, inputs)
        .relative_prices.select("zipcode", "bundle", "obs_id", "demeaned_price")
        .distinct()
    )
    sample = stratified_sample(
        store(population), ["zipcode", "bundle"], "obs_id", size, seed
    )
    return sample.select(
        "zipcode",
        "bundle",
        "draw_no",
        "obs_id",
        "demeaned_price",
        "n_members",
        "sample_weight",
    )
