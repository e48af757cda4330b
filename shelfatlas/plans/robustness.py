"""Robustness checks for the study's coefficients, each varying one methodological choice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.functions.calendar import month_start
from shelfatlas.functions.text import pad_zipcode
from shelfatlas.models.robust_lines import fit_huber_regression
from shelfatlas.operators import correlation, prices
from shelfatlas.operators.bootstrap import bootstrap_interval
from shelfatlas.operators.cleaning import priced, repair_shifted
from shelfatlas.operators.correlation import correlate
from shelfatlas.operators.joins import join_lookup, union_with_labels
from shelfatlas.operators.prices import ITEM_KEYS
from shelfatlas.operators.robust_prices import (
    MAX_SCORE,
    median_price_index,
    find_price_outliers,
)
from shelfatlas.operators.sampling import sample_by_id
from shelfatlas.plans.loading import zone_values
from shelfatlas.plans.stages import DEFAULT_STATE, Study
from shelfatlas.sources.tables import Inputs
from shelfatlas.storage.scratch import checkpoint, store


def city_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute price-income correlations for every city, using its own mean prices and its state's income records."""
    study = Study(spark, inputs)
    city_keys = ["state", "city"]
    cities = study.places.select("zipcode", *city_keys).dropna()
    price_index = prices.price_index(
        checkpoint(study.totals_of(study.priced).join(cities, "zipcode")),
        scope=city_keys,
    )
    return correlate(
        price_index.join(study.income_by_state, ["state", "zipcode"]),
        [*city_keys, "bundle"],
    )


def state_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute price-income correlations for all states at once; each state's rows match a single-state run."""
    study = Study(spark, inputs)
    return correlate(
        study.price_index.join(study.income_by_state, "zipcode"), ["state", "bundle"]
    )


def correlation_by_cleaning_step(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    max_score: float = MAX_SCORE,
) -> DataFrame:
    """Compute price-income correlations after each cumulative cleaning ``step``.

    The steps are 'as_received', 'copies_removed', 'shifts_repaired' and 'outliers_removed'.
    """
    study = Study(spark, inputs, state)
    columns = ["obs_id", "loc_lat", "loc_long", *ITEM_KEYS, "price"]
    received = study.priced.select(*columns)
    deduplicated = store(received.distinct())
    recovered = priced(
        repair_shifted(study.table("observations"), study.table("taxonomy"))
    )
    repaired = deduplicated.union(store(recovered.select(*columns).distinct()))
    outlier_ids = find_price_outliers(repaired, max_score).select("obs_id")
    steps = {
        "as_received": received,
        "copies_removed": deduplicated,
        "shifts_repaired": repaired,
        "outliers_removed": join_lookup(repaired, outlier_ids, ["obs_id"], "left_anti"),
    }
    price_index = study.index_of(union_with_labels("step", steps), scope=["step"])
    return correlate(study.with_income(price_index), ["step", "bundle"])


def monthly_correlation(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute price-income correlations separately for each observation month to check their stability."""
    study = Study(spark, inputs, state)
    observations = study.priced.filter("observed_at IS NOT NULL").withColumn(
        "month_start", month_start("observed_at")
    )
    price_index = study.index_of(observations, scope=["month_start"])
    return correlate(study.with_income(price_index), ["month_start", "bundle"])


def product_correlation(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Correlate income with the mean price of each product and unit, removing product mix effects."""
    study = Study(spark, inputs, state)
    totals = prices.zone_totals(
        study.priced.dropna(subset=ITEM_KEYS), study.centroids, ITEM_KEYS
    )
    points = study.with_income(totals.withColumn("mean_price", prices.mean_price()))
    coefficients = correlate(
        points, ITEM_KEYS, F.sum("n_prices").alias("n_prices"), y="mean_price"
    )
    return coefficients.select(*ITEM_KEYS, "n_prices", "n_zones", "pearson_r")


def rank_correlation(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute Spearman's rank correlation per bundle, which is robust to a few very high-income ZIPs."""
    return correlation.correlate_ranks(Study(spark, inputs, state).points)


def median_price_correlation(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute price-income correlations from exact median prices instead of means, for robustness to price typos."""
    study = Study(spark, inputs, state)
    return correlate(study.with_income(median_price_index(study.located_prices.rows)))


def correlation_sensitivity(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute each bundle's coefficient under two income measures and three ZIP weighting schemes."""
    income_map = (
        "map('weighted_agi', weighted_agi, 'agi_per_return', sum_agi / sum_returns)"
    )
    weight_map = "map('equal', 1D, 'prices', double(n_prices), 'returns', sum_returns)"
    weighted = Study(spark, inputs, state).points.selectExpr(
        "*", f"explode({weight_map}) AS (weighting, weight)"
    )
    variants = weighted.selectExpr(
        "*", f"explode({income_map}) AS (income_measure, income)"
    )
    return correlation.correlate_weighted(
        variants, ["bundle", "income_measure", "weighting"], x="income"
    )


def column_correlations(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Correlate the food metric, price count, income, tax return count and external income estimate per bundle.

    Nulls are dropped pairwise: a ZIP missing one metric still contributes to pairs of the other metrics.
    """
    study = Study(spark, inputs, state)
    estimates = zone_values(spark, inputs).selectExpr("zipcode AS name", "zone_value")
    metrics = (
        study.price_index.join(study.state_income, "zipcode", "left")
        .withColumn("name", pad_zipcode("zipcode"))
        .join(estimates, "name", "left")
    )
    columns = ["food_metric", "n_prices", "weighted_agi", "sum_returns", "zone_value"]
    return correlation.correlate_columns(metrics, ["bundle"], columns)


def zone_influence(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute leave-one-out correlations per bundle to identify influential ZIPs."""
    return correlation.correlate_leave_one_out(Study(spark, inputs, state).points)


def bundle_trend_lines(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Fit a least-squares line per bundle, with uncertainty estimates for the slope and correlation."""
    return correlation.fit_trend_lines(Study(spark, inputs, state).points)


def robust_trend_lines(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    threshold: float = 0.1,
) -> DataFrame:
    """Fit a Huber regression per bundle, capping the influence of residuals larger than ``threshold``."""
    return fit_huber_regression(Study(spark, inputs, state).points, threshold)


def bootstrap_correlation_interval(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute a nonparametric 95% confidence interval for each bundle's coefficient by bootstrapping its ZIPs."""
    return bootstrap_interval(
        Study(spark, inputs, state).points, resamples=resamples, seed=seed
    )


def sampled_correlation_preview(
    spark: SparkSession,
    inputs: Inputs,
    state: str = DEFAULT_STATE,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate the coefficients from a random ``fraction`` of the observations and report the number of prices used.

    Observations are sampled by ID hash before parsing, so a seed gives the same sample regardless of table layout.
    Fewer prices make each ZIP's metric noisier, which biases the estimates towards zero.
    """
    study = Study(spark, inputs, state)
    sample = priced(sample_by_id(study.table("observations"), "obs_id", fraction, seed))
    points = study.with_income(study.index_of(sample))
    return correlate(points, ["bundle"], F.sum("n_prices").alias("n_prices"))
