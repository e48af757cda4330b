"""Model training jobs. Predictive jobs also return holdout rows so that their accuracy can be evaluated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfatlas.models.completion import impute_price_index
from shelfatlas.models.fixed_effects import estimate_zone_price_levels
from shelfatlas.models.income import estimate_log_income
from shelfatlas.models.prices import fit_price_model, build_price_examples
from shelfatlas.models.product_names import classify_names
from shelfatlas.models.segments import segment_profiles
from shelfatlas.operators.joins import join_lookup
from shelfatlas.operators.prices import ITEM_KEYS
from shelfatlas.operators.profiles import collect_bundle_labels, build_zone_profiles
from shelfatlas.plans.stages import DEFAULT_STATE, Study
from shelfatlas.sources.tables import Inputs
from shelfatlas.storage.scratch import checkpoint, store

# Hold out observation IDs and ZIPs that are multiples of the divisor, and products whose UUID matches the pattern.
_HOLDOUT_DIVISOR = 5
_HOLDOUT_UUID_PATTERN = "^[012]"


def _log_price_observations(study: Study) -> DataFrame:
    """Return located observations with a non-null product and unit and a positive price, so its log is defined."""
    return study.located.filter("price > 0").dropna(subset=ITEM_KEYS)


def product_adjusted_zone_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each ZIP's price level, controlling for the mix of products observed there."""
    return estimate_zone_price_levels(_log_price_observations(Study(spark, inputs)))


def price_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a log-price model on 80% of the observations and return predictions for the remaining 20%."""
    study = Study(spark, inputs)
    examples = store(
        build_price_examples(_log_price_observations(study), study.table("taxonomy"))
    )
    is_holdout = F.col("obs_id") % _HOLDOUT_DIVISOR == 0
    predictions = fit_price_model(examples.filter(~is_holdout)).predict(
        examples.filter(is_holdout)
    )
    return predictions.selectExpr(
        "obs_id",
        "zipcode",
        "spec_uuid",
        "log_price",
        "prediction AS predicted_log_price",
    )


def bundle_classifier(
    spark: SparkSession, inputs: Inputs, min_class_size: int = 20
) -> DataFrame:
    """Predict a bundle from the product name for each observed product that the taxonomy does not classify.

    These rows have ``row_kind`` 'new'. The 'test' rows are taxonomy products held out of training. Only
    bundles with at least ``min_class_size`` products are predicted, which filters out noisy labels.
    """
    study = Study(spark, inputs)
    taxonomy_products = (
        study.table("taxonomy")
        .groupBy(F.col("uuid").alias("spec_uuid"))
        .agg(
            F.min("product").alias("name"),
            F.min("bundle").alias("bundle"),
            F.max("bundle").alias("last_bundle"),
        )
    )
    classified = checkpoint(taxonomy_products.dropna(subset=["spec_uuid", "bundle"]))
    labelled = classified.filter("bundle = last_bundle AND name IS NOT NULL")
    classes = (
        labelled.groupBy("bundle").count().filter(F.col("count") >= min_class_size)
    )
    examples = checkpoint(labelled.join(classes, "bundle", "left_semi"))
    is_holdout = F.col("spec_uuid").rlike(_HOLDOUT_UUID_PATTERN)

    observed_products = study.priced.select("spec_uuid", "spec_product").dropna()
    unclassified = (
        join_lookup(
            observed_products,
            classified.select("spec_uuid"),
            ["spec_uuid"],
            "left_anti",
        )
        .groupBy("spec_uuid", "spec_product")
        .count()
        .groupBy("spec_uuid")
        .agg(F.expr("min_by(spec_product, (-count, spec_product)) AS name"))
    )
    products = (
        examples.filter(is_holdout)
        .selectExpr("spec_uuid", "'test' AS row_kind", "name", "bundle AS true_bundle")
        .union(unclassified.selectExpr("spec_uuid", "'new'", "name", "NULL"))
    )
    fallback_bundle = examples.agg(F.min("bundle")).scalar()
    predictions = classify_names(examples.filter(~is_holdout), products)
    return predictions.withColumn(
        "predicted_bundle", F.coalesce("predicted_bundle", fallback_bundle)
    )


def zone_price_segments(
    spark: SparkSession, inputs: Inputs, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster ZIPs into ``k`` segments by their food metrics, imputing missing bundles as average."""
    index = checkpoint(Study(spark, inputs).price_index)
    return segment_profiles(
        build_zone_profiles(index, collect_bundle_labels(index), "food_metric", 1.0),
        k,
        seed,
    )


def zone_income_model(
    spark: SparkSession, inputs: Inputs, state: str = DEFAULT_STATE
) -> DataFrame:
    """Estimate each ZIP's log income per tax return from prices alone, including ZIPs without income data.

    ``row_kind`` is 'train' for training ZIPs, 'test' for holdout ZIPs and 'new' for ZIPs without income data.
    """
    study = Study(spark, inputs, state)
    is_holdout = F.col("zipcode") % _HOLDOUT_DIVISOR == 0
    incomes = checkpoint(
        study.state_income.selectExpr(
            "zipcode", "ln(sum_agi / sum_returns) AS log_income"
        )
    )
    estimates = estimate_log_income(study.price_index, incomes.filter(~is_holdout))
    row_kind = (
        F.when(F.isnull("log_income"), "new")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return estimates.join(incomes, "zipcode", "left").select(
        "zipcode", row_kind.alias("row_kind"), "log_income", "predicted_log_income"
    )


def complete_zone_price_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the food metric for every listed ZIP and bundle, imputing missing values so that maps have no gaps."""
    study = Study(spark, inputs)
    zones = study.listed_zones.join(
        study.places.select("zipcode", "state", "city"), "zipcode", "left"
    )
    return impute_price_index(study.price_index, zones)
