"""Predict a product's price from its package size, location and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.models.group_effects import GroupEffectsModel, EffectTerm
from shelfatlas.operators.joins import join_lookup
from shelfatlas.operators.prices import UNIT_COLUMN

# Ordered coarse to fine, so an unseen product falls back to its bundle and an unseen bundle to its unit.
_TERMS = [
    EffectTerm(["unit"], shrinkage=0),
    EffectTerm(["bundle", "unit"], shrinkage=1),
    EffectTerm(["spec_uuid", "unit"], shrinkage=0.2),
    EffectTerm(["size", "size_units"], shrinkage=10, max_residual=0.5),
    EffectTerm(["zipcode"], shrinkage=5, max_residual=0.5),
    EffectTerm(["place_id"], shrinkage=5, max_residual=0.5),
    EffectTerm(["bundle", "month"], shrinkage=50, max_residual=0.5),
]


def build_price_examples(observations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build deduplicated examples (features and ``log_price``) from observations with a ZIP and a positive price."""
    examples = observations.selectExpr(
        "obs_id",
        "zipcode",
        "spec_uuid",
        "place_id",
        "size",
        "size_units",
        f"lower({UNIT_COLUMN}) AS unit",
        "month(observed_at) AS month",
        "ln(price) AS log_price",
    )
    bundles = taxonomy.groupBy(F.col("uuid").alias("spec_uuid")).agg(
        F.min("bundle").alias("bundle")
    )
    return join_lookup(examples.distinct(), bundles, ["spec_uuid"], "left")


def fit_price_model(examples: DataFrame) -> GroupEffectsModel:
    """Fit a group effects model that predicts log price."""
    return GroupEffectsModel(
        examples.selectExpr("*", "log_price AS target", "1D AS weight"), _TERMS
    )
