"""Impute the food metric for ZIP and bundle pairs with no observed prices.

An additive baseline combines bundle, city-by-bundle and ZIP effects. Each bundle's residual is then predicted
from the residuals of the ZIP's other bundles, using a ridge regression shared by all ZIPs to capture price
correlations between bundles.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import clamp, matrix_literal
from shelfatlas.models.group_effects import GroupEffectsModel, EffectTerm
from shelfatlas.operators.profiles import collect_bundle_labels, build_zone_profiles
from shelfatlas.storage.scratch import checkpoint

_MAX_RESIDUAL = 0.75
_TERMS = [
    EffectTerm(["bundle"], shrinkage=10, max_residual=1.0),
    EffectTerm(["state", "city", "bundle"], shrinkage=100, max_residual=_MAX_RESIDUAL),
    EffectTerm(["zipcode"], shrinkage=30, max_residual=_MAX_RESIDUAL),
]

# A metric based on one price has weight 1. The weight approaches this limit as the price count grows.
_MAX_WEIGHT = 11
_RIDGE_PENALTY = 20.0


def impute_price_index(price_index: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per zone and bundle in ``price_index``, with imputed rows flagged by ``is_predicted``.

    ``zones`` must have ``zipcode``, ``state`` and ``city`` columns. Observed metrics are left unchanged.
    """
    zones = checkpoint(zones)
    weight_expr = f"{_MAX_WEIGHT} * n_prices / (n_prices + {_MAX_WEIGHT - 1}) AS weight"
    observed = checkpoint(
        price_index.join(zones, "zipcode").selectExpr(
            "*", "food_metric AS target", weight_expr
        )
    )
    labels = collect_bundle_labels(observed)
    baseline = GroupEffectsModel(observed, _TERMS)
    clipped_residual = clamp(
        F.col("target") - F.col("prediction"), -_MAX_RESIDUAL, _MAX_RESIDUAL
    )
    residuals = checkpoint(
        build_zone_profiles(baseline.predict(observed), labels, clipped_residual, 0.0)
    )
    weights = matrix_literal(_fit_bundle_ridge_weights(residuals, len(labels)))
    bundle_weights = F.arrays_zip(F.lit(labels).cast("array<string>"), weights)

    zone_bundles = (
        zones.join(residuals, "zipcode", "left")
        .select("*", F.inline(bundle_weights).alias("bundle", "weights"))
        .join(observed.select(*price_index.columns), ["zipcode", "bundle"], "left")
    )
    correction = "coalesce(aggregate(zip_with(profile, weights, (r, w) -> r * w), 0D, (s, t) -> s + t), 0)"
    return baseline.predict(zone_bundles).selectExpr(
        "zipcode",
        "bundle",
        "coalesce(n_prices, 0) AS n_prices",
        f"coalesce(food_metric, prediction + {correction}) AS food_metric",
        "n_prices IS NULL AS is_predicted",
    )


def _fit_bundle_ridge_weights(profiles: DataFrame, n_bundles: int) -> np.ndarray:
    """Regress each bundle on all others using one Gram matrix. Row ``b`` holds bundle ``b``'s ridge coefficients."""

    def compute_partition_gram(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        gram = np.zeros((n_bundles, n_bundles))
        for batch in batches:
            matrix = np.stack(batch["profile"])
            gram += matrix.T @ matrix
        yield pd.DataFrame({"cell": np.arange(gram.size), "product": gram.ravel()})

    gram_entries = (
        profiles.mapInPandas(compute_partition_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    gram = np.reshape(
        [total for _, total in sorted(gram_entries.collect())], (n_bundles, n_bundles)
    )
    precision = np.linalg.inv(gram + _RIDGE_PENALTY * np.eye(n_bundles))
    return np.eye(n_bundles) - precision / precision.diagonal()[:, np.newaxis]
