"""Price profiles: one array per ZIP holding its values for all bundles.

A profile has one entry per bundle label, so its length is bounded by the taxonomy regardless of data volume.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName
from shelfatlas.functions.statistics import (
    MIN_SPAN,
    correlation_from_moments,
    weighted_mean,
)
from shelfatlas.operators.joins import join_lookup
from shelfatlas.storage.scratch import checkpoint

_PAIR_KEYS = ["bundle_a", "bundle_b"]
_MOMENT_COLUMNS = [
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
    "aa",
    "bb",
    "ab",
]


def collect_bundle_labels(index_df: DataFrame) -> list[str]:
    """Return the sorted distinct bundles of a price index, which define the order of profile entries."""
    return sorted(index_df.agg(F.collect_set("bundle")).first()[0])


def build_zone_profiles(
    index_df: DataFrame,
    labels: list[str],
    value_column: ColumnOrName,
    fill_value: float,
) -> DataFrame:
    """Return ``(zipcode, profile)`` with the ZIP's ``value_column`` for each label, or ``fill_value`` if missing."""
    by_bundle = F.map_from_entries(F.collect_list(F.struct("bundle", value_column)))
    entries = F.transform(
        F.lit(labels).cast("array<string>"),
        lambda label: F.coalesce(
            F.try_element_at("by_bundle", label), F.lit(fill_value)
        ),
    )
    return (
        index_df.groupBy("zipcode")
        .agg(by_bundle.alias("by_bundle"))
        .select("zipcode", entries.alias("profile"))
    )


def correlate_bundles(index_df: DataFrame) -> DataFrame:
    """Compute ``n_zones`` and the food metric's ``pearson_r`` per bundle pair, over the ZIPs that have both.

    To avoid a row per ZIP and pair, each batch of profiles is reduced to partial moments, which are then merged.
    """
    index_df = checkpoint(index_df)
    labels = collect_bundle_labels(index_df)

    def compute_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat(
                _pairwise_moments(
                    np.stack(batch["profile"]), np.array(labels, dtype=object)
                )
            )

    schema = "bundle_a string, bundle_b string, n bigint, " + ", ".join(
        f"{name} double" for name in _MOMENT_COLUMNS
    )
    partials = checkpoint(
        build_zone_profiles(index_df, labels, "food_metric", float("nan")).mapInPandas(
            compute_moments, schema
        )
    )
    means = partials.groupBy(*_PAIR_KEYS).agg(
        weighted_mean("mean_a", "n").alias("a"), weighted_mean("mean_b", "n").alias("b")
    )
    merged_moments = (
        F.expr(f"sum({p}{q} + n * (mean_{p} - {p}) * (mean_{q} - {q}))")
        for p, q in ("ab", "aa", "bb")
    )
    both_vary = F.expr(
        f"least(max(max_a) - min(min_a), max(max_b) - min(min_b)) >= {MIN_SPAN}"
    )
    return (
        join_lookup(partials, means, _PAIR_KEYS)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("n").alias("n_zones"),
            F.when(both_vary, correlation_from_moments(*merged_moments)).alias(
                "pearson_r"
            ),
        )
    )


def _pairwise_moments(
    profiles: np.ndarray, labels: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield each bundle's central moments with every subsequent bundle, over the profiles that have both."""
    present = ~np.isnan(profiles)
    for i, label in enumerate(labels):
        both_present = present & present[:, [i]]
        other_indices = i + 1 + np.flatnonzero(both_present[:, i + 1 :].any(axis=0))
        moments = {
            "bundle_a": label,
            "bundle_b": labels[other_indices],
            "n": both_present[:, other_indices].sum(axis=0),
        }
        deviations = {}
        for side, columns in (("a", [i]), ("b", other_indices)):
            values = np.where(
                both_present[:, other_indices], profiles[:, columns], np.nan
            )
            moments[f"mean_{side}"] = np.nanmean(values, axis=0)
            moments[f"min_{side}"] = np.nanmin(values, axis=0)
            moments[f"max_{side}"] = np.nanmax(values, axis=0)
            deviations[side] = values - moments[f"mean_{side}"]
        for p, q in ("aa", "bb", "ab"):
            moments[p + q] = np.nansum(deviations[p] * deviations[q], axis=0)
        yield pd.DataFrame(moments)
