"""Bootstrap confidence intervals for correlations, computed without loading a whole group into one task.

Each group's points are split into chunks in ZIP order. A resample's draws are allocated to chunks by recursive
bisection, with a binomial sample determining how many fall into each half. Each split is seeded by its index
range, so chunks compute their draw counts independently and consistently. This is exactly equivalent to
sampling with replacement.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.statistics import MIN_SPAN, correlation_from_moments
from shelfatlas.operators.correlation import BUNDLE_KEYS, X, METRIC_COLUMN, correlate
from shelfatlas.operators.joins import Lookup
from shelfatlas.operators.ordering import with_cumulative_counts
from shelfatlas.settings import SHUFFLE_PARTITIONS
from shelfatlas.storage.scratch import checkpoint

MIN_POINTS = 10

_CHUNK_POINTS = 512
_SUMMARY_COLUMNS = ["x", "y", "xx", "yy", "xy", "min_x", "max_x", "min_y", "max_y"]


def bootstrap_interval(
    points: DataFrame,
    keys: Sequence[str] = BUNDLE_KEYS,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_zones``, ``pearson_r`` and its 95% percentile interval (``r_low``, ``r_high``) per group.

    The interval is null for groups with fewer than ten points or an undefined correlation.
    """
    points = checkpoint(points)
    group_stats = Lookup(
        correlate(
            points, keys, F.avg(X).alias("mean_x"), F.avg(METRIC_COLUMN).alias("mean_y")
        ),
        keys,
    )
    centered = (
        group_stats.join(points)
        .where(f"pearson_r IS NOT NULL AND n_zones >= {MIN_POINTS}")
        .selectExpr(
            *keys, "zipcode", f"{X} - mean_x AS x", f"{METRIC_COLUMN} - mean_y AS y"
        )
        .withColumn("seed", F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 1))
    )

    def summarize_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("n_before")
        return _resample_chunk(chunk, resamples).assign(
            **{name: chunk[name].iloc[0] for name in [*keys, "n_total"]}
        )

    indexed = with_cumulative_counts(centered, keys, ["zipcode"])
    schema = indexed.selectExpr(
        *keys,
        "n_total",
        "0L AS resample",
        *(f"0D AS {name}" for name in _SUMMARY_COLUMNS),
    ).schema
    # Chunks are small but CPU-intensive, so fix the partition count to stop AQE from coalescing by size.
    chunks = (
        indexed.withColumn("chunk", F.expr(f"n_before div {_CHUNK_POINTS}"))
        .repartition(SHUFFLE_PARTITIONS.value(points.sparkSession), *keys, "chunk")
        .groupBy(*keys, "chunk")
    )
    moments = (
        F.expr(f"sum({a}{b}) - sum({a}) * sum({b}) / n_total")
        for a, b in ("xy", "xx", "yy")
    )
    has_variance = F.expr(
        f"least(max(max_x) - min(min_x), max(max_y) - min(min_y)) >= {MIN_SPAN}"
    )
    intervals = (
        chunks.applyInPandas(summarize_chunk, schema)
        .groupBy(*keys, "n_total", "resample")
        .agg(F.when(has_variance, correlation_from_moments(*moments)).alias("r"))
        .groupBy(*keys)
        .agg(
            F.percentile("r", 0.025).alias("r_low"),
            F.percentile("r", 0.975).alias("r_high"),
        )
    )
    return group_stats.rows.select(*keys, "n_zones", "pearson_r").join(
        intervals, list(keys), "left"
    )


def count_draws_in_chunk(
    seed: int, n_points: int, chunk_start: int, resamples: int
) -> np.ndarray:
    """Count how many of each resample's ``n_points`` draws fall into the chunk starting at ``chunk_start``."""
    low, high = 0, n_points
    draw_counts = np.full(resamples, n_points)
    while high - low > _CHUNK_POINTS:
        mid = low + max(1, (high - low) // _CHUNK_POINTS // 2) * _CHUNK_POINTS
        left_counts = np.random.default_rng([seed, low, high]).binomial(
            draw_counts, (mid - low) / (high - low)
        )
        low, high, draw_counts = (
            (low, mid, left_counts)
            if chunk_start < mid
            else (mid, high, draw_counts - left_counts)
        )
    return draw_counts


def _resample_chunk(chunk: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Sample from one sorted chunk and return the partial sums, minima and maxima per resample."""
    seed, n_points, start = (
        int(chunk[name].iloc[0]) for name in ("seed", "n_total", "n_before")
    )
    draw_counts = count_draws_in_chunk(seed, n_points, start, resamples)
    sample_indices = np.random.default_rng([seed, start, start + len(chunk)]).integers(
        len(chunk), size=draw_counts.sum()
    )
    x = chunk["x"].to_numpy()[sample_indices]
    y = chunk["y"].to_numpy()[sample_indices]
    resample_ids = np.flatnonzero(draw_counts)
    offsets = (draw_counts.cumsum() - draw_counts)[resample_ids]
    sums = [np.add.reduceat(values, offsets) for values in (x, y, x * x, y * y, x * y)]
    extrema = [
        ufunc.reduceat(values, offsets)
        for values in (x, y)
        for ufunc in (np.minimum, np.maximum)
    ]
    return pd.DataFrame(
        {"resample": resample_ids, **dict(zip(_SUMMARY_COLUMNS, sums + extrema))}
    )
