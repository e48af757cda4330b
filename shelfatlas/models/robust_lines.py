"""Linear regression with Huber loss, fitted for all groups at once.

Each iteration evaluates several candidate fits per group in one pass and keeps the best. The candidates
interpolate between an iteratively reweighted least squares (IRLS) step and a Newton step. IRLS always reduces
the loss but converges slowly. A Newton step may overshoot, but since the loss is piecewise quadratic, it reaches
the optimum once the outliers are correctly identified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.correlation import BUNDLE_KEYS, X, METRIC_COLUMN, correlate
from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.storage.scratch import IterationTable, checkpoint

_MIN_POINTS = 3
_MAX_ITERATIONS = 200

# Multipliers for the outliers' contribution to the IRLS Hessian: 1 gives the IRLS step, 0 the Newton step.
_DAMPING_FACTORS = [1.0, 0.3, 0.1, 0.03, 1e-2, 1e-3, 1e-4, 1e-6, 1e-9]

# A group has converged when the norm of its mean gradient or its relative loss improvement is within tolerance.
_GRADIENT_TOLERANCE = 1e-11
_LOSS_TOLERANCE = 1e-13


def fit_huber_regression(
    points: DataFrame, threshold: float, keys: Sequence[str] = BUNDLE_KEYS
) -> DataFrame:
    """Return ``slope``, ``intercept`` and ``huber_loss`` per group with at least 3 points and a defined correlation."""
    points = checkpoint(points)
    stat_exprs = [
        f"avg({X}) AS centre",
        f"stddev_pop({X}) AS scale",
        f"avg({METRIC_COLUMN}) AS level",
        f"stddev_pop({METRIC_COLUMN}) AS spread",
    ]
    group_stats = correlate(points, keys, *map(F.expr, stat_exprs)).filter(
        f"n_zones >= {_MIN_POINTS} AND pearson_r IS NOT NULL"
    )
    group_stats = Lookup(group_stats, keys)
    # Fit level + tilt * z on standardized income z to keep the 2x2 system well conditioned.
    standardized = checkpoint(
        group_stats.join(points).selectExpr(
            *keys, f"({X} - centre) / scale AS z", f"{METRIC_COLUMN} AS y"
        )
    )

    candidates = group_stats.rows.selectExpr(
        *keys, "level", "pearson_r * spread AS tilt", "double('inf') AS last_loss"
    )
    fits_table = IterationTable()
    for _ in range(_MAX_ITERATIONS):
        best_fits = _select_best_fits(standardized, candidates, threshold, keys)
        best_fits, metrics = fits_table.replace_measured(
            best_fits, open=F.count_if(~F.col("done"))
        )
        if not metrics["open"]:
            output_exprs = [
                "tilt / scale AS slope",
                "level - tilt * centre / scale AS intercept",
                "loss AS huber_loss",
            ]
            return best_fits.join(
                group_stats.rows.drop("level"), list(keys)
            ).selectExpr(*keys, "n_zones", *output_exprs)
        candidates = _propose_next_fits(best_fits, keys)
    raise RuntimeError(f"The Huber lines did not converge in {_MAX_ITERATIONS} passes.")


def _select_best_fits(
    points: DataFrame, candidates: DataFrame, threshold: float, keys: Sequence[str]
) -> DataFrame:
    """Return each group's lowest-loss candidate, with its gradient and its inlier and outlier Hessian terms."""
    residuals = join_lookup(points, candidates, keys).selectExpr(
        "*",
        "y - level - tilt * z AS e",
        f"greatest(-{threshold}D, least({threshold}D, e)) AS pull",
    )
    powers = ["1", "z", "z * z"]
    agg_exprs = [
        "sum(pull * (e - pull / 2)) AS loss",
        *(f"avg(pull * {power}) AS gradient_{i}" for i, power in enumerate(powers[:2])),
        *(
            f"avg(if(pull = e, 1D, 0D) * {power}) AS inlier_{i}"
            for i, power in enumerate(powers)
        ),
        *(
            f"avg(if(pull = e, 0D, pull / e) * {power}) AS outlier_{i}"
            for i, power in enumerate(powers)
        ),
    ]
    scored_fits = residuals.groupBy(*candidates.columns).agg(*map(F.expr, agg_exprs))
    best_fits = (
        scored_fits.groupBy(*keys)
        .agg(F.min_by(F.struct("*"), "loss").alias("line"))
        .select("line.*")
    )
    has_converged = f"hypot(gradient_0, gradient_1) < {_GRADIENT_TOLERANCE} OR last_loss - loss <= {_LOSS_TOLERANCE} * loss"
    return best_fits.withColumn("done", F.expr(has_converged))


def _propose_next_fits(best_fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate one candidate per damping factor from each group's best fit. Converged groups keep their fit."""
    damped = best_fits.withColumn(
        "damping", F.explode(F.lit(_DAMPING_FACTORS))
    ).selectExpr(
        "*", *(f"inlier_{i} + damping * outlier_{i} AS h{i}" for i in range(3))
    )
    steps = damped.selectExpr(
        "*", "if(done, 0, coalesce(try_divide(1, h0 * h2 - h1 * h1), 0)) AS inverse"
    )
    return steps.selectExpr(
        *keys,
        "level + (h2 * gradient_0 - h1 * gradient_1) * inverse AS level",
        "tilt + (h0 * gradient_1 - h1 * gradient_0) * inverse AS tilt",
        "loss AS last_loss",
    ).distinct()
