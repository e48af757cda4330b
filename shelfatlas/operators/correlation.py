"""Correlation between income and prices.

``points`` DataFrames have ``weighted_agi`` and ``food_metric``, with one row per ZIP in each group of ``keys``.
All groups are computed together using aggregates that support partial aggregation.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.statistics import (
    correlation_from_moments,
    pearson,
    has_variation,
    weighted_mean,
)
from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.operators.ordering import cumulative_value_counts
from shelfatlas.storage.scratch import checkpoint

X = "weighted_agi"
METRIC_COLUMN = "food_metric"
BUNDLE_KEYS = ("bundle",)

# Values are rounded to this precision before ranking or comparison, so floating-point error does not break ties.
INCOME_DECIMALS = 4
METRIC_DECIMALS = 9

_Z_SCORE_95 = 1.96


def correlate(
    points: DataFrame,
    keys: Sequence[str] = BUNDLE_KEYS,
    *agg_exprs: Column,
    x: str = X,
    y: str = METRIC_COLUMN,
) -> DataFrame:
    """Compute ``n_zones``, ``pearson_r`` and ``agg_exprs`` per group, weighting all ZIPs with both values equally."""
    return points.groupBy(*keys).agg(
        F.regr_count(y, x).alias("n_zones"),
        pearson(x, y).alias("pearson_r"),
        *agg_exprs,
    )


def correlate_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n_rows`` and ``pearson_r`` per group and pair of numeric ``columns``.

    Nulls are dropped pairwise: each pair uses the rows where both values are non-null, regardless of other columns.
    """
    if len(set(columns)) < 2:
        raise ValueError("Name at least two columns to correlate.")
    pairs = (
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.col(a).cast("double").alias("x"),
            F.col(b).cast("double").alias("y"),
        )
        for a, b in combinations(sorted(set(columns)), 2)
    )
    paired = df.select(*keys, F.explode(F.array(*pairs)).alias("_pair"))
    coefficients = correlate(
        paired, [*keys, "_pair.column_a", "_pair.column_b"], x="_pair.x", y="_pair.y"
    )
    return coefficients.toDF(*keys, "column_a", "column_b", "n_rows", "pearson_r")


def count_signs(coefficients: DataFrame) -> DataFrame:
    """Return one row with the counts of negative, positive, zero and undefined ``pearson_r`` values."""
    r = F.round("pearson_r", METRIC_DECIMALS)
    conditions = {
        "n_negative": r < 0,
        "n_positive": r > 0,
        "n_zero": r == 0,
        "n_undefined": r.isNull(),
    }
    return coefficients.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def correlate_weighted(
    points: DataFrame, keys: Sequence[str], x: str = X, y: str = METRIC_COLUMN
) -> DataFrame:
    """Compute ``n_zones`` and weighted ``pearson_r`` per group, using non-null points with a positive ``weight``."""
    is_valid = (F.col("weight") > 0) & F.isnotnull(x) & F.isnotnull(y)
    points = checkpoint(
        points.select(
            *keys,
            *(F.when(is_valid, F.col(name)).alias(name) for name in (x, y, "weight")),
        )
    )
    means = points.groupBy(*keys).agg(
        *(weighted_mean(axis, "weight").alias(f"mean_{axis}") for axis in (x, y))
    )
    dx, dy = (F.col(axis) - F.col(f"mean_{axis}") for axis in (x, y))
    r = correlation_from_moments(
        *(weighted_mean(product, "weight") for product in (dx * dy, dx * dx, dy * dy))
    )
    return (
        join_lookup(points, means, keys)
        .groupBy(*keys)
        .agg(
            F.count("weight").alias("n_zones"),
            F.when(has_variation(x) & has_variation(y), r).alias("pearson_r"),
        )
    )


def correlate_ranks(points: DataFrame, keys: Sequence[str] = BUNDLE_KEYS) -> DataFrame:
    """Compute ``n_zones`` and ``spearman_rho`` per group. Tied values get their average rank."""
    rounded = checkpoint(
        points.select(
            *keys,
            F.round(X, INCOME_DECIMALS).alias(X),
            F.round(METRIC_COLUMN, METRIC_DECIMALS).alias(METRIC_COLUMN),
        )
    )
    value_counts = cumulative_value_counts(
        rounded.unpivot(list(keys), [X, METRIC_COLUMN], "axis", "value"),
        [*keys, "axis"],
        "value",
    )
    join_keys = [*keys, "axis", "value"]
    ranks = Lookup(
        value_counts.selectExpr(*join_keys, "n_before + (n_equal + 1) / 2 AS rank"),
        join_keys,
    )
    ranked = rounded
    for axis in (X, METRIC_COLUMN):
        with_rank = ranks.join(
            ranked.withColumnRenamed(axis, "value").withColumn("axis", F.lit(axis))
        )
        ranked = with_rank.drop("axis", "value").withColumnRenamed("rank", axis)
    return correlate(ranked, keys).withColumnRenamed("pearson_r", "spearman_rho")


def fit_trend_lines(points: DataFrame, keys: Sequence[str] = BUNDLE_KEYS) -> DataFrame:
    """Fit a least-squares regression of price on income per group, including the slope's standard error.

    ``r_low`` and ``r_high`` bound the 95% confidence interval of ``pearson_r``, using the Fisher transformation.
    """
    points = checkpoint(points)
    coefficients = points.groupBy(*keys).agg(
        F.regr_slope(METRIC_COLUMN, X).alias("slope"),
        F.regr_intercept(METRIC_COLUMN, X).alias("intercept"),
    )
    # Sum the squared residuals in a separate pass, because 1 - r^2 loses all precision for a near-perfect fit.
    fits = correlate(
        join_lookup(points, coefficients, keys),
        [*keys, "slope", "intercept"],
        F.expr(
            f"try_divide(sum(pow({METRIC_COLUMN} - intercept - slope * {X}, 2)), regr_sxx({METRIC_COLUMN}, {X})) AS relative_error"
        ),
    )
    is_defined = "pearson_r IS NOT NULL"
    half_width = f"{_Z_SCORE_95} / sqrt(n_zones - 3)"
    return fits.selectExpr(
        *keys,
        "n_zones",
        "pearson_r",
        f"if({is_defined}, slope, NULL) AS slope",
        f"if({is_defined}, intercept, NULL) AS intercept",
        f"if({is_defined} AND n_zones > 2, sqrt(relative_error / (n_zones - 2)), NULL) AS slope_std_error",
        f"if(n_zones > 3, tanh(atanh(pearson_r) - {half_width}), NULL) AS r_low",
        f"if(n_zones > 3, tanh(atanh(pearson_r) + {half_width}), NULL) AS r_high",
    )


def correlate_leave_one_out(
    points: DataFrame, keys: Sequence[str] = BUNDLE_KEYS
) -> DataFrame:
    """Return each ``zipcode`` with its group's ``pearson_r`` and ``r_without``, the correlation excluding that ZIP.

    Each point's contribution is subtracted from its group's moments. This is accurate unless the point accounts for
    nearly all the variance or removing it makes a variable constant. That can only apply to the four extreme points,
    so their correlations are computed with separate aggregates.
    """
    points = checkpoint(points)
    extremes = {
        f"{agg_func}_{axis}": f"{agg_func}(struct({axis}, zipcode)).zipcode"
        for axis in (X, METRIC_COLUMN)
        for agg_func in ("min", "max")
    }
    extreme_zones = points.groupBy(*keys).agg(
        *(F.expr(f"{zone_sql} AS {name}") for name, zone_sql in extremes.items())
    )

    def pearson_without(zone_col: str) -> Column:
        return pearson(
            *(
                F.expr(f"if(zipcode != {zone_col}, {axis}, NULL)")
                for axis in (X, METRIC_COLUMN)
            )
        ).alias(f"without_{zone_col}")

    moments = correlate(
        join_lookup(points, extreme_zones, keys),
        [*keys, *extremes],
        *(
            F.expr(f"regr_{moment}({METRIC_COLUMN}, {X}) AS {moment}")
            for moment in ("avgx", "avgy", "sxx", "syy", "sxy")
        ),
        *map(pearson_without, extremes),
    )
    dx = F.expr(f"{X} - avgx")
    dy = F.expr(f"{METRIC_COLUMN} - avgy")
    factor = F.expr("try_divide(n_zones, n_zones - 1)")
    r_from_moments = correlation_from_moments(
        F.col("sxy") - factor * dx * dy,
        F.col("sxx") - factor * dx * dx,
        F.col("syy") - factor * dy * dy,
    )
    r_without = F.when(F.isnull("pearson_r"), F.lit(None))
    for zone_col in extremes:
        r_without = r_without.when(
            F.col("zipcode") == F.col(zone_col), F.col(f"without_{zone_col}")
        )
    return join_lookup(points, moments, keys).select(
        *keys,
        "zipcode",
        "pearson_r",
        r_without.otherwise(r_from_moments).alias("r_without"),
    )
