"""Aggregate expressions for the study's statistics. Undefined results are null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName, as_column, clamp

# A series whose range is below this tolerance is treated as constant, since the variation is floating-point noise.
MIN_SPAN = 1e-9


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: return whether the group's values have a range of at least ``MIN_SPAN``."""
    return F.max(value) - F.min(value) >= MIN_SPAN


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the weighted mean of non-null values, or null if their weights sum to zero."""
    value = as_column(value)
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def correlation_from_moments(
    cov_xy: ColumnOrName, var_x: ColumnOrName, var_y: ColumnOrName
) -> Column:
    """Compute the correlation from a covariance and two variances, or from their unnormalized sums."""
    return clamp(
        F.nanvl(F.try_divide(cov_xy, F.sqrt(var_x) * F.sqrt(var_y)), F.lit(None)),
        -1.0,
        1.0,
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation over rows where both values are non-null.

    The result is null if either series is constant over those rows, whereas Spark's ``corr`` fails in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    both_vary = has_variation(F.when(y.isNotNull(), x)) & has_variation(
        F.when(x.isNotNull(), y)
    )
    return F.when(
        both_vary,
        correlation_from_moments(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)),
    )
