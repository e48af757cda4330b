"""Price statistics based on exact medians, which are robust to mistyped prices.

All are computed from counts per distinct price, which take far fewer rows than the raw observations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.operators.ordering import exact_median
from shelfatlas.operators.prices import ITEM_KEYS, PRICE_GROUP_KEYS
from shelfatlas.storage.scratch import store

# Median absolute deviation (MAD) of the standard normal distribution; makes scores comparable to z-scores.
_NORMAL_MAD = 0.6745

# Conventional outlier threshold for the modified z-score.
MAX_SCORE = 3.5


def find_price_outliers(df: DataFrame, max_score: float) -> DataFrame:
    """Return each product's price outliers with ``median_price``, ``mad`` and the modified z-score, ``score``.

    ``mad`` is the median absolute deviation; products with a MAD of zero yield no rows.
    """
    df = df.dropna(subset=ITEM_KEYS)
    counts = store(df.groupBy(*ITEM_KEYS, "price").count())
    medians = Lookup(
        exact_median(counts, ITEM_KEYS, "price", "count").withColumnRenamed(
            "median", "median_price"
        ),
        ITEM_KEYS,
    )
    deviations = medians.join(counts).selectExpr(
        "*", "abs(price - median_price) AS deviation"
    )
    mad_df = exact_median(
        deviations, [*ITEM_KEYS, "median_price"], "deviation", "count"
    ).withColumnRenamed("median", "mad")
    score = F.expr(f"try_divide({_NORMAL_MAD}D * (price - median_price), mad)")
    return (
        join_lookup(df, mad_df, ITEM_KEYS)
        .withColumn("score", score)
        .filter(F.abs("score") > max_score)
    )


def median_price_index(df: DataFrame) -> DataFrame:
    """Compute ``food_metric`` per ZIP and bundle, using medians in place of both means."""
    counts = store(df.groupBy("zipcode", *PRICE_GROUP_KEYS, "price").count())
    divisors = exact_median(counts, PRICE_GROUP_KEYS, "price", "count").filter(
        "median != 0"
    )
    ratios = join_lookup(counts, divisors, PRICE_GROUP_KEYS).selectExpr(
        "*", "price / median AS ratio"
    )
    return exact_median(
        ratios, ["zipcode", "bundle"], "ratio", "count"
    ).withColumnRenamed("median", "food_metric")
