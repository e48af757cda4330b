"""Estimate a ZIP's income from its food prices using ridge regression."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import clamp
from shelfatlas.operators.profiles import collect_bundle_labels, build_zone_profiles
from shelfatlas.storage.scratch import checkpoint

# Food metrics more than about a third above or a quarter below average reflect product mix more than location.
_MAX_LOG_METRIC = 0.3


def estimate_log_income(price_index: DataFrame, known_incomes: DataFrame) -> DataFrame:
    """Fit to ``log_income`` in ``known_incomes`` and return ``predicted_log_income`` for every ZIP in the index.

    Missing bundles are treated as having the average price. Predictions are null if no ZIP has a known income.
    """
    price_index = checkpoint(price_index)
    bundle_labels = collect_bundle_labels(price_index)
    feature = F.ln(
        clamp("food_metric", math.exp(-_MAX_LOG_METRIC), math.exp(_MAX_LOG_METRIC))
    )
    zones = checkpoint(
        build_zone_profiles(price_index, bundle_labels, feature, 0.0).join(
            known_incomes, "zipcode", "left"
        )
    )
    zones = zones.withColumn("features", array_to_vector("profile"))
    train_df = zones.filter("log_income IS NOT NULL")
    n_train = train_df.count()
    if not n_train:
        return zones.selectExpr("zipcode", "double(NULL) AS predicted_log_income")
    # Regularize more strongly when there are fewer training ZIPs per coefficient.
    ridge = LinearRegression(
        labelCol="log_income", regParam=len(bundle_labels) / n_train
    )
    return (
        ridge.fit(train_df)
        .transform(zones)
        .selectExpr("zipcode", "prediction AS predicted_log_income")
    )
