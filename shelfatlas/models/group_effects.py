"""Additive group effects model: a prediction is the global mean plus one effect per term.

Terms are fitted sequentially, each with one aggregation over the residuals of the previous terms. Effects are
kept as DataFrames, so the model scales to any number of shops or products. Unseen groups have an effect of 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import clamp
from shelfatlas.functions.statistics import weighted_mean
from shelfatlas.operators.joins import Lookup
from shelfatlas.storage.scratch import IterationTable


class EffectTerm(NamedTuple):
    """A model term with one effect per distinct value of ``keys``."""

    keys: Sequence[str]
    # Prior weight on a zero residual in each group, which shrinks the effects of sparse groups towards 0.
    shrinkage: float
    # Residuals are clipped to this magnitude to limit the influence of data entry errors.
    max_residual: float = float("inf")


class GroupEffectsModel:
    """Additive model fitted to a materialized DataFrame with the term keys, ``target`` and a positive ``weight``."""

    def __init__(self, train_df: DataFrame, terms: Sequence[EffectTerm]):
        self._mean = train_df.agg(weighted_mean("target", "weight")).first()[0] or 0.0
        self._effects: list[Lookup] = []
        predictions = self.predict(train_df)
        predictions_table = IterationTable()
        for term in terms:
            residual = clamp(
                F.col("target") - F.col("prediction"),
                -term.max_residual,
                term.max_residual,
            )
            effect = F.sum(residual * F.col("weight")) / (
                F.sum("weight") + term.shrinkage
            )
            effects = Lookup(
                predictions.groupBy(*term.keys).agg(effect.alias("effect")), term.keys
            )
            self._effects.append(effects)
            predictions = _add_effect(predictions, effects)
            if not effects.is_broadcast:
                # Materialize shuffle joins: unlike broadcast joins, they are costly to recompute for later terms.
                predictions = predictions_table.replace(predictions)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column. ``df`` must have the key columns of every term."""
        df = df.withColumn("prediction", F.lit(self._mean))
        for effects in self._effects:
            df = _add_effect(df, effects)
        return df


def _add_effect(df: DataFrame, effects: Lookup) -> DataFrame:
    prediction = F.expr("prediction + coalesce(effect, 0)")
    return effects.join(df, "left").withColumn("prediction", prediction).drop("effect")
