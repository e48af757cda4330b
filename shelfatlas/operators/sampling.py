"""Deterministic hash-based sampling. Results depend on the seed and row ids, never on row order or task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfatlas.operators.ordering import top_k_per_group


def sample_by_id(
    df: DataFrame, id_column: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each id with probability ``fraction``, keeping all of its rows."""
    uniform = F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) / 2.0**53
    return df.filter(uniform < fraction)


def stratified_sample(
    population: DataFrame,
    strata: Sequence[str],
    id_column: str,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum uniformly without replacement, keeping smaller strata in full.

    ``draw_no`` numbers a stratum's sampled rows in id order, ``n_members`` is the stratum size, and
    ``sample_weight`` is the number of population rows each sampled row represents.
    """
    sort_hash = F.xxhash64(*strata, id_column, F.lit(seed))
    sampled_df = top_k_per_group(
        population, strata, [sort_hash, id_column], sample_size
    ).drop("place")
    stratum_sizes = population.groupBy(*strata).agg(F.count("*").alias("n_members"))
    return (
        sampled_df.withColumn(
            "draw_no",
            F.row_number().over(Window.partitionBy(*strata).orderBy(id_column)),
        )
        .join(stratum_sizes, list(strata))
        .withColumn(
            "sample_weight",
            F.col("n_members") / F.least("n_members", F.lit(sample_size)),
        )
    )
