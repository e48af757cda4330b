"""Exact cumulative counts, ranks and medians for groups of any size.

A window sorts each group in a single task. These operators use range partitioning instead, so a large group
spans many partitions and only the per-partition totals need to be combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfatlas.storage.scratch import checkpoint


def with_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Add ``n_before``, the number of preceding rows in the group, and ``n_total``, the group's row count.

    Rows must be unique on ``keys`` and ``order_by``, which must be non-null. ``count_col`` optionally names a
    column with the number of rows that each input row represents.
    """
    weight = F.col(count_col) if count_col else F.lit(1)
    # Range boundaries are sampled, so checkpoint to ensure that both reads below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    # This window sees one row per range partition, so its size is bounded by the number of tasks.
    group_window = Window.partitionBy(*keys)
    partition_sizes = partitioned.groupBy(*keys, "_slice").agg(
        F.sum(weight).alias("_size")
    )
    offsets = partition_sizes.select(
        *keys,
        "_slice",
        (F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")).alias(
            "n_before"
        ),
        F.sum("_size").over(group_window).alias("n_total"),
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumn(
            "n_before", F.col("n_before") + F.sum(weight).over(running_window) - weight
        )
        .drop("_slice")
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str | None = None
) -> DataFrame:
    """Return each group's distinct values with their row counts.

    ``n_equal`` counts the rows with that value, ``n_before`` those with a lower value, and ``n_total`` the group.
    """
    counts = df.groupBy(*keys, value_col).agg(
        F.sum(count_col or F.lit(1)).alias("n_equal")
    )
    return with_cumulative_counts(counts, keys, [value_col], "n_equal")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str | None = None
) -> DataFrame:
    """Compute the exact ``median`` of each group, averaging the two middle values if the count is even."""
    value_counts = cumulative_value_counts(df, keys, value_col, count_col)
    middle_values = value_counts.filter(
        "n_before <= n_total div 2 AND n_before + n_equal > (n_total - 1) div 2"
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    For ``k`` up to 1000, Spark applies the group limit in each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
