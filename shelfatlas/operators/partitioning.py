"""Repartitioning by key with bounded partition sizes, regardless of table size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.settings import SORT_ROWS

# Keys are counted by hash bucket. A bucket is hot above a quarter of a task's rows, many times its expected size.
_BUCKETS_PER_TASK = 64
_HOT_KEY_FRACTION = 0.25


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular rows, repartitioned by ``key``, and the hot-key rows (None if there are no hot keys).

    Each task gets at most about ``spark.shelfatlas.sortRows`` regular rows and can group them without another shuffle.
    Hot keys, and the few keys that share their buckets, are not repartitioned, so the caller can pre-aggregate them.
    ``df`` is read several times, so it should be materialized.
    """
    spark = df.sparkSession
    rows_per_task = SORT_ROWS.value(spark)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS_PER_TASK * n_partitions))
    bucket_counts = df.groupBy(bucket).count()
    hot_buckets = [
        bucket_id
        for bucket_id, _ in bucket_counts.filter(
            F.col("count") > rows_per_task * _HOT_KEY_FRACTION
        ).collect()
    ]
    if not hot_buckets:
        return df.repartition(n_partitions, key), None
    return df.filter(~bucket.isin(hot_buckets)).repartition(
        n_partitions, key
    ), df.filter(bucket.isin(hot_buckets))
