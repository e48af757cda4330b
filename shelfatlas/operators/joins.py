"""Joins and unions for tables whose size and key skew are not known in advance."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfatlas.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from shelfatlas.storage.scratch import checkpoint, observe_metrics, store_with_metrics

_HASH_ENTRY_BYTES = 32

# Hot keys are split into parts this many times smaller than an average partition, as several may hash to one task.
_PARTS_PER_TASK = 8


class Lookup:
    """A lookup table that is materialized and sized once, then reused in joins with any number of fact tables.

    It is broadcast if its estimated size is at most ``spark.shelfatlas.broadcastBytes``. Otherwise both sides
    are shuffled, and hot keys are salted in proportion to their share of the fact rows.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        size_exprs = [
            _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
        ]
        df, metrics = observe_metrics(
            df, bytes=F.expr(f"sum({_HASH_ENTRY_BYTES}L + {' + '.join(size_exprs)})")
        )
        self.rows = checkpoint(df)
        self._on = list(on)
        self.is_broadcast = (metrics.get["bytes"] or 0) <= BROADCAST_BYTES.value(
            df.sparkSession
        )

    def refilled(self, df: DataFrame) -> "Lookup":
        """Return a copy backed by ``df``, which must be no larger. Avoids re-estimating the size in a loop."""
        clone = copy(self)
        clone.rows = df
        return clone

    def join(
        self, facts: DataFrame, how: str = "inner", counts: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts`` to this lookup, where ``how`` is inner, left, left_semi or left_anti.

        ``counts`` is passed to :func:`salted_join`, and is ignored if the lookup is broadcast.
        """
        if self.is_broadcast:
            return facts.join(F.broadcast(self.rows), self._on, how)
        return salted_join(facts, self.rows, self._on, how, counts)

    def join_even(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Like :meth:`join` but without salting, for facts that cannot be skewed, e.g. those with unique keys."""
        return facts.join(
            F.broadcast(self.rows) if self.is_broadcast else self.rows.hint("merge"),
            self._on,
            how,
        )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a single-use :class:`Lookup`."""
    return Lookup(lookup, on).join(facts, how, counts)


def union_with_labels(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables`` by name, prepending a ``label_col`` column with the key of each row's source table."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(label_col), "*") for key, df in tables.items()),
    )


def _size_in_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_in_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_in_bytes_sql("element", data_type.elementType)
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8"


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join ``facts`` to ``lookup``, salting hot keys in proportion to their share of the fact rows.

    ``counts`` has the join keys and ``n_rows``, which sums to the approximate number of fact rows per key. It
    only affects the salting. If omitted, ``facts`` is evaluated an extra time to count its keys.
    """
    counts = facts.select(*on, F.lit(1).alias("n_rows")) if counts is None else counts
    counts = counts.groupBy(_key_hash(lookup, on).alias("key")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    counts, metrics = observe_metrics(counts, total=F.sum("n_rows"))
    top_keys = counts.orderBy(F.desc("n_rows"), "key").head(_n_parts(facts))
    return _join_with_salted_keys(
        facts,
        lookup,
        on,
        how,
        top_keys,
        _hot_key_threshold(facts, metrics.get["total"] if top_keys else 0),
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, having: str = "true"
) -> DataFrame:
    """Add the group's ``n_rows`` and ``agg_exprs`` to each row, dropping null keys and groups that fail ``having``.

    A window would send each group to a single task. This aggregates first, then joins the results back, salting
    the keys of large groups. ``df`` is read twice.
    """
    groups = (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *agg_exprs).filter(having)
    )
    groups, metrics = store_with_metrics(groups, total=F.sum("n_rows"))
    threshold = _hot_key_threshold(df, metrics["total"] or 0)
    top_keys = (
        groups.filter(F.col("n_rows") > threshold)
        .select(_key_hash(groups, keys), "n_rows")
        .collect()
    )
    return _join_with_salted_keys(df, groups, keys, "inner", top_keys, threshold)


def _n_parts(facts: DataFrame) -> int:
    return _PARTS_PER_TASK * SHUFFLE_PARTITIONS.value(facts.sparkSession)


def _hot_key_threshold(facts: DataFrame, n_rows: int) -> float:
    """Return the row count above which a key is hot. Fewer than ``_n_parts(facts)`` keys can exceed it."""
    return max(1, n_rows / _n_parts(facts))


def _key_hash(lookup: DataFrame, on: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast(lookup.schema[name].dataType) for name in on))


def _join_with_salted_keys(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    top_keys: Sequence[Row],
    threshold: float,
) -> DataFrame:
    """Perform the salted join, given the hashes and row counts of the most frequent keys in ``top_keys``.

    Salt counts are rounded up to a power of two, so each row needs only a few ``IN`` checks against constant sets.
    """
    hot_keys_by_salt_count = defaultdict(list)
    for key, n_rows in top_keys:
        if n_rows > threshold:
            hot_keys_by_salt_count[
                2 ** math.ceil(math.log2(n_rows / threshold))
            ].append(f"{key}L")
    cases = [
        f"if(_key IN ({', '.join(keys)}), {n_salts}, NULL)"
        for n_salts, keys in hot_keys_by_salt_count.items()
    ]
    n_salts = F.coalesce(*map(F.expr, cases), F.lit(1))
    facts, lookup = (
        side.withColumn("_key", _key_hash(lookup, on)) for side in (facts, lookup)
    )
    # Salt by input partition ID: it can separate exact duplicates and is stable across task retries.
    facts = facts.withColumn("_salt", F.spark_partition_id() % n_salts).drop("_key")
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("_key")
    return facts.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")
