"""Interleave sources with Pfair scheduling, so every prefix of the training order tracks the target weights.

Each source is shuffled and split into blocks. The training order is a sequence of one-block slots, which
:mod:`~shelfatlas.llm.pfair` assigns to sources. With integer weights, the schedule repeats with a period equal to
the sum of the weights. It is therefore computed for one period, or for the whole mix if that is shorter, and used
as a lookup table to find each block's slot.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfatlas.llm.pfair import deadline_sql, build_pfair_schedule, release_sql
from shelfatlas.operators.joins import Lookup
from shelfatlas.settings import SHUFFLE_PARTITIONS, TASK_ROWS

# The weight mapping is sent to every task, so the number of sources is capped.
MAX_SOURCES = 10_000

# Maximum schedule period. At this length, one slot is already below the precision of a floating-point weight.
_MAX_PERIOD = 10**18

# Number of a source's consecutive slots stored in each row of the schedule lookup table.
_PAGE_SLOTS = 64

Weights = Mapping[str | None, float]


def count_rows_by_source(
    docs: DataFrame, source: str = "source"
) -> dict[str | None, int]:
    """Count rows per source, including null. Raise ``ValueError`` if there are more than ``MAX_SOURCES`` sources."""
    row_counts = dict(
        docs.groupBy(F.col(source).cast("string").alias("source"))
        .count()
        .head(MAX_SOURCES + 1)
    )
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"The column {source} holds more than {MAX_SOURCES} sources; group them first."
        )
    return row_counts


def compute_temperature_weights(
    row_counts: Mapping[str | None, int], exponent: float = 0.5, block_rows: int = 4
) -> Weights:
    """Compute temperature sampling weights that downsample large sources without oversampling any source.

    Each source's target share of the corpus is proportional to ``count ** exponent``, capped at its row count. Its
    weight is that target in blocks, rounded up, so even a one-row source among billions of rows is represented.
    """
    n_rows = sum(row_counts.values())
    normalizer = math.fsum(count**exponent for count in row_counts.values())
    target_counts = {
        name: min(count, round(n_rows * count**exponent / normalizer))
        for name, count in row_counts.items()
    }
    return {
        name: math.ceil(target / block_rows) for name, target in target_counts.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_rows: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's position in a weighted source mix. ``weights`` defaults to :func:`compute_temperature_weights`.

    Adds the source's ``target_share``, the row's ``block`` within its source, the block's ``release``, ``deadline``
    and ``slot``, and the row's overall ``position``. The mix ends at the first slot whose source is exhausted,
    since the target shares cannot be maintained after that. The last four columns are null for rows past that point
    and for sources without a weight. A source's last block may be partial, which leaves gaps in the positions.

    Null is treated as a separate source, keyed by None. Weights for missing sources are ignored. Deadline ties are
    broken by source name. Duplicate rows and rows with null ids each get their own position. Text is never read,
    existing columns with the same names as the new ones are replaced, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    row_counts = count_rows_by_source(docs, source)
    weights = (
        compute_temperature_weights(row_counts, block_rows=block_rows)
        if weights is None
        else weights
    )
    source_names = sorted(row_counts, key=lambda name: (name is None, name))
    int_weights = _to_integer_weights([weights.get(name, 0) for name in source_names])
    n_blocks = [math.ceil(row_counts[name] / block_rows) for name in source_names]
    period = max(1, sum(int_weights))
    bucket_rows = min(
        TASK_ROWS.value(spark),
        math.ceil(sum(row_counts.values()) / (8 * SHUFFLE_PARTITIONS.value(spark))),
    )
    sources_df = _create_literal_df(
        spark,
        "name: string, number: int, weight: bigint, n_blocks: bigint, n_buckets: bigint",
        [
            {
                "name": name,
                "number": source_index,
                "weight": int_weights[source_index] or None,
                "n_blocks": n_blocks[source_index],
                "n_buckets": math.ceil(row_counts[name] / bucket_rows),
            }
            for source_index, name in enumerate(source_names)
        ],
    )
    first_period_df = build_pfair_schedule(
        spark, int_weights, min(period, sum(n_blocks) + 1)
    )
    pages = first_period_df.groupBy(
        "number", F.expr(f"block div {_PAGE_SLOTS} AS page")
    )
    schedule_lookup = Lookup(
        pages.agg(F.sort_array(F.collect_list("slot")).alias("slots")),
        ["number", "page"],
    )

    def with_slot(blocks_df: DataFrame, block_col: str) -> DataFrame:
        """Add each block's ``slot``. Pages are used equally often, so a schedule too large to broadcast has no hot key."""
        block_in_period = f"nvl({block_col} % weight, {block_col})"
        joined_df = schedule_lookup.join_even(
            blocks_df.withColumn(
                "page", F.expr(f"{block_in_period} div {_PAGE_SLOTS}")
            ),
            "left",
        )
        slot_in_period = f"get(slots, int({block_in_period} % {_PAGE_SLOTS}))"
        return joined_df.withColumn(
            "slot",
            F.expr(
                f"try_add(try_multiply({block_col} div weight, {period}), {slot_in_period})"
            ),
        )

    n_slots = with_slot(sources_df, "n_blocks").agg(F.min("slot")).first()[0] or 0
    rows_df = docs.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("source"),
        F.col(doc_id).alias("id"),
    )
    rows_df = rows_df.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
    )
    scheduled_df = with_slot(
        _with_shuffle_rank(rows_df, seed).withColumn(
            "block", F.expr(f"rank div {block_rows}")
        ),
        "block",
    )
    schedule_exprs = {
        "release": release_sql("block", "weight", period),
        "deadline": deadline_sql("block", "weight", period),
        "slot": "slot",
        "position": f"slot * {block_rows} + rank % {block_rows}",
    }
    output_exprs = {"target_share": f"nvl(weight, 0) / {period}", "block": "block"}
    output_exprs |= {
        name: f"if(slot < {n_slots}, {expr}, NULL)"
        for name, expr in schedule_exprs.items()
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_exprs
    ]
    return scheduled_df.select(
        *passthrough_cols,
        *(F.expr(expr).alias(name) for name, expr in output_exprs.items()),
    )


def _to_integer_weights(weights: list[float]) -> list[int]:
    """Scale weights, read as exact decimals, to the smallest proportional integers. Positive weights stay positive."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative.")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [
        math.ceil(weight / total * min(period, _MAX_PERIOD)) for weight in exact_weights
    ]


def _create_literal_df(
    spark: SparkSession, schema: str, records: list[dict]
) -> DataFrame:
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )


def _with_shuffle_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's zero-based ``rank`` in a seeded shuffle of its source.

    Rows are ordered by a seeded hash of their id. Each source is range-partitioned by hash into bounded buckets that
    are sorted independently and offset by cumulative row counts, so the rank does not depend on the bucket count.
    """
    bucket_keys = ["number", "bucket"]
    df = df.withColumn("lot", F.xxhash64("id", F.lit(seed)))
    df = df.withColumn("bucket", F.expr("((lot >> 32) * n_buckets) >> 32"))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("number").orderBy("bucket")
    ) - F.col("count")
    offsets_df = (
        df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("n_before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("lot", "id")
    )
    return df.join(offsets_df, bucket_keys).withColumn(
        "rank", F.col("n_before") + rank_in_bucket - 1
    )
