"""Pfair scheduling of weighted sources, computed in parallel over independent chunks of slots.

Block k (zero-based) of a source with share w is released at slot floor(k / w) and is due before slot
ceil((k + 1) / w). Slots are assigned to released blocks earliest deadline first (EDF). After any t slots, each
source's allocation differs from w * t by less than one slot (Baruah et al., 1996).

EDF is sequential, but the blocks pending at the start of a chunk can be computed directly. The *backlog* at
slot t (the number of blocks released before t, minus t) depends only on the weights. Only the last released block
of each source can be pending, and the number of blocks pending continuously since a given slot cannot exceed the
minimum backlog since that slot. Subject to these constraints, EDF leaves the blocks with the latest deadlines pending.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfatlas.settings import SHUFFLE_PARTITIONS, TASK_ROWS

# Integer weights are stored as decimals so that weight * slot is exact.
_WEIGHT_TYPE = "decimal(19, 0)"


def release_sql(block: str, weight: str, period: int) -> str:
    """Build SQL for a block's earliest eligible slot, given its source's weight and the sum of all weights."""
    return f"({block}) * {period}BD div {weight}"


def deadline_sql(block: str, weight: str, period: int) -> str:
    """Build SQL for a block's deadline, the slot before which it must be scheduled."""
    return f"(({block} + 1) * {period}BD + {weight} - 1) div {weight}"


def build_pfair_schedule(
    spark: SparkSession, weights: Sequence[int], n_slots: int, stretch_slots: int = 256
) -> DataFrame:
    """Schedule the first ``n_slots``, returning ``slot``, ``number`` (source index in ``weights``) and its ``block``.

    Deadline ties go to the lower index, and zero-weight sources get no slots. ``stretch_slots`` sets the number
    of slots per chunk and does not affect the result. The cost is O(slots * sources).
    """
    period = sum(weights)
    chunk_size = max(stretch_slots, len(weights))
    n_partitions = max(
        SHUFFLE_PARTITIONS.value(spark), n_slots // TASK_ROWS.value(spark)
    )
    weights_col = F.split(F.lit(",".join(map(str, weights)) or "0"), ",").cast(
        f"array<{_WEIGHT_TYPE}>"
    )
    sources_col = F.transform(
        weights_col,
        lambda weight, index: F.struct(index.alias("number"), weight.alias("weight")),
    )
    chunks_df = spark.range(
        0, n_slots if period else 0, chunk_size, n_partitions
    ).select(
        F.col("id").alias("start"),
        F.filter(sources_col, lambda source: source["weight"] > 0).alias("sources"),
    )
    last_released_df = _get_last_released_blocks(
        chunks_df, chunk_size, period
    ).repartition(n_partitions, "start")
    candidate_blocks = F.collect_list(
        F.struct("deadline", "number", "weight", "block", "least_backlog")
    )
    initial_states_df = last_released_df.groupBy("start").agg(
        F.sort_array(candidate_blocks, asc=False).alias("claims")
    )
    slots_sql = f"sequence(start, least(start + {chunk_size}, {n_slots}) - 1)"
    return initial_states_df.select(
        F.inline(
            F.expr(
                _earliest_deadline_first_sql(
                    _next_blocks_sql(period), slots_sql, period
                )
            )
        )
    )


def _get_last_released_blocks(
    chunks_df: DataFrame, chunk_size: int, period: int
) -> DataFrame:
    """For each chunk and source, return the last ``block`` released before ``start`` and the minimum backlog since."""

    def released_count_sql(slot: str, weight: str) -> str:
        return f"({slot} * {weight} + {period - 1}) div {period}"

    backlogs_sql = f"""transform(
        sequence(start, greatest(start - {chunk_size - 1}, 0), -1),
        slot -> aggregate(sources, -slot, (backlog, source) -> backlog + {released_count_sql("slot", "source.weight")})
    )"""
    age_sql = (
        f"int(least(start - {release_sql('block', 'weight', period)}, {chunk_size}))"
    )
    since_release_window = Window.partitionBy("number", "block").orderBy("start")
    return (
        chunks_df.withColumn("backlogs", F.expr(backlogs_sql))
        .select("start", "backlogs", F.inline("sources"))
        .withColumn("block", F.expr(released_count_sql("start", "weight")) - 1)
        .selectExpr(
            "start",
            "number",
            "weight",
            "block",
            f"array_min(slice(backlogs, 1, {age_sql})) AS least_backlog",
        )
        .withColumn("least_backlog", F.min("least_backlog").over(since_release_window))
        .withColumn("deadline", F.expr(deadline_sql("block", "weight", period)))
    )


def _block_struct_sql(source: str, block: str, period: int) -> str:
    """Build SQL for a source's block as a struct that sorts by deadline, then by source index."""
    weight = f"{source}.weight"
    return f"""named_struct(
        'deadline', {deadline_sql(block, weight, period)}, 'number', {source}.number, 'weight', {weight},
        'block', {block}, 'release', {release_sql(block, weight, period)}
    )"""


def _next_blocks_sql(period: int) -> str:
    """Build SQL for each source's first unscheduled block at the start of a chunk.

    Blocks in ``claims`` are processed in descending deadline order. Each takes the highest free queue position up to
    its ``least_backlog``, which marks it as pending. A block with no available position has already been scheduled.
    """
    return f"""aggregate(
        claims,
        named_struct('free', sequence(1, size(claims)), 'places', cast(array() AS array<int>)),
        (queue, claim) -> transform(
            array(array_max(filter(queue.free, place -> place <= claim.least_backlog))),
            place -> named_struct(
                'free', array_remove(queue.free, nvl(place, 0)), 'places', concat(queue.places, array(place))
            )
        )[0],
        queue -> zip_with(
            claims, queue.places, (claim, place) -> {_block_struct_sql("claim", "claim.block + int(place IS NULL)", period)}
        )
    )"""


def _earliest_deadline_first_sql(next_blocks: str, slots: str, period: int) -> str:
    """Build SQL that assigns blocks to ``slots`` earliest deadline first, starting from each source's next block."""
    return f"""aggregate(
        {slots},
        named_struct(
            'heads', {next_blocks},
            'filled', cast(array() AS array<struct<slot: bigint, number: int, block: bigint>>)
        ),
        (state, slot) -> transform(
            array(array_min(filter(state.heads, head -> head.release <= slot))),
            chosen -> named_struct(
                'heads', transform(state.heads, head -> if(
                    head.number = chosen.number, {_block_struct_sql("head", "head.block + 1", period)}, head
                )),
                'filled', concat(
                    state.filled, array(named_struct('slot', slot, 'number', chosen.number, 'block', chosen.block))
                )
            )
        )[0],
        state -> state.filled
    )"""
