"""Build training examples from conversations: one per assistant turn, with all preceding turns as context.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special token injection, text is
escaped by inserting a backslash wherever ``<`` is followed by zero or more backslashes and then ``|``. Roles are
URL-encoded. Both encodings are lossless, and ordinary text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName
from shelfatlas.llm.batches import null_to_empty
from shelfatlas.settings import SHUFFLE_PARTITIONS

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def escape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def build_prefix_examples(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    task_examples: int = 32,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per ``target_role`` turn.

    Each example has ``conv_id``, a zero-based ``example_no``, ``n_turns``, and the ``formatted`` turns up to and
    including the target. The loss span ``[loss_start, loss_end)`` is measured in code points and covers only the
    target's text. ``n_examples`` is the conversation's example count. With ``keep_unanswered``, a conversation that
    does not end in a target turn gets a final example containing the full transcript, with an empty loss span.

    Each conversation is aggregated into a single row, since its last example contains the whole transcript anyway.
    A long conversation's examples are far larger in total, so they are split across tasks in chunks of
    ``task_examples``.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and
    empty input produces empty output.
    """
    short_df, long_df = build_examples_by_conversation_size(
        turns_df, target_role, keep_unanswered, task_examples
    )
    return short_df.unionByName(long_df)


def build_examples_by_conversation_size(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    task_examples: int = 32,
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`build_prefix_examples` output as separate DataFrames for short and long conversations.

    The first covers conversations with at most ``task_examples`` examples. It is partitioned by ``conv_id``, so
    per-conversation operations need no additional shuffle.
    """
    conversations_df = _build_transcripts(
        turns_df, target_role, keep_unanswered
    ).withColumn("n_examples", F.size("cuts"))
    is_long = F.col("n_examples") > task_examples
    short_df = conversations_df.filter(~is_long).withColumn("first_no", F.lit(0))
    return _explode_examples(short_df), _explode_examples(
        _distribute_conversation_chunks(conversations_df.filter(is_long), task_examples)
    )


def _build_transcripts(
    turns_df: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's ``transcript`` and example end points (``cuts``). Turns are shuffled unformatted."""
    cleaned_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        escape(null_to_empty("text")).alias("text"),
    )
    formatted_turn = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "text", F.lit(TURN_END)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    numbered_df = cleaned_df.repartition("conv_id").withColumns(
        {
            "n_turns": F.row_number().over(turn_window),
            "length": F.sum(F.length(formatted_turn))
            .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
            "is_last": F.lead(F.lit(False), 1, True).over(turn_window),
        }
    )
    is_target = F.col("role") == target_role
    boundary = F.struct(
        "n_turns",
        "length",
        F.when(is_target, F.length("text")).otherwise(0).alias("n_trained"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("n_turns", formatted_turn.alias("marked")))
    )
    return numbered_df.groupBy("conv_id").agg(
        F.array_join(sorted_turns["marked"], "").alias("transcript"),
        F.sort_array(
            F.collect_list(
                F.when(is_target | F.col("is_last") & keep_unanswered, boundary)
            )
        ).alias("cuts"),
    )


def _distribute_conversation_chunks(
    conversations_df: DataFrame, chunk_size: int
) -> DataFrame:
    """Repartition conversations in chunks of at most ``chunk_size`` examples, each starting at index ``first_no``."""
    return (
        conversations_df.withColumn(
            "first_no",
            F.expr(f"explode(sequence(0, greatest(size(cuts) - 1, 0), {chunk_size}))"),
        )
        .withColumn("cuts", F.slice("cuts", F.col("first_no") + 1, chunk_size))
        .withColumn("transcript", F.left("transcript", F.array_max("cuts.length")))
        .repartition(
            SHUFFLE_PARTITIONS.value(conversations_df.sparkSession),
            "conv_id",
            "first_no",
        )
    )


def _explode_examples(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.select("*", F.posexplode("cuts").alias("place", "cut")).selectExpr(
        "conv_id",
        "bigint(first_no + place) AS example_no",
        "bigint(cut.n_turns) AS n_turns",
        "left(transcript, cut.length) AS formatted",
        f"bigint(cut.length - {len(TURN_END)} - cut.n_trained) AS loss_start",
        f"bigint(cut.length - {len(TURN_END)}) AS loss_end",
        "bigint(n_examples) AS n_examples",
    )


def parse_turns(formatted: ColumnOrName = "formatted") -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_target_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    return unescape(
        F.expr("substring(formatted, int(loss_start) + 1, int(loss_end - loss_start))")
    )
