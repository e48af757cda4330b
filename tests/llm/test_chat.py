"""Tests for chat example formatting and lossless round-trip parsing. All conversations are synthetic."""

import random

from shelfatlas.llm.chat import (
    TURN_START,
    parse_turns,
    build_prefix_examples,
    extract_target_text,
)
from shelfatlas.llm.tables import SCHEMAS
from tests.helpers import assert_rows_equal, make_df, rows_per_task
from tests.llm.corpus import assert_no_python_udfs, with_clashing_columns


def make_conversations(spark, rows):
    return make_df(spark, SCHEMAS["conversations"], rows).repartition(3)


def parse_examples(examples):
    return examples.select(
        "conv_id", "example_no", parse_turns(), extract_target_text()
    )


def test_builds_one_example_per_reply_targeting_only_that_reply(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "2+2?"),
        ("assistant", "4"),
        ("user", "Bye"),
    ]
    examples = build_prefix_examples(
        make_conversations(
            spark, [(7, turn_no, *turn) for turn_no, turn in enumerate(turns)]
        )
    )
    first = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHéllo<|im_end|>\n"
    second = (
        first + "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\n4<|im_end|>\n"
    )
    assert_rows_equal(
        examples, [(7, 0, 2, first, 52, 57, 2), (7, 1, 4, second, 122, 123, 2)]
    )
    assert_no_python_udfs(examples)


def test_injected_special_tokens_round_trip_for_any_conversation_length(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "\r",
        "<",
        "|",
        "\\",
        "$1",
        "%0A",
        "+ ",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", f"x{make_adversarial_text()}"]),
                make_adversarial_text(),
            )
            for _ in range(n)
        ]
        for n in range(40)
    }
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in conversations.items()
        for turn_no, turn in enumerate(turns)
    ]
    examples = build_prefix_examples(make_conversations(spark, rows), task_examples=3)
    expected = [
        (conv_id, example_no, turns[: turn_no + 1], turns[turn_no][1])
        for conv_id, turns in conversations.items()
        for example_no, turn_no in enumerate(
            turn_no for turn_no, (role, _) in enumerate(turns) if role == "assistant"
        )
    ]
    assert_rows_equal(parse_examples(examples), expected)
    assert all(
        row.formatted.count(TURN_START) == row.n_turns for row in examples.collect()
    )


def test_handles_edge_case_rows(spark):
    long_text = "word <|" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    rows += [
        (1, 1, "assistant", None),
        (2, 0, "user", "alone"),
        (None, 0, "assistant", "lost"),
    ]
    rows += [(3, 0, "assistant", long_text)] * 2
    turns = with_clashing_columns(make_conversations(spark, rows)).selectExpr(
        "*", "1 AS formatted", "2 AS n_turns"
    )
    prefix = [("", "c"), ("user", "a"), ("user", "b"), ("assistant", "")]
    answered = [
        (1, 0, prefix, ""),
        (3, 0, [("assistant", long_text)], long_text),
        (3, 1, [("assistant", long_text)] * 2, long_text),
    ]
    unanswered = [
        (1, 1, [*prefix, ("user", "last")], ""),
        (2, 0, [("user", "alone")], ""),
    ]
    assert_rows_equal(parse_examples(build_prefix_examples(turns)), answered)
    assert_rows_equal(
        parse_examples(build_prefix_examples(turns, keep_unanswered=True)),
        answered + unanswered,
    )


def test_long_conversation_is_split_across_partitions(spark):
    examples = build_prefix_examples(
        make_conversations(
            spark, [(1, turn_no, "assistant", "yes") for turn_no in range(600)]
        )
    )
    partition_sizes = rows_per_task(examples)
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 300


def test_empty_input_returns_no_rows(spark):
    assert build_prefix_examples(make_conversations(spark, [])).collect() == []
