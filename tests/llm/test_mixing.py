"""Tests that source mixing matches a sequential schedule and deviates from target shares by less than one block."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import count, islice

import pytest

from shelfatlas.llm.mixing import mix_sources, compute_temperature_weights
from shelfatlas.llm.pfair import build_pfair_schedule
from shelfatlas.settings import BROADCAST_BYTES
from tests.helpers import assert_rows_equal, make_df, settings
from tests.llm.corpus import assert_no_python_udfs, with_clashing_columns


def make_corpus(spark, sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return make_df(
        spark, "doc_id bigint, source string", enumerate(sources)
    ).repartition(3)


def reference_schedule(weights, n_blocks):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    allocated = Counter()
    for slot in count():
        windows = {
            name: (
                math.floor(allocated[name] / share),
                math.ceil((allocated[name] + 1) / share),
            )
            for name, share in shares.items()
        }
        _, name = min(
            (deadline, name)
            for name, (release, deadline) in windows.items()
            if release <= slot
        )
        if allocated[name] == n_blocks[name]:
            return
        yield slot, name, allocated[name], *windows[name]
        allocated[name] += 1


@pytest.mark.parametrize(
    "weights",
    [[90, *[1] * 10], [1, 0, 1], random.Random(1).choices(range(1, 200), k=25)],
)
def test_deviation_from_target_share_is_below_one_block(spark, weights):
    slots = sorted(build_pfair_schedule(spark, weights, sum(weights)).collect())
    period = sum(weights)
    allocated = Counter()
    assert [row.slot for row in slots] == list(range(period))
    for row in slots:
        assert row.block == allocated[row.number]
        allocated[row.number] += 1
        assert all(
            abs(allocated[i] * period - weight * (row.slot + 1)) < period
            for i, weight in enumerate(weights)
        )


@pytest.mark.parametrize("seed", range(6))
def test_schedule_matches_sequential_reference_for_any_chunk_size(spark, seed):
    rng = random.Random(seed)
    weights = [
        rng.randrange(1, 10 ** rng.randrange(1, 4) * 311**seed)
        for _ in range(rng.randrange(2, 14))
    ]
    expected = islice(
        reference_schedule(dict(enumerate(weights)), [math.inf] * len(weights)), 1500
    )
    assert_rows_equal(
        build_pfair_schedule(spark, weights, 1500, stretch_slots=1 + 5 * seed),
        (row[:3] for row in expected),
    )


@pytest.mark.parametrize("timetable_bytes", [2**20, -1])
def test_high_precision_weights_are_not_rounded(spark, timetable_bytes):
    weights = {"a": math.pi, "b": math.e, "c": 1 / 7, "rare": 3e-7}
    sizes = {"a": 900, "b": 900, "c": 50, "rare": 40}
    with settings(spark, {BROADCAST_BYTES.key: timetable_bytes}):
        rows = mix_sources(make_corpus(spark, sizes), weights, block_rows=1).collect()
    scheduled = [
        (row.slot, row.source, row.block) for row in rows if row.slot is not None
    ]
    expected = reference_schedule(
        {name: Fraction(weight) for name, weight in weights.items()}, sizes
    )
    assert_rows_equal(scheduled, (row[:3] for row in expected))
    assert all(
        row.target_share == pytest.approx(weights[row.source] / sum(weights.values()))
        for row in rows
    )


def test_single_row_source_is_scheduled_in_large_corpus(spark):
    docs = spark.range(60_001).selectExpr(
        "id AS doc_id", "if(id = 0, 'rare', string(id % 3)) AS source"
    )
    mixed = mix_sources(docs).filter("source = 'rare'")
    assert mixed.first().position is not None


def test_mix_matches_earliest_deadline_first_until_a_source_is_exhausted(spark):
    sizes = {"books": 101, "code": 90, "web": 700, "unwanted": 5}
    mixed = mix_sources(
        make_corpus(spark, sizes),
        {"books": 0.2, "code": 0.1, "web": 0.7, "absent": 1},
        block_rows=3,
    )
    assert_no_python_udfs(mixed)
    rows = mixed.collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    scheduled = [row for row in rows if row.slot is not None]
    n_blocks = {name: math.ceil(size / 3) for name, size in sizes.items()}
    expected = reference_schedule({"books": 2, "code": 1, "web": 7}, n_blocks)
    assert_rows_equal(
        {
            (row.slot, row.source, row.block, row.release, row.deadline)
            for row in scheduled
        },
        expected,
    )
    assert len({row.position for row in scheduled}) == len(scheduled)
    assert all(
        row.position // 3 == row.slot and row.release <= row.slot < row.deadline
        for row in scheduled
    )
    assert {row.source: row.target_share for row in rows} == {
        "books": 0.2,
        "code": 0.1,
        "web": 0.7,
        "unwanted": 0,
    }


def test_order_depends_on_seed_but_not_partitioning(spark, any_split):
    docs = make_corpus(spark, {"a": 300, "b": 100})
    positions = [
        dict(mix_sources(docs, seed=seed).select("doc_id", "position").collect())
        for seed in (0, 1)
    ]
    assert positions[0] != positions[1]
    shuffled = (
        docs.selectExpr("doc_id", "source", "xxhash64(doc_id, 0) AS lot")
        .filter("source = 'b'")
        .orderBy("lot")
    )
    order = [positions[0][row.doc_id] for row in shuffled.collect()]
    assert order == sorted(order)


def test_default_weights_downsample_only_the_largest_source(spark):
    sizes = {"hot": 900, "a": 100, "b": 100, "tiny": 1}
    weights = sizes | {"hot": round(1101 * 30 / (30 + 10 + 10 + 1))}
    assert compute_temperature_weights(sizes, block_rows=1) == weights
    expected = Counter(name for _, name, *_ in reference_schedule(weights, sizes))
    assert expected - Counter(hot=900) == Counter(a=100, b=100, tiny=1)
    mixed = mix_sources(make_corpus(spark, sizes), block_rows=1)
    assert_rows_equal(
        mixed.filter("slot IS NOT NULL").groupBy("source").count(), expected.items()
    )


def test_default_weights_include_every_source_at_any_scale():
    weights = compute_temperature_weights(
        {"hot": 9 * 10**10, "a": 10**10, "b": 10**10, "tiny": 1}
    )
    assert weights["tiny"] == 1
    assert weights["hot"] / weights["a"] == pytest.approx(6.6, rel=0.01)


def test_assigns_a_position_to_every_edge_case_row(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", ""),
        (None, None, "long " * 100_000),
        (2, "", "text"),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, source string, text string", rows)
    )
    mixed = mix_sources(docs, {"a": 3, None: 1, "": 1}, block_rows=1)
    assert sorted(row.position for row in mixed.collect()) == list(range(5))
    passthrough_df = docs.drop("block", "slot")
    assert_rows_equal(mixed.select(passthrough_df.columns), passthrough_df)


def test_empty_input_and_zero_weights_schedule_no_rows(spark):
    assert mix_sources(make_corpus(spark, {})).collect() == []
    assert_rows_equal(
        mix_sources(make_corpus(spark, {"a": 1}), {}).select("slot", "position"),
        [(None, None)],
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_corpus(spark, {"a": 1}), {"a": -1})
