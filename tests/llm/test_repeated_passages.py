"""Test repeated passage removal and LCP arrays against brute-force reference implementations."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfatlas.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from shelfatlas.llm.jobs import repeated_passage_report
from shelfatlas.llm.repeated_passages import ShardingConfig, remove_repeated_passages
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    final_plan,
    random_text,
    sample_texts,
    with_clashing_columns,
)

SHARDINGS = {
    "by home": ShardingConfig(),
    "by anchor": ShardingConfig(shard_bytes=2000, home_copies=1),
    "salted": ShardingConfig(
        block_bytes=5000, shard_bytes=300, home_copies=2, route_copies=3
    ),
}


def brute_force(rows, length):
    texts = [
        (doc_id, 2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, data in sorted(texts, key=lambda text: text[1]):
        for start in range(len(data) - length + 1):
            min_ranks.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_ranks[data[start : start + length]] < rank:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=120), st.integers(1, 60)
)
def test_lcp_array_matches_brute_force(values, limit):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [
        (bytes(values) * (limit + 1))[position : position + limit]
        for position in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("sharding", SHARDINGS)
def test_edge_case_documents_match_brute_force(spark, sharding):
    rng = random.Random(1)
    passage = random_text(rng, 30, "abcéü語")
    repeated = random_text(rng, 20)
    exact = random_text(rng, 20)
    rows = [
        (100 - n, f"{random_text(rng, 12)} {passage} {random_text(rng, 12)}")
        for n in range(25)
    ]
    rows += [(200 + n, exact) for n in range(10)] + [
        (200, exact),
        (None, exact),
        (None, random_text(rng, 20)),
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, repeated + repeated),
        (-4, "a" * 400),
        (5, "a" * 60),
        (6, "a" * 49),
        (7, "ab" * 200),
    ]
    rows += [
        (300, exact[:49]),
        (301, exact[:50]),
        (302, exact[:30]),
        (303, exact[30:60]),
        (304, exact[:50] * 2),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(make_documents(spark, rows)), sharding=SHARDINGS[sharding]
    )
    assert_rows_equal(result, brute_force(rows, 50))


@pytest.mark.parametrize("length", [2, 9])
def test_dense_repeats_over_small_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab\0", k=rng.randrange(150)))) for n in range(60)]
    result = remove_repeated_passages(
        make_documents(spark, rows), length, sharding=SHARDINGS["salted"]
    )
    assert_rows_equal(result, brute_force(rows, length))


def test_finds_repeats_at_end_of_long_text(spark):
    long_text = random_text(random.Random(2), 60_000)
    rows = [
        (1, long_text[-70:]),
        (2, long_text),
        (3, long_text[:100_000] + "#" + long_text[100_001:]),
    ]
    assert_rows_equal(
        remove_repeated_passages(make_documents(spark, rows)), brute_force(rows, 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_sample_report_matches_brute_force_with_single_file_scan(spark, small_sample):
    report = repeated_passage_report(spark, small_sample)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force(
            sample_texts(small_sample), 50
        )
    ]
    assert_rows_equal(report, expected)
    assert final_plan(report).count("FileScan") == 1
