"""Test SimHash fingerprints against a reference implementation and Hamming radius search against brute force."""

import random
import re
from collections import Counter

import pytest
import xxhash

from shelfatlas.llm.simhash import compute_fingerprints, hamming_similarity, neighbours
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def reference_simhash(text):
    terms = set(re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower()))
    weights = {
        xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED): min(len(term), 16)
        for term in terms
    }
    totals = [
        sum(weight if bits >> bit & 1 else -weight for bits, weight in weights.items())
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(totals) if total > 0)
    )


def test_edge_case_fingerprints_match_reference(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ab cd"),
        (4, "other text"),
        (None, "Été ÉTÉ 42 日本語abc"),
    ]
    rows += [(5, random_text(random.Random(1), 30_000)), (6, "x" * 100_000)]
    result = compute_fingerprints(
        with_clashing_columns(make_documents(spark, rows * 2))
    )
    assert_rows_equal(
        result, [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert_no_python_udfs(result)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng = random.Random(2)
    rows = []
    for doc_id in range(20):
        original_words = words(rng, 200)
        rows += [
            (doc_id, n, " ".join(words(rng, n) + original_words[n:]))
            for n in (0, 2, 100, 200)
        ]
    fingerprints = compute_fingerprints(
        make_df(spark, "doc_id bigint, n_new bigint, text string", rows),
        ["doc_id", "n_new"],
    )
    joined = fingerprints.join(
        fingerprints.filter("n_new = 0").selectExpr(
            "doc_id", "fingerprint AS original"
        ),
        "doc_id",
    )
    means = (
        joined.withColumn("alike", hamming_similarity("fingerprint", "original"))
        .groupBy("n_new")
        .avg("alike")
    )
    assert dict(means.collect()) == pytest.approx(
        {0: 1, 2: 0.955, 100: 0.667, 200: 0.5}, abs=0.04
    )


@pytest.mark.parametrize(
    ("radius", "n_blocks", "tile_size"),
    [(3, 6, 512), (3, 4, 16), (5, 7, 40), (0, 1, 4)],
)
def test_hamming_radius_search_matches_brute_force(spark, radius, n_blocks, tile_size):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    values = [
        rng.choice(centres)
        ^ sum(1 << n for n in rng.sample(range(64), rng.randrange(5)))
        for _ in range(500)
    ]
    counts = Counter(values)
    expected = [
        (
            to_signed_int64(value),
            n_rows,
            sorted(
                to_signed_int64(other)
                for other in counts
                if 0 < (value ^ other).bit_count() <= radius
            ),
        )
        for value, n_rows in counts.items()
    ]
    fingerprints = make_df(
        spark,
        "fingerprint bigint",
        [(None,), *((to_signed_int64(value),) for value in values)],
    )
    result = neighbours(
        with_clashing_columns(fingerprints), radius, n_blocks, tile_size
    )
    assert_rows_equal(result, expected)
    assert_no_python_udfs(result)


def test_empty_input_returns_no_rows(spark):
    assert neighbours(compute_fingerprints(make_documents(spark, []))).collect() == []
