"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from shelfatlas.llm import minhash, near_duplicates
from shelfatlas.llm.jobs import near_duplicate_report
from shelfatlas.llm.minhash import MinHasher
from shelfatlas.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    random_text,
    sample_texts,
    with_clashing_columns,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, shingle_size):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        } - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if groups[a] is not groups[b] and 100 * len(
            shingles_a & shingles_b
        ) >= 80 * len(shingles_a | shingles_b):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, original_tokens, n_edits):
    tokens = list(original_tokens)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of distinct candidate pairs in each call that compares full shingle sets."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    return pair_counts


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    hasher = MinHasher(1, 42, 6)
    match_rates = []
    for _ in range(100):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        signature_a, signature_b = (
            hasher.signature(np.sort(subset))
            for subset in (union[size // 5 :], union[: -size // 5])
        )
        match_rates.append((signature_a == signature_b).mean())
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.015)
    assert np.std(match_rates) < 0.05


def test_edge_case_documents_match_brute_force(spark, no_broadcast):
    rng = random.Random(1)
    long_tokens = words(rng, 30_000)
    chain_tokens = words(rng, 140)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "oNE\v"),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
        (9, "a b"),
    ]
    rows += [
        (10, "a b c d e f"),
        (11, "a b c d e"),
        (12, "p q r s t"),
        (13, "p q r s"),
        (None, "one"),
        (5, "oNE\v"),
    ]
    rows += [
        (-20, " ".join(long_tokens)),
        (21, apply_random_edits(rng, long_tokens, 500)),
        (22, " ".join(long_tokens[:20_000] + words(rng, 10_000))),
    ]
    rows += [
        (40 - step, " ".join(chain_tokens[8 * step : 8 * step + 100]))
        for step in range(6)
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert_rows_equal(
        find_near_duplicate_groups(docs, SimilarityConfig(2)), brute_force(rows, 2)
    )


def test_variants_near_similarity_threshold_match_brute_force(spark, comparisons):
    rng, texts = random.Random(2), []
    for _ in range(25):
        variants = [words(rng, rng.randint(40, 120))]
        for _ in range(15):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(1, 9)).split()
            )
        texts += map(" ".join, variants)
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert_rows_equal(
        find_near_duplicate_groups(make_documents(spark, rows), SimilarityConfig(2)),
        brute_force(rows, 2),
    )
    assert comparisons[1] > 0


def test_finds_pair_dissimilar_to_representative_of_its_only_bucket(spark, comparisons):
    rng = random.Random(3)
    common_prefix = random_text(rng, 300)
    pair_text = random_text(rng, 90)
    rows = [
        (1, f"{common_prefix} {pair_text} x"),
        (2, f"{common_prefix} {pair_text} y"),
        (3, common_prefix),
    ]
    single_bucket_config = SimilarityConfig(1, n_bands=1, band_rows=1)
    assert_rows_equal(
        find_near_duplicate_groups(make_documents(spark, rows), single_bucket_config),
        brute_force(rows, 1),
    )
    assert comparisons == [2, 1]


def test_comparison_count_scales_linearly_with_group_size(spark, comparisons):
    rng = random.Random(4)
    original = words(rng, 100)
    boilerplate = random_text(rng, 100)
    texts = [apply_random_edits(rng, original, 4) for _ in range(500)] + [
        " ".join(original)
    ] * 500
    texts += [f"{boilerplate} {random_text(rng, 30)}" for _ in range(500)]
    groups = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), SimilarityConfig(2)
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [(doc_id, 0 if doc_id < 1000 else doc_id) for doc_id in range(1500)],
    )
    n_star_edges, n_other_pairs = comparisons
    assert n_star_edges < SimilarityConfig().n_bands * len(set(texts))
    assert n_other_pairs == 0


def test_deduplication_preserves_all_columns(spark):
    text = random_text(random.Random(5), 100)
    docs = with_clashing_columns(
        make_documents(spark, [(2, text), (1, f"{text} more"), (3, None), (None, text)])
    )
    docs = docs.select(*reversed(docs.columns))
    assert_rows_equal(drop_near_duplicates(docs), docs.filter("NOT doc_id <=> 2"))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample(spark, small_sample):
    assert_rows_equal(
        near_duplicate_report(spark, small_sample),
        brute_force(sample_texts(small_sample), 2),
    )


def test_shingle_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(minhash, "xxh3_64_intdigest", len)
    original, duplicate, colliding = map(
        MinHasher(2, 42, 6).sketch, [b"one red hat", b" One RED\that", b"two old men"]
    )
    assert (original[2] == colliding[2]).all()
    assert original[1] == duplicate[1] != colliding[1]


def test_groups_different_texts_with_identical_shingle_sets(spark):
    texts = ["tick tock " * n for n in range(2, 40)] + ["tick tock"]
    groups = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), SimilarityConfig(2)
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [*((doc_id, 0) for doc_id in range(38)), (38, 38)],
    )
