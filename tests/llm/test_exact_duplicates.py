"""Tests for exact deduplication, covering the reference SQL and frequent hash collisions."""

import pytest
from pyspark.sql import functions as F

from shelfatlas.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    hash_128,
)
from shelfatlas.llm.jobs import EXACT_DUPLICATES_SQL, exact_duplicate_report
from shelfatlas.llm.tables import load_corpus_table
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import assert_matches_sql, make_documents, with_clashing_columns

LONG_TEXT = "long text " * 50_000

# (doc_id, text, ID of the retained document, group size)
EXPECTED_GROUPS = [
    (3, "ab", 2, 4),
    (2, "ab", 2, 4),
    (2, "ab", 2, 4),
    (None, "ab", 2, 4),
    (1, "cd", 1, 1),
    (5, None, 4, 2),
    (4, "", 4, 2),
    (6, LONG_TEXT + "x", 6, 1),
    (7, LONG_TEXT + "y", 7, 1),
    (None, "alone", None, 1),
]


@pytest.mark.parametrize("content_hash", [hash_128, F.length], ids=["md5", "colliding"])
def test_groups_edge_case_documents_by_exact_content(spark, content_hash, no_broadcast):
    docs = with_clashing_columns(
        make_documents(spark, [row[:2] for row in EXPECTED_GROUPS])
    )
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, _, keep_id, size in EXPECTED_GROUPS
    ]
    assert_rows_equal(
        find_exact_duplicate_groups(docs, content_hash=content_hash), expected
    )
    expected_docs = with_clashing_columns(
        make_documents(spark, {row[:2] for row in EXPECTED_GROUPS if row[0] == row[2]})
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, content_hash=content_hash), expected_docs
    )


def test_preference_takes_precedence_over_doc_id(spark):
    rows = [(1, "same", None), (2, "same", 9), (4, "same", 5), (3, "same", 5)]
    docs = make_df(spark, "doc_id bigint, text string, age bigint", rows)
    assert_rows_equal(
        drop_exact_duplicates(docs, preference=F.col("age")), [(3, "same", 5)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample):
    edge_case_texts = [
        "a b",
        "a\t\n\v\f\rb",
        "ab",
        "a\xa0b",
        "😀 😀",
        "😀\t😀",
        None,
        " ",
        "",
    ]
    docs = (
        load_corpus_table(spark, sample, "documents")
        .select("doc_id", "text")
        .union(make_documents(spark, enumerate(edge_case_texts, -20)))
    )
    assert_matches_sql(
        exact_duplicate_report(spark, {"documents": docs}),
        EXACT_DUPLICATES_SQL,
        {"documents": docs},
    )
