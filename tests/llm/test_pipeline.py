"""Tests for the pipeline stages on sample data with injected rows, on edge cases and on empty input."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfatlas.llm.tables import SCHEMAS, load_corpus_table
from shelfatlas.llm.tokenizer import Tokenizer
from shelfatlas.storage.scratch import store
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import with_clashing_columns

STAGES = dict(corpus_pipeline.STAGES)


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_each_stage_drops_expected_injected_rows(spark, small_sample, monkeypatch):
    docs = load_corpus_table(spark, small_sample, "documents").withColumn(
        "source", F.expr("if(doc_id % 2 = 0, 'hot', source)")
    )
    text = docs.filter("lang = 'en' AND n_chars > 3000").orderBy("doc_id").first().text
    # Synthetic rows: one with no identifiable language, an exact duplicate (ignoring whitespace) and a near-duplicate.
    injected_texts = {
        1001: "12345 67890",
        1002: text.replace(" ", "", 1),
        1003: f"{text} and one more",
    }
    rows = [
        (doc_id, content, "en", "hot", len(content))
        for doc_id, content in injected_texts.items()
    ]
    stage_dfs = [docs.union(make_df(spark, SCHEMAS["documents"], rows))]
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda result: stage_dfs.append(store(result)) or stage_dfs[-1],
    )
    tokens = corpus_pipeline.run(spark, {"documents": stage_dfs[0]})

    *document_dfs, _ = stage_dfs
    assert all(df.dtypes == docs.dtypes for df in document_dfs)
    dropped_by_stage = dict(
        zip(
            STAGES,
            (before - after for before, after in pairwise(map(ids, document_dfs))),
        )
    )
    assert [
        dropped_ids & injected_texts.keys() for dropped_ids in dropped_by_stage.values()
    ] == [{1001}, {1002}, {1003}, set()]
    assert len(dropped_by_stage["language_id"]) < 5
    assert dropped_by_stage["mix_sources"] and all(
        doc_id % 2 == 0 for doc_id in dropped_by_stage["mix_sources"]
    )
    assert document_dfs[-1].exceptAll(document_dfs[0]).count() == 0
    decoded = tokens.select("doc_id", Tokenizer.from_file().decode("token_ids"))
    assert_rows_equal(decoded, document_dfs[-1].select("doc_id", "text"))


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 4),
        ("exact_dedup", 4),
        ("near_dedup", 6),
        ("mix_sources", 6),
        ("tokenize", 6),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_sample, name, n_rows
):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "words without an id " * 9, "en", "a", None),
    ]
    rows += [
        (3, "a row that comes twice, with every one of its words", "en", "b", 1)
    ] * 2
    rows += [(4, "a very long text that goes on and on " * 30_000, "en", "b", 1)]
    docs = with_clashing_columns(make_df(spark, SCHEMAS["documents"], rows))
    result = STAGES[name](spark, docs, small_sample)
    assert len(result.collect()) == n_rows
    assert result.columns == docs.columns or name == "tokenize"
    assert STAGES[name](spark, docs.limit(0), small_sample).collect() == []
