"""Tests for language identification: accuracy on held-out documents and rejection of unidentifiable text."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from shelfatlas.llm.jobs import language_predictions
from shelfatlas.llm.language import LanguageModel
from shelfatlas.llm.tables import load_corpus_table
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import make_documents, random_text, with_clashing_columns, words

# Two synthetic languages.
VOCABULARY = {name: words(random.Random(name), 300) for name in ("north", "south")}


def generate_text(language, n_words, seed=0):
    return " ".join(random.Random(seed).choices(VOCABULARY[language], k=n_words))


def make_labelled_documents(spark, extra_rows=()):
    rows = [
        (generate_text(language, 80, seed), language)
        for language in VOCABULARY
        for seed in range(1, 40)
    ]
    return make_df(spark, "text string, lang string", [*rows, *extra_rows])


def predict_languages(spark, model, texts):
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)))
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", model.predict("text")).collect()
        )
    ]


def test_held_out_accuracy_exceeds_threshold(spark, sample):
    rows = (
        language_predictions(spark, sample)
        .join(load_corpus_table(spark, sample, "documents").drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) < 0.04 * len(held_out)


def test_held_out_labels_do_not_leak(spark, small_sample):
    docs = load_corpus_table(spark, small_sample, "documents")
    relabelled = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leaked', lang)")
    )
    assert_rows_equal(
        *(language_predictions(spark, {"documents": df}) for df in (relabelled, docs))
    )


def test_handles_edge_case_texts(spark):
    model = LanguageModel.fit(
        with_clashing_columns(
            make_labelled_documents(
                spark, [(None, "north"), ("123", "east"), ("ab", None)]
            )
        )
    )
    assert sorted(model.dictionaries) == ["north", "south"]
    mixed_language = generate_text("north", 3000) + " " + generate_text("south", 60_000)
    uppercase = generate_text("north", 40).upper().replace(" ", "!! ")
    unseen_script = random_text(random.Random(1), 300, "αβγδεζηθ")
    *no_letters, mixed_language, uppercase, unseen_script = predict_languages(
        spark, model, [None, "", "12 + 3", mixed_language, uppercase, unseen_script]
    )
    assert no_letters == [("und", 0.0, True)] * 3
    assert (mixed_language.lang_pred, mixed_language.rejected) == ("south", False)
    assert (uppercase.lang_pred, uppercase.rejected) == ("north", False)
    assert unseen_script.rejected and unseen_script.lang_pred in VOCABULARY


def test_tie_predicts_most_frequent_language_and_is_rejected(spark):
    model = LanguageModel.fit(
        make_labelled_documents(
            spark,
            [(generate_text("south", 80, seed), "south") for seed in range(40, 80)],
        )
    )
    tied_model = LanguageModel(
        dict.fromkeys(model.dictionaries, model.dictionaries["north"])
    )
    assert predict_languages(spark, tied_model, [generate_text("north", 50)]) == [
        ("south", 0.0, True)
    ]


def test_fit_limits_model_size_and_ignores_row_order_and_duplicates(spark):
    training_df = make_labelled_documents(spark)
    model = LanguageModel.fit(training_df, n_samples=5, sample_chars=100)
    assert all(len(dictionary) <= 5 * 101 for dictionary in model.dictionaries.values())
    assert (
        LanguageModel.fit(
            training_df.union(training_df).repartition(5), n_samples=5, sample_chars=100
        )
        == model
    )
    with pytest.raises(ValueError, match="more than 1 labels"):
        LanguageModel.fit(training_df, max_languages=1)


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    model = LanguageModel.fit(make_labelled_documents(spark).limit(0))
    assert predict_languages(spark, model, ["words", None]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert predict_languages(spark, model, []) == []
