"""Tests for language identification, evaluated on held-out texts in synthetic languages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import to_multiset, documents, generate_language_text
from topicpulse.llm.char_ngrams import count_ngrams
from topicpulse.llm.language import (
    identify_languages,
    filter_by_predicted_language,
    train_language_model,
)

LANGUAGES = ("aa", "bb", "cc")


def make_labelled_rows(doc_ids, num_words):
    return [
        (n, generate_language_text(LANGUAGES[n % 3], n, num_words), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def training_rows():
    return make_labelled_rows(range(1800), 3) + [
        (None, None, "xx"),
        (1, "12 34", "xx"),
        (2, "words", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        documents(spark, training_rows), sample_per_language=500
    )


def test_held_out_texts_are_identified_with_calibrated_scores(spark, model):
    assert model.languages == LANGUAGES
    assert 0 < np.count_nonzero(model.weights) < model.weights.size
    rows = make_labelled_rows(range(5000, 6500), 3) + make_labelled_rows(
        range(9000, 9300), 30
    )
    predictions = identify_languages(documents(spark, rows), model).toPandas()
    predictions["right"] = predictions.lang_pred == [
        LANGUAGES[n % 3] for n in predictions.doc_id
    ]
    short_docs = predictions[predictions.doc_id < 9000]
    assert (
        predictions[predictions.doc_id >= 9000].right.all()
        and short_docs.right.mean() > 0.95
    )
    assert short_docs.score.mean() == pytest.approx(short_docs.right.mean(), abs=0.02)


def test_training_is_independent_of_row_order_and_ids(spark, model, training_rows):
    reordered = [(0, text, lang, "other") for _, text, lang in training_rows[::-1]]
    retrained = train_language_model(
        documents(spark, reordered, 5), sample_per_language=500
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_handles_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_text = (
        generate_language_text("aa", 1, 2000)
        + " "
        + generate_language_text("bb", 2, 200_000)
    )
    text = generate_language_text("cc", 3, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, text.upper()),
        (4, text, "aa"),
        (4, text, "aa"),
    ]
    docs = documents(spark, [*rows, (5, "1 " * 500_000 + text), (6, long_text)])
    predictions = identify_languages(docs, model).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "cc"),
            (4, "cc"),
            (4, "cc"),
            (5, "cc"),
            (6, "bb"),
        ]
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_predicted_language(docs, model, languages=["cc"])
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        zip([None, 4, 4, 5])
    )


def test_empty_model_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert to_multiset(identify_languages(docs, empty_model)) == to_multiset(
        [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [
        row.doc_id for row in filter_by_predicted_language(docs, empty_model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_ngrams_do_not_cross_text_boundaries():
    counts = count_ngrams(pa.array(["Abab", "", "é"]))
    assert list(np.bincount(counts.rows, counts.values)) == [
        6 + 5 + 4,
        2 + 1,
        3 + 2 + 1,
    ]
