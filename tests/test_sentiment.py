"""Tests for sentiment scoring and polarity labels."""

from __future__ import annotations

import random
import sys

import pytest

from tests import naive
from tests.support import apply_column_function, make_posts_df, collect_sorted_rows
from topicpulse import Rules, Thresholds
from topicpulse.models.external import ExternalScorer, load_vader
from topicpulse.operators.topics import with_tokens


def collect_scores(spark, rules, texts, *columns):
    scored_df = rules.with_polarity(with_tokens(make_posts_df(spark, texts)))
    return [row[1:] for row in collect_sorted_rows(scored_df, "post_id", *columns)]


def test_example_texts_have_expected_scores(spark, rules):
    cases = {
        "is great!": (1, 0.6124, 1),
        "is very good": (1, 0.5095, 1),
        "is not good": (1, -0.357, -1),
        "is not a b c d good": (1, -0.357, -1),
        "not one two three good": (1, 0.4588, 1),
        "is TERRIBLE": (1, -0.6124, -1),
        "is bad but honest": (2, 0.4118, 1),
        "isn't bad": (1, 0.431, 1),
        "is okay": (1, 0.1779, 0),
        "is slightly odd": (1, -0.0534, 0),
        "very plain": (1, 0.0, 0),
        "x let down at 7:30": (0, 0.0, 0),
        "": (0, 0.0, 0),
    }
    assert collect_scores(spark, rules, cases, "hits", "compound", "polarity") == list(
        cases.values()
    )


def test_random_text_scores_match_reference_implementation(
    spark, rules, dictionary_rows
):
    lexicon = dictionary_rows["lexicon"]
    rng = random.Random(1)
    words = [token for token, _, _ in lexicon] + [
        "but",
        "But,",
        "a",
        "the",
        "#good",
        "g00d",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(3000)]
    texts.append("filler " * 50_000 + "but never terrible")
    assert collect_scores(spark, rules, texts, "compound") == [
        (naive.compound(text, lexicon),) for text in texts
    ]


def test_polarity_thresholds_are_exclusive(spark):
    compound_scores = [0.2001, 0.2, 0.0, -0.1, -0.1001]
    assert apply_column_function(spark, Thresholds().polarity, compound_scores) == [
        1,
        0,
        0,
        0,
        -1,
    ]


def test_external_scorer_receives_cleaned_text(spark, rules):
    scorer = ExternalScorer(lambda: {"ndp wins": 0.9, "ndp": -0.9}.get)
    posts_df = make_posts_df(spark, ["NDP wins!", "NDP", "x"])
    scored_df = Rules(rules.tables, scorer=scorer).score(posts_df)
    assert collect_sorted_rows(scored_df, "post_id", "compound", "polarity") == [
        (0, 0.9, 1),
        (1, -0.9, -1),
    ]


def test_load_vader_reports_missing_nltk_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "nltk.sentiment.vader", None)
    with pytest.raises(ImportError, match="optional package nltk"):
        load_vader()
