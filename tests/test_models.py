"""Tests for trained models: accuracy on held-out sample data and behaviour on edge cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.support import (
    append_rows,
    timestamp_at,
    make_post,
    make_posts_df,
    collect_sorted_rows,
)
from topicpulse.models.bayes import NaiveBayes
from topicpulse.models.polarity import predict_polarity
from topicpulse.plans import learning


def accuracy_over_baseline(pairs: list[tuple]) -> float:
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline."""
    majority_count = max(Counter(label for label, _ in pairs).values())
    return (
        sum(label == predicted for label, predicted in pairs) - majority_count
    ) / len(pairs)


def test_polarity_model_beats_baseline(spark, sample_data):
    predictions_df = learning.learned_polarity(spark, str(sample_data / "sf0.01"))
    held_out_df = predictions_df.where("held_out AND label IS NOT NULL")
    assert (
        accuracy_over_baseline(collect_sorted_rows(held_out_df, "label", "predicted"))
        > 0.3
    )


def test_topic_model_beats_baseline(spark, sample_data):
    predictions_df = learning.learned_topic(spark, str(sample_data / "sf0.01"))
    held_out_df = predictions_df.where("NOT in_training AND keyword_topic IS NOT NULL")
    assert (
        accuracy_over_baseline(
            collect_sorted_rows(held_out_df, "keyword_topic", "predicted_topic")
        )
        > 0.2
    )


def test_region_model_beats_baseline(spark, sample_data):
    predictions_df = learning.learned_region(spark, str(sample_data / "sf0.1"))
    held_out_df = predictions_df.where("NOT in_training AND known_region IS NOT NULL")
    assert (
        accuracy_over_baseline(
            collect_sorted_rows(held_out_df, "known_region", "predicted_region")
        )
        > 0.25
    )


def test_learned_valence_signs_match_lexicon(spark, sample_data):
    lexicon_df = learning.learned_lexicon(spark, str(sample_data / "sf0.01"))
    pairs = collect_sorted_rows(
        lexicon_df.where("abs(known_valence) >= 1"), "known_valence", "learned_valence"
    )
    assert len(pairs) >= 20
    assert sum(known * learned > 0 for known, learned in pairs) >= 0.9 * len(pairs)
    assert all(abs(learned) <= 4 for _, learned in pairs)


def test_learned_lexicon_counts_each_training_post_once(
    spark, dictionary_rows, tmp_path
):
    examples = (
        [("rad rad a good", 1)] * 8
        + [("not rad", -1)] * 2
        + [("bad", 1)] * 10
        + [(None, 1)]
    )
    posts = [make_post(n, text) for n, (text, _) in enumerate(examples)] * 2 + [
        make_post(99, "rad good good")
    ]
    labels = [(n, label, False) for n, (_, label) in enumerate(examples)] + [
        (99, -1, True)
    ]
    data_dir = append_rows(tmp_path, posts=posts, post_labels=labels, **dictionary_rows)
    assert collect_sorted_rows(learning.learned_lexicon(spark, data_dir)) == [
        ("bad", 10, -2.5, pytest.approx(8 / 3)),
        ("rad", 10, None, pytest.approx(8 / 3)),
    ]


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    texts = [
        "so rad",
        "so rad",
        "so naff",
        "so naff",
        "not rad",
        "rad",
        "rad",
        "rad",
        "",
        None,
    ]
    labels = [
        (0, 1, False),
        (1, 1, False),
        (2, -1, False),
        (3, -1, False),
        (4, -1, False),
    ]
    labels += [(5, -1, True), (6, -1, True), (7, 9, False)]
    posts = [make_post(n, text) for n, text in enumerate(texts)] * 2
    data_dir = append_rows(tmp_path, posts=posts, post_labels=labels)
    model_dir = str(tmp_path / "model")
    predictions_df = learning.learned_polarity(spark, data_dir, model_dir)
    actual = dict(collect_sorted_rows(predictions_df, "post_id", "predicted"))
    assert actual == {0: 1, 1: 1, 2: -1, 3: -1, 4: -1, 5: 1, 6: 1, 7: 1, 8: -1}

    new_posts_df = make_posts_df(spark, ["RAD!", "naff"])
    model = NaiveBayes.load(spark, model_dir)
    assert collect_sorted_rows(predict_polarity(new_posts_df, model, "post_id")) == [
        (0, 1),
        (1, -1),
    ]


def test_models_return_all_rows_without_training_data(spark, dictionary_rows, tmp_path):
    posts = [make_post(1, "ndp", ts=timestamp_at(days=9), author_id=5, location="BC")]
    data_dir = append_rows(tmp_path, posts=posts, post_labels=[], **dictionary_rows)
    assert collect_sorted_rows(learning.learned_polarity(spark, data_dir)) == [
        (1, None, None, 0)
    ]
    assert collect_sorted_rows(learning.learned_topic(spark, data_dir)) == [
        (1, "NDP", False, None)
    ]
    assert collect_sorted_rows(learning.learned_region(spark, data_dir)) == [
        (5, "BC", False, None)
    ]


def test_topic_model_excludes_keywords_from_features(spark, dictionary_rows, tmp_path):
    training_posts = [
        make_post(n, text) for n, text in enumerate(["ndp rent", "cpc taxes"] * 5)
    ]
    unseen_posts = [
        make_post(20, "cpc cpc rent", ts=timestamp_at(days=9)),
        make_post(21, "taxes"),
        make_post(22, "ndp", lang="fr"),
    ]
    data_dir = append_rows(
        tmp_path, posts=training_posts + unseen_posts, **dictionary_rows
    )
    predictions_df = learning.learned_topic(spark, data_dir)
    assert collect_sorted_rows(predictions_df.where("NOT in_training")) == [
        (20, "Conservatives", False, "NDP"),
        (21, None, False, "Conservatives"),
    ]


def test_known_region_uses_authors_latest_non_repost(spark, dictionary_rows, tmp_path):
    posts = [
        make_post(1, "ferries", 0, author_id=1, location="Alberta"),
        make_post(2, "ferries", 0, author_id=1, location="BC"),
        make_post(3, "rodeo", 9, author_id=1, location="Alberta", kind="repost"),
        make_post(4, "rodeo", 0, author_id=2, location="Alberta"),
        make_post(5, "ferries", 0, author_id=3, location="Alberta"),
        make_post(6, "", 9, author_id=3),
        make_post(7, "rodeo", 0, location="BC"),
    ]
    data_dir = append_rows(tmp_path, posts=posts, **dictionary_rows)
    assert collect_sorted_rows(learning.learned_region(spark, data_dir)) == [
        (1, "BC", True, "BC"),
        (2, "AB", True, "AB"),
        (3, None, False, "BC"),
    ]


def test_theme_discovery_recovers_synthetic_themes_and_ignores_boilerplate(
    spark, dictionary_rows, tmp_path
):
    rng = random.Random(1)
    theme_terms = [
        [f"{issue}{issue}{aspect}" for aspect in "wxyz"] for issue in "abcdefghijkl"
    ]
    texts = [
        f"NDP is {'good' if n % 2 else 'bad'} on {' and '.join(rng.sample(terms, 2))} "
        + rng.choice(["", "four extra years", "hold every gate"])
        for n, terms in enumerate(theme_terms)
        for _ in range(60)
    ]
    posts = [make_post(n, text) for n, text in enumerate([*texts, None, ""])]
    data_dir = append_rows(tmp_path, posts=posts + posts[:1] * 500, **dictionary_rows)
    themes = learning.theme_discovery(spark, data_dir).collect()
    actual = (
        (sorted(row.terms.split(", ")), row.post_count, row.sentiment) for row in themes
    )
    assert sorted(actual) == [
        (terms, 60, 1.0 if n % 2 else -1.0) for n, terms in enumerate(theme_terms)
    ]
    assert sum(row.share for row in themes) == pytest.approx(1)


def test_random_cooccurrence_produces_no_themes(spark, with_rows):
    rng = random.Random(2)
    words = ["".join(rng.choices("bcdfghjk", k=6)) for _ in range(400)]
    texts = [
        f"NDP {' '.join(rng.sample(words, 5))} &amp; {rng.choice(words[:4])}"
        for _ in words
    ]
    data_dir = with_rows(posts=[make_post(n, text) for n, text in enumerate(texts)])
    assert learning.theme_discovery(spark, data_dir).collect() == []
