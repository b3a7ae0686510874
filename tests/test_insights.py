"""Tests for the author, hashtag, word and thread reports against hand-computed values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.support import timestamp_at, make_post, collect_sorted_rows
from topicpulse.plans import insights

HOUR, DAY = 3600, 86_400


def test_polarity_breakdown_regional_gap_and_share_of_voice(spark, with_rows):
    bc_posts = [make_post(1, "ndp good", location="BC")] * 2 + [
        make_post(2, "ndp", 3599, location="BC")
    ]
    data_dir = with_rows(
        posts=[*bc_posts, make_post(3, "ndp bad", HOUR), make_post(4, "scheer bad")]
    )
    assert collect_sorted_rows(insights.polarity_breakdown(spark, data_dir)) == [
        ("ALL", "ALL", 2, 1, 2, 0.0),
        ("ALL", "Conservatives", 0, 0, 1, -1.0),
        ("ALL", "NDP", 2, 1, 1, 0.25),
        ("BC", "ALL", 2, 1, 0, 2 / 3),
        ("BC", "NDP", 2, 1, 0, 2 / 3),
        ("NONE", "ALL", 0, 0, 2, -1.0),
        ("NONE", "Conservatives", 0, 0, 1, -1.0),
        ("NONE", "NDP", 0, 0, 1, -1.0),
    ]
    assert collect_sorted_rows(insights.regional_national_gap(spark, data_dir)) == [
        ("BC", "NDP", 3, 0.75, 2 / 3, 0.25, 2 / 3 - 0.25),
        ("NONE", "Conservatives", 1, 1.0, -1.0, -1.0, 0.0),
        ("NONE", "NDP", 1, 0.25, -1.0, 0.25, -1.25),
    ]
    assert collect_sorted_rows(insights.hourly_share_of_voice(spark, data_dir)) == [
        (timestamp_at(), "Conservatives", 1, 0.25, -1.0),
        (timestamp_at(), "Liberals", 0, 0.0, 0.0),
        (timestamp_at(), "NDP", 3, 0.75, 2 / 3),
        (timestamp_at(HOUR), "Conservatives", 0, 0.0, 0.0),
        (timestamp_at(HOUR), "Liberals", 0, 0.0, 0.0),
        (timestamp_at(HOUR), "NDP", 1, 1.0, -1.0),
    ]


def test_shift_alerts_with_and_without_variance(spark, with_rows):
    words_by_hour = {
        0: ["good"] * 10,
        6: ["good"] * 10,
        7: ["bad"] * 10,
        13: ["good", "bad"] * 5,
    }
    words_by_hour |= {14: ["good"] * 9, 21: ["good"] * 10}
    posts = [
        make_post(1, f"ndp {word}", hour * HOUR)
        for hour, words in words_by_hour.items()
        for word in words
    ]
    assert collect_sorted_rows(
        insights.sentiment_shift_alerts(spark, with_rows(posts=posts))
    ) == [
        ("NDP", timestamp_at(6 * HOUR), 10, 1.0, 10, 1.0, None, False),
        ("NDP", timestamp_at(7 * HOUR), 10, -1.0, 10, 1.0, None, True),
        ("NDP", timestamp_at(13 * HOUR), 10, 0.0, 10, -1.0, pytest.approx(3.0), True),
    ]


def test_author_weighted_and_original_sentiment_handle_duplicates_and_reposts(
    spark, with_rows
):
    posts = [make_post(1, "ndp good", author_id=1)] * 3 + [
        make_post(2, "ndp bad", author_id=2, kind="repost")
    ]
    posts += [make_post(3, "ndp", author_id=3), make_post(4, "scheer good")]
    posts += [
        make_post(5, "ndp", lang="fr"),
        make_post(5, "ndp", received_at=timestamp_at(1)),
    ]
    data_dir = with_rows(posts=posts)
    assert collect_sorted_rows(insights.author_weighted_sentiment(spark, data_dir)) == [
        ("NDP", 3, 1, 1, 0, 0.4, 0.6)
    ]
    assert collect_sorted_rows(insights.original_post_sentiment(spark, data_dir)) == [
        ("Conservatives", 1, 1.0, 1, 1.0, 0, None),
        ("NDP", 6, 1 / 3, 2, 0.5, 1, -1.0),
    ]


def test_rankings_break_ties_and_keep_top_ten(spark, with_rows):
    tags = [f"#{letter}" for letter in "abcdefghijkl"]
    posts = [
        make_post(post_id, f"ndp good {tag} {tag.upper()} #")
        for post_id, tag in enumerate(tags)
    ]
    posts += [
        make_post(20, "NDP not good #l"),
        make_post(21, "ndp great", kind="repost"),
        posts[0],
    ]
    data_dir = with_rows(posts=posts)
    assert collect_sorted_rows(
        insights.top_hashtags(spark, data_dir), "place", "hashtag", "post_count"
    ) == [
        (1, "#a", 2),
        (2, "#l", 2),
        *((rank, tag, 1) for rank, tag in enumerate(tags[1:9], 3)),
    ]
    good_score, negated_score = (
        round(valence / math.sqrt(valence**2 + 15), 4) for valence in (2, -1.48)
    )
    assert collect_sorted_rows(
        insights.strongest_posts(spark, data_dir).drop("topic")
    ) == [
        (-1, 1, 20, negated_score, "NDP not good #l"),
        *(
            (1, post_id + 1, post_id, good_score, posts[post_id]["text"])
            for post_id in range(10)
        ),
    ]
    assert collect_sorted_rows(insights.sentiment_drivers(spark, data_dir)) == [
        ("NDP", "good", 14, 1, 26.0, -1.48),
        ("NDP", "great", 1, 0, 3.0, 0.0),
    ]


def test_threads_span_languages_and_stop_at_cycles_and_missing_parents(
    spark, with_rows
):
    posts = [
        make_post(1, "ndp good", lang="fr"),
        make_post(2, None, parent_id=1),
        make_post(3, "bad", parent_id=2),
    ]
    posts += [
        make_post(4, "scheer good", parent_id=3),
        make_post(5, "good", parent_id=4),
    ]
    posts += [
        make_post(6, "a", parent_id=7),
        make_post(7, "b", parent_id=6),
        make_post(8, "c", parent_id=7),
    ]
    posts += [
        make_post(9, "d", parent_id=99),
        make_post(10, "e", parent_id=9),
        make_post(11, "f", parent_id=11),
    ]
    data_dir = with_rows(posts=posts)
    assert collect_sorted_rows(insights.thread_topic_inheritance(spark, data_dir)) == [
        (3, 1, "NDP", 2, -1),
        (5, 4, "Conservatives", 1, 1),
    ]
    cascades_df = insights.cascade_sentiment(spark, data_dir)
    assert collect_sorted_rows(cascades_df) == [
        (1, 5, 4, 1, 1, 1.0),
        (9, 2, 1, 0, 0, None),
    ]


def test_author_influence_matches_exact_pagerank(spark, with_rows):
    rng, num_authors = random.Random(0), 30
    edges = [
        (rng.randrange(15), rng.choice([29, rng.randrange(num_authors)]))
        for _ in range(60)
    ]
    posts = [
        make_post(author, "ndp good" if author else None, author_id=author)
        for author in range(num_authors)
    ]
    posts += [
        make_post(100 + n, "", author_id=src, parent_id=dst)
        for n, (src, dst) in enumerate(edges)
    ]
    posts += [
        posts[-1],
        make_post(200, "", parent_id=1),
        make_post(201, "", author_id=20, parent_id=999),
    ]
    adjacency = np.zeros((num_authors, num_authors))
    np.add.at(
        adjacency, tuple(zip(*((dst, src) for src, dst in edges if src != dst))), 1
    )
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_authors
    )
    exact_pagerank = np.linalg.solve(
        np.eye(num_authors) - 0.85 * transition_matrix, np.full(num_authors, 0.15)
    )
    assert collect_sorted_rows(
        insights.author_influence(spark, with_rows(posts=posts))
    ) == [
        (
            n,
            adjacency[n].sum(),
            pytest.approx(exact_pagerank[n], rel=1e-3),
            *((1, 1.0) if n else (0, None)),
        )
        for n in range(num_authors)
    ]


def test_author_switching_compares_preferred_topic_with_previous_active_date(
    spark, with_rows
):
    activity = [
        (1, 0, "ndp good"),
        (1, 5, "ndp good"),
        (1, 5, "scheer good"),
        (1, 6, "ndp bad"),
    ]
    activity += [
        (2, 4, "ndp good"),
        (2, 5, "ndp good"),
        (3, 5, "ndp good"),
        (None, 6, "ndp good"),
    ]
    posts = [
        make_post(n, text, day * DAY, author_id=author)
        for n, (author, day, text) in enumerate(activity)
    ]
    assert collect_sorted_rows(
        insights.author_switching(spark, with_rows(posts=posts))
    ) == [
        (timestamp_at(days=5).date(), "NDP", "Conservatives", 1, 0.5),
        (timestamp_at(days=5).date(), "NDP", "NDP", 1, 0.5),
        (timestamp_at(days=6).date(), "Conservatives", "NONE", 1, 1.0),
    ]
