"""Tests for topic, tracked term and region matching under each dictionary lookup strategy."""

from __future__ import annotations

import pytest

from tests.support import make_df, make_post, make_posts_df, collect_sorted_rows
from topicpulse import Rules
from topicpulse.operators import lookup
from topicpulse.operators.topics import separate_fused_terms

# Maps each text to its expected topic under (stored rules, corrected rules).
TOPIC_CASES = {
    "Trudeau": ("Liberals", "Liberals"),
    "@JustinTrudeau": ("Liberals", "Liberals"),
    "Andrew Scheer": ("Conservatives", "Conservatives"),
    "Jagmeet Singh": ("NDP", "NDP"),
    "NDP Scheer vs. Trudeau": ("Liberals", "Liberals"),
    "[VIDEO] Scheer": ("Conservatives", "Conservatives"),
    "#conservatives": (None, "Conservatives"),
    "the New  Democratic\nParty": (None, "NDP"),
    "New Party Democratic": (None, None),
    "Trudeau's plan": (None, None),
    "#NDP#cdnpoli": (None, None),
    "": (None, None),
    None: (None, None),
}

# Maps each location to its expected region under (stored rules, corrected rules).
LOCATION_CASES = {
    "Toronto, Ontario": ("ON", "ON"),
    "Calgary, AB": ("AB", "AB"),
    "Halifax, Nova Scotia": ("NS", "NS"),
    "Prince George, BC": ("BC", "BC"),
    "St. John's, Newfoundland": ("NL", "NL"),
    "Newfoundland": (None, "NL"),
    "Montréal, Québec": (None, "QC"),
    "Toronto,ON": (None, "ON"),
    "Long Island, NY": ("PE", None),
    "Prince Albert, Saskatchewan": ("PE", "SASK"),
    "Sask, near Alberta": ("AB", "SASK"),
    "Vancouver Island": (None, None),
    "living on Earth": ("ON", None),
    "": (None, None),
    None: (None, None),
}


@pytest.fixture(params=["scanned", "hashed", "joined"])
def tables(request, rules, monkeypatch):
    """Return the dictionary tables with size limits set to force a scan, hash or join lookup."""
    if request.param != "scanned":
        monkeypatch.setattr(lookup, "SCAN_LIMIT", 0)
    if request.param == "joined":
        monkeypatch.setattr(lookup, "INLINE_LIMIT", 0)
    return rules.tables


@pytest.mark.parametrize("corrected", [False, True])
def test_assigns_topics(spark, tables, corrected):
    matched_df = Rules(tables, corrected=corrected).with_topic(
        make_posts_df(spark, TOPIC_CASES)
    )
    expected = [topics[corrected] for topics in TOPIC_CASES.values()]
    assert collect_sorted_rows(matched_df, "post_id", "topic") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("corrected", [False, True])
def test_resolves_regions(spark, tables, corrected):
    posts = [
        make_post(n, "", location=location) for n, location in enumerate(LOCATION_CASES)
    ]
    resolved_df = Rules(tables, corrected=corrected).with_region(
        make_df(spark, "posts", posts)
    )
    expected = [regions[corrected] for regions in LOCATION_CASES.values()]
    assert collect_sorted_rows(resolved_df, "post_id", "region") == list(
        enumerate(expected)
    )


def test_tracked_terms_match_raw_words_in_any_order(spark, tables):
    cases = {
        "Trudeau's plan": 1,
        "Scheer, not Andrew": 2,
        "##ndp ndp ndp": 2,
        "ndp2": 0,
        None: 0,
    }
    counts_df = Rules(tables).subscription.count_terms(make_posts_df(spark, cases))
    assert collect_sorted_rows(counts_df, "post_id", "matched_terms") == list(
        enumerate(cases.values())
    )


def test_scoring_preserves_duplicate_rows(spark, tables):
    rows = [make_post(1, "NDP is not very good")] * 3 + [
        make_post(2, "NDP"),
        make_post(3, "NDP", lang="EN"),
    ]
    scored_df = Rules(tables).score(make_df(spark, "posts", rows))
    assert collect_sorted_rows(scored_df, "post_id", "hits", "compound") == [
        (1, 1, -0.4013)
    ] * 3 + [(2, 0, 0.0)]


def test_fused_terms_split_once_and_assign_remainder_to_next_topic(spark):
    keywords = [(9000, "x#y", "C"), (1, "#a #b#c#d", "A"), (5000, "e", "B")]
    assert collect_sorted_rows(
        separate_fused_terms(make_df(spark, "keywords", keywords))
    ) == [
        (1, 0, "#a #b", "A"),
        (1, 1, "#c#d", "B"),
        (5000, 0, "e", "B"),
        (9000, 0, "x", "C"),
        (9000, 1, "#y", "C"),
    ]
