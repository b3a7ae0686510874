"""Tests for the keyword, alias, lexicon and threshold audits against hand-computed values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import timestamp_at, make_post, collect_sorted_rows
from topicpulse.plans import audits


def test_keyword_usage_and_topic_overlap(spark, with_rows):
    posts = [
        make_post(1, "ndp ndp trudeau good"),
        make_post(2, "trudeau"),
        make_post(3, "ndp bad"),
    ]
    data_dir = with_rows(posts=[*posts, make_post(4, "ndp", lang="fr")])
    usage_df = audits.keyword_usage(spark, data_dir).drop("priority", "topic")
    assert collect_sorted_rows(
        usage_df.where("matched_count > 0 or term = 'jagmeet singh'")
    ) == [
        ("jagmeet singh", False, 0, 0, None),
        ("ndp", True, 2, 1, -1.0),
        ("trudeau", True, 2, 2, 0.5),
    ]
    assert collect_sorted_rows(audits.topic_overlap(spark, data_dir)) == [
        ("Liberals", "Liberals", 2, 1.0, 0.5),
        ("Liberals", "NDP", 1, 0.5, 1.0),
        ("NDP", "NDP", 1, 1.0, -1.0),
    ]


def test_keyword_candidate_support_and_purity_thresholds_are_inclusive(
    spark, with_rows
):
    texts = (
        ["ndp #pure #mixed #ndp"] * 8
        + ["scheer #pure #mixed"] * 2
        + ["scheer #mixed", "#pure"]
    )
    texts += ["ndp #five #four"] * 4 + ["ndp #five"]
    data_dir = with_rows(posts=[make_post(1, text) for text in texts])
    assert collect_sorted_rows(audits.keyword_candidates(spark, data_dir)) == [
        ("#five", "NDP", 5, 1.0, 0),
        ("#pure", "NDP", 8, 0.8, 1),
    ]


def test_topic_affinities_propagate_for_exactly_ten_iterations(spark, with_rows):
    texts = [
        "#ndp #near",
        "#near #far",
        "#ndp #cpc #torn",
        "#cpc #torn",
        "#off #apart",
        "#alone",
    ]
    data_dir = with_rows(
        posts=[make_post(post_id, text) for post_id, text in enumerate(texts)] * 2
    )
    assert collect_sorted_rows(audits.hashtag_topic_propagation(spark, data_dir)) == [
        ("#far", "NDP", 31 / 32),
        ("#near", "NDP", 31 / 32),
        ("#torn", "Conservatives", pytest.approx(2 / 3)),
        ("#torn", "NDP", pytest.approx(1 / 3)),
    ]


def test_alias_usage_unresolved_locations_and_corrected_rules_impact(spark, with_rows):
    locations = [
        "Newfoundland",
        " newfoundland!",
        "Newfoundland, ON",
        "Newfoundland, NL",
        "Mars",
        "?",
    ]
    data_dir = with_rows(
        posts=[
            make_post(1, "ndp good", location=location, author_id=1)
            for location in locations
        ]
    )
    usage_df = (
        audits.alias_usage(spark, data_dir)
        .where("alias = 'newfoundland'")
        .drop("priority")
    )
    assert collect_sorted_rows(usage_df) == [("newfoundland", "NL", 4, 2, 1, 1)]
    assert collect_sorted_rows(audits.unresolved_locations(spark, data_dir)) == [
        ("mars", "no_alias", 1, 1),
        ("newfoundland", "gate", 2, 1),
    ]
    assert collect_sorted_rows(
        audits.corrected_rules_impact(spark, data_dir).where(
            "old_count + new_count > 0"
        )
    ) == [
        ("NL", "NDP", 1, 4, 1, 1.0, 1.0),
        ("ON", "NDP", 1, 0, 0, 1.0, 0.0),
    ]


def test_bracket_in_body_drops_line_or_assigns_wrong_region(spark, with_rows):
    lines = ["ndp good [ON]", "[VIDEO ndp bad [ON]", "ndp [AB[ x [ON]"]
    data_dir = with_rows(
        post_lines=[(0, timestamp_at(), "regional", line) for line in lines]
    )
    assert collect_sorted_rows(
        audits.region_tag_loss(spark, data_dir).where("first_count > 0")
    ) == [
        ("AB", "NDP", 1, 0, 0, 1, 0.0, 0.0),
        ("ON", "NDP", 1, 3, 2, 0, 1.0, 0.0),
    ]


def test_lexicon_revision_affects_only_posts_with_revised_words(spark, with_rows):
    posts = [
        make_post(1, text) for text in ("ndp good", "ndp good", "ndp rad", "ndp bad")
    ]
    data_dir = with_rows(
        posts=posts, lexicon_lines=[(1, "good\t-2\t0.5"), (2, "rad\t2\t0.5")]
    )
    assert collect_sorted_rows(
        audits.lexicon_revision_rescore(spark, data_dir).drop("topic")
    ) == [
        (-1, -1, 1, 0.25),
        (0, 1, 1, 0.25),
        (1, -1, 2, 0.5),
    ]


def test_thresholds_against_manual_labels(spark, with_rows):
    # The scores are 0.4588 for "good", 0.1779 for "okay" and -0.128 for "odd".
    labeled_words = [
        ("good", 1, False),
        ("okay", 0, False),
        ("odd", 0, False),
        ("odd", -1, True),
    ]
    labeled_words += [("good", None, False)]
    data_dir = with_rows(
        posts=[
            make_post(post_id, f"ndp {word}")
            for post_id, (word, _, _) in enumerate(labeled_words)
        ],
        post_labels=[(post_id, *row[1:]) for post_id, row in enumerate(labeled_words)]
        + [(99, 1, False)],
    )
    agreement = collect_sorted_rows(audits.scorer_agreement(spark, data_dir))
    assert len(agreement) == 9
    assert [row for row in agreement if row[2]] == [
        (-1, -1, 1, 1.0),
        (0, -1, 1, 0.5),
        (0, 0, 1, 0.5),
        (1, 1, 1, 1.0),
    ]
    calibrated = collect_sorted_rows(audits.threshold_calibration(spark, data_dir))
    assert calibrated == [(Decimal("0.20"), Decimal("-0.15"), 3, 3, 1, 0, 1)]
    sweep = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(audits.threshold_sweep(spark, data_dir))
    }
    assert len(sweep) == 25
    assert sweep[Decimal("0.1"), Decimal("-0.1")] == (3, 2, 5, 0.2)
    assert sweep[Decimal("0.5"), Decimal("-0.2")] == (0, 0, 5, 0.0)
