"""Tests for the batch jobs that incrementally update a table."""

from __future__ import annotations

from datetime import date

from tests.support import timestamp_at, make_df, make_post, collect_sorted_rows
from topicpulse.batch.daily_totals import DailyTotals
from topicpulse.batch.lexicon_store import LexiconStore

MONDAY = date(2024, 5, 13)
TUESDAY = date(2024, 5, 14)


def test_daily_loads_are_idempotent_and_order_independent(spark, rules, tmp_path):
    rows = [
        make_post(1, "ndp good"),
        make_post(2, "ndp", received_at=timestamp_at(days=1)),
    ]
    daily_totals = DailyTotals(rules, str(tmp_path))
    daily_totals.load(make_df(spark, "posts", rows), TUESDAY)
    assert collect_sorted_rows(daily_totals.read()) == [
        (MONDAY, "NONE", "NDP", 0, 1, 0.0, TUESDAY)
    ]

    daily_totals.load(make_df(spark, "posts", rows), MONDAY)
    daily_totals.load(
        make_df(spark, "posts", [*rows, make_post(3, "cpc bad", location="BC")]), MONDAY
    )
    assert collect_sorted_rows(daily_totals.read()) == [
        (MONDAY, "BC", "Conservatives", -1, 1, -1.0, MONDAY),
        (MONDAY, "NONE", "NDP", 1, 2, 0.5, TUESDAY),
    ]


def test_revision_upserts_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic test data, including deliberately malformed lines.
    valid = [
        "good\t1",
        " good \t3.5\r",
        "Good\t-4\textra",
        "very\t2",
        "bad\t-2.50",
        '"rad\t+04.0',
    ]
    invalid = {
        "": "no_token",
        "lonely": "no_valence",
        "good\t1,5": "not_a_number",
        "good\t1e0": "not_a_number",
        "good\t4.00000000000000001": "out_of_range",
    }
    base_rows = [
        ("good", "word", 2.0),
        ("bad", "word", -2.5),
        ("very", "modifier", 0.293),
    ]
    lines = make_df(spark, "lexicon_lines", enumerate([*valid, *invalid]))
    store = LexiconStore(make_df(spark, "lexicon", base_rows), str(tmp_path))

    revised_rows = collect_sorted_rows(store.revise(lines))
    assert revised_rows == [
        ('"rad', "word", 4.0, "inserted"),
        ("Good", "word", -4.0, "inserted"),
        ("bad", "word", -2.5, "kept"),
        ("good", "word", 3.5, "updated"),
        ("very", "modifier", 0.293, "kept"),
    ]
    assert dict(collect_sorted_rows(store.refused(), "value", "problem")) == invalid
    assert collect_sorted_rows(store.revise(lines)) == [
        (*row[:3], "kept") for row in revised_rows
    ]
