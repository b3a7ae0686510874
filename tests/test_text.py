"""Tests for text cleaning, tokenization, tag extraction and timestamp formatting."""

from __future__ import annotations

import sys
import unicodedata
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import naive
from tests.support import apply_column_function, timestamp_at
from topicpulse.functions import clock, text

TEXT_FUNCTION_PAIRS = [
    (text.clean_text, naive.clean),
    (text.tokenize, naive.tokens),
    (text.tracking_words, naive.tracking_words),
]


def test_clean_text_removes_characters_without_adding_spaces_or_trimming(spark):
    cases = {
        "RT @a_b: Go #NDP 2019!": "RT ab Go #NDP ",
        "a\n\tb\xa0c": "a b c",
        "Québec &amp; https://t.example/a1": "Qubec amp httpstexamplea",
        "[VIDEO] Scheer": "[VIDEO Scheer",
        " a 1 b ": " a b ",
        "123": "",
        None: None,
    }
    assert apply_column_function(spark, text.clean_text, list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(("function", "expected"), TEXT_FUNCTION_PAIRS)
def test_matches_reference_across_basic_multilingual_plane(spark, function, expected):
    characters = [
        chr(code_point)
        for code_point in range(0x10400)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    texts = [f"a{character}B" for character in characters]
    assert apply_column_function(spark, function, texts) == [
        expected(value) for value in texts
    ]


@pytest.mark.parametrize(("function", "expected"), TEXT_FUNCTION_PAIRS)
@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ9_#[]$\\ \n\x1f\x85é😀'", max_size=25), min_size=40, max_size=60
    )
)
def test_matches_reference_on_random_text(spark, function, expected, texts):
    assert apply_column_function(spark, function, texts) == [
        expected(value) for value in texts
    ]


def test_clean_text_is_idempotent(spark):
    texts = ["a 1  b\n", " #[x] \x85 y", "é é"]
    cleaned = apply_column_function(spark, text.clean_text, texts)
    assert apply_column_function(spark, text.clean_text, cleaned) == cleaned


def test_tokenize_does_not_truncate_long_text(spark):
    tokens = apply_column_function(
        spark, text.tokenize, ["Word, " * 200_000 + "x" * 500_000 + "\nEND"]
    )[0]
    assert (len(tokens), tokens[-1]) == (200_002, "end")


def test_accent_folding_covers_all_decomposable_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    texts = [f"a{c}B" for c in characters if unicodedata.normalize("NFD", c) != c]
    texts += ["Que\N{COMBINING ACUTE ACCENT}bec,QC", "Søren 9th"]
    assert apply_column_function(spark, text.folded_words, texts) == [
        naive.normalized_words(value) for value in texts
    ]


def test_normalize_location_removes_hash_signs_and_lowercases(spark):
    cases = {"Toronto, # ON ": "toronto on ", "Montréal": "montral", "": "", None: None}
    assert apply_column_function(spark, text.normalize_location, list(cases)) == list(
        cases.values()
    )


def test_extracts_first_and_last_tag(spark):
    cases = {
        "Go NDP [BC]": ("BC", "BC"),
        "[VIDEO Scheer [AB]": ("VIDEO Scheer ", "AB"),
        "Go NDP [B": ("B", None),
        "Go NDP []": ("", ""),
        "Go NDP [a]b]": ("a", "a]b"),
        "Go NDP]": (None, None),
    }
    tags = (
        apply_column_function(spark, extract_tag, list(cases))
        for extract_tag in (text.first_tag, text.last_tag)
    )
    assert list(zip(*tags)) == list(cases.values())


def test_timestamps_are_bucketed_and_formatted_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    timestamps = [
        timestamp_at(hours=9, minutes=5),
        timestamp_at(-0.000001),
        before_epoch,
    ]
    assert apply_column_function(spark, clock.tick_label, timestamps) == [
        "9:5:0",
        "23:59:59",
        "23:59:59",
    ]
    assert apply_column_function(spark, clock.utc_date, timestamps) == [
        date(2024, 5, 13),
        date(2024, 5, 12),
        date(1969, 12, 31),
    ]
    ticks = apply_column_function(
        spark,
        lambda ts: clock.period_start(clock.next_period_number(ts, 5), 5),
        timestamps,
    )
    assert ticks == [
        timestamp_at(5, hours=9, minutes=5),
        timestamp_at(),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
