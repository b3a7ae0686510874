"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import to_multiset, documents
from topicpulse.llm.personal_data import find_personal_data, find_spans

OBFUSCATED_CASES = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)example.org"),
    ("email", "jane dot roe at mail dot example dot com"),
    ("email", "jane @ example.com"),
    ("email", "jane&#64;example&period;com"),
    ("email", "jane%40example.com"),
    ("email", "jаnе＠ехаmрlе．соm"),
    ("email", "jane​@​example.com"),
    ("ip", "192[.]0[.]2[.]44"),
    ("ip", "192 dot 0 dot 2 dot 44"),
    ("ip", "one nine two dot zero dot two dot four four"),
    ("card", "４１１１ １１１１ 𝟏𝟏𝟏𝟏 ١١١١"),
    ("card", "Four triple one, one one one one 1111 1111"),
    ("phone", "plus one five five five zero one zero four four double seven"),
    ("phone", "+49 drei null fünf fünf fünf null eins null neun"),
    ("phone", "five five five 010 four four seven seven"),
    ("phone", "+1 555 O1O 44l7"),
    ("card", "4111 1111 one one 11 1111"),
    ("email", "jane AT example.com"),
]
CLEAN_TEXTS = [
    "Meet me at noon, or look at example.com for one or two ideas.",
    "One, two, three, four: a dot marks the spot at the end.",
    "Привет, un deux trois — version 1.2.3 costs 40% less.",
    "Order one 5550104477 or 5550104478 un peu.",
]


def reference_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@._-+ (é😀１",
    "b.c",
    "@d.e",
    "1",
    "0000",
    "25.",
    "256",
    ".007",
    "+1 555",
    " at ",
    " dot ",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_after_deobfuscation_pass(text):
    spans = find_spans(text)
    assert [span for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_obfuscated_spans_use_original_text_offsets(spark):
    prefix = "ﬁrst 😀 &#65; write: "
    texts = [
        f"{prefix}{obfuscated} now" for _, obfuscated in OBFUSCATED_CASES
    ] + CLEAN_TEXTS
    expected = [
        [(kind, len(prefix), len(prefix + text), True)]
        for kind, text in OBFUSCATED_CASES
    ]
    result = find_personal_data(documents(spark, enumerate(texts)))
    assert to_multiset(result) == to_multiset(
        enumerate(expected + [[]] * len(CLEAN_TEXTS))
    )


def test_partially_obfuscated_email_keeps_plain_span_and_is_fully_redacted(spark):
    row = find_personal_data(
        documents(spark, [(1, "to jаne@example.com.")]), redact=True
    ).first()
    assert row.spans == [("email", 3, 19, True), ("email", 5, 19, False)]
    assert row.text == "to [EMAIL]."


def test_returns_one_result_per_edge_case_row(spark):
    long_text = (
        "a" * 2_000_000
        + " "
        + "7" * 1_000_000
        + " x dot" * 50_000
        + ", 10.0.0.1 a(at)b.c"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, long_text),
    ]
    email_spans = [("email", 0, 5, False)]
    end = len(long_text)
    long_text_spans = [("email", end - 8, end, True), ("ip", end - 17, end - 9, False)]
    assert to_multiset(find_personal_data(documents(spark, rows))) == to_multiset(
        [
            (1, []),
            (2, []),
            (None, email_spans),
            (3, email_spans),
            (3, email_spans),
            (4, long_text_spans),
        ]
    )
    assert find_personal_data(documents(spark, [])).collect() == []
