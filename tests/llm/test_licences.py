"""Tests for detecting licence names and notices in synthetic files."""

from __future__ import annotations

import random

from tests.llm.samples import to_multiset, normalized_words, documents, generate_text
from topicpulse.llm.licence_templates import FAMILY_NAMES, NOTICES, Template
from topicpulse.llm.licences import scan_licences


def test_licence_name_occurrences_match_brute_force(spark):
    templates = [*FAMILY_NAMES, Template("echo", "license license")]
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "License",
        "license. ",
        "apache-",
        "General\n",
        "public_",
        "é",
        " ",
        "K",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    rows += [
        (300, None),
        (None, "MIT License"),
        rows[250],
        (301, f"{generate_text(1, 200_000)} mit license"),
    ]

    def find_matches(tokens):
        for start in range(len(tokens)):
            for template_index, (label, text, _) in enumerate(templates):
                if tokens[start : start + len(text.split())] == text.lower().split():
                    yield start, template_index, label, 1.0

    expected = [
        (doc_id, len(tokens := normalized_words(text)), list(find_matches(tokens)))
        for doc_id, text in rows
    ]
    assert to_multiset(scan_licences(documents(spark, rows), templates)) == to_multiset(
        expected
    )


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    texts = [
        f"# Copyright Someone\n# {notice}",
        notice.replace("any person", "any natural person").replace(
            "associated", "related"
        ),
        notice.replace("free of charge", "at a charge"),
        " ".join(reversed(notice.split())),
        "Licensed under CC BY-NC 4.0.",
        NOTICES[3].text,
    ]
    matches_by_doc = {
        row.doc_id: [(match.label, match.start, match.score) for match in row.matches]
        for row in scan_licences(documents(spark, enumerate(texts))).collect()
    }
    assert matches_by_doc[0] == [("mit", 2, 1.0)]
    [(label, start, score)] = matches_by_doc[1]
    assert (label, start) == ("mit", 0) and 0.9 < score < 1
    assert matches_by_doc[2] == matches_by_doc[3] == []
    assert matches_by_doc[4] == [("cc-by-nc", 2, 1.0)]
    assert [label for label, _, _ in matches_by_doc[5]] == ["gpl-3.0", "gpl"]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
