"""Tests for benchmark decontamination against a brute-force reference."""

from __future__ import annotations

import math

import pytest

from tests.llm.samples import (
    to_multiset,
    normalized_words,
    documents,
    generate_text,
    with_conflicting_columns,
)
from topicpulse.llm import decontamination
from topicpulse.llm.decontamination import drop_contaminated, find_contamination
from topicpulse.operators import frames


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        frames.create_literal_df(spark, items, "item_id long, text string")
    )


def brute_force(rows, items, window, shingle, containment):
    def is_match(item_window, doc_window):
        width = min(shingle, len(item_window))
        starts = range(len(item_window) - width + 1)
        num_matches = sum(
            item_window[i : i + width] == doc_window[i : i + width] for i in starts
        )
        return len(doc_window) == len(item_window) and num_matches >= math.ceil(
            containment * len(starts)
        )

    windows = [
        (item_id, tokens[start : start + window])
        for item_id, text in items
        if (tokens := normalized_words(text))
        for start in range(max(len(tokens) - window + 1, 1))
    ]
    for doc_id, text in rows:
        tokens, matched_positions, matched_item_ids = (
            normalized_words(text),
            set(),
            set(),
        )
        for item_id, item_window in windows:
            for start in range(len(tokens)):
                if is_match(item_window, tokens[start : start + len(item_window)]):
                    matched_positions.update(range(start, start + len(item_window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize(
    ("window", "shingle", "containment", "is_large"),
    [(10, 5, 1.0, False), (8, 2, 0.75, True)],
)
def test_edge_case_rows_match_brute_force(
    spark, monkeypatch, window, shingle, containment, is_large
):
    if is_large:
        monkeypatch.setattr(frames, "BROADCAST_LIMIT", 0)
        monkeypatch.setattr(decontamination, "_FILTER_WORDS", 1)
    items = [(n, generate_text(n, n, vocabulary=2)) for n in range(7, 16)]
    items += [
        items[3],
        (100, items[3][1]),
        (20, None),
        (21, "?!"),
        (22, "Été"),
        (None, "no such id"),
    ]
    rows = [(n, generate_text(100 + n, n, vocabulary=2)) for n in range(50)]
    rows += [
        (60, None),
        (61, "ÉTé, été"),
        (None, "NO_such-id!"),
        rows[45],
        (62, items[8][1].upper()),
    ]
    options = window, shingle, containment
    result = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), *options
    )
    assert to_multiset(result) == to_multiset(brute_force(rows, items, *options))


def test_drops_only_contaminated_documents_regardless_of_length(spark):
    item = generate_text(1, 30).split()
    rows = [
        (1, f"{generate_text(2, 200_000)} {' '.join(item[20:])}"),
        (2, " ".join(item[:9])),
        (3, None),
    ]
    docs = documents(spark, [*rows, (1, "same id, clean text"), (None, " ".join(item))])
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, " ".join(item))]))
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [*rows[1:], (1, "same id, clean text")]
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result = find_contamination(
        documents(spark, [(1, "some words")]), make_benchmark_df(spark, [])
    )
    assert to_multiset(result) == to_multiset([(1, 2, [], [])])
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
