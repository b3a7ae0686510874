"""Tests for repeated passage removal, compared with a brute-force reference implementation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import to_multiset, documents, generate_text, spaced_words
from topicpulse.llm import arrays
from topicpulse.llm.substrings import remove_repeated_passages
from topicpulse.operators import frames


def brute_force(rows, window):
    def get_ngrams(text):
        words = spaced_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        removed_positions = {
            start + offset
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        kept_words = [
            word
            for position, word in enumerate(spaced_words(text))
            if position not in removed_positions
        ]
        yield doc_id, " ".join(kept_words), len(kept_words) + len(
            removed_positions
        ), len(removed_positions)


@pytest.mark.parametrize(("window", "broadcast_limit"), [(1, 500_000), (4, 0)])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, window, broadcast_limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", broadcast_limit)
    rows = [(i * 7 % 61 - 20, generate_text(i, i, vocabulary=5)) for i in range(60)]
    rows += [
        (100, None),
        (101, ""),
        (102, " \t\n"),
        (None, rows[30][1]),
        rows[40],
        rows[40],
    ]
    rows += [
        (-(2**63), "é é É\x0bb c d"),
        (2**63 - 1, "é é É b\r\nc d e"),
        (5, "x " * 30),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), window)
    assert to_multiset(result_df.drop("removed")) == to_multiset(
        brute_force(rows, window)
    )


def test_windows_merge_into_maximal_intervals_including_in_long_texts(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 50)
    short = generate_text(3, 49)
    rows = [
        (1, f"{first} | {second} | {short} | {first}"),
        (2, f"{generate_text(4, 700_000)} {first} {second} gap {short} gap {second}"),
        *((doc_id, f"own{doc_id} {first}") for doc_id in range(3, 300)),
    ]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "removed"
    )
    expected = [(1, []), (2, [(700_000, 700_110), (700_161, 700_211)])]
    assert to_multiset(result_df) == to_multiset(
        expected + [(doc_id, [(1, 61)]) for doc_id in range(3, 300)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x08\x0e\x1c\x85aé😀")), st.integers(0, 3))
def test_words_are_split_and_counted_on_ascii_whitespace(texts, offset):
    column = pa.array(texts, pa.string())[offset:]
    expected = list(map(spaced_words, texts[offset:]))
    words = arrays.split_words(column)
    assert words.vocabulary.take(words.codes).to_pylist() == sum(expected, [])
    assert (
        list(words.counts)
        == list(arrays.count_words(column))
        == list(map(len, expected))
    )


def test_rolling_hashes_depend_on_order_but_not_position():
    hashes = arrays.rabin_karp(np.array([7, 8, 9, 8, 7, 8], np.uint64), np.arange(5), 2)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4
