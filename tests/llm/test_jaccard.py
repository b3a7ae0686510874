"""Tests for the Jaccard join, signature trees and connected components against brute force."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    ascii_lower,
    to_multiset,
    documents,
    generate_text,
    spaced_words,
    words,
)
from topicpulse.llm.components import connected_components
from topicpulse.llm.jaccard import JaccardJoin
from topicpulse.llm.signature_tree import MAX_BITS, SignatureTree
from topicpulse.operators import frames, skew


def shingles(text):
    tokens = spaced_words(ascii_lower(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def links(sets):
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(tokens, seed, num_edits):
    rng, edited = random.Random(seed), list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
    return " ".join(edited)


@pytest.fixture(scope="module")
def corpus():
    """Build groups around the similarity threshold, a chain, boilerplate and exact duplicates."""
    texts = [
        apply_random_edits(words(group, 80), seed, seed % 5)
        for group in range(3)
        for seed in range(40)
    ]
    texts += [" ".join(words(7, 400)[start : start + 60]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(8, 60)} {generate_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(3, 40)
    ]
    texts += [generate_text(9, 30)] * 100 + [
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "É a",
        "é a",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("chunk_shingles", [1 << 19, 4000])
def test_components_and_pairs_match_brute_force(spark, corpus, chunk_shingles):
    sets = {doc_id: shingles(text) for doc_id, text in corpus.items()}
    edges = links(sets)
    expected = components(sets, edges)
    join = JaccardJoin(documents(spark, corpus.items()), chunk_shingles=chunk_shingles)
    assert to_multiset(join.components()) == to_multiset(
        (n, len(sets[n]), expected[n]) for n in sets
    )

    class_ids = {row.class_id for row in join.membership().collect()}
    assert to_multiset(join.pairs()) == to_multiset(
        (a, b, overlap / len(sets[a] | sets[b]))
        for (a, b), overlap in edges.items()
        if {a, b} <= class_ids
    )
    assert len(class_ids) == len(set(corpus.values()))
    assert to_multiset(join.distinct_documents().select("doc_id")) == to_multiset(
        zip(set(expected.values()))
    )


def test_handles_edge_case_rows_without_full_table_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", 0)
    monkeypatch.setattr(skew, "FREQUENT_KEYS", 1)
    long_doc_words = words(1, 60_000)
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g h"), (3, "a b c d e f g h i j")]
    rows += [
        (None, "a b c d e f g"),
        (None, "alone"),
        (None, "alone"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [
        (4, "another text"),
        (5, None),
        (5, None),
        (7, " ".join(long_doc_words)),
        (6, apply_random_edits(long_doc_words, 1, 500)),
    ]
    docs = documents(spark, rows)
    join = JaccardJoin(docs)
    assert to_multiset(
        join.components().select("doc_id", "component_id")
    ) == to_multiset(
        [(1, 1), (2, 1), (3, 3), (None, 1), (7, 6), (6, 6)]
        + [(None, None), (5, 5)] * 2
        + [(4, 4)] * 3
    )
    deduped_df = join.distinct_documents()
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        zip([1, 3, None, 4, 4, 5, 5, 6])
    )


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the row count of each broadcast DataFrame, with the size limits lowered to four."""
    row_counts, original_broadcast = [], F.broadcast
    monkeypatch.setattr(skew, "FREQUENT_KEYS", 4)
    monkeypatch.setattr(skew, "_SIEVE_WORDS", 4, raising=False)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    return row_counts


def near_duplicate_docs(spark):
    """Build near-duplicate pairs with consecutive ids, plus duplicates of the first 20 rows."""
    rows = [(n, generate_text(n // 2, 40) + " more" * (n % 2)) for n in range(120)]
    return documents(spark, rows + rows[:20])


def test_deduplication_broadcast_size_is_bounded(spark, broadcasts):
    deduped_df = JaccardJoin(near_duplicate_docs(spark)).distinct_documents()
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        zip(range(0, 120, 2))
    )
    assert max(broadcasts) <= 4


def test_component_labelling_broadcast_size_is_bounded(spark, broadcasts):
    components_df = (
        JaccardJoin(near_duplicate_docs(spark))
        .components()
        .select("doc_id", "component_id")
    )
    assert to_multiset(components_df) == to_multiset(
        (n, n - n % 2) for n in [*range(120), *range(20)]
    )
    assert max(broadcasts) <= 4


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.pairs().count() == 0
    assert join.distinct_documents().count() == 0


@pytest.mark.parametrize("max_bits", [MAX_BITS, 64, 3])
def test_signature_tree_finds_all_pairs_despite_bit_collisions(max_bits):
    rng = random.Random(max_bits)
    sets = {
        set_id: set(
            rng.sample(
                range(set_id // 30 * 25, set_id // 30 * 25 + 30), rng.randint(20, 27)
            )
        )
        for set_id in range(150)
    }
    tree = SignatureTree(
        [np.array(sorted(s)) for s in sets.values()], Fraction(3, 4), max_bits
    )
    actual = [
        ((a, b), overlap) for batch in tree.links() for a, b, overlap in zip(*batch)
    ]
    assert sorted(actual) == sorted(links(sets).items()) != []
    assert list(tree.components(np.arange(150))) == list(
        components(sets, links(sets)).values()
    )


def test_signature_tree_prunes_disjoint_and_already_connected_sets():
    disjoint_tree = SignatureTree(
        [np.arange(20) + n // 2 * 20 for n in range(2000)], Fraction(3, 4)
    )
    assert sum(len(left) for left, _, _ in disjoint_tree.links()) == 1000
    similar_tree = SignatureTree(
        [np.append(np.arange(50), 50 + n) for n in range(2000)], Fraction(3, 4)
    )
    assert set(similar_tree.components(np.arange(2000))) == {0}
    assert disjoint_tree.pairs_tested < 10_000 and similar_tree.pairs_tested < 200_000


def test_long_paths_and_stars_are_contracted(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(2000, n) for n in range(1000, 1100)]
        + [(5, 5)]
    )
    labels = connected_components(
        frames.create_literal_df(spark, edges, "a long, b long")
    )
    assert sorted(
        row["count"] for row in labels.groupBy("label").count().collect()
    ) == [101, 201]


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    edges_df = frames.create_literal_df(
        spark, [(n, n + 1) for n in range(12)], "a long, b long"
    )
    plan = connected_components(edges_df)._jdf.queryExecution().optimizedPlan()
    assert int(str(plan.stats().sizeInBytes())) < 1 << 20
