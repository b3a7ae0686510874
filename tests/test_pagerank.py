"""Tests for block-partitioned PageRank, using a dense matrix solution as the reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import make_post, collect_sorted_rows
from topicpulse.operators import pagerank
from topicpulse.operators.frames import create_literal_df
from topicpulse.plans import insights


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_block_pagerank_matches_dense_solution(spark, monkeypatch, id_type):
    monkeypatch.setattr(pagerank, "BLOCK_LINKS", 8)
    monkeypatch.setattr(pagerank, "MANY_TARGETS", 3)
    rng, node_count = random.Random(1), 40
    pairs = [(rng.randrange(20), rng.randrange(node_count)) for _ in range(60)]
    pairs += (
        [(0, n) for n in range(node_count)]
        + [(n, 1) for n in range(25)]
        + [(30, 31), (31, 30)]
    )
    edges = [
        (src, dst, weight)
        for (src, dst), weight in Counter(pairs).items()
        if src != dst
    ]
    matrix = np.zeros((node_count, node_count))
    for src, dst, weight in edges:
        matrix[dst, src] = weight
    matrix *= 0.5 / np.maximum(matrix.sum(axis=0), 1)
    delta, expected = np.ones(node_count), np.ones(node_count)
    while delta.max() > 5e-4:
        delta = matrix @ delta
        expected += delta

    edges_df = create_literal_df(
        spark, edges, f"author_id {id_type}, target {id_type}, links long"
    )
    actual = sorted(
        (int(n), rank)
        for n, rank in pagerank.compute_unnormalized_pagerank(
            edges_df, 0.5, 5e-4
        ).collect()
    )
    assert actual == [
        (n, pytest.approx(expected[n], rel=1e-12)) for n in range(node_count)
    ]
    exact = np.linalg.solve(np.eye(node_count) - matrix, np.ones(node_count))
    assert [rank for _, rank in actual] == pytest.approx(exact, rel=5e-4)


def test_high_degree_author_edges_are_split_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "BLOCK_LINKS", 1000)
    neighbors_df = spark.range(1, 10_001)
    edges_df = neighbors_df.selectExpr("0L AS author_id", "id AS target", "1L AS links")
    edges_df = edges_df.union(neighbors_df.selectExpr("id", "0L", "1L"))
    endpoints_df = pagerank._build_channel_endpoints(edges_df, 0.85)
    block_sizes = [
        size for _, size in collect_sorted_rows(endpoints_df.groupBy("block").count())
    ]
    assert max(block_sizes) < sum(block_sizes) / 15


def test_slowly_converging_cycle_is_not_checkpointed_every_iteration(
    spark, with_rows, monkeypatch
):
    df_class = type(spark.range(0))
    checkpoint_calls = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpoint_calls.append(1) or checkpoint(df)
    )
    posts = [
        make_post(1, "", author_id=1, parent_id=2),
        make_post(2, "", author_id=2, parent_id=1),
    ]
    posts += [make_post(3, "", author_id=3)]
    influence_df = insights.author_influence(spark, with_rows(posts=posts)).select(
        "influence"
    )
    assert collect_sorted_rows(influence_df) == [
        (pytest.approx(n / 43, rel=1e-3),) for n in (9, 60, 60)
    ]
    assert len(checkpoint_calls) < 20
