"""Tests for block-partitioned sequences and for finding forest roots by pointer jumping."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, make_df, make_post, collect_sorted_rows
from topicpulse.operators import frames
from topicpulse.operators.forests import find_roots
from topicpulse.operators.frames import create_literal_df
from topicpulse.operators.sequences import BLOCK_LENGTH, split_ranges, with_next_row
from topicpulse.operators.trends import Timeline


def test_next_row_is_found_across_blocks(spark):
    positions = [
        -5 * BLOCK_LENGTH,
        -1,
        0,
        7,
        BLOCK_LENGTH - 1,
        BLOCK_LENGTH,
        40 * BLOCK_LENGTH,
    ]
    rows = [("a", n) for n in positions] + [("b", 3)]
    df = create_literal_df(spark, rows, "key string, position bigint")
    with_next_df = with_next_row(df, ["key"], "position")
    assert collect_sorted_rows(
        with_next_df.select("key", "position", F.col("next.position").alias("next"))
    ) == [
        *(("a", *pair) for pair in zip(positions, [*positions[1:], None])),
        ("b", 3, None),
    ]


def test_split_ranges_covers_each_position_once(spark):
    ranges = [(-3, -3), (0, BLOCK_LENGTH - 1), (BLOCK_LENGTH, 3 * BLOCK_LENGTH)]
    ranges_df = create_literal_df(spark, ranges, "first bigint, last bigint")
    bounds = collect_sorted_rows(split_ranges(ranges_df, "first", "last"))
    subranges = [range(first, last + 1) for first, last in bounds]
    assert max(map(len, subranges)) == BLOCK_LENGTH
    assert [n for subrange in subranges for n in subrange] == [
        -3,
        *range(3 * BLOCK_LENGTH + 1),
    ]


def test_trend_is_cumulative_and_forward_fills_empty_ticks(spark, rules):
    early_posts = [
        make_post(0, text, 0) for text in ("trudeau good", "trudeau", "ndp bad")
    ]
    later_posts = [
        make_post(1, text, 10)
        for text in ("trudeau bad", "trudeau bad", "scheer good", "ndp good")
    ]
    scored_df = rules.score(make_df(spark, "posts", later_posts + early_posts))
    trend_df = Timeline(
        scored_df, rules.tables.topic_dim.select("topic"), 5
    ).at_every_tick()
    expected_means = {5: (0.0, 0.5, -1.0), 10: (0.0, 0.5, -1.0), 15: (1.0, -0.25, 0.0)}
    assert collect_sorted_rows(trend_df, "tick", "topic", "sentiment") == [
        (timestamp_at(seconds), *cell)
        for seconds, row in expected_means.items()
        for cell in zip(("Conservatives", "Liberals", "NDP"), row)
    ]


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT, 0])
def test_find_roots_matches_naive_traversal(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", broadcast_limit)
    rng = random.Random(1)
    parents = {node: rng.randrange(320) for node in range(300)}
    parents |= {node: node + 1 for node in range(1000, 1033)}
    parents |= {node: 1010 for node in range(2000, 2200)}
    parents |= {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001, 3004: 3001}

    def traverse_to_root(start):
        node = start
        for hops in range(1, len(parents) + 1):
            node = parents[node]
            if node not in parents:
                return start, node, hops
        return None

    edges_df = create_literal_df(spark, parents.items(), "child bigint, parent bigint")
    assert collect_sorted_rows(find_roots(edges_df, "child", "parent")) == sorted(
        filter(None, map(traverse_to_root, parents))
    )
