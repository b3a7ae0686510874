"""Tests for exact top-k nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pytest

from tests.llm.samples import to_multiset, with_conflicting_columns
from topicpulse.llm.kd_tree import KdTree
from topicpulse.llm.nearest import nearest_neighbours


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force(queries, vectors, metric, scale):
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        if scale:
            pairs = [(math.floor(scale * a), math.floor(scale * b)) for a, b in pairs]
        return sum(
            a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
        )

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), n) for n, vector in vectors if n != query_id
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5], 1)
        )


@pytest.mark.parametrize(
    ("metric", "scale"),
    [("inner_product", 256), ("euclidean", 2**26 + 1), ("inner_product", None)],
)
def test_many_shards_and_blocks_match_brute_force(spark, metric, scale):
    points = np.random.default_rng(0).integers(-12, 12, (1500, 4)) / 8
    valid_rows = list(enumerate(points.tolist())) + [
        (2000 + n, [1.5] * 4) for n in range(700)
    ]
    valid_rows += [(-50, [0.0] * 4), (-100, [1.0]), (-150, []), valid_rows[50]]
    invalid_rows = [
        (None, [2.0]),
        (5000, None),
        (5050, [2.0, None]),
        (5100, [math.nan]),
    ]
    invalid_rows += [(5150, [math.inf]), (5200, [1e200])]
    vectors = table(spark, valid_rows + invalid_rows)
    result = nearest_neighbours(
        vectors.where("vec_id % 50 = 0"), vectors, 5, metric, scale, 4000, 20
    )
    queries = {n: vector for n, vector in valid_rows if n % 50 == 0}
    assert to_multiset(result) == to_multiset(
        brute_force(queries.items(), valid_rows, metric, scale)
    )


def test_handles_few_or_no_candidates(spark):
    vectors = table(spark, [(0, [1.0]), (1, [-1.0]), (2, [0.5])])
    empty_df = table(spark, [])
    result = nearest_neighbours(
        vectors.where("vec_id = 0"), vectors, scale=2, shard_values=2
    )
    assert to_multiset(result) == to_multiset([(0, 1, 2, 2), (0, 2, 1, -4)])
    assert (
        nearest_neighbours(vectors, empty_df).count()
        == nearest_neighbours(empty_df, vectors).count()
        == 0
    )


def test_initial_score_threshold_improves_bounding_box_pruning():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1000, (8192, 3))
    queries = rng.integers(0, 1000, (50, 3))

    def count_leaves_scanned(min_score):
        tree = KdTree(np.arange(len(points)), points, leaf_size=32)
        tree.search(np.full(50, -1), queries, np.full(50, min_score), 5, "euclidean")
        return tree.leaves_scanned

    assert count_leaves_scanned(-4) < count_leaves_scanned(-(10**9)) < 50 * 8
