"""KD-tree over the vectors of one shard, with batched best-first search."""

from __future__ import annotations

import numpy as np

METRICS = ("inner_product", "euclidean")

_NO_ID = np.iinfo(np.int64).max
# Integers up to this value are exactly representable as doubles.
_MAX_EXACT_DOUBLE_INT = 2.0**53
_ROUNDING_MARGIN = 1e-12


class KdTree:
    """KD-tree with median splits on the widest dimension and a tight bounding box per node.

    Node i has children 2i and 2i + 1. Scores are inner products or negated squared Euclidean
    distances, so higher is always better. Scores are exact for integer vectors.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128):
        self._first_leaf = 1 << int(
            np.ceil(np.log2(max(len(ids) / max(leaf_size, 2), 1)))
        )
        node_rows = {1: np.argsort(ids, kind="stable")}
        self._low = np.zeros((2 * self._first_leaf, vectors.shape[1]))
        self._high = np.zeros_like(self._low)
        self._least_id = np.zeros(2 * self._first_leaf, np.int64)
        # Row indices of each leaf, padded with -1.
        self._leaf_rows = np.full(
            (self._first_leaf, -(-len(ids) // self._first_leaf)), -1
        )
        self._ids, self._vectors = ids, vectors
        for node in range(1, 2 * self._first_leaf):
            rows = node_rows.pop(node)
            points = vectors[rows]
            self._low[node], self._high[node] = points.min(axis=0), points.max(axis=0)
            self._least_id[node] = ids[rows].min()
            if node >= self._first_leaf:
                self._leaf_rows[node - self._first_leaf, : len(rows)] = rows
            else:
                split_dim = np.argmax(self._high[node] - self._low[node])
                rows = rows[np.argsort(points[:, split_dim], kind="stable")]
                node_rows[2 * node], node_rows[2 * node + 1] = np.array_split(rows, 2)
        self.leaves_scanned = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        metric: str,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` hits that meet its minimum score as (query index, id, score).

        Each row of `frontier` is one query's priority queue of nodes, and all queries advance in
        lockstep. A query stops when its best upper bound is below its k-th score. Ties are broken
        by smallest id.
        """
        max_abs = max(
            np.abs(queries).max(),
            np.abs(self._low[1]).max(),
            np.abs(self._high[1]).max(),
        )
        max_abs_score = queries.shape[1] * (2.0 * max_abs) ** 2
        is_integer = queries.dtype.kind == "i"
        fits_float64 = is_integer and max_abs_score < _MAX_EXACT_DOUBLE_INT
        margin = 0 if fits_float64 else max_abs_score * _ROUNDING_MARGIN
        exact_queries = queries.astype(np.float64) if fits_float64 else queries
        leaf_points = self._vectors[self._leaf_rows].astype(exact_queries.dtype)

        scores = np.repeat(min_scores[:, None], k, axis=1)
        ids = np.full(scores.shape, _NO_ID)
        found = np.zeros(scores.shape, bool)
        frontier = np.full((len(queries), len(self._low)), -np.inf)
        frontier[:, 1] = np.inf
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            kth_scores = scores[active, -1]
            frontier[active, nodes] = -np.inf
            wins_tie = (bounds == kth_scores) & (
                self._least_id[nodes] <= ids[active, -1]
            )
            should_visit = ((bounds > kth_scores) | wins_tie) & (bounds > -np.inf)
            is_leaf = nodes >= self._first_leaf

            query_idx = active[should_visit & ~is_leaf]
            parents = nodes[should_visit & ~is_leaf]
            for children in (2 * parents, 2 * parents + 1):
                child_bounds = self._bounds(children, queries[query_idx], metric)
                frontier[query_idx, children] = child_bounds + margin

            query_idx = active[should_visit & is_leaf]
            leaves = nodes[should_visit & is_leaf]
            leaves = leaves - self._first_leaf
            self.leaves_scanned += len(leaves)
            leaf_rows = self._leaf_rows[leaves]
            new_scores = np.empty(leaf_rows.shape, scores.dtype)
            for leaf in np.unique(leaves):
                in_leaf = leaves == leaf
                new_scores[in_leaf] = _compute_scores(
                    exact_queries[query_idx[in_leaf]], leaf_points[leaf], metric
                )
            rows, columns = np.nonzero(
                (new_scores >= scores[query_idx, -1:]) & (leaf_rows >= 0)
            )
            new_ids = self._ids[leaf_rows[rows, columns]]
            not_self = new_ids != query_ids[query_idx[rows]]
            _merge_top_k(
                (scores, ids, found),
                query_idx[rows][not_self],
                new_scores[rows, columns][not_self],
                new_ids[not_self],
            )
            active = active[(bounds >= kth_scores) & (bounds > -np.inf)]
        return np.nonzero(found)[0], ids[found], scores[found]

    def _bounds(
        self, nodes: np.ndarray, queries: np.ndarray, metric: str
    ) -> np.ndarray:
        """Return each query's upper bound on the score of any point in its node's bounding box."""
        low, high = self._low[nodes], self._high[nodes]
        if metric == "inner_product":
            return np.maximum(queries * low, queries * high).sum(axis=1)
        return -np.square(queries - np.clip(queries, low, high)).sum(axis=1)


def _compute_scores(queries: np.ndarray, points: np.ndarray, metric: str) -> np.ndarray:
    points = points.astype(queries.dtype)
    products = queries @ points.T
    if metric == "inner_product":
        return products
    return (
        2 * products
        - np.square(points).sum(axis=1)
        - np.square(queries).sum(axis=1)[:, None]
    )


def _merge_top_k(
    top_k: tuple, query_idx: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> None:
    """Merge candidates into each query's top-k (scores, ids, found) arrays in place."""
    affected = np.unique(query_idx)
    k = top_k[0].shape[1]
    merged_query_idx = np.concatenate([query_idx, np.repeat(affected, k)])
    candidates = new_scores, new_ids, np.ones(len(query_idx), bool)
    merged = [
        np.concatenate([new, old[affected].ravel()])
        for new, old in zip(candidates, top_k)
    ]
    order = np.lexsort((merged[1], -merged[0], merged_query_idx))
    top_idx = order[
        np.searchsorted(merged_query_idx[order], affected)[:, None] + np.arange(k)
    ]
    for old, values in zip(top_k, merged):
        old[affected] = values[top_idx]
