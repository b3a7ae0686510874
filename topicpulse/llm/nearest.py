"""Exact top-k vector search with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each query
first searches one shard. Its k-th best score there becomes a lower bound for all other shards,
which prunes their trees from the root down and keeps most candidates out of the final shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.arrays import flatten_list_array
from topicpulse.llm.kd_tree import METRICS, KdTree
from topicpulse.operators.frames import (
    repartition_fixed,
    top_n_per_group,
    with_column_no_pushdown,
)
from topicpulse.storage.workspace import materialize

# Below this squared norm, the score of two integer vectors cannot overflow a long.
_MAX_SQUARED_NORM = 2.0**60
_MIN_SHARD_VALUES = 1 << 17


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    metric: str = "inner_product",
    scale: int | None = None,
    shard_values: int = 1 << 20,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an array `embedding`. The score is the inner product, or the
    negative squared distance with `metric="euclidean"`. If `scale` is set, each component x is
    quantized to floor(scale * x) and scores are exact longs. Ties go to the smaller `vec_id`, and
    vectors with the query's own id are excluded. A query with fewer than `k` candidates returns
    all of them.

    A row is dropped if its id or vector is null, a component is null or not finite, or its scaled
    norm is at least 2**30. Shorter vectors are zero-padded. Duplicate vectors remain separate
    candidates, while queries are deduplicated. Empty input gives an empty result, and other
    columns are ignored. `shard_values` and `block_size` bound task memory and do not affect the
    result.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k is at least 1 and the metric is one of {METRICS}")
    indexed_df = _select_valid_vectors(vectors, scale).withColumn(
        "row", F.monotonically_increasing_id()
    )
    valid_vectors_df = materialize(indexed_df)
    valid_queries_df = materialize(
        _select_valid_vectors(queries, scale)
        .distinct()
        .withColumn("row", F.xxhash64("vector"))
    )
    total_values = valid_vectors_df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(total_values / shard_values),
        min(parallelism, total_values // _MIN_SHARD_VALUES),
    )
    num_queries = max(valid_queries_df.count(), 1)
    score_type = "long" if scale else "double"

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, metric)

    def search_shards(
        sharded_queries_df: DataFrame, queries_per_shard: float
    ) -> DataFrame:
        num_blocks = math.ceil(queries_per_shard / block_size)
        keys = ("shard", "block")
        cogroup_inputs = (
            sharded_queries_df.withColumn("block", _hash_bucket(num_blocks, "block")),
            valid_vectors_df.withColumns(
                {
                    "shard": _hash_bucket(num_shards, "shard"),
                    "block": _explode_bucket_ids(num_blocks),
                }
            ),
        )
        grouped = [repartition_fixed(df, *keys).groupBy(*keys) for df in cogroup_inputs]
        schema = f"id long, row long, vec_id long, score {score_type}"
        return grouped[0].cogroup(grouped[1]).applyInArrow(search, schema)

    initial_shard = _hash_bucket(num_shards, "shard")
    initial_queries_df = valid_queries_df.withColumns(
        {"shard": initial_shard, "floor": F.lit(None).cast(score_type)}
    )
    first_pass_df = materialize(
        search_shards(initial_queries_df, num_queries / num_shards)
    )

    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    lower_bounds_df = first_pass_df.groupBy("id", "row").agg(kth_score)
    replicated_queries_df = valid_queries_df.join(
        lower_bounds_df, ["id", "row"], "left"
    ).withColumn("shard", _explode_bucket_ids(num_shards))
    second_pass_df = search_shards(
        replicated_queries_df.where(F.col("shard") != initial_shard), num_queries
    )

    top_k_df = top_n_per_group(
        first_pass_df.unionByName(second_pass_df),
        ["id", "row"],
        [F.desc("score"), F.asc("vec_id")],
        k,
    )
    return top_k_df.select(
        F.col("id").alias("query_id"), F.col("place").alias("rank"), "vec_id", "score"
    )


def _select_valid_vectors(df: DataFrame, scale: int | None) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * (scale or 1))
    scaled_df = with_column_no_pushdown(
        df.select("vec_id", "embedding"), "vector", scaled
    )
    # A null component makes the sum null, and NaN sorts above infinity.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    limit = _MAX_SQUARED_NORM if scale else 1e300
    vector = F.transform("vector", lambda x: F.floor(x)) if scale else F.col("vector")
    return scaled_df.where(F.col("vec_id").isNotNull() & (squared_norm < limit)).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _hash_bucket(num_buckets: int, salt: str) -> Column:
    return F.pmod(F.hash("id", "row", F.lit(salt)), F.lit(num_buckets))


def _explode_bucket_ids(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int, metric: str) -> pa.Table:
    score_type = block["floor"].type
    query_indices = ids = scores = np.zeros(0, np.int64)
    if block.num_rows and shard.num_rows:
        queries, vectors = _to_matrices(block["vector"], shard["vector"])
        min_score = (
            -np.iinfo(np.int64).max if pa.types.is_integer(score_type) else -np.inf
        )
        lower_bounds = block["floor"].fill_null(min_score).to_numpy()
        tree = KdTree(shard["id"].to_numpy(), vectors)
        query_indices, ids, scores = tree.search(
            block["id"].to_numpy(), queries, lower_bounds, k, metric
        )
    matches = (
        block.select(["id", "row"])
        .take(query_indices)
        .append_column("vec_id", pa.array(ids))
    )
    return matches.append_column("score", pa.array(scores, score_type))


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(vector_lengths.max() for vector_lengths in lengths))
    matrices = []
    for column, vector_lengths in zip(columns, lengths):
        values = flatten_list_array(column)
        matrices.append(np.zeros((len(column), width), values.dtype))
        matrices[-1][np.arange(width) < vector_lengths[:, None]] = values
    return matrices
