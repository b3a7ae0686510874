"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.skew import BoundedBroadcastLookup
from topicpulse.storage.workspace import materialize, scratch_folder, write_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component `label`, given undirected `edges` (`a`, `b`).

    Each iteration maps every node to the minimum of itself and its neighbours under a new random
    ordering. Any graph, including a long path, shrinks by an expected constant factor each time.

    Intermediate results are written to files so that Spark has accurate size statistics. A
    checkpoint would propagate the join size estimate, whose digit count triples with each
    iteration until it exhausts memory.
    """
    step_ids = itertools.count()
    with scratch_folder(edges.sparkSession, "components") as folder:
        labels = _contract_graph(
            edges, lambda df: write_and_reload(df, f"{folder.path}/{next(step_ids)}")
        )
        return materialize(labels)


def _contract_graph(
    edges: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    edges = materialize_fn(_deduplicate_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize_fn(_find_min_neighbours(edges, len(mappings)))
        mappings.append(mapping)
        lookup = BoundedBroadcastLookup(mapping, "node", "degree")
        for _ in range(2):
            labelled_edges = lookup.join(edges.select(F.col("a").alias("node"), "b"))
            edges = labelled_edges.select(
                F.col("b").alias("a"), F.col("label").alias("b")
            )
        edges = materialize_fn(_deduplicate_edges(edges))

    if not mappings:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = mappings.pop().select("node", "label")
    for previous_mapping in reversed(mappings):
        labels = materialize_fn(
            relabel(previous_mapping.select("node", "label"), labels)
        )
    return labels


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap `label` in a materialized `df` via `labels` (`node` -> `label`), where it matches."""
    label_counts = df.groupBy("label").count().hint("merge")
    updates = labels.select(
        F.col("node").alias("label"), F.col("label").alias("new_label")
    )
    lookup = BoundedBroadcastLookup(
        materialize(updates.join(label_counts, "label")), "label", "count"
    )
    relabelled = lookup.join(df, "left").withColumn(
        "label", F.coalesce("new_label", "label")
    )
    return relabelled.select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-ranked of itself and its neighbours, and compute its degree.

    Iteration 0 uses natural ordering, so a star centred on its smallest node collapses at once.
    """

    def rank_node(node_col: str):
        rank = F.xxhash64(F.lit(iteration), node_col) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("first")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("first")["node"].alias("label"), F.count("*").alias("degree"))
    )
