"""Find the root of every node in a forest of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.skew import join_skewed_references
from topicpulse.storage.workspace import materialize, scratch_folder, write_and_reload


def find_roots(edges: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Follow each child's single parent edge up to the first node without a parent.

    Returns each child with that node as `root` and the path length as `hops`. Nodes in or below
    a cycle are excluded.

    Uses pointer jumping: each iteration extends a path by the path from its end node, doubling its
    length, so a chain of n edges takes log2(n) iterations. If an iteration completes no path, only
    cycles remain. Paths converge on hot nodes, so those are salted again in each iteration.
    """
    has_parent = F.col("goes_on")
    # Write each iteration to a table. A checkpoint would retain Spark's size estimate, which every
    # self-join squares, until computing the estimate takes longer than the join.
    with scratch_folder(edges.sparkSession, "walks") as folder:
        paths = write_and_reload(
            _init_paths(edges, child_col, parent_col), f"{folder.path}/first"
        )
        completed, pending = paths.where(~has_parent), paths.where(has_parent)
        pending_count, previous_count = pending.count(), None
        while pending_count not in (0, previous_count):
            extended = _extend_paths(pending, completed.union(pending))
            paths = write_and_reload(
                extended.hint("rebalance"), f"{folder.path}/remaining-{pending_count}"
            )
            completed, pending = completed.union(paths.where(~has_parent)), paths.where(
                has_parent
            )
            pending_count, previous_count = pending.count(), pending_count
        return materialize(completed.drop("goes_on").toDF(child_col, "root", "hops"))


def _init_paths(edges: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Create a one-hop path from every child; `goes_on` is true if its end node has a parent."""
    non_root_nodes = edges.select(
        F.col(child_col).alias("reached"), F.lit(True).alias("goes_on")
    )
    first_hops = edges.select(
        F.col(child_col).alias("start"), F.col(parent_col).alias("reached")
    )
    return (
        join_skewed_references(first_hops, non_root_nodes, "reached", "start", "left")
        .select("start", "reached", F.lit(1).alias("hops"), "goes_on")
        .fillna({"goes_on": False})
    )


def _extend_paths(pending: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each pending path with the path that starts at its end node."""
    prefixes = pending.drop("goes_on").toDF("origin", "start", "hops_so_far")
    return join_skewed_references(prefixes, paths, "start", "origin").select(
        F.col("origin").alias("start"),
        "reached",
        (F.col("hops_so_far") + F.col("hops")).alias("hops"),
        "goes_on",
    )
