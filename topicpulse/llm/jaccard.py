"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper-level bitmaps saturate.
Documents are therefore first assigned to blocks using global shingle frequencies, with no false
negatives. Exact duplicates appear once per block. Large blocks are split into chunks, and each task
self-joins a tile of one or two chunks by traversing its signature tree against itself.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.arrays import iter_chunks
from topicpulse.llm.census import run_map_reduce
from topicpulse.llm.columns import select_id_and_text, text_or_empty
from topicpulse.llm.components import connected_components, relabel
from topicpulse.llm.shingles import PrefixBlockingJob, compute_shingle_sets
from topicpulse.llm.signature_tree import SignatureTree
from topicpulse.operators.frames import repartition_fixed
from topicpulse.operators.skew import (
    BoundedBroadcastLookup,
    join_salted,
    join_prefiltered,
)
from topicpulse.storage.workspace import materialize, materialize_with_shuffle_cleanup

# Fixed cost added to each set's shingle count. This also bounds the number of sets per chunk.
_PER_SET_OVERHEAD = 256
# First-pass chunks, which are searched individually, are smaller than paired ones by this factor.
_FIRST_PASS_DIVISOR = 8


class JaccardJoin:
    """Find pairs of `documents` whose shingle sets have Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set is
    its distinct n-grams of `width` words, or its whole word sequence if it is shorter. Shingles are
    compared by 64-bit hash. `chunk_shingles` bounds per-task memory and does not affect results.

    Null or empty text has an empty set and matches nothing, not even its duplicates. Texts are
    never truncated, and the threshold is inclusive. Every input row is a separate document, even if
    its `doc_id` is duplicated or null. A row with a null `doc_id` matches like any other, but a
    group's id is null only if all of its ids are. Empty input produces empty results. Other columns
    are ignored for matching and preserved by `distinct_documents`.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        chunk_shingles: int = 1 << 19,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold lies in (0, 1] and a shingle has at least one word"
            )
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._width = width
        self._chunk_weight = chunk_shingles

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (min id in its component)."""
        return self._per_row(self._grouped_texts, "component_id")

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `class_id` (min id with identical text)."""
        classes = self._distinct_texts.withColumnRenamed("doc_id", "class_id")
        return self._per_row(classes, "class_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of `membership` classes as `left_id`, `right_id` and `jaccard`.

        The pair count is quadratic in the size of a near-duplicate cluster. `components` avoids
        enumerating the pairs.
        """
        unsettled = self._members.withColumns(
            {"label": F.col("node"), "settled": F.lit(False)}
        )
        schema = "a binary, b binary, left_id long, right_id long, jaccard double"
        edges = self._search(self._paired_chunks(unsettled), _all_links, schema)
        return edges.distinct().drop("a", "b")

    def distinct_documents(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest `doc_id` per component."""
        components = self._grouped_texts.select(
            "node", "copies", "component_id", "first_node"
        )
        rows = BoundedBroadcastLookup(components, "node", "copies").join(
            self._profiles.select("doc_id", "node")
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
            F.col("node") == F.col("first_node")
        )
        duplicate_keys = materialize(
            rows.groupBy("doc_id", _row_key().alias("key"), is_canonical.alias("stays"))
            .count()
            .where(~F.col("stays") | (F.col("count") > 1))
        )
        keyed_docs = self._documents.select(
            F.struct("*").alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            _row_key(_node_id()).alias("key"),
        )
        deduplicated = join_prefiltered(
            keyed_docs, duplicate_keys, "key", "doc_id", "left_anti"
        )
        repeated_keys = duplicate_keys.where("stays")
        if not repeated_keys.isEmpty():
            repeated_rows = join_prefiltered(
                keyed_docs, repeated_keys, "key", "doc_id", "left_semi"
            )
            deduplicated = deduplicated.unionByName(
                repeated_rows.dropDuplicates(["key"])
            )
        return deduplicated.select("row.*")

    def _per_row(self, texts: DataFrame, group_col: str) -> DataFrame:
        lookup = BoundedBroadcastLookup(
            texts.select("node", "copies", group_col), "node", "copies"
        )
        has_blocks = F.size("blocks") > 0
        singletons = self._profiles.where(~has_blocks).withColumn(
            group_col, F.col("doc_id")
        )
        rows = (
            lookup.join(self._profiles.where(has_blocks))
            .drop("copies")
            .unionByName(singletons)
        )
        return rows.select("doc_id", F.col("size").alias("n_shingles"), group_col)

    @property
    def _rows(self) -> DataFrame:
        return select_id_and_text(self._documents).select(
            "doc_id", _node_id().alias("node"), "text"
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """Block assignments for each input row."""
        return run_map_reduce(
            PrefixBlockingJob(self._width, self._threshold), self._rows
        )

    @cached_property
    def _distinct_texts(self) -> DataFrame:
        """One row per distinct text that may have an exact or near duplicate."""
        min_aggs = [
            F.min(name).alias(name) for name in self._profiles.columns if name != "node"
        ]
        candidates = self._profiles.where(F.size("blocks") > 0)
        return materialize(
            candidates.groupBy("node").agg(F.count("*").alias("copies"), *min_aggs)
        )

    @cached_property
    def _members(self) -> DataFrame:
        """One row per (text, block) with enough overlap to match the block's smallest set."""
        assignments = self._distinct_texts.withColumn("block", F.explode("blocks"))
        block_stats = assignments.groupBy("block").agg(
            F.count("*").alias("members"),
            F.sum(_set_cost()).alias("block_weight"),
            F.min("size").alias("smallest"),
            F.min(F.struct("rarity", "node"))["node"].alias("centre"),
        )
        lookup = BoundedBroadcastLookup(
            materialize(block_stats.where(F.col("members") > 1)), "block", "members"
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        min_union_size = F.col("size") + F.col("smallest") - F.col("shared")
        num_chunks = F.ceil(
            F.col("block_weight") * _FIRST_PASS_DIVISOR / self._chunk_weight
        )
        return materialize(
            lookup.join(assignments)
            .where(denominator * F.col("shared") >= numerator * min_union_size)
            .select(
                *("block", "members", "node", "doc_id", "size"),
                F.least(num_chunks, F.col("members") - 1).alias("chunks"),
                (F.col("node") == F.col("centre")).alias("is_centre"),
            )
        )

    @cached_property
    def _texts(self) -> DataFrame:
        """The smallest `doc_id` and the text of each node assigned to a block."""
        member_keys = self._members.select("doc_id", _row_key().alias("key"))
        keyed_docs = self._rows.withColumn("key", _row_key())
        rows = join_prefiltered(keyed_docs, member_keys, "key", "doc_id", "left_semi")
        return materialize_with_shuffle_cleanup(rows.drop("key").distinct())

    @cached_property
    def _grouped_texts(self) -> DataFrame:
        """Distinct texts, each with its component's smallest `doc_id` and canonical node."""
        texts = self._distinct_texts.select(
            "node", "copies", "doc_id", F.col("node").alias("label")
        )
        labels = self._labels().withColumnRenamed("label", "found")
        texts = materialize(
            texts.join(labels.hint("merge"), "node", "left").withColumn(
                "label", F.coalesce("found", "label")
            )
        )
        canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node"))
        components = texts.groupBy("label").agg(
            canonical["doc_id"].alias("component_id"),
            canonical["node"].alias("first_node"),
            F.count("*").alias("texts"),
        )
        with_components = BoundedBroadcastLookup(
            materialize(components), "label", "texts"
        ).join(texts)
        return materialize(
            with_components.select("node", "copies", "component_id", "first_node")
        )

    def _labels(self) -> DataFrame:
        """Assign a component `label` to each matched `node` in two passes.

        The first pass searches each chunk individually, together with its block's centre. This
        takes linear time and connects most of a near-duplicate cluster. The second pass searches
        pairs of chunks within a block, skipping pairs entirely within its largest component so far.
        """
        assigned_chunk = F.array(F.pmod(F.xxhash64("block", "node"), "chunks"))
        chunks = F.when(F.col("is_centre"), _index_sequence(F.col("chunks"))).otherwise(
            assigned_chunk
        )
        tiles = self._members.select(
            "block", "node", F.explode(chunks).alias("chunk")
        ).select(
            F.concat_ws(":", "block", "chunk").alias("tile"),
            "node",
            F.col("node").alias("label"),
        )
        labels = connected_components(
            self._search(tiles, _spanning_links, "a binary, b binary")
        )

        multi_chunk_members = self._members.where(F.col("chunks") > 1)
        if multi_chunk_members.isEmpty():
            return labels
        members = multi_chunk_members.join(
            labels.hint("merge"), "node", "left"
        ).withColumn("label", F.coalesce("label", "node"))
        tiles = self._paired_chunks(_flag_largest_component(materialize(members)))
        merges = connected_components(
            self._search(tiles, _spanning_links, "a binary, b binary")
        )
        if merges.isEmpty():
            return labels
        new_labels = merges.join(labels, "node", "left_anti")
        return materialize(relabel(labels, merges).unionByName(new_labels))

    def _paired_chunks(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair of members in a block, unless both are `settled`."""

        def count_chunks(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, _set_cost()).otherwise(0)) / self._chunk_weight
            )

        is_settled = F.col("settled")
        num_open = F.col("open_chunks")
        num_settled = F.col("settled_chunks")
        block_stats = members.groupBy("block").agg(
            count_chunks(~is_settled).alias("open_chunks"),
            count_chunks(is_settled).alias("settled_chunks"),
            F.count("*").alias("count"),
        )
        member_hash = F.xxhash64("node", "block")
        chunk_id = F.when(
            is_settled, num_open + F.pmod(member_hash, num_settled)
        ).otherwise(F.pmod(member_hash, num_open))
        paired_ids = _index_sequence(
            F.when(is_settled, num_open).otherwise(num_open + num_settled)
        )
        tile = F.concat_ws(
            ":", "block", F.least("own", "other"), F.greatest("own", "other")
        )
        return (
            BoundedBroadcastLookup(materialize(block_stats), "block", "count")
            .join(members)
            .select(
                "block",
                "node",
                "label",
                chunk_id.alias("own"),
                F.explode(paired_ids).alias("other"),
            )
            .select(tile.alias("tile"), "node", "label")
        )

    def _search(self, tiles: DataFrame, search_tile, schema: str) -> DataFrame:
        """Join each (`tile`, `node`, `label`) row to its text and run `search_tile` per tile."""
        tiles = materialize(tiles)
        rows = join_salted(
            tiles, self._texts, "node", tiles.groupBy("node").count(), F.col("tile")
        )
        search_fn = partial(_search_tiles, search_tile, self._width, self._threshold)
        return (
            repartition_fixed(rows, "tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(search_fn, schema)
        )


def _node_id() -> Column:
    """Return the first 128 bits of the text's SHA-256 digest as its node id."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _row_key(node: Column | str = "node") -> Column:
    return F.concat_ws(":", F.col("doc_id").cast("long"), F.hex(node))


def _set_cost() -> Column:
    return F.col("size") + _PER_SET_OVERHEAD


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _flag_largest_component(members: DataFrame) -> DataFrame:
    """Flag each block's largest component as `settled` and drop single-component blocks."""
    block_stats = (
        members.groupBy("block", "label")
        .agg(F.sum(_set_cost()).alias("weight"))
        .groupBy("block")
        .agg(
            F.max(F.struct("weight", "label")).alias("largest"),
            F.sum("weight").alias("total"),
        )
        .where(F.col("largest.weight") < F.col("total"))
    )
    with_stats = BoundedBroadcastLookup(
        materialize(block_stats), "block", "total"
    ).join(members)
    return with_stats.withColumn("settled", F.col("label") == F.col("largest.label"))


def _search_tiles(
    search_tile, width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            hashes, sizes = compute_shingle_sets(chunk["text"], width)
            rows = chunk.drop_columns("text").to_pylist()
            for row, shingles in zip(rows, np.split(hashes, np.cumsum(sizes))):
                yield {**row, "shingles": shingles}

    for _, tile in itertools.groupby(iter_members(), key=lambda member: member["tile"]):
        # Similar sets tend to share a minimum hash, so this order keeps tree node bounds tight.
        ordered = sorted(
            tile, key=lambda member: (member["shingles"][0], len(member["shingles"]))
        )
        if len(ordered) > 1:
            tree = SignatureTree([member["shingles"] for member in ordered], threshold)
            yield from search_tile(ordered, tree)


def _spanning_links(
    members: list[dict], tree: SignatureTree
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting each label to the smallest label in its component within the tile."""
    labels, codes = np.unique(
        np.array([m["label"] for m in members], object), return_inverse=True
    )
    roots = np.arange(len(labels))
    roots[codes] = tree.components(codes)
    changed = np.flatnonzero(roots != np.arange(len(labels)))
    if len(changed):
        yield pa.record_batch({"a": labels[roots[changed]], "b": labels[changed]})


def _all_links(members: list[dict], tree: SignatureTree) -> Iterator[pa.RecordBatch]:
    nodes = pa.array([member["node"] for member in members], pa.binary())
    doc_ids = pa.array([member["doc_id"] for member in members], pa.int64())
    sizes = np.array([len(member["shingles"]) for member in members])
    id_table = pa.table(
        {"doc_id": doc_ids, "node": nodes, "index": np.arange(len(members))}
    )
    ranks = np.argsort(
        id_table.sort_by([("doc_id", "ascending"), ("node", "ascending")])["index"]
    )
    for src, dst, overlaps in tree.links():
        in_order = ranks[src] < ranks[dst]
        left = np.where(in_order, src, dst)
        right = np.where(in_order, dst, src)
        yield pa.record_batch(
            {
                "a": nodes.take(left),
                "b": nodes.take(right),
                "left_id": doc_ids.take(left),
                "right_id": doc_ids.take(right),
                "jaccard": overlaps / (sizes[left] + sizes[right] - overlaps),
            }
        )
