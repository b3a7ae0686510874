"""PageRank as a repeated product of a sparse matrix and a vector, both cut into blocks.

Authors are dealt into blocks, and each block's links are laid out once as arrays. A step then
shuffles one array of amounts per pair of blocks, instead of joining and grouping a row per link.

Each place in such an array is a channel. Links to one target share a channel and are summed before
they are sent. Links from an author with very many targets share one too, and are split after they
arrive. So neither a much-answered nor a very active author burdens one block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from topicpulse.operators.skew import BoundedBroadcastLookup
from topicpulse.storage.workspace import materialize, materialize_with_shuffle_cleanup

# There is a block for this many links, which bounds the memory of a task.
BLOCK_LINKS = 250_000
_MIN_LINKS_PER_BLOCK = 20_000
# The links of an author with more targets than this are kept in the blocks of those targets.
MANY_TARGETS = 4096
# So many steps run as one job, which shuffles the layouts and stores its result only once.
STEPS_PER_JOB = 6

# The sender of the row in which a block carries its own totals to the next step.
_SELF_PEER = -1
_MESSAGE_SCHEMA = "block int, sender int, amounts array<double>, gains array<double>"
_LAYOUT_SCHEMA = (
    "block int, receivers array<int>, first_channels array<int>, "
    "in_author array<int>, in_channel array<int>, in_weight array<double>, "
    "out_author array<int>, out_channel array<int>, out_weight array<double>"
)


def compute_unnormalized_pagerank(
    links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """The `total` that each linked author gets if all start with 1 and pass on what they receive.

    `links` is stored, and has the number of `links` once per `author_id` and `target`.

    What authors without links would hand to everyone only scales the result, so it is left out.
    The totals are those of the first step in which no author gains more than `tolerance`. All that
    is still to come is then at most that share of what came from the starting value of 1.
    """
    if links.isEmpty():
        return links.select("author_id", F.lit(1.0).alias("total"))
    ends = _build_channel_endpoints(links, damping).groupBy("block")
    schema = StructType.fromDDL(_LAYOUT_SCHEMA).add(
        "authors", ArrayType(links.schema["target"].dataType)
    )
    layouts = materialize_with_shuffle_cleanup(
        ends.applyInArrow(_build_block_layout, schema)
    )
    mail = layouts.select(
        "block",
        F.lit(_SELF_PEER).alias("sender"),
        F.array_repeat(F.lit(0.0), F.size("authors")).alias("amounts"),
        F.array().cast("array<double>").alias("gains"),
    )
    while True:
        later = _run_supersteps(layouts, mail, STEPS_PER_JOB)
        if (last := _find_converged_step(later, tolerance)) is not None:
            break
        mail = later
    steps = last % STEPS_PER_JOB + 1
    mail = later if steps == STEPS_PER_JOB else _run_supersteps(layouts, mail, steps)
    return (
        mail.where(F.col("sender") == _SELF_PEER)
        .join(layouts.hint("merge"), "block")
        .select(F.inline(F.arrays_zip("authors", "amounts")))
        .toDF("author_id", "total")
    )


def _build_channel_endpoints(links: DataFrame, damping: float) -> DataFrame:
    """Per `block`: each `author` who feeds or draws on a channel, and with what `weight`.

    A block knows a channel by the `peer` at its other end, `fans_out` and the author it is `about`.
    """
    size = links.count()
    cores = links.sparkSession.sparkContext.defaultParallelism
    blocks = max(
        min(cores, size // _MIN_LINKS_PER_BLOCK + 2), math.ceil(size / BLOCK_LINKS)
    )
    senders = links.groupBy("author_id").agg(
        F.sum("links").alias("outgoing"), F.count("*").alias("targets")
    )
    share = damping * F.col("links") / F.col("outgoing")
    fans_out = F.col("targets") > MANY_TARGETS

    def end(feeds: bool, author: str, other: str, weighs: Column) -> Column:
        return F.struct(
            F.pmod(F.xxhash64(author), blocks).cast("int").alias("block"),
            F.pmod(F.xxhash64(other), blocks).cast("int").alias("peer"),
            fans_out.alias("fans_out"),
            F.when(fans_out, F.col("author_id"))
            .otherwise(F.col("target"))
            .alias("about"),
            F.lit(feeds).alias("feeds"),
            F.col(author).alias("author"),
            F.when(weighs, share).otherwise(1.0).alias("weight"),
        )

    ends = end(True, "author_id", "target", ~fans_out), end(
        False, "target", "author_id", fans_out
    )
    weighted = BoundedBroadcastLookup(
        materialize(senders), "author_id", "targets"
    ).join(links)
    return weighted.select(F.inline(F.array(*ends))).distinct()


def _build_block_layout(ends: pa.Table) -> pa.Table:
    """One row for a block. Both ends sort their channels alike, so amounts travel without names."""
    names = ["peer", "fans_out", "about"]
    ends = ends.combine_chunks().sort_by(
        [(name, "ascending") for name in [*names, "author"]]
    )
    authors = pc.unique(ends["author"])
    arrays = {"authors": authors}
    for side in ("in", "out"):
        rows = ends.filter(pc.equal(ends["feeds"], side == "out"))
        opens = np.arange(len(rows)) == 0
        for name in names:
            values = rows[name].to_numpy()
            opens[1:] |= values[1:] != values[:-1]
        arrays[f"{side}_author"] = pc.index_in(rows["author"], authors).to_numpy()
        arrays[f"{side}_channel"] = np.cumsum(opens, dtype=np.int32) - 1
        arrays[f"{side}_weight"] = rows["weight"].to_numpy()
        if side == "out":
            receivers, firsts = np.unique(
                rows["peer"].to_numpy()[opens], return_index=True
            )
            arrays |= {
                "receivers": receivers,
                "first_channels": firsts.astype(np.int32),
            }
    lists = {name: _to_list_array(values, [0]) for name, values in arrays.items()}
    return pa.table({"block": ends["block"][:1], **lists})


def _run_supersteps(layouts: DataFrame, mail: DataFrame, steps: int) -> DataFrame:
    for _ in range(steps):
        # Named anew, the columns are told apart from those that `mail` descends from.
        blocks = layouts.toDF(*layouts.columns).groupBy("block")
        mail = blocks.cogroup(mail.groupBy("block")).applyInArrow(
            _update_block, _MESSAGE_SCHEMA
        )
    return materialize_with_shuffle_cleanup(mail)


def _find_converged_step(mail: DataFrame, tolerance: float) -> int | None:
    gains = mail.select(F.posexplode("gains")).groupBy("pos").max("col").collect()
    return min((step for step, gain in gains if not gain > tolerance), default=None)


def _update_block(layout: pa.Table, mail: pa.Table) -> pa.Table:
    """A block's new totals with the largest of its `gains` in each step, and what it sends."""

    def flat(table: pa.Table, name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy()

    mail = mail.sort_by("sender")
    before = flat(mail[:1], "amounts")
    arrived = flat(mail[1:], "amounts")
    totals = np.ones(len(before))
    if len(arrived):
        drawn = arrived[flat(layout, "in_channel")] * flat(layout, "in_weight")
        totals += np.bincount(flat(layout, "in_author"), drawn, len(totals))
    gains = np.append(flat(mail, "gains"), np.max(totals - before))
    fed = totals[flat(layout, "out_author")] * flat(layout, "out_weight")
    sent = np.bincount(flat(layout, "out_channel"), fed)

    block = layout["block"].to_numpy()
    receivers = flat(layout, "receivers")
    starts = np.append(0, len(totals) + flat(layout, "first_channels"))
    return pa.table(
        {
            "block": np.append(block, receivers),
            "sender": np.append(np.int32(_SELF_PEER), np.repeat(block, len(receivers))),
            "amounts": _to_list_array(np.append(totals, sent), starts),
            "gains": _to_list_array(gains, [0] + [len(gains)] * len(receivers)),
        }
    )


def _to_list_array(
    values: np.ndarray | pa.Array, starts: np.ndarray | list[int]
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
