"""Mix data sources according to target weights that may change during training.

Training time runs from 0 to 1. The integral of a source's weight schedule sets its share of the
word budget, and the cumulative integral gives how much of that share should be consumed by a given
time. Each source's documents follow a seeded order that repeats every epoch. A document's position
is the time at which the source's cumulative word target reaches the document's midpoint. Sorting
by position gives the training order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.arrays import count_words, chunk_bounds
from topicpulse.llm.columns import text_or_empty
from topicpulse.llm.corpus import limit_arrow_batch_size
from topicpulse.operators.frames import broadcast_if_small, typed_literal
from topicpulse.session import partition_count
from topicpulse.storage.workspace import materialize

_SEGMENTS_TYPE = (
    "array<struct<time: double, weight: double, slope: double, due: double>>"
)
# Approximate maximum documents per slice of a source. Running sums are computed per slice.
_SLICE_ROWS = 50_000


@dataclass(frozen=True)
class Schedule:
    """A piecewise-linear schedule with (time, weight) `knots`. A repeated time defines a step."""

    knots: tuple[tuple[float, float], ...]

    def __post_init__(self):
        times, weights = zip(*self.knots)
        if (
            times[0] != 0
            or times[-1] != 1
            or list(times) != sorted(times)
            or min(weights) < 0
        ):
            raise ValueError(
                "knots run from time 0 to time 1 and have no negative weight"
            )

    @classmethod
    def ramp(cls, start: float, end: float) -> Schedule:
        """Create a schedule whose weight changes linearly from `start` to `end`."""
        return cls(((0, start), (1, end)))

    def integrate(self) -> dict:
        """Return the mean `weight` and linear `segments`, with the integral before each as `due`."""
        segments, integral = [], 0.0
        for (start, start_weight), (end, end_weight) in pairwise(self.knots):
            if end > start and start_weight + end_weight > 0:
                slope = (end_weight - start_weight) / (end - start)
                segments.append(
                    {
                        "time": start,
                        "weight": start_weight,
                        "slope": slope,
                        "due": integral,
                    }
                )
                integral += (start_weight + end_weight) / 2 * (end - start)
        return {"weight": integral, "segments": segments}


@dataclass(frozen=True)
class Mixture:
    """Settings to sample `budget` times the corpus word count, with up to `max_epochs` per source.

    `schedules` maps each source to its schedule; unlisted sources are not sampled. A sequence of
    schedules is instead assigned round-robin to sources in code point order, with null last.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0


# Mean weights of 5, 2 and 1. Training favours high-weight sources early and ends on a more even mix.
STANDARD_MIXTURE = Mixture(
    (Schedule.ramp(6, 4), Schedule.ramp(2, 2), Schedule.ramp(0.5, 1.5)), budget=1.5
)


def plan_curriculum(
    documents: DataFrame, mixture: Mixture, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Return `row`, `size`, `source_size`, `target` and training `positions` for each input row.

    Sizes are word counts, splitting on ASCII whitespace. A source's `target` is its share of the
    budget, and any shortfall is redistributed to the other sources by weight. A document is sampled
    once per position. Each source's sampled word count is within half a document of its target.

    Null or empty texts have size 0 and are never sampled, and long texts are never truncated. Null
    is treated as a regular source. Duplicate rows and rows with a null `doc_id` are scheduled
    individually. The result is independent of row order and partitioning, and empty input gives an
    empty result. The `carry` columns are preserved in the `row` struct, regardless of their names.
    """
    slice_bits = math.ceil(
        math.log2(
            max(
                2,
                partition_count(documents.sparkSession),
                documents.count() / _SLICE_ROWS,
            )
        )
    )
    sort_hash = F.xxhash64(
        F.lit(mixture.seed), F.col("doc_id").cast("long"), text_or_empty()
    )
    hashed_documents = documents.select(
        F.struct(*carry).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.arrow_udf(_sizes, "long")(text_or_empty()).alias("size"),
        sort_hash.alias("draw"),
    ).withColumn("slice", F.shiftright("draw", 64 - slice_bits))

    slices = hashed_documents.groupBy("source", "slice").agg(
        F.sum("size").alias("slice_size")
    )
    with limit_arrow_batch_size(documents.sparkSession):
        slices = materialize(slices)
    sources = _compute_source_targets(slices, mixture).withColumnRenamed(
        "source", "name"
    )
    slices = materialize(
        slices.withColumn(
            "before", _exclusive_running_sum("slice_size", ["source"], ["slice"])
        )
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select(_slice_key(), "before", "source_size", "target", "weight", "segments")
    )
    with_offsets = (
        hashed_documents.select(_slice_key(), "row", "size", "draw")
        .join(broadcast_if_small(slices), "slice_key")
        .withColumn(
            "within", _exclusive_running_sum("size", ["slice_key"], ["draw", "size"])
        )
    )
    midpoint = F.col("before") + F.col("within") + F.col("size") / 2
    epoch_offsets = [
        midpoint + epoch * F.col("source_size") for epoch in range(mixture.max_epochs)
    ]
    sampled_offsets = F.filter(
        F.array(*epoch_offsets),
        lambda offset: (offset < F.col("target")) & (F.col("size") > 0),
    )
    positions = F.transform(
        sampled_offsets,
        lambda offset: _invert_cumulative_weight(
            offset / F.col("target") * F.col("weight")
        ),
    )
    return with_offsets.select(
        "row", "size", "source_size", "target", positions.alias("positions")
    )


def mix_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one input row per sample from `plan_curriculum`, globally sorted by position.

    Ties are broken by source and `doc_id`.
    """
    plan = plan_curriculum(documents, mixture)
    samples = plan.select("row", F.explode("positions").alias("position"))
    return samples.orderBy("position", "row.source", "row.doc_id").select("row.*")


def _sizes(texts: pa.Array) -> pa.Array:
    counts = [count_words(texts.slice(*bounds)) for bounds in chunk_bounds(texts)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


def _slice_key() -> Column:
    return F.concat_ws(":", "slice", "source").alias("slice_key")


def _exclusive_running_sum(
    value: Column | str, partition_by: list[str], order_by: list[Column | str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def _compute_source_targets(slices: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source with its schedule and target word count.

    Sources are exhausted in order of their size-to-weight ratio. For each k, assume the first k are
    exhausted and compute the words per unit of weight for the rest. The correct k maximises this.
    """
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = sources.withColumn("schedule", _source_schedule(mixture)).select(
        "*", "schedule.*"
    )
    global_window = Window.partitionBy()
    capacity = mixture.max_epochs * F.col("source_size")
    capacity = F.when(F.col("weight") > 0, capacity).otherwise(0)
    order_by = [F.try_divide(capacity, "weight"), "source"]
    words_per_weight = F.try_divide(
        mixture.budget * F.sum("source_size").over(global_window)
        - _exclusive_running_sum(capacity, [], order_by),
        F.sum("weight").over(global_window)
        - _exclusive_running_sum("weight", [], order_by),
    )
    share = F.coalesce(F.max("level").over(global_window) * F.col("weight"), F.lit(0.0))
    return sources.withColumn("level", words_per_weight).withColumn(
        "target", F.least(capacity, share)
    )


def _source_schedule(mixture: Mixture) -> Column:
    is_mapping = isinstance(mixture.schedules, Mapping)
    schedules = (
        [Schedule.ramp(0, 0), *mixture.schedules.values()]
        if is_mapping
        else mixture.schedules
    )
    integrated = [schedule.integrate() for schedule in schedules]
    lookup = typed_literal(
        integrated, f"array<struct<weight: double, segments: {_SEGMENTS_TYPE}>>"
    )
    if is_mapping:
        names = typed_literal(
            [[name] for name in mixture.schedules], "array<array<string>>"
        )
        return lookup[F.array_position(names, F.array("source")).cast("int")]
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return lookup[(rank - 1) % len(schedules)]


def _invert_cumulative_weight(cumulative_weight: Column) -> Column:
    """Invert the cumulative integral of the schedule, which is quadratic within a segment."""
    segment = F.element_at(
        F.filter("segments", lambda segment: segment["due"] < cumulative_weight), -1
    )
    remainder = cumulative_weight - segment["due"]
    weight_at_time = F.sqrt(
        F.greatest(
            segment["weight"] ** 2 + 2 * segment["slope"] * remainder, F.lit(0.0)
        )
    )
    return segment["time"] + 2 * remainder / (segment["weight"] + weight_at_time)
