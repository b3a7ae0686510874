"""Cumulative sentiment over time, rebuilt from an archive of scored posts.

Posts are first aggregated per key and tick. Running sums are then partitioned into blocks of ticks:
each block is seeded with the totals of all earlier blocks, so it can be computed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicpulse.functions.clock import next_period_number, period_start
from topicpulse.operators.frames import cross_join_dimension, repartition_fixed
from topicpulse.operators.sequences import BLOCK_LENGTH, block_index
from topicpulse.operators.totals import (
    RANK_COLUMNS,
    find_leaders,
    mean_polarity,
    sentiment_totals,
    sum_columns,
)
from topicpulse.storage.workspace import materialize

_SUM_COLUMNS = ("polarity_sum", "post_count")


class Timeline:
    """Cumulative totals per row of `series` at every multiple of `seconds` that the posts span.

    The columns of `series`, such as the topic, are the grouping keys. A post is included from the
    first tick strictly after its `ts`, regardless of when it arrived.
    """

    def __init__(self, scored: DataFrame, series: DataFrame, seconds: int):
        self._lines = series
        self._keys = series.columns
        self._seconds = seconds
        tick = next_period_number(F.col("ts"), seconds).alias("tick")
        tick_totals = materialize(
            sentiment_totals(scored, *self._keys, tick).drop("sentiment")
        )
        self._steps = tick_totals.withColumn("block", block_index(F.col("tick")))
        tick_bounds = tick_totals.agg(F.min("tick"), F.max("tick")).first()
        self._first, self._last = (F.lit(bound).cast("bigint") for bound in tick_bounds)

    def at_every_tick(self) -> DataFrame:
        """Return one row per series and `tick`, with cumulative `post_count` and `sentiment`."""
        running_totals = self._running(
            self._steps.join(self._lines, self._keys, "left_semi")
        )
        block_start = F.col("block") * BLOCK_LENGTH
        start = F.greatest("tick", block_start, self._first)
        stop = F.least(
            F.lead("tick").over(self._in_block()) - 1,
            block_start + (BLOCK_LENGTH - 1),
            self._last,
        )
        return (
            running_totals.withColumns({"start": start, "stop": stop})
            .where(F.col("start") <= F.col("stop"))
            .withColumn("tick", F.explode(F.sequence("start", "stop")))
            .select(self._instant(), *self._keys, "post_count", "sentiment")
        )

    def leader_changes(self, topics: DataFrame) -> DataFrame:
        """Return the ticks where a region's leader code changes. The keys must be region and topic.

        The leader can only change when the region has new posts, so only those ticks are
        evaluated.
        """
        tick_totals = self._steps.join(self._lines, self._keys, "left_semi")
        is_source_topic = F.col("topic") == F.col("source")
        dense_totals = (
            cross_join_dimension(
                tick_totals.withColumnRenamed("topic", "source"), topics.select("topic")
            )
            .withColumns(
                {
                    name: F.when(is_source_topic, F.col(name)).otherwise(0)
                    for name in _SUM_COLUMNS
                }
            )
            .drop("source")
        )
        block_window = Window.partitionBy("region", "block").orderBy("tick")
        means = self._running(dense_totals, "region").join(
            topics.select(*RANK_COLUMNS), "topic"
        )
        return (
            find_leaders(means, "region", "block", "tick")
            .withColumn("previous_code", F.lag("leader_code").over(block_window))
            .where(F.col("previous_code") != F.col("leader_code"))
            .select("region", self._instant(), "previous_code", "leader_code", "leader")
        )

    def _running(self, tick_totals: DataFrame, *partition_cols: str) -> DataFrame:
        """Compute running totals at each row of `tick_totals` and at the tick before each block."""
        seeded = repartition_fixed(
            tick_totals.unionByName(self._openings()),
            *(partition_cols or self._keys),
            "block",
        )
        running_sums = {
            name: F.sum(name).over(self._in_block()) for name in _SUM_COLUMNS
        }
        return seeded.withColumns(running_sums).withColumn("sentiment", mean_polarity())

    def _openings(self) -> DataFrame:
        blocks = F.explode(
            F.sequence(block_index(self._first), block_index(self._last))
        )
        block_totals = self._steps.groupBy(*self._keys, "block").agg(
            *sum_columns(*_SUM_COLUMNS)
        )
        series_window = Window.partitionBy(*self._keys).orderBy("block")
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self._lines.withColumn("block", blocks)
            .join(block_totals, [*self._keys, "block"], "left")
            .withColumns(
                {
                    name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                    for name in _SUM_COLUMNS
                }
            )
            .withColumn("tick", F.col("block") * BLOCK_LENGTH - 1)
        )

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "block").orderBy("tick")

    def _instant(self) -> Column:
        return period_start(F.col("tick"), self._seconds).alias("tick")
