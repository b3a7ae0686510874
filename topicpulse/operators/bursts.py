"""Burst detection: gap-based sessionization of posts by author and topic.

Time is split into buckets as long as the session gap, so all posts in a bucket belong to the same
burst and can be pre-aggregated into one session fragment. Fragments can be merged in any order,
and each author has at most one per topic and bucket, regardless of post volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.clock import MICROS_PER_SECOND, MINUTE, period_number
from topicpulse.operators.totals import sum_columns

DEFAULT_SESSION_GAP_SECONDS = 5 * MINUTE

_SESSION_KEYS = ("author_id", "topic")


def to_session_fragments(scored: DataFrame) -> DataFrame:
    """Convert each post with a known author into a single-post session fragment."""
    return scored.where(F.col("author_id").isNotNull()).select(
        *_SESSION_KEYS,
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("post_count"),
        F.col("polarity").cast("bigint").alias("polarity_sum"),
    )


def merge_fragments(
    fragments: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge fragments by author, topic and `span`, the index of a `gap_seconds` time bucket."""
    return _aggregate_fragments(
        fragments, period_number(F.col("first_ts"), gap_seconds)
    )


def sessionize_bursts(
    fragments: DataFrame,
    gap_seconds: int = DEFAULT_SESSION_GAP_SECONDS,
    min_posts: int = 3,
) -> DataFrame:
    """Sessionize the output of `merge_fragments`, keeping bursts of at least `min_posts` posts."""
    window = Window.partitionBy(*_SESSION_KEYS).orderBy("first_ts")
    idle_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(window)
    )
    sessionized = fragments.withColumn(
        "opens", idle_micros > gap_seconds * MICROS_PER_SECOND
    ).withColumn("burst", F.count_if("opens").over(window))
    return (
        _aggregate_fragments(sessionized, F.col("burst"))
        .drop("span")
        .where(F.col("post_count") >= min_posts)
    )


def _aggregate_fragments(fragments: DataFrame, span: Column) -> DataFrame:
    return fragments.groupBy(*_SESSION_KEYS, span.alias("span")).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *sum_columns("post_count", "polarity_sum"),
    )
