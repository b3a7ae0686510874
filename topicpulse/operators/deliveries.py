"""Deduplication of posts that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `post_id`, with the given columns from its earliest delivery.

    Duplicates are aggregated map-side, so a frequently redelivered post does not cause skew.
    Every post is shuffled once, so derive what is needed from the text beforehand where possible.
    Deliveries with the same `received_at` are identical, so ties can be broken arbitrarily.
    """
    earliest_values = [
        F.min_by(column, "received_at").alias(column) for column in columns
    ]
    return posts.groupBy("post_id").agg(*earliest_values)


def deduplicate_text_posts(
    posts: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Like `deduplicate_posts` plus `text`, where the first delivery has text and meets `condition`."""
    masked = posts.withColumn("text", F.when(condition, F.col("text")))
    return deduplicate_posts(masked, "text", *columns).where(F.col("text").isNotNull())
