"""Leader selection for the regional map: the topic with the highest sentiment, if positive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_LEADER_CODE = 3


def leader_sort_key(sentiment: Column, topic: Column) -> Column:
    """Build a sort key whose minimum identifies the topic with the highest sentiment.

    `topic` is a struct with `topic`, `tie_rank` and `leader_code`. Ties are broken by tie rank,
    then by topic name, both ascending.
    """
    return F.struct(
        (F.lit(0.0) - sentiment).alias("deficit"),
        topic.tie_rank.alias("tie_rank"),
        topic.topic.alias("topic"),
        topic.leader_code.alias("leader_code"),
    )


def leader_columns(min_sort_key: Column) -> list[Column]:
    """Derive `leader` and `leader_code` from the minimum sort key, which may be null."""
    has_leader = min_sort_key.deficit < 0
    return [
        F.when(has_leader, min_sort_key.topic).alias("leader"),
        F.when(has_leader, min_sort_key.leader_code)
        .otherwise(NO_LEADER_CODE)
        .alias("leader_code"),
    ]
