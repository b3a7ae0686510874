"""Author metrics: PageRank influence and transitions between favourite topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.clock import utc_date
from topicpulse.operators.deliveries import deduplicate_posts
from topicpulse.operators.frames import inline_dimension
from topicpulse.operators.pagerank import compute_unnormalized_pagerank
from topicpulse.operators.skew import SkewedLookup
from topicpulse.operators.totals import RANK_COLUMNS, find_leaders, sentiment_totals
from topicpulse.rules import Rules
from topicpulse.storage.workspace import materialize

NO_FAVOURITE = "NONE"


def compute_influence(
    posts: DataFrame, rules: Rules, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each author's PageRank over replies and reposts, and the sentiment of their posts.

    Each deduplicated post adds an edge from its author to its parent's author, excluding
    self-loops. `response_count` is the author's weighted in-degree. `influence` is normalized to
    a mean of 1, and each value has a relative error of at most `tolerance`.
    """
    deduplicated = deduplicate_posts(
        rules.score_keeping_all(posts), "author_id", "parent_id", "polarity"
    )
    posts_with_author = materialize(deduplicated.where(F.col("author_id").isNotNull()))
    edges = materialize(_build_author_edges(posts_with_author))
    incoming = edges.select(
        F.col("target").alias("author_id"), F.col("links").alias("responses")
    )
    authors = (
        posts_with_author.unionByName(incoming, allowMissingColumns=True)
        .unionByName(
            compute_unnormalized_pagerank(edges, damping, tolerance),
            allowMissingColumns=True,
        )
        .groupBy("author_id")
        .agg(
            F.coalesce(F.sum("responses"), F.lit(0)).alias("response_count"),
            F.coalesce(F.sum("total"), F.lit(1.0)).alias("influence"),
            F.count("polarity").alias("scored_count"),
            F.avg("polarity").alias("sentiment"),
        )
    )
    authors = materialize(authors)
    mean_influence = authors.agg(F.avg("influence")).first()[0] or 1.0
    return authors.withColumn("influence", F.col("influence") / mean_influence)


def _build_author_edges(posts: DataFrame) -> DataFrame:
    """Build edges from `author_id` to `target`, weighted by response count (`links`)."""
    responses = posts.where(F.col("parent_id").isNotNull()).select(
        "author_id", "parent_id"
    )
    parents = posts.select(
        F.col("post_id").alias("parent_id"), F.col("author_id").alias("target")
    )
    referenced_parents = materialize(
        responses.groupBy("parent_id").count().join(parents, "parent_id")
    )
    return (
        SkewedLookup(referenced_parents, "parent_id", "count")
        .join(responses)
        .where(F.col("author_id") != F.col("target"))
        .groupBy("author_id", "target")
        .agg(F.count("*").alias("links"))
    )


def count_topic_switches(posts: DataFrame, rules: Rules) -> DataFrame:
    """Count authors per UTC date and favourite-topic transition, including unchanged favourites.

    An author's favourite on a date is the leading topic among their posts of that date, or
    `NO_FAVOURITE`. It is compared with their previous active date. `share` is the fraction of that
    date's authors with the same `from_topic` who made the transition. Posts are pre-aggregated so
    that the window holds one row per author and date, regardless of post volume.
    """
    deduplicated = deduplicate_posts(
        rules.score_keeping_all(posts), "author_id", "ts", "topic", "polarity"
    )
    eligible = deduplicated.where(
        F.col("author_id").isNotNull() & F.col("topic").isNotNull()
    )
    daily_totals = sentiment_totals(
        eligible, "author_id", utc_date(F.col("ts")).alias("post_date"), "topic"
    )
    ranks = F.broadcast(inline_dimension(rules.tables.topic_dim.select(*RANK_COLUMNS)))
    from_topic_window = Window.partitionBy("post_date", "from_topic")
    return (
        find_leaders(daily_totals.join(ranks, "topic"), "author_id", "post_date")
        .withColumn("to_topic", F.coalesce("leader", F.lit(NO_FAVOURITE)))
        .withColumn(
            "from_topic",
            F.lag("to_topic").over(
                Window.partitionBy("author_id").orderBy("post_date")
            ),
        )
        .where(F.col("from_topic").isNotNull())
        .groupBy("post_date", "from_topic", "to_topic")
        .agg(F.count("*").alias("author_count"))
        .withColumn(
            "share",
            F.col("author_count") / F.sum("author_count").over(from_topic_window),
        )
    )
