"""Resolving replies and reposts to their ancestor posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.deliveries import deduplicate_posts
from topicpulse.operators.forests import find_roots
from topicpulse.operators.skew import join_skewed_references
from topicpulse.rules import Rules
from topicpulse.storage.workspace import materialize


def inherit_ancestor_topics(posts: DataFrame, rules: Rules) -> DataFrame:
    """Return posts with no keyword match, with the topic of their nearest ancestor that has one.

    Ancestors may be in any language. `polarity` is computed from the post's own text.
    """
    can_inherit = (
        rules.in_language() & F.col("topic").isNull() & F.col("parent_id").isNotNull()
    )
    matched = rules.with_topic(posts).withColumn(
        "tokens", F.when(can_inherit, F.col("tokens"))
    )
    scored = rules.with_polarity(matched).withColumn(
        "polarity", F.when(F.col("tokens").isNotNull(), F.col("polarity"))
    )
    nodes = materialize(deduplicate_posts(scored, "parent_id", "topic", "polarity"))
    edges = nodes.where(F.col("topic").isNull() & F.col("parent_id").isNotNull())
    candidates = edges.where(F.col("polarity").isNotNull()).select(
        "post_id", "polarity"
    )
    on_topic = nodes.where(F.col("topic").isNotNull())
    root_topics = on_topic.select(F.col("post_id").alias("root"), "topic")
    return (
        join_skewed_references(
            find_roots(edges, "post_id", "parent_id"), root_topics, "root", "post_id"
        )
        .join(candidates, "post_id")
        .select(
            "post_id", F.col("root").alias("source_id"), "topic", "hops", "polarity"
        )
    )


def summarize_cascades(posts: DataFrame, rules: Rules) -> DataFrame:
    """Compute cascade size, depth and sentiment for each root post with replies or reposts.

    A post whose parent was not captured is treated as the root of its own cascade.
    """
    nodes = materialize(
        deduplicate_posts(rules.score_keeping_all(posts), "parent_id", "polarity")
    )
    captured_ids = nodes.select(F.col("post_id").alias("parent_id"))
    children = nodes.drop("polarity").where(F.col("parent_id").isNotNull())
    edges = materialize(
        join_skewed_references(
            children, captured_ids, "parent_id", "post_id", "left_semi"
        )
    )
    return (
        nodes.join(find_roots(edges, "post_id", "parent_id"), "post_id", "left")
        .groupBy(F.coalesce("root", "post_id").alias("root_id"))
        .agg(
            F.count("*").alias("post_count"),
            F.max("hops").alias("max_depth"),
            F.count("polarity").alias("scored_count"),
            F.coalesce(F.sum("polarity"), F.lit(0)).alias("polarity_sum"),
            F.avg("polarity").alias("sentiment"),
        )
        .where(F.col("post_count") > 1)
    )
