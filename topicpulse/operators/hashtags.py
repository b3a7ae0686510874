"""Hashtag analysis: usage, trends and candidates for the keyword list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.clock import HOUR, hour_start
from topicpulse.functions.text import hashtags
from topicpulse.operators.deliveries import deduplicate_posts
from topicpulse.operators.frames import (
    create_literal_df,
    collect_dimension,
    repartition_fixed,
    top_n_per_group,
)
from topicpulse.operators.lookup import Lookup
from topicpulse.operators.skew import SkewedLookup
from topicpulse.operators.topics import KeywordMatcher, with_tokens
from topicpulse.operators.totals import sentiment_totals
from topicpulse.rules import Rules
from topicpulse.storage.workspace import materialize


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct `hashtag` in its `tokens`."""
    return posts.withColumn("hashtag", F.explode(hashtags(F.col("tokens"))))


def explode_non_keyword_hashtags(
    posts: DataFrame, keywords: KeywordMatcher
) -> DataFrame:
    """Like `explode_hashtags`, but exclude hashtags that are keywords."""
    filtered = keywords.drop_keywords(
        posts.withColumn("hashtag", hashtags(F.col("tokens"))), "hashtag"
    )
    return filtered.withColumn("hashtag", F.explode("hashtag"))


def get_top_hashtags(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent hashtags per topic, with the sentiment of the posts that use them."""
    usage = sentiment_totals(explode_hashtags(scored), "topic", "hashtag")
    ranked = top_n_per_group(
        usage, ["topic"], [F.desc("post_count"), F.asc("hashtag")], top_n
    )
    return ranked.select("topic", "hashtag", "place", "post_count", "sentiment")


def find_keyword_candidates(
    posts: DataFrame, rules: Rules, min_support: int = 5, min_purity: float = 0.8
) -> DataFrame:
    """Find hashtags that are strongly associated with one topic but are not yet keywords.

    `support` counts posts with both the hashtag and the topic. `purity` is their share of the
    hashtag's posts with any topic. `gain` counts posts without a topic that the hashtag would match.
    """
    post_hashtags = explode_non_keyword_hashtags(
        rules.with_topic(posts.where(rules.in_language())), rules.keywords
    )
    counts = post_hashtags.groupBy("hashtag", "topic").agg(
        F.count("*").alias("support")
    )
    hashtag_window = Window.partitionBy("hashtag")
    has_topic = F.col("topic").isNotNull()
    assigned_count = F.sum(F.when(has_topic, F.col("support"))).over(hashtag_window)
    return (
        counts.withColumn("purity", F.col("support") / assigned_count)
        .withColumn("gain", F.sum("support").over(hashtag_window) - assigned_count)
        .where(
            has_topic
            & (F.col("support") >= min_support)
            & (F.col("purity") >= min_purity)
        )
    )


def hourly_counts(post_hashtags: DataFrame) -> DataFrame:
    """Aggregate (post, hashtag) rows into an additive `post_count` per `hour_start` and `hashtag`."""
    hour = hour_start(F.col("ts")).alias("hour_start")
    return post_hashtags.groupBy(hour, "hashtag").agg(F.count("*").alias("post_count"))


def rank_trending_hashtags(counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's top hashtags from `hourly_counts` by hour-over-hour increase in posts."""
    hashtag_window = Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour_start"))
    previous_count = F.coalesce(
        F.sum("post_count").over(hashtag_window.rangeBetween(-HOUR, -HOUR)), F.lit(0)
    )
    increase = F.col("post_count") - F.col("previous_count")
    trending = counts.withColumn("previous_count", previous_count).where(increase > 0)
    ranked = top_n_per_group(
        trending, ["hour_start"], [increase.desc(), F.asc("hashtag")], top_n
    )
    return ranked.select(
        "hour_start", "hashtag", "place", "post_count", "previous_count"
    )


def propagate_topics(posts: DataFrame, rules: Rules, iterations: int = 10) -> DataFrame:
    """Run label propagation from keyword hashtags (the seeds) to co-occurring hashtags.

    A seed always has affinity 1 for its topic. In each iteration, every other hashtag takes the
    mean affinity of its neighbours, weighted by the number of posts that they share.

    Hashtag pairs are never enumerated. Within a post, the sum over a hashtag's neighbours is the
    post's total minus the hashtag's own value, so the cost is linear in hashtag occurrences. The
    seeds' contribution to a post is constant, so they are excluded from the iterations.
    """
    seeds = (
        rules.tables.keywords.where(F.col("term").startswith("#"))
        .groupBy(F.col("term").alias("hashtag"))
        .agg(F.min_by("topic", "priority").alias("anchor"))
    )
    topics = sorted(
        topic for (topic,) in collect_dimension(seeds.select("anchor").distinct())
    )
    if not topics:
        return create_literal_df(
            posts.sparkSession, [], "hashtag string, topic string, affinity double"
        )
    affinity_cols = [f"affinity_{index}" for index in range(len(topics))]

    # Cache partitioned by tag set, so iterations with few enough hashtags shuffle only partial sums.
    cooccurrence_sets = materialize(
        _build_cooccurrence_sets(posts, rules, seeds, topics)
    )
    set_members = (
        repartition_fixed(cooccurrence_sets, "tag_set")
        .sortWithinPartitions("tag_set")
        .persist()
    )
    try:
        initial = set_members.withColumns(dict.fromkeys(affinity_cols, F.lit(0.0)))
        affinities = materialize(_average_neighbour_affinities(initial, affinity_cols))
        lookup_size = affinities.count() * len(affinity_cols)
        for _ in range(iterations - 1):
            current = SkewedLookup(affinities, "hashtag", "sets", lookup_size).join(
                set_members
            )
            affinities = materialize(
                _average_neighbour_affinities(current, affinity_cols)
            )
    finally:
        set_members.unpersist()
    topic_affinity = F.explode(
        F.map_from_arrays(F.lit(topics), F.array(*affinity_cols))
    )
    return affinities.select(
        "hashtag", topic_affinity.alias("topic", "affinity")
    ).where("affinity > 0")


def _build_cooccurrence_sets(
    posts: DataFrame, rules: Rules, seeds: DataFrame, topics: list[str]
) -> DataFrame:
    """Return one row per non-keyword hashtag in each distinct set of two or more hashtags.

    `weight` is the set's post count, and `anchored` is its keyword count for each topic.
    """

    def count_keywords(topic: Column) -> Column:
        return F.size(F.filter("entries", lambda entry: entry.anchor == topic))

    masked = posts.withColumn("text", F.when(rules.in_language(), F.col("text")))
    tagged = with_tokens(masked).withColumn(
        "tags", F.sort_array(hashtags(F.col("tokens")))
    )
    tag_sets = (
        deduplicate_posts(tagged, "tags")
        .where(F.array_size("tags") > 1)
        .groupBy("tags")
        .agg(F.count("*").alias("weight"))
    )
    non_keyword_tags = F.zip_with(
        "tags", "entries", lambda tag, entry: F.when(entry.isNull(), tag)
    )
    return (
        Lookup(seeds, F.col("hashtag"), "anchor")
        .entry_per_word(tag_sets, F.col("tags"), "entries")
        .withColumn("tag_set", F.unhex(F.sha1(F.array_join("tags", " "))))
        .withColumn("others", F.array_size("tags") - 1)
        .withColumn("anchored", F.transform(F.lit(topics), count_keywords))
        .withColumn("hashtag", F.explode(F.array_compact(non_keyword_tags)))
        .select("tag_set", "weight", "others", "anchored", "hashtag")
    )


def _average_neighbour_affinities(
    set_members: DataFrame, affinity_cols: list[str]
) -> DataFrame:
    """Run one propagation iteration. `affinity_cols` must be in the same order as `anchored`."""
    weight = F.col("weight")
    tag_set_window = Window.partitionBy("tag_set")
    neighbour_sums = {
        name: F.sum(name).over(tag_set_window) - F.col(name) + F.col("anchored")[index]
        for index, name in enumerate(affinity_cols)
    }
    neighbour_count = F.sum(weight * F.col("others"))
    weighted_means = (
        (F.sum(weight * F.col(name)) / neighbour_count).alias(name)
        for name in affinity_cols
    )
    return (
        set_members.withColumns(neighbour_sums)
        .groupBy("hashtag")
        .agg(F.count("*").alias("sets"), *weighted_means)
    )
