"""Analytical views of scored posts that break down the overall mean sentiment.

Posts are aggregated before any window function runs, so hot topics or authors cannot skew a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.clock import HOUR, hour_start
from topicpulse.operators.deliveries import deduplicate_posts
from topicpulse.operators.frames import (
    broadcast_if_small,
    cross_join_dimension,
    top_n_per_group,
)
from topicpulse.operators.sentiment import LexiconScorer
from topicpulse.operators.totals import (
    ALL,
    mean_polarity,
    polarity_counts,
    region_or_default,
    sentiment_totals,
    sum_columns,
)
from topicpulse.rules import Rules
from topicpulse.sources.schemas import REPOST
from topicpulse.storage.workspace import materialize

_MOMENTS = ("count", "sum", "squares")


def polarity_breakdown(scored_posts: DataFrame) -> DataFrame:
    """Count posts of each polarity per region and topic, with subtotals under `ALL`."""
    positive, neutral, negative = count_cols = (
        "positive_count",
        "neutral_count",
        "negative_count",
    )
    total = F.col(positive) + F.col(neutral) + F.col(negative)
    return (
        polarity_counts(scored_posts, region_or_default(), "topic")
        .cube("region", "topic")
        .agg(*sum_columns(*count_cols))
        .fillna(ALL, ["region", "topic"])
        .withColumn(
            "sentiment", mean_polarity(F.col(positive) - F.col(negative), total)
        )
    )


def share_of_voice(scored_posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Return each reported topic's `share` of posts and its sentiment for every hour with posts."""
    hourly = sentiment_totals(
        scored_posts, hour_start(F.col("ts")).alias("hour_start"), "topic"
    )
    metrics_entry = F.struct("topic", F.struct("post_count", "sentiment"))
    metrics_by_hour = (
        hourly.join(topics, "topic")
        .groupBy("hour_start")
        .agg(
            F.map_from_entries(F.collect_list(metrics_entry)).alias("figures"),
            F.sum("post_count").alias("hour_count"),
        )
    )
    topic_metrics = F.try_element_at("figures", "topic")
    shares = cross_join_dimension(metrics_by_hour, topics.select("topic")).select(
        "hour_start",
        "topic",
        topic_metrics.post_count.alias("post_count"),
        (topic_metrics.post_count / F.col("hour_count")).alias("share"),
        topic_metrics.sentiment.alias("sentiment"),
    )
    return shares.fillna(0)


def national_gap(scored_posts: DataFrame) -> DataFrame:
    """Return the gap to each topic's national sentiment, per region and for unlocated posts."""
    topic_window = Window.partitionBy("topic")
    national_count = F.sum("post_count").over(topic_window)
    national_sentiment = F.sum("polarity_sum").over(topic_window) / national_count
    return sentiment_totals(scored_posts, region_or_default(), "topic").select(
        "region",
        "topic",
        "post_count",
        (F.col("post_count") / national_count).alias("share"),
        "sentiment",
        national_sentiment.alias("national_sentiment"),
        (F.col("sentiment") - national_sentiment).alias("gap"),
    )


def author_weighted(scored_posts: DataFrame) -> DataFrame:
    """Return each topic's sentiment with authors weighted equally, alongside the per-post mean."""
    posts_with_author = scored_posts.where(F.col("author_id").isNotNull())
    author_sentiment = F.col("sentiment")
    total_posts = F.sum("post_count")
    return (
        sentiment_totals(posts_with_author, "topic", "author_id")
        .groupBy("topic")
        .agg(
            F.count("*").alias("author_count"),
            F.count_if(author_sentiment > 0).alias("for_count"),
            F.count_if(author_sentiment < 0).alias("against_count"),
            F.avg(author_sentiment).alias("author_sentiment"),
            (F.sum("polarity_sum") / total_posts).alias("post_sentiment"),
            (F.max("post_count") / total_posts).alias("top_author_share"),
        )
    )


def sentiment_by_post_type(posts: DataFrame, rules: Rules) -> DataFrame:
    """Return each topic's sentiment over all deliveries, original posts and reposts."""
    # Deduplication keeps the first delivery even if it has no topic, so filter only afterwards.
    versions = (
        rules.score_keeping_all(posts)
        .groupBy(
            "post_id", "topic", "polarity", (F.col("kind") == REPOST).alias("is_repost")
        )
        .agg(F.count("*").alias("copies"), F.min("received_at").alias("received_at"))
    )
    is_first = F.col("received_at") == F.min("received_at").over(
        Window.partitionBy("post_id")
    )
    original_polarity = F.when(
        F.col("is_first") & ~F.col("is_repost"), F.col("polarity")
    )
    repost_polarity = F.when(F.col("is_first") & F.col("is_repost"), F.col("polarity"))
    return (
        versions.withColumn("is_first", is_first)
        .where(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(
            F.sum("copies").alias("all_count"),
            (F.sum(F.col("copies") * F.col("polarity")) / F.sum("copies")).alias(
                "all_sentiment"
            ),
            F.count(original_polarity).alias("original_count"),
            F.avg(original_polarity).alias("original_sentiment"),
            F.count(repost_polarity).alias("repost_count"),
            F.avg(repost_polarity).alias("repost_sentiment"),
        )
    )


def word_contributions(relevant_posts: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Sum the positive and negative score contributions per topic and sentiment word."""
    occurrences = (
        scorer.explain(relevant_posts)
        .select("topic", F.inline(F.arrays_zip("words", "entries", "values")))
        .toDF("topic", "token", "entry", "value")
    )
    value, zero = F.col("value"), F.lit(0.0)
    return (
        occurrences.where(value.isNotNull())
        .groupBy("topic", "token")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(F.signum(value) * F.signum("entry.valence") < 0).alias(
                "flipped"
            ),
            F.sum(F.greatest(value, zero)).alias("positive_total"),
            F.sum(F.least(value, zero)).alias("negative_total"),
        )
    )


def top_posts_by_polarity(posts: DataFrame, rules: Rules, count: int = 10) -> DataFrame:
    """Return each topic's most positive and most negative posts, excluding reposts and duplicates.

    Only scores are shuffled and ranked. A second scan fetches the text of the top posts.
    """
    scored_posts = rules.score_keeping_all(
        posts.withColumn("text", F.when(F.col("kind") != REPOST, F.col("text")))
    )
    deduped = deduplicate_posts(scored_posts, "topic", "polarity", "compound").where(
        F.col("polarity") != 0
    )
    order_by = [F.abs("compound").desc(), F.asc("post_id")]
    top_posts = materialize(
        top_n_per_group(deduped, ["topic", "polarity"], order_by, count)
    )
    deliveries = posts.join(
        broadcast_if_small(top_posts.select("post_id")), "post_id", "left_semi"
    )
    return (
        deduplicate_posts(deliveries, "text")
        .join(top_posts, "post_id")
        .select("topic", "polarity", "place", "post_id", "compound", "text")
    )


def detect_sentiment_shifts(
    scored_posts: DataFrame,
    baseline_hours: int = 6,
    min_posts: int = 10,
    z_threshold: float = 2.58,
) -> DataFrame:
    """Flag hours whose topic sentiment differs from the preceding hours, using Welch's test."""
    hourly = scored_posts.groupBy(
        "topic", hour_start(F.col("ts")).alias("hour_start")
    ).agg(
        F.count("*").alias("post_count"),
        F.sum("polarity").alias("post_sum"),
        F.sum(F.abs("polarity")).alias("post_squares"),
    )
    baseline_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * HOUR, -HOUR)
    )
    baseline_cols = {
        f"base_{moment}": F.sum(f"post_{moment}").over(baseline_window)
        for moment in _MOMENTS
    }
    sentiment = mean_polarity("post_sum", "post_count")
    baseline_sentiment = mean_polarity("base_sum", "base_count")
    standard_error = F.sqrt(_variance_of_mean("post") + _variance_of_mean("base"))
    z_score = F.try_divide(sentiment - baseline_sentiment, standard_error)
    return (
        hourly.withColumns(baseline_cols)
        .where((F.col("post_count") >= min_posts) & (F.col("base_count") >= min_posts))
        .select(
            "topic",
            "hour_start",
            "post_count",
            sentiment.alias("sentiment"),
            "base_count",
            baseline_sentiment.alias("base_sentiment"),
            z_score.alias("z_score"),
            F.coalesce(
                F.abs(z_score) > z_threshold, sentiment != baseline_sentiment
            ).alias("alert"),
        )
    )


def _variance_of_mean(prefix: str) -> Column:
    """Return sample variance divided by count. The numerator is exact, so equal values give 0."""
    count, total, sum_squares = (
        F.col(f"{prefix}_{moment}").cast("decimal(18,0)") for moment in _MOMENTS
    )
    n = count.cast("double")
    return F.try_divide(
        (count * sum_squares - total * total).cast("double"), n * n * (n - 1)
    )
