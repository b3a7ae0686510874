"""Queries that break down overall sentiment by time, region, author and term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.operators import authors, hashtags, insights, threads
from topicpulse.rules import Rules
from topicpulse.sources.tables import Tables


def polarity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative posts by region and topic, with subtotals."""
    return insights.polarity_breakdown(_scored_with_region(Tables(spark, data_dir)))


def regional_national_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of each region, and of posts with no region, to the national mean."""
    return insights.national_gap(_scored_with_region(Tables(spark, data_dir)))


def hourly_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of voice and sentiment over hourly tumbling windows."""
    tables = Tables(spark, data_dir)
    return insights.share_of_voice(_scored(tables), tables.topic_dim)


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour to the previous six to flag shifts that the cumulative mean would hide."""
    return insights.detect_sentiment_shifts(_scored(Tables(spark, data_dir)))


def author_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment with equal weight per author so high-volume accounts cannot dominate."""
    return insights.author_weighted(_scored(Tables(spark, data_dir)))


def original_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate deliveries and reposts on each topic's sentiment."""
    tables = Tables(spark, data_dir)
    return insights.sentiment_by_post_type(tables.posts, Rules(tables))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per topic, with the mean sentiment of their posts."""
    return hashtags.get_top_hashtags(_scored(Tables(spark, data_dir)))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon word's positive and negative score contributions per topic."""
    tables = Tables(spark, data_dir)
    rules = Rules(tables)
    return insights.word_contributions(rules.relevant(tables.posts), rules.lexicon)


def strongest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most positive and ten most negative posts per topic for manual review."""
    tables = Tables(spark, data_dir)
    return insights.top_posts_by_polarity(tables.posts, Rules(tables))


def thread_topic_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign replies and reposts with no keyword the topic of their nearest matched ancestor."""
    tables = Tables(spark, data_dir)
    return threads.inherit_ancestor_topics(tables.posts, Rules(tables))


def cascade_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth and sentiment of each cascade of replies and reposts."""
    tables = Tables(spark, data_dir)
    return threads.summarize_cascades(tables.posts, Rules(tables))


def _scored(tables: Tables) -> DataFrame:
    return Rules(tables).score(tables.posts)


def _scored_with_region(tables: Tables) -> DataFrame:
    rules = Rules(tables)
    return rules.with_region(rules.score(tables.posts))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's sentiment and their influence from replies and reposts received."""
    tables = Tables(spark, data_dir)
    return authors.compute_influence(tables.posts, Rules(tables))


def author_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors per day who kept or changed their preferred topic since they last posted."""
    tables = Tables(spark, data_dir)
    return authors.count_topic_switches(tables.posts, Rules(tables))
