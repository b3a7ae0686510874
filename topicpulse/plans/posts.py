"""Per-stage and end-to-end queries that enrich archived posts with topic, region and polarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions import text
from topicpulse.operators.regions import LocationPrefilter, count_by_location
from topicpulse.operators.topics import with_tokens
from topicpulse.rules import Rules
from topicpulse.sources.tables import Tables


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's cleaned text and the tokens used for matching and scoring."""
    cleaned = Tables(spark, data_dir).posts.withColumn(
        "cleaned", text.clean_text(F.col("text"))
    )
    tokens = text.split_words(F.lower("cleaned"))
    return cleaned.select("post_id", "cleaned", tokens.alias("tokens"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each post."""
    return with_tokens(Tables(spark, data_dir).posts).select("post_id", "tokens")


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose tokens contain a keyword, regardless of language."""
    tables = Tables(spark, data_dir)
    return Rules(tables).on_topic(tables.posts).select("post_id", "received_at", "text")


def assign_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each matching post the topic of its highest-priority keyword."""
    tables = Tables(spark, data_dir)
    matched = Rules(tables).on_topic(tables.posts)
    return matched.select("post_id", "keyword.priority", "keyword.term", "topic")


def assign_topic_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics with corrected rules that match phrases and split concatenated keywords."""
    tables = Tables(spark, data_dir)
    matched = Rules(tables, corrected=True).on_topic(tables.posts)
    return matched.select("post_id", "keyword.term", "topic")


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct profile location for matching."""
    normalized = text.normalize_location(F.col("location")).alias("normalized")
    locations = count_by_location(Tables(spark, data_dir).posts)
    return locations.select("location", normalized, "post_count")


def location_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations that pass the prefilter for the alias lookup."""
    tables = Tables(spark, data_dir)
    locations = LocationPrefilter(tables.region_gate).check(
        count_by_location(tables.posts)
    )
    return locations.where("gate_open").select("location", "normalized", "post_count")


def resolve_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct location to a region using the prefilter and alias lookup."""
    tables = Tables(spark, data_dir)
    resolved = Rules(tables).with_region(count_by_location(tables.posts))
    return resolved.select(
        "location", "normalized", "gate_open", "region", "post_count"
    )


def resolve_region_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct location to a region by matching full region names and codes."""
    tables = Tables(spark, data_dir)
    resolved = Rules(tables, corrected=True).with_region(
        count_by_location(tables.posts)
    )
    return resolved.select("location", "region", "post_count")


def located_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose location resolves to a region."""
    tables = Tables(spark, data_dir)
    return (
        Rules(tables).located(tables.posts).select("post_id", "received_at", "region")
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregation key, such as 'IN_Lanterns', for each relevant post with a region."""
    tables = Tables(spark, data_dir)
    rules = Rules(tables)
    key = text.composite_key(F.col("region"), F.col("topic"))
    return rules.relevant(rules.located(tables.posts)).select(
        "post_id", key.alias("topic_key")
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound score and sentiment word count of each post with non-null text."""
    return _score_all_texts(Tables(spark, data_dir)).select(
        "post_id", "hits", "compound"
    )


def polarity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity (1, 0 or -1) of each post with non-null text."""
    return _score_all_texts(Tables(spark, data_dir)).select(
        "post_id", "compound", "polarity"
    )


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich relevant posts with topic, region, score and polarity as input to all summaries."""
    tables = Tables(spark, data_dir)
    rules = Rules(tables)
    return rules.with_region(rules.score(tables.posts)).select(
        "post_id",
        "ts",
        "received_at",
        "author_id",
        "topic",
        "region",
        "compound",
        "polarity",
    )


def _score_all_texts(tables: Tables) -> DataFrame:
    return Rules(tables).with_polarity(
        with_tokens(tables.posts.where(F.col("text").isNotNull()))
    )
