"""Prediction of post topics and author regions that dictionary lookups cannot resolve."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.models.bayes import NaiveBayes, explode_features
from topicpulse.operators.deliveries import deduplicate_text_posts
from topicpulse.operators.topics import with_tokens
from topicpulse.rules import Rules
from topicpulse.sources.schemas import REPOST
from topicpulse.storage.workspace import materialize


def predict_topics(posts: DataFrame, rules: Rules, train_before: datetime) -> DataFrame:
    """Return a `predicted_topic` per post, training on keyword matches before `train_before`.

    Keywords are excluded from the features to prevent label leakage. The model learns from
    co-occurring words instead, so later posts with a `keyword_topic` form a valid test set.
    """
    posts_with_topic = rules.with_topic(
        deduplicate_text_posts(posts, rules.in_language(), "ts")
    )
    examples = materialize(
        rules.keywords.drop_keywords(posts_with_topic, "tokens").select(
            "post_id",
            F.col("topic").alias("keyword_topic"),
            (F.col("topic").isNotNull() & (F.col("ts") < train_before)).alias(
                "in_training"
            ),
            "tokens",
        )
    )
    features = explode_features(examples, F.col("tokens"))
    return _train_and_predict(features, "post_id", "keyword_topic", "predicted_topic")


def predict_regions(posts: DataFrame, rules: Rules, n_folds: int = 5) -> DataFrame:
    """Return a `predicted_region` per author, training on the words of authors with known regions.

    An author's `known_region` comes from their latest post. One in `n_folds` of these authors is
    held out for testing. Reposts are ignored because someone else wrote them. Each word is counted
    once per author, so prolific authors do not dominate.
    """
    is_eligible = (
        rules.in_language() & (F.col("kind") != REPOST) & F.col("author_id").isNotNull()
    )
    eligible_posts = materialize(
        deduplicate_text_posts(posts, is_eligible, "ts", "author_id", "location")
    )
    latest_location = F.max_by("location", F.struct("ts", "post_id")).alias("location")
    authors = rules.with_region(
        eligible_posts.groupBy("author_id").agg(latest_location)
    ).select(
        "author_id",
        F.col("region").alias("known_region"),
        (F.col("region").isNotNull() & (F.col("author_id") % n_folds != 0)).alias(
            "in_training"
        ),
    )
    author_words = explode_features(
        with_tokens(eligible_posts), F.col("tokens")
    ).select("author_id", "feature")
    features = materialize(
        author_words.distinct().join(materialize(authors), "author_id")
    )
    return _train_and_predict(features, "author_id", "known_region", "predicted_region")


def _train_and_predict(
    features: DataFrame, key_col: str, label_col: str, prediction_col: str
) -> DataFrame:
    model = NaiveBayes.train(features.where("in_training"), label_col)
    predictions = model.predict(features, key_col, label_col, "in_training")
    return predictions.withColumnRenamed("prediction", prediction_col)
