"""Model training and inference on the post archive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from topicpulse.models import placement, polarity, themes
from topicpulse.operators.evaluation import get_labelled_posts
from topicpulse.rules import Rules
from topicpulse.sources.tables import Tables
from topicpulse.storage.workspace import new_run_path

DEFAULT_TRAINING_END = datetime(2024, 5, 15, tzinfo=UTC)


def learned_polarity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a polarity model on manually labelled posts, save it, and apply it to every post."""
    tables = Tables(spark, data_dir)
    prepared_posts = polarity.prepare_model_posts(
        tables.posts, tables.post_labels, Rules(tables)
    )
    model = polarity.train_polarity(prepared_posts)
    model.save(model_dir or new_run_path(spark, "polarity-model"))
    return polarity.predict_polarity(
        prepared_posts, model, "post_id", "label", "held_out"
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word valences from manual labels, including slang missing from the lexicon."""
    tables = Tables(spark, data_dir)
    learned_valences = polarity.learn_valences(
        get_labelled_posts(tables.posts, tables.post_labels)
    )
    return polarity.join_known_valences(learned_valences, tables.lexicon)


def learned_topic(
    spark: SparkSession, data_dir: str, train_before: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Predict a topic for every post, including those with no keyword match."""
    tables = Tables(spark, data_dir)
    return placement.predict_topics(tables.posts, Rules(tables), train_before)


def learned_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a region for every author, including those with an unresolved location."""
    tables = Tables(spark, data_dir)
    return placement.predict_regions(tables.posts, Rules(tables))


def theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the themes in each topic's posts and report their volume and sentiment."""
    tables = Tables(spark, data_dir)
    return themes.discover_themes(tables.posts, Rules(tables))
