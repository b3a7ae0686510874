"""Evaluate the scorer against manual labels and tune the polarity thresholds.

Scores have four decimal places, so there are at most 20,001 distinct scores regardless of post
count. Thresholds are evaluated against that histogram rather than against individual posts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.functions.valence import POLARITIES, Thresholds, polarity
from topicpulse.operators.deliveries import deduplicate_posts
from topicpulse.operators.frames import create_literal_df, cross_join_dimension
from topicpulse.operators.topics import with_tokens
from topicpulse.operators.totals import mean_polarity

SWEEP_THRESHOLDS = (0.05, 0.1, 0.2, 0.3, 0.5)
CALIBRATION_THRESHOLDS = tuple(step / 20 for step in range(13))

_THRESHOLD_COLUMNS = ("upper_cut", "lower_cut")


def get_labelled_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return deduplicated posts that have text and a valid `label`, with `tokens` and `held_out`."""
    valid_labels = labels.where(F.col("label").isin(*POLARITIES))
    # If the labels are small enough to broadcast, Spark pushes the semi join below the shuffle.
    matched_posts = deduplicate_posts(posts, "text").join(
        valid_labels, "post_id", "left_semi"
    )
    labelled = matched_posts.join(valid_labels, "post_id")
    return with_tokens(labelled.where(F.col("text").isNotNull()))


def compute_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Return the post count and share of the label for all nine (`label`, `polarity`) pairs."""
    combinations = product(POLARITIES, repeat=2)
    pairs = create_literal_df(
        labelled.sparkSession, combinations, "label int, polarity int"
    )
    counts = labelled.groupBy("label", "polarity").agg(F.count("*").alias("post_count"))
    share = F.try_divide(
        "post_count", F.sum("post_count").over(Window.partitionBy("label"))
    )
    return (
        pairs.join(counts, pairs.columns, "left")
        .fillna(0)
        .withColumn("label_share", share)
    )


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute per-topic metrics for every pair of upper and negated lower values in `thresholds`."""
    histogram = scored.groupBy("topic", "compound").agg(F.count("*").alias("posts"))
    polarity_sum = F.col("positive_count") - F.col("negative_count")
    return (
        cross_join_dimension(
            histogram, _build_threshold_grid(scored.sparkSession, thresholds)
        )
        .groupBy("topic", *_THRESHOLD_COLUMNS)
        .agg(
            _count_posts_where(_predicted_polarity() == 1).alias("positive_count"),
            _count_posts_where(_predicted_polarity() == -1).alias("negative_count"),
            F.sum("posts").alias("post_count"),
        )
        .withColumn("sentiment", mean_polarity(polarity_sum))
    )


def calibrate_thresholds(
    labelled: DataFrame,
    baseline: Thresholds,
    thresholds: Sequence[float] = CALIBRATION_THRESHOLDS,
) -> DataFrame:
    """Return one row: the threshold pair with the best training accuracy and its held-out results.

    Ties go to the pair nearest zero. `default_correct` is the held-out result of `baseline`.
    """
    threshold_grid = _build_threshold_grid(labelled.sparkSession, thresholds)
    histogram = labelled.groupBy("held_out", "label", "compound").agg(
        F.count("*").alias("posts")
    )
    held_out = F.col("held_out")
    label = F.col("label")
    is_correct = _predicted_polarity() == label
    is_baseline_correct = baseline.polarity(F.col("compound")) == label
    trials = cross_join_dimension(histogram, threshold_grid)
    results = trials.groupBy(*_THRESHOLD_COLUMNS).agg(
        _count_posts_where(~held_out).alias("train_count"),
        _count_posts_where(~held_out & is_correct).alias("train_correct"),
        _count_posts_where(held_out).alias("test_count"),
        _count_posts_where(held_out & is_correct).alias("test_correct"),
        _count_posts_where(held_out & is_baseline_correct).alias("default_correct"),
    )
    return (
        threshold_grid.join(results, list(_THRESHOLD_COLUMNS), "left")
        .fillna(0)
        .orderBy(F.desc("train_correct"), F.asc("upper_cut"), F.desc("lower_cut"))
        .limit(1)
    )


def _build_threshold_grid(
    spark: SparkSession, thresholds: Sequence[float]
) -> DataFrame:
    pairs = [(upper, -lower) for upper, lower in product(thresholds, repeat=2)]
    return create_literal_df(
        spark, pairs, "upper_cut decimal(3,2), lower_cut decimal(3,2)"
    )


def _predicted_polarity() -> Column:
    return polarity(
        F.col("compound"),
        *(F.col(column).cast("double") for column in _THRESHOLD_COLUMNS),
    )


def _count_posts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("posts")).otherwise(0))
