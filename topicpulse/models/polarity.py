"""Training of a post polarity classifier and per-word valences from manually labelled posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import long_tokens
from topicpulse.functions.valence import (
    ENGLISH_NEGATORS,
    POLARITIES,
    WORD,
    ValenceRules,
)
from topicpulse.models.bayes import NaiveBayes, explode_features
from topicpulse.operators.deliveries import deduplicate_text_posts
from topicpulse.operators.topics import with_tokens
from topicpulse.rules import Rules
from topicpulse.storage.workspace import materialize

_NEGATION_WINDOW = 3
# Prefixes for negated words and for words that precede a contrast word.
_NEGATED, _CONCEDED = "~", "<"

_MAX_VALENCE = 4.0
# Pseudocount of neutral posts per word, which shrinks the valence of rare words towards 0.
_VALENCE_SMOOTHING = 5.0


def _with_context_prefixes(posts: DataFrame) -> DataFrame:
    """Add `words`, derived from `tokens`, and a parallel `marked` array with context prefixes."""
    contrast_pos = F.col("_contrast")

    def add_prefixes(word: Column, index: Column) -> Column:
        start = F.greatest(index - _NEGATION_WINDOW, F.lit(0))
        negation_flags = F.slice("_negations", start + 1, index - start)
        is_negated = F.size(F.array_remove(negation_flags, False)) % 2 == 1
        precedes_contrast = (contrast_pos > 0) & (index + 1 < contrast_pos)
        return F.concat_ws(
            "", F.when(is_negated, _NEGATED), F.when(precedes_contrast, _CONCEDED), word
        )

    context_cols = {
        "_negations": F.transform("words", lambda word: word.isin(ENGLISH_NEGATORS)),
        "_contrast": F.array_position("words", ValenceRules.contrast_word),
    }
    has_context = F.array_contains("_negations", True) | (contrast_pos > 0)
    prefixed_words = F.when(has_context, F.transform("words", add_prefixes)).otherwise(
        F.col("words")
    )
    return (
        posts.withColumn("words", long_tokens(F.col("tokens")))
        .withColumns(context_cols)
        .withColumn("marked", prefixed_words)
        .drop(*context_cols)
    )


def _extract_features(posts: DataFrame) -> DataFrame:
    return explode_features(_with_context_prefixes(with_tokens(posts)), F.col("marked"))


def prepare_model_posts(posts: DataFrame, labels: DataFrame, rules: Rules) -> DataFrame:
    """Return deduplicated target-language posts with `text` and any `label` and `held_out` values."""
    return materialize(
        deduplicate_text_posts(posts, rules.in_language()).join(
            labels, "post_id", "left"
        )
    )


def train_polarity(prepared_posts: DataFrame) -> NaiveBayes:
    """Train on non-held-out rows of `prepare_model_posts` to predict `label` from `text` alone."""
    training_posts = prepared_posts.where(
        ~F.col("held_out") & F.col("label").isin(*POLARITIES)
    )
    return NaiveBayes.train(_extract_features(training_posts), "label")


def predict_polarity(posts: DataFrame, model: NaiveBayes, *key_cols: str) -> DataFrame:
    """Return the `predicted` polarity of each post's `text`, or 0 if the model is empty."""
    predictions = model.predict(_extract_features(posts), *key_cols)
    return predictions.select(
        *key_cols, F.coalesce("prediction", F.lit(0)).alias("predicted")
    )


def learn_valences(labelled_posts: DataFrame, min_posts: int = 10) -> DataFrame:
    """Estimate a `learned_valence` in [-4, 4] for each word in at least `min_posts` training posts.

    The valence is the mean label of the posts containing the word, with the label inverted where
    the word is negated, shrunk towards 0 and scaled. Posts where the word only precedes a 'but'
    are weak evidence, so they contribute only to `post_count`.
    """
    prefixed_word = F.col("marked")
    direction = (
        F.when(prefixed_word.contains(_CONCEDED), 0)
        .when(prefixed_word.startswith(_NEGATED), -1)
        .otherwise(1)
    )
    token_directions = (
        _with_context_prefixes(labelled_posts.where(~F.col("held_out")))
        .select("post_id", "label", F.inline(F.arrays_zip("words", "marked")))
        .groupBy("post_id", "label", F.col("words").alias("token"))
        .agg(F.signum(F.sum(direction)).alias("direction"))
    )
    smoothed_count = F.sum(F.abs("direction")) + _VALENCE_SMOOTHING
    valence = _MAX_VALENCE * F.sum(F.col("direction") * F.col("label")) / smoothed_count
    return (
        token_directions.groupBy("token")
        .agg(F.count("*").alias("post_count"), valence.alias("learned_valence"))
        .where(F.col("post_count") >= min_posts)
    )


def join_known_valences(learned_valences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Left join the learned valences to the lexicon on `token` to add `known_valence`."""
    known_valences = lexicon.where(F.col("kind") == WORD).withColumnRenamed(
        "valence", "known_valence"
    )
    return learned_valences.join(known_valences, "token", "left").select(
        "token", "post_count", "known_valence", "learned_valence"
    )
