"""Language identification using sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are fitted on a bounded
sample: each task runs FTRL on one shard, and the optimiser states are averaged after every epoch.
One fifth of the sample is held out to calibrate the scores with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.arrays import chunk_bounds, iter_chunks
from topicpulse.llm.char_ngrams import (
    FEATURES,
    NGRAM_CHUNK_BYTES,
    Vocabulary,
    count_ngrams,
)
from topicpulse.llm.columns import text_or_empty
from topicpulse.llm.corpus import limit_arrow_batch_size
from topicpulse.llm.ftrl import Ftrl, softmax
from topicpulse.operators.frames import (
    broadcast_if_small,
    collect_dimension,
    top_n_per_group,
)
from topicpulse.storage.workspace import materialize

UNDETERMINED = "und"

_SHARDS = 8
_EXAMPLES_PER_SHARD = 400
_TEMPERATURES = np.geomspace(1 / 32, 32, 101)


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose `weights` have a row per language and a column per feature."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        chunk_logits = [np.zeros((0, len(self.languages)))]
        for bounds in chunk_bounds(texts, NGRAM_CHUNK_BYTES):
            chunk_logits.append(
                self.vocabulary.vectors(texts.slice(*bounds)).dot(self.weights)
            )
        return np.concatenate(chunk_logits)

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred` and `score` for each text."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = softmax(self.logits(texts) / self.temperature)[has_letters]
            label_idx[has_letters] = probabilities.argmax(axis=1)
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame,
    sample_per_language: int = 2000,
    max_weights: int = 1 << 22,
    epochs: int = 2,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier using only the `text` and `lang` columns.

    Training uses up to `sample_per_language` distinct texts per language, sampled by hash and never
    truncated. The vocabulary holds the most frequent n-grams that fit within `max_weights` across
    all languages, which bounds the size of the model sent to each task.

    Rows with a null `lang`, or with text that is null or has no letters, are skipped. If no rows
    remain, the model has no languages and classifies every text as undetermined.
    """
    examples = labelled.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = materialize(_sample_per_language(examples, sample_per_language))
    sample_counts = dict(sorted(collect_dimension(sample.groupBy("lang").count())))
    languages = tuple(sample_counts)
    with limit_arrow_batch_size(labelled.sparkSession):
        vocabulary = _build_vocabulary(examples, max_weights // max(len(languages), 1))
    state = np.zeros((2, vocabulary.column.max() + 1, len(languages)), np.float32)

    is_held_out = F.col("place") % 5 == 0
    num_shards = min(_SHARDS, sum(sample_counts.values()) // _EXAMPLES_PER_SHARD + 1)
    train_set = sample.where(~is_held_out).withColumn(
        "shard", F.pmod("draw", F.lit(num_shards))
    )
    for epoch in range(epochs):
        state = _train_epoch(
            train_set, languages, vocabulary, optimiser, state, epoch, num_shards
        )
    model = LanguageModel(languages, vocabulary, optimiser.weights(state).T.copy())
    return replace(
        model, temperature=_calibrate_temperature(sample.where(is_held_out), model)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and its probability `score`.

    Text that is null, empty or has no letters is labelled `und` with a score of 0. Texts are never
    truncated, and ties go to the first language in code point order. Rows are classified
    independently from their text alone, including duplicate rows and null ids. Empty input produces
    an empty result, and other columns are ignored.
    """
    predictions = documents.select("doc_id", _predict_language(model).alias("verdict"))
    return predictions.select("doc_id", "verdict.*")


def filter_by_predicted_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: any) with a score of at least `min_score`.

    Rows are returned unchanged. A model with no languages cannot make predictions, so it drops only
    texts with no letters.
    """
    if not model.languages:
        return documents.where(text_or_empty().rlike(r"\p{L}"))
    predictions = documents.select(
        F.struct("*").alias("row"), _predict_language(model).alias("verdict")
    )
    is_allowed = F.col("verdict.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (F.col("verdict.score") >= min_score)).select(
        "row.*"
    )


def _predict_language(model: LanguageModel) -> Column:
    def classify(texts: pa.Array) -> pa.Array:
        return model.classify(texts)

    # Mark the UDF nondeterministic so Spark does not duplicate it into each filter on its result.
    classify_udf = F.arrow_udf(
        classify, "lang_pred string, score double"
    ).asNondeterministic()
    return classify_udf(text_or_empty())


def _sample_per_language(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample the texts with the smallest hashes per language, ranked from 1 in `place`."""
    hashed = examples.withColumn("draw", F.xxhash64("lang", "text"))
    sample_keys = top_n_per_group(
        hashed.select("lang", "draw").distinct(), ["lang"], [F.col("draw")], sample_size
    )
    return hashed.join(
        broadcast_if_small(materialize(sample_keys)), ["lang", "draw"]
    ).distinct()


def _build_vocabulary(examples: DataFrame, max_features: int) -> Vocabulary:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for chunk in iter_chunks(batches, NGRAM_CHUNK_BYTES):
            np.add.at(doc_freqs, count_ngrams(chunk["text"]).columns, 1)
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})

    top_features = (
        examples.select("text")
        .mapInArrow(count_doc_freqs, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .orderBy(F.desc("documents"), "feature")
        .limit(min(max_features, FEATURES))
        .toArrow()
    )
    features = top_features["feature"].to_numpy()
    doc_freqs = top_features["documents"].to_numpy()
    feature_to_column = np.zeros(FEATURES, np.intp)
    idf = np.zeros(FEATURES, np.float32)
    feature_to_column[features] = np.arange(len(features))
    # Every text is padded with spaces, so the maximum document frequency is the document count.
    idf[features] = 1 + np.log((1 + doc_freqs.max(initial=0)) / (1 + doc_freqs))
    return Vocabulary(feature_to_column, idf)


def _train_epoch(
    sample: DataFrame,
    languages: tuple[str, ...],
    vocabulary: Vocabulary,
    optimiser: Ftrl,
    state: np.ndarray,
    epoch: int,
    num_shards: int,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        for chunk in iter_chunks(shard.sort_by("turn").to_batches(), NGRAM_CHUNK_BYTES):
            rows, columns, values, row_count = vocabulary.vectors(chunk["text"])
            rows, columns, values = (
                entries[values > 0] for entries in (rows, columns, values)
            )
            bounds = pairwise(np.searchsorted(rows, np.arange(row_count + 1)))
            for (start, end), lang in zip(bounds, chunk["lang"].to_pylist()):
                optimiser.learn(
                    local_state,
                    columns[start:end],
                    values[start:end],
                    languages.index(lang),
                )
        deltas = (local_state - state).ravel()
        changed_idx = np.flatnonzero(deltas)
        return pa.table({"cell": changed_idx, "change": deltas[changed_idx]})

    # Sum in sorted order to make floating-point rounding deterministic across runs.
    total_delta = F.aggregate(
        F.sort_array(F.collect_list("change")), F.lit(0.0), lambda acc, x: acc + x
    )
    deltas = (
        sample.withColumn("turn", F.xxhash64("draw", F.lit(epoch)))
        .groupBy("shard")
        .applyInArrow(train_shard, "cell long, change float")
        .groupBy("cell")
        .agg(total_delta.alias("change"))
        .toArrow()
    )
    averaged_state = state.copy()
    averaged_state.ravel()[deltas["cell"].to_numpy()] += (
        deltas["change"].to_numpy() / num_shards
    )
    return averaged_state


def _calibrate_temperature(held_out: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on `held_out`.

    As in Platt scaling, targets are smoothed to allow for one unseen error. Otherwise, a sample
    with no misclassifications would drive the temperature to zero and every score to one.
    """
    count = held_out.count()
    if count == 0 or len(model.languages) < 2:
        return 1.0
    smoothing = 1 / (count + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = model.logits(batch["text"])
            is_label = (
                batch["lang"].to_numpy(zero_copy_only=False)[:, None] == model.languages
            )
            targets = np.where(
                is_label, 1 - smoothing, smoothing / (len(model.languages) - 1)
            )
            loss = [
                -(targets * np.log(softmax(logits / t) + 1e-300)).sum()
                for t in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    batch_losses = held_out.select("lang", "text").mapInArrow(
        compute_losses, "temperature double, loss double"
    )
    total_losses = batch_losses.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    return total_losses.orderBy("loss", "temperature").first().temperature
