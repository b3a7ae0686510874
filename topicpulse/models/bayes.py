"""A naive Bayes classifier that trains with one aggregation and predicts with one join.

The model is stored as a table, so it needs no vocabulary limit or feature hashing. Input has one
row per feature, so a large example, such as all of an author's posts, never has to fit in one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators.frames import (
    create_literal_df,
    collect_dimension,
    typed_literal,
)
from topicpulse.operators.skew import SkewedLookup
from topicpulse.storage.workspace import materialize

# Bias feature, added once to every example. Its weights are the class priors.
_BIAS = ""
# Additive smoothing, which avoids zero probabilities for unseen feature-class pairs.
_SMOOTHING = 0.5
# Weights are fixed-point integers, so their sum does not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000


def explode_features(examples: DataFrame, features: Column) -> DataFrame:
    """Explode each example into model input: one row per distinct `feature`, including the bias."""
    return examples.withColumn(
        "feature", F.explode(F.array_union(features, F.array(F.lit(_BIAS))))
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Model tables: `classes` (one `label` per row) and `weights` (per-feature `uses`, `weights`)."""

    classes: DataFrame
    weights: DataFrame

    @classmethod
    def train(cls, features: DataFrame, label_col: str) -> NaiveBayes:
        """Train a model to predict `label_col` from the output of `explode_features`."""
        counts = materialize(
            features.groupBy("feature", F.col(label_col).alias("label")).agg(
                F.count("*").alias("uses")
            )
        )
        class_totals_df = counts.groupBy("label").agg(F.sum("uses").alias("mass"))
        class_totals = sorted(collect_dimension(class_totals_df))
        total_count = sum(count for _, count in class_totals)
        class_shares = typed_literal(
            [count / total_count for _, count in class_totals], "array<double>"
        )
        observed = (
            F.sum((F.col("label") == label).cast("int") * F.col("uses"))
            for label, _ in class_totals
        )
        feature_counts = counts.groupBy("feature").agg(
            F.array(*observed).cast("array<double>").alias("seen"),
            F.sum("uses").alias("uses"),
        )
        expected = F.transform(class_shares, lambda share: share * F.col("uses"))
        with_expected = feature_counts.withColumn("expected", expected)
        weights = with_expected.select("feature", "uses", _log_ratio_weights())
        classes = create_literal_df(
            features.sparkSession, class_totals, class_totals_df.schema
        ).select("label")
        return cls(classes, materialize(weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load a model written by `save`."""
        return cls(
            *(spark.read.parquet(f"{path}/{table}") for table in ("classes", "weights"))
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.weights.write.parquet(f"{path}/weights")
        self.classes.write.parquet(f"{path}/classes")

    def predict(self, features: DataFrame, *key_cols: str) -> DataFrame:
        """Return one row with a `prediction` for each example, as identified by `key_cols`.

        Unknown features are ignored. A model trained on empty input predicts null. The prior
        and the common features are always broadcast, so only rare features are shuffled.
        """
        labels = sorted(label for (label,) in collect_dimension(self.classes))
        label_type = self.classes.schema["label"].dataType
        if not labels:
            null_label = F.lit(None).cast(label_type)
            return (
                features.select(*key_cols)
                .distinct()
                .withColumn("prediction", null_label)
            )
        scores = F.array(
            *(F.sum(F.col("weights")[index]) for index in range(len(labels)))
        )
        best_index = F.array_position("scores", F.array_max("scores")).cast("int")
        prediction = F.element_at(
            typed_literal(labels, f"array<{label_type.simpleString()}>"), best_index
        )
        return (
            SkewedLookup(self.weights, "feature", "uses")
            .join(features.select(*key_cols, "feature"))
            .groupBy(*key_cols)
            .agg(scores.alias("scores"))
            .select(*key_cols, prediction.alias("prediction"))
        )


def _log_ratio_weights() -> Column:
    """Compute a feature's `weights` from its observed (`seen`) and `expected` counts per class.

    Each weight is the log ratio of the two counts. Most words are uninformative, and their combined
    noise would outweigh the few informative ones. James-Stein-style shrinkage counters this, and
    zeroes the weights when the G statistic does not exceed its mean under independence.
    """

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_terms = F.zip_with("seen", "expected", g_term)
    g_statistic = F.aggregate(g_terms, F.lit(0.0), lambda acc, term: acc + term)
    degrees_of_freedom = F.size("seen") - 1
    shrinkage_factor = F.when(
        g_statistic > degrees_of_freedom, 1 - degrees_of_freedom / g_statistic
    ).otherwise(0.0)

    def compute_weight(observed: Column, expected: Column) -> Column:
        shrunk_log_ratio = shrinkage_factor * F.log(
            (observed + _SMOOTHING) / (expected + _SMOOTHING)
        )
        weight = F.when(F.col("feature") == _BIAS, F.log(observed)).otherwise(
            shrunk_log_ratio
        )
        return (weight * _WEIGHT_SCALE).cast("bigint")

    return F.zip_with("seen", "expected", compute_weight).alias("weights")
