"""Lexicon-based sentiment scoring for posts."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import long_tokens
from topicpulse.functions.valence import ValenceRules
from topicpulse.operators.frames import with_column_no_pushdown
from topicpulse.operators.lookup import Lookup


class Scorer(Protocol):
    """Interface for assigning a sentiment score to each post."""

    def score(self, posts: DataFrame) -> DataFrame:
        """Add `compound`, a score from -1 to 1 computed from `tokens`."""


class LexiconScorer:
    """Sums the valences of a post's opinion words, adjusting for modifiers, negation and contrast.

    The whole text is scored map-side, with no shuffle and no Python UDFs.
    """

    def __init__(self, lexicon: DataFrame, rules: ValenceRules = ValenceRules()):
        self._lexicon = Lookup(lexicon, F.col("token"), "kind", "valence")
        self._rules = rules

    def explain(self, posts: DataFrame) -> DataFrame:
        """Add the intermediate scoring columns computed from `tokens`.

        `words` holds the tokens used for scoring. `entries` and `values` are parallel arrays of each
        word's lexicon entry and context-adjusted valence, or null. `hits` counts non-null values.
        """
        words = F.col("words")
        with_words = posts.withColumn("words", long_tokens(F.col("tokens")))
        return (
            self._lexicon.entry_per_word(with_words, words, "entries")
            .withColumn("_contrast", F.array_position(words, self._rules.contrast_word))
            .withColumn(
                "values", self._rules.values(F.col("entries"), F.col("_contrast"))
            )
            .withColumn("hits", F.array_size(F.array_compact("values")))
            .drop("_contrast")
        )

    def score(self, posts: DataFrame) -> DataFrame:
        """Score `tokens`, adding `hits` and `compound` (-1 to 1, or 0 if there are no hits)."""
        compound = self._rules.compound(F.col("values"))
        scored = with_column_no_pushdown(self.explain(posts), "compound", compound)
        return scored.drop("words", "entries", "values")
