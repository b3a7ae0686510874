"""Scoring with a Python model in place of the lexicon scorer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.frames import with_column_no_pushdown

TextModel = Callable[[str], float]


class ExternalScorer:
    """A scorer for `Rules` that calls `load_model` once per task and applies the model to each post.

    The model receives cleaned, lowercased text. This is much slower than the lexicon scorer, and
    is intended for deployments that must reproduce another model's scores exactly.
    """

    def __init__(self, load_model: Callable[[], TextModel]):
        def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for texts in batches:
                yield texts.map(model, na_action="ignore").astype("float64")

        self._compound = F.pandas_udf(score_batches, "double")

    def score(self, posts: DataFrame) -> DataFrame:
        """Add a `compound` column with the model's score for `tokens`."""
        return with_column_no_pushdown(
            posts, "compound", self._compound(F.array_join("tokens", " "))
        )


def load_vader() -> TextModel:
    """Load the published VADER model. Every executor needs NLTK and its `vader_lexicon` data."""
    try:
        from nltk.sentiment.vader import SentimentIntensityAnalyzer
    except ImportError as error:
        raise ImportError(
            "the published VADER model needs the optional package nltk"
        ) from error
    analyzer = SentimentIntensityAnalyzer()
    return lambda text: analyzer.polarity_scores(text)["compound"]
