"""Match dictionary phrases against consecutive words in each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.frames import with_column_no_pushdown
from topicpulse.operators.lookup import Lookup


class PhraseFinder:
    """Matches phrases from a table whose `words` column holds each phrase's words in order.

    Phrases are indexed by their first word, so a row is only compared with those that can start
    at one of its words. An empty phrase never matches.
    """

    def __init__(self, phrases: DataFrame):
        self._lookup = Lookup(phrases, F.get("words", 0), *phrases.columns)

    def find(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add an array with one `(start, phrase)` per occurrence; `start` is 1-based."""

        def find_matches_at(candidates: Column, index: Column) -> Column:
            def match_phrase(phrase: Column) -> Column:
                start = index + 1
                is_match = F.slice(words, start, F.size(phrase.words)) == phrase.words
                return F.when(
                    is_match, F.struct(start.alias("start"), phrase.alias("phrase"))
                )

            return F.array_compact(F.transform(candidates, match_phrase))

        candidates = self._lookup.entries_per_word(df, words, output_col)
        matches = F.flatten(F.array_compact(F.transform(output_col, find_matches_at)))
        return with_column_no_pushdown(candidates, output_col, matches)
