"""Subscription filtering and assignment of a single topic to each post."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import split_words, tokenize, tracking_words
from topicpulse.operators.frames import with_column_no_pushdown
from topicpulse.operators.lookup import Lookup
from topicpulse.operators.phrases import PhraseFinder
from topicpulse.operators.sequences import with_next_row


def with_tokens(posts: DataFrame) -> DataFrame:
    """Tokenize `text` into the `tokens` column used for matching and scoring."""
    return with_column_no_pushdown(posts, "tokens", tokenize(F.col("text")))


class Subscription:
    """The feed's term filter, which runs on raw text and is less strict than keyword matching."""

    def __init__(self, keywords: DataFrame):
        terms = keywords.select(tracking_words(F.col("term")).alias("words"))
        self._terms = Lookup(terms, F.get("words", 0), "words")

    def count_terms(self, posts: DataFrame) -> DataFrame:
        """Add `matched_terms`, the number of terms whose words all appear in `text`, in any order."""
        words = F.col("_words")

        def has_all_words(term: Column) -> Column:
            return F.forall(term.words, lambda word: F.array_contains(words, word))

        with_words = posts.withColumn("_words", tracking_words(F.col("text")))
        candidates = self._terms.all_entries(with_words, words, "_terms")
        match_count = F.coalesce(
            F.array_size(F.filter("_terms", has_all_words)), F.lit(0)
        )
        return candidates.withColumn("matched_terms", match_count).drop(
            "_words", "_terms"
        )

    def keep_tracked(self, posts: DataFrame) -> DataFrame:
        """Keep the posts that match at least one term."""
        return self.count_terms(posts).where(F.col("matched_terms") > 0)


class TopicMatcher(Protocol):
    """Interface for assigning at most one topic to each post."""

    def assign(self, posts: DataFrame) -> DataFrame:
        """Add the best `keyword` match for `tokens` and its `topic`, or nulls if nothing matches."""


class KeywordMatcher:
    """Matches terms exactly as stored against whole tokens; the lowest priority value wins.

    Multi-word terms therefore never match. Use `PhraseMatcher` to match them.
    """

    def __init__(self, keywords: DataFrame):
        self._keywords = Lookup(keywords, F.col("term"), "priority", "term", "topic")

    def assign(self, posts: DataFrame) -> DataFrame:
        """Add the best `keyword` match for `tokens` and its `topic`, or nulls if nothing matches."""
        matched = self._keywords.first_entry(posts, F.col("tokens"), "keyword")
        return matched.withColumn("topic", F.col("keyword.topic"))

    def with_mentions(self, posts: DataFrame) -> DataFrame:
        """Add `mentions`, the distinct `(priority, term, topic)` entries that match `tokens`."""
        return self._keywords.all_entries(posts, F.col("tokens"), "mentions")

    def drop_keywords(self, posts: DataFrame, column: str) -> DataFrame:
        """Remove every word that equals a term from the array in `column`."""
        with_terms = self._keywords.entries_per_word(posts, F.col(column), "_terms")
        non_keywords = F.zip_with(
            column, "_terms", lambda word, terms: F.when(terms.isNull(), word)
        )
        return with_column_no_pushdown(
            with_terms, column, F.array_compact(non_keywords)
        ).drop("_terms")


class PhraseMatcher:
    """Applies the corrected keyword rules: matches phrases and splits concatenated entries."""

    def __init__(self, keywords: DataFrame):
        entries = separate_fused_terms(keywords).withColumn(
            "words", split_words(F.col("term"))
        )
        self._phrases = PhraseFinder(entries)

    def assign(self, posts: DataFrame) -> DataFrame:
        """Add the best `keyword` match for `tokens` and its `topic`, or nulls if nothing matches."""
        with_phrases = self._phrases.find(posts, F.col("tokens"), "keyword")
        matched = with_phrases.withColumn("keyword", F.array_min("keyword.phrase"))
        return matched.withColumn("topic", F.col("keyword.topic"))


def separate_fused_terms(keywords: DataFrame) -> DataFrame:
    """Split each term where a '#' directly follows a letter, which indicates a missing separator.

    The second part belongs to the next group in the list, so it takes the topic of the next entry.
    The resulting entries rank by `(priority, piece)`.
    """
    parts = F.split("term", "(?<=[A-Za-z])(?=#)", 2)
    topic = F.when(F.col("piece") > 0, F.col("next.topic"))
    return (
        with_next_row(keywords, [], "priority", "topic")
        .select("priority", "topic", "next", F.posexplode(parts).alias("piece", "term"))
        .select("priority", "piece", "term", F.coalesce(topic, "topic").alias("topic"))
    )
