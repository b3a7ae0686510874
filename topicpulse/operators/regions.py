"""Resolve the free-text location in an author's profile to a region."""

from __future__ import annotations

import operator
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import folded_words, normalize_location, split_words
from topicpulse.operators import lookup
from topicpulse.operators.frames import (
    collect_dimension,
    collect_if_small,
    with_column_no_pushdown,
)
from topicpulse.operators.lookup import Lookup
from topicpulse.operators.phrases import PhraseFinder


class RegionResolver(Protocol):
    """Maps each location to at most one region."""

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add `region` based on `location`, or null if no region matches."""


class LocationPrefilter:
    """Flags a location for lookup if it contains any of the given substrings, even mid-word."""

    def __init__(self, fragments: DataFrame):
        self._table = fragments
        self._few = collect_if_small(fragments, lookup.SCAN_LIMIT)

    def check(self, df: DataFrame) -> DataFrame:
        """Add `normalized` and `gate_open` (whether the prefilter passes) based on `location`."""
        df = with_column_no_pushdown(
            df, "normalized", normalize_location(F.col("location"))
        )
        if self._few is None:
            return self._check_by_lookup(df)
        conditions = map(
            F.col("normalized").contains, (row.fragment for row in self._few)
        )
        return df.withColumn(
            "gate_open", reduce(operator.or_, conditions, F.lit(False))
        )

    def _check_by_lookup(self, df: DataFrame) -> DataFrame:
        """For large fragment tables, look up every substring whose length matches a fragment's."""
        location = F.col("normalized")
        lengths = collect_dimension(self._table.select(F.length("fragment")).distinct())
        substrings = F.transform(
            F.sequence(F.lit(1), F.length(location) + 1),
            lambda start: F.array(
                *(F.substring(location, start, length) for (length,) in lengths)
            ),
        )
        fragment_lookup = Lookup(self._table, F.col("fragment"), "fragment")
        matched = fragment_lookup.all_entries(df, F.flatten(substrings), "gate_open")
        return matched.withColumn("gate_open", F.array_size("gate_open") > 0)


class AliasResolver:
    """Resolves prefiltered locations by whole-word alias; the lowest priority value wins."""

    def __init__(self, aliases: DataFrame, fragments: DataFrame):
        self._aliases = Lookup(aliases, F.col("alias"), "priority", "region")
        self._gate = LocationPrefilter(fragments)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add `normalized`, `gate_open` and `region` based on `location`."""
        words = split_words(F.col("normalized"))
        matched = self._aliases.first_entry(self._gate.check(df), words, "_alias")
        region = F.when(F.col("gate_open"), F.col("_alias.region"))
        return with_column_no_pushdown(matched, "region", region).drop("_alias")

    def with_aliases(self, resolved: DataFrame) -> DataFrame:
        """Add `aliases`: all `(priority, region)` matches in `normalized`, ignoring the prefilter."""
        return self._aliases.all_entries(
            resolved, split_words(F.col("normalized")), "aliases"
        )


class NameResolver:
    """Applies the corrected location rules, which need neither aliases nor a prefilter.

    Accents and punctuation are ignored. A region matches by its full name, by either half of a
    name of the form 'X and Y', or by its code. Two-letter codes are often common words, so they
    match only as the last word. The earliest match wins, with ties broken by the smallest code.
    """

    def __init__(self, regions: DataFrame):
        self._names = PhraseFinder(_build_name_variants(regions))

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add `region` based on `location`."""
        words = F.col("_words")
        tokenized = df.withColumn("_words", folded_words(F.col("location")))
        valid_matches = F.filter(
            "_names", lambda hit: ~hit.phrase.last_only | (hit.start == F.size(words))
        )
        matched = self._names.find(tokenized, words, "_names")
        region = F.array_min(valid_matches).phrase.region
        return with_column_no_pushdown(matched, "region", region).drop(
            "_words", "_names"
        )


def _build_name_variants(regions: DataFrame) -> DataFrame:
    """Return every name variant of each region as `(region, words, last_only)`."""
    name, code = F.col("name"), F.col("code")

    def split_on_conjunction(word: Column, index: Column) -> Column:
        is_split_point = (word == "and") & index.between(1, F.size(name) - 2)
        parts = F.array(F.slice(name, 1, index), F.slice(name, index + 2, F.size(name)))
        return F.when(is_split_point, parts)

    def build_variant(words: Column, last_only: Column) -> Column:
        return F.struct(words.alias("words"), last_only.alias("last_only"))

    names = F.array_prepend(
        F.flatten(F.array_compact(F.transform(name, split_on_conjunction))), name
    )
    variants = F.array_append(
        F.transform(names, lambda words: build_variant(words, F.lit(False))),
        build_variant(code, F.length(F.array_join(code, "")) <= 2),
    )
    return regions.select(
        "region",
        folded_words(F.col("region_name")).alias("name"),
        folded_words(F.col("region")).alias("code"),
    ).select("region", F.inline(variants))


def count_by_location(posts: DataFrame) -> DataFrame:
    """Return the `post_count` per distinct non-null location, so each is resolved only once."""
    posts_with_location = posts.where(F.col("location").isNotNull())
    return posts_with_location.groupBy("location").agg(F.count("*").alias("post_count"))
