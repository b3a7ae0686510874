"""Theme discovery by clustering co-occurring terms.

Posts are too short for topic models that treat a document as a mixture of subjects. Instead, words
that frequently co-occur, such as 'rent' and 'housing', are clustered into themes. The number of
themes is determined by the data, and the result is deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import folded_words
from topicpulse.operators.deliveries import deduplicate_posts
from topicpulse.operators.forests import find_roots
from topicpulse.operators.frames import create_literal_df, top_n_per_group
from topicpulse.operators.lookup import Lookup
from topicpulse.operators.skew import SkewedLookup
from topicpulse.operators.totals import sentiment_totals
from topicpulse.rules import Rules
from topicpulse.sources.schemas import REPOST
from topicpulse.sources.tables import Tables
from topicpulse.storage.workspace import materialize

# Token offsets that define a word's co-occurrence window.
_OFFSETS = (-2, -1, 1, 2)
# Words of three or more letters, excluding URL and HTML entity remnants left by text cleaning.
_PLAIN_WORD = r"\A(?!http|(?:amp|apos|hellip|nbsp|quot)\z)[a-z]{3,}\z"


@dataclass(frozen=True)
class ThemeSettings:
    """Thresholds for term selection and clustering."""

    min_uses: int = 5
    # A word is excluded as part of a fixed phrase if it has the same neighbour at the same offset
    # in more than this share of its occurrences or, for a rare word, in all but one of them.
    max_fixedness: float = 0.6
    # Two terms are associated if they co-occur `min_lift` times as often as expected by chance,
    # and in at least `min_share` of each term's occurrences.
    min_lift: float = 8.0
    min_share: float = 0.02
    # Significance level for a cluster's associations, corrected for multiple comparisons.
    significance: float = 0.05
    # Minimum number of terms in a theme, and maximum number listed in its description.
    min_terms: int = 3
    described_by: int = 8


def discover_themes(
    posts: DataFrame, rules: Rules, settings: ThemeSettings = ThemeSettings()
) -> DataFrame:
    """Return the `terms`, post count, share and sentiment for each topic and theme.

    A theme is named after one of its terms. A post counts once for each theme whose terms it
    uses. Reposts and duplicate texts are included in the counts but excluded from clustering.
    """
    deduplicated = deduplicate_posts(
        rules.score_keeping_all(posts), "topic", "polarity", "kind", "tokens"
    )
    scored = materialize(deduplicated.where(F.col("topic").isNotNull()).drop("post_id"))
    originals = scored.where(F.col("kind") != REPOST).select("tokens").distinct()
    members = materialize(cluster_terms(originals, rules.tables, settings))

    with_themes = Lookup(members, F.col("word"), "theme").all_entries(
        scored, F.col("tokens"), "themes"
    )
    # Also count every post under a null theme to get the total for its topic.
    theme = F.explode(
        F.array_append(F.array_distinct("themes.theme"), F.lit(None).cast("string"))
    )
    share = F.col("post_count") / F.max("post_count").over(Window.partitionBy("topic"))
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word"))).word
    descriptions = (
        top_n_per_group(
            members, ["theme"], [F.desc("uses"), F.desc("word")], settings.described_by
        )
        .groupBy("theme")
        .agg(F.array_join(sorted_terms, ", ").alias("terms"))
    )
    return (
        sentiment_totals(with_themes.withColumn("theme", theme), "topic", "theme")
        .withColumn("share", share)
        .join(descriptions, "theme")
        .select("topic", "theme", "terms", "post_count", "share", "sentiment")
    )


def cluster_terms(
    posts: DataFrame, tables: Tables, settings: ThemeSettings
) -> DataFrame:
    """Cluster `tokens` and return each clustered `word` with its `theme` and frequency (`uses`).

    Clustering is agglomerative: every term starts as a singleton, and each cluster merges into the
    larger cluster it is most strongly associated with, until no merges remain. Pooled counts can
    merge clusters whose individual words co-occur too rarely to be significant.
    """
    neighbours = materialize(_count_neighbours(posts))
    token_count = (
        neighbours.where(F.col("offset") == 1).agg(F.sum("meetings")).first()[0]
    )
    members = materialize(
        _terms(neighbours, tables, settings).withColumn("theme", F.col("word"))
    )
    term_count = members.count()
    cluster_mapping = members.select(
        F.col("word").alias("name"), "theme", F.col("uses").alias("size")
    )
    pairs = _aggregate_cooccurrences(
        neighbours.select("word", "neighbour", "meetings"), cluster_mapping
    )
    while not (
        edges := materialize(
            _find_merge_targets(pairs, token_count, term_count, settings)
        )
    ).isEmpty():
        merges = materialize(
            _get_theme_merges(members, find_roots(edges, "theme", "other"))
        )
        reassigned = SkewedLookup(merges, "theme", "own").join(members)
        members = materialize(
            reassigned.select("word", "uses", F.col("root").alias("theme"))
        )
        cluster_mapping = merges.select("theme", "root", "size")
        pairs = _aggregate_cooccurrences(
            pairs.select("theme", "other", "meetings"), cluster_mapping
        )
    large_themes = (
        members.groupBy("theme").count().where(F.col("count") >= settings.min_terms)
    )
    return members.join(large_themes, "theme", "left_semi")


def _get_theme_merges(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each `theme` with its frequency (`own`), merge target (`root`) and merged `size`."""
    themes = members.groupBy("theme").agg(F.sum("uses").alias("own"))
    merges = themes.join(roots, "theme", "left").withColumn(
        "root", F.coalesce("root", "theme")
    )
    return merges.join(merges.groupBy("root").agg(F.sum("own").alias("size")), "root")


def _aggregate_cooccurrences(pairs: DataFrame, cluster_mapping: DataFrame) -> DataFrame:
    """Sum co-occurrence counts per cluster pair, using `cluster_mapping` (name, cluster, size).

    Pairs with an unmapped name are dropped, so the first call removes all stop words.
    """
    pairs = pairs.toDF("one", "two", "meetings")
    pairs = SkewedLookup(
        cluster_mapping.toDF("one", "theme", "size"), "one", "size"
    ).join(pairs)
    other_mapping = cluster_mapping.toDF("two", "other", "other_size")
    pairs = SkewedLookup(other_mapping, "two", "other_size").join(pairs)
    grouped = pairs.groupBy("theme", "size", "other", "other_size")
    return materialize(grouped.agg(F.sum("meetings").alias("meetings")))


def _find_merge_targets(
    pairs: DataFrame, token_count: int, term_count: int, settings: ThemeSettings
) -> DataFrame:
    """For each `theme`, find the larger associated theme (`other`) with the highest lift, if any."""
    observed = F.col("meetings")
    expected = F.col("size") / token_count * F.col("other_size") * len(_OFFSETS)
    # Chernoff bound for a Poisson count: P(count >= observed) <= exp(-chernoff_exponent).
    chernoff_exponent = observed * F.log(observed / expected) - observed + expected
    return (
        pairs.where(F.struct("size", "theme") < F.struct("other_size", "other"))
        .where(observed >= settings.min_lift * expected)
        .where(observed >= settings.min_share * F.col("other_size"))
        .where(
            chernoff_exponent >= math.log(max(term_count, 1) / settings.significance)
        )
        .withColumn("lift", _count_lower_bound(observed) / expected)
        .groupBy("theme")
        .agg(F.max_by("other", F.struct("lift", "other")).alias("other"))
    )


def _count_lower_bound(count: Column) -> Column:
    """Subtract one standard error from a count to limit the effect of noise on rare words."""
    return count - F.sqrt(count)


def _count_neighbours(posts: DataFrame) -> DataFrame:
    """Count co-occurrences by word, `offset` and `neighbour` (null if out of bounds)."""

    def context_window(word: Column, index: Column) -> Column:
        neighbours = F.array(*(F.get("tokens", index + offset) for offset in _OFFSETS))
        return F.struct(word.alias("word"), neighbours.alias("nearby"))

    return (
        posts.select(F.inline(F.transform("tokens", context_window)))
        .select("word", F.posexplode("nearby").alias("place", "neighbour"))
        .groupBy(
            "word", F.lit(list(_OFFSETS))[F.col("place")].alias("offset"), "neighbour"
        )
        .agg(F.count("*").alias("meetings"))
    )


def _terms(neighbours: DataFrame, tables: Tables, settings: ThemeSettings) -> DataFrame:
    """Select terms, excluding fixed phrases, stop words, lexicon words and keyword tokens."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    excluded_words = (
        create_literal_df(
            tables.spark,
            ([word.replace("'", "")] for word in stop_words),
            "word string",
        )
        .union(tables.lexicon.select("token"))
        .union(tables.keywords.select(F.explode(folded_words(F.col("term")))))
    )
    has_neighbour = F.col("neighbour").isNotNull()
    return (
        neighbours.groupBy("word")
        .agg(
            F.sum(F.when(F.col("offset") == 1, F.col("meetings"))).alias("uses"),
            F.max(F.when(has_neighbour, F.col("meetings")).otherwise(0)).alias(
                "fixed_uses"
            ),
        )
        .where(F.col("uses") >= settings.min_uses)
        .where(
            _count_lower_bound(F.col("fixed_uses"))
            <= settings.max_fixedness * F.col("uses")
        )
        .where(F.col("fixed_uses") < F.col("uses") - 1)
        .where(F.col("word").rlike(_PLAIN_WORD))
        .join(excluded_words, "word", "left_anti")
        .select("word", "uses")
    )
