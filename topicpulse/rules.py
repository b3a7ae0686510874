"""Per-deployment rules for filtering posts and assigning their topic, region and polarity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.valence import Thresholds
from topicpulse.operators.regions import AliasResolver, NameResolver, RegionResolver
from topicpulse.operators.sentiment import LexiconScorer, Scorer
from topicpulse.operators.topics import (
    KeywordMatcher,
    PhraseMatcher,
    Subscription,
    TopicMatcher,
    with_tokens,
)
from topicpulse.sources.tables import Tables

DEFAULT_LANGUAGES = ("en",)


class Rules:
    """Filters and enriches posts using the lookup tables in `tables`.

    Every transformation is stateless and row-wise, so the same methods work on batch and streaming
    DataFrames. Posts are not deduplicated. Each lookup table is loaded once, on first use.

    `corrected` enables phrase matching for topics, full-name matching for regions and use of the
    trailing tag of relayed lines. `scorer` overrides the default lexicon scorer.
    """

    def __init__(
        self,
        tables: Tables,
        *,
        languages: Sequence[str] = DEFAULT_LANGUAGES,
        thresholds: Thresholds = Thresholds(),
        corrected: bool = False,
        scorer: Scorer | None = None,
    ):
        self.tables = tables
        self.languages = tuple(languages)
        self.thresholds = thresholds
        self.corrected = corrected
        self._scorer = scorer

    @cached_property
    def subscription(self) -> Subscription:
        """The terms that the feed tracks."""
        return Subscription(self.tables.keywords)

    @cached_property
    def keywords(self) -> KeywordMatcher:
        """The topic matcher for the stored keyword list."""
        return KeywordMatcher(self.tables.keywords)

    @cached_property
    def aliases(self) -> AliasResolver:
        """The region alias resolver, which prefilters locations using `region_gate`."""
        return AliasResolver(self.tables.region_aliases, self.tables.region_gate)

    @cached_property
    def lexicon(self) -> LexiconScorer:
        """The scorer for the stored lexicon."""
        return LexiconScorer(self.tables.lexicon)

    @cached_property
    def _topics(self) -> TopicMatcher:
        return PhraseMatcher(self.tables.keywords) if self.corrected else self.keywords

    @cached_property
    def _regions(self) -> RegionResolver:
        return NameResolver(self.tables.region_dim) if self.corrected else self.aliases

    def in_language(self) -> Column:
        """Return a predicate that is true when `lang` exactly matches a configured language."""
        return F.col("lang").isin(*self.languages)

    def with_topic(self, posts: DataFrame) -> DataFrame:
        """Add `tokens` and `topic` from `text`. `topic` is null if no keyword matches."""
        return self._topics.assign(with_tokens(posts))

    def with_region(self, posts: DataFrame) -> DataFrame:
        """Add `region` from `location`. It is null if the location cannot be resolved."""
        return self._regions.resolve(posts)

    def with_polarity(self, posts: DataFrame) -> DataFrame:
        """Add the `compound` score and its `polarity` (1, 0 or -1) from `tokens`."""
        scored = (self._scorer or self.lexicon).score(posts)
        return scored.withColumn(
            "polarity", self.thresholds.polarity(F.col("compound"))
        )

    def on_topic(self, posts: DataFrame) -> DataFrame:
        """Return posts that match a topic, regardless of language."""
        return self.with_topic(posts).where(F.col("topic").isNotNull())

    def located(self, posts: DataFrame) -> DataFrame:
        """Return posts whose location resolves to a region.

        Locations are short and cheap to resolve, so apply this filter before scoring.
        """
        with_location = posts.where(F.col("location").isNotNull())
        return self.with_region(with_location).where(F.col("region").isNotNull())

    def tracked(self, posts: DataFrame) -> DataFrame:
        """Return posts that match the feed subscription by language and tracked term."""
        return self.subscription.keep_tracked(posts.where(self.in_language()))

    def relevant(self, posts: DataFrame) -> DataFrame:
        """Return posts that are in a configured language and match a topic."""
        return self.on_topic(posts.where(self.in_language()))

    def score(self, posts: DataFrame) -> DataFrame:
        """Return the relevant posts with their `topic`, `compound` and `polarity`."""
        return self.with_polarity(self.relevant(posts))

    def score_keeping_all(self, posts: DataFrame) -> DataFrame:
        """Like `score`, but retain irrelevant posts with null `topic` and `polarity`."""
        has_topic = F.col("topic").isNotNull()
        language_masked = posts.withColumn(
            "text", F.when(self.in_language(), F.col("text"))
        )
        matched = self.with_topic(language_masked).withColumn(
            "tokens", F.when(has_topic, F.col("tokens"))
        )
        scored = self.with_polarity(matched).drop("text")
        return scored.withColumn("polarity", F.when(has_topic, F.col("polarity")))
