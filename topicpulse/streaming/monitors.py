"""Monitoring jobs keyed by author or hashtag, where key cardinality grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicpulse.operators import bursts, hashtags
from topicpulse.rules import Rules
from topicpulse.streaming.job import RunConfig, IncrementalCountJob


class AuthorBurstsJob(IncrementalCountJob):
    """Detects bursts of posts at most `gap_seconds` apart, per author and topic."""

    schema = (
        "author_id bigint, topic string, span bigint, first_ts timestamp, last_ts timestamp, "
        "post_count bigint, polarity_sum bigint"
    )
    keys = ("author_id", "topic", "span")
    dated_by = "first_ts"

    def __init__(
        self,
        rules: Rules,
        run: RunConfig,
        gap_seconds: int = bursts.DEFAULT_SESSION_GAP_SECONDS,
        min_posts: int = 3,
    ):
        super().__init__(rules, run)
        self._pause = gap_seconds
        self._min_posts = min_posts

    def result(self) -> DataFrame:
        """Return all bursts so far, including open ones. A late post can merge two bursts."""
        return bursts.sessionize_bursts(self._current(), self._pause, self._min_posts)

    def _tallies(self, source: DataFrame) -> DataFrame:
        return bursts.merge_fragments(
            bursts.to_session_fragments(self.rules.score(source)), self._pause
        )


class TrendingHashtagsJob(IncrementalCountJob):
    """Ranks the fastest-growing hashtags per hour in posts about the tracked topics."""

    schema = "hour_start timestamp, hashtag string, post_count bigint"
    keys = ("hour_start", "hashtag")
    dated_by = "hour_start"

    def __init__(self, rules: Rules, run: RunConfig, count: int = 5):
        super().__init__(rules, run)
        self._count = count

    def result(self) -> DataFrame:
        """Return the top trending hashtags for each hour so far."""
        return hashtags.rank_trending_hashtags(self._current(), self._count)

    def _tallies(self, source: DataFrame) -> DataFrame:
        post_hashtags = hashtags.explode_non_keyword_hashtags(
            self.rules.relevant(source), self.rules.keywords
        )
        return hashtags.hourly_counts(post_hashtags)
