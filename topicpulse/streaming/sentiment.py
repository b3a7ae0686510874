"""Streaming sentiment jobs that store, display and publish all-time means after every batch."""

from __future__ import annotations

import threading
import time
from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicpulse.operators import relay
from topicpulse.operators.frames import DIMENSION_LIMIT
from topicpulse.operators.totals import (
    ALL,
    TOTAL_COLUMNS,
    merge_totals,
    sentiment_totals,
)
from topicpulse.rules import Rules
from topicpulse.streaming.job import RunConfig, SnapshotJob
from topicpulse.streaming.layouts import NationalLayout, RegionalLayout
from topicpulse.streaming.transports import Payload, Transport


@dataclass(frozen=True)
class SnapshotSinks:
    """Sinks that receive a snapshot after it is stored.

    `transport` receives it as one payload. `view` names a temporary view `(topic, sentiment)` of
    the keys that have posts, and `show` prints those means in key order.
    """

    transport: Transport | None = None
    view: str | None = "topics"
    show: bool = True


class PublishingJob(SnapshotJob):
    """Stores each batch's snapshot in its `layout`, then publishes it to the `SnapshotSinks`."""

    layout: type[NationalLayout | RegionalLayout]

    def __init__(
        self, rules: Rules, run: RunConfig, sinks: SnapshotSinks = SnapshotSinks()
    ):
        super().__init__(rules, run)
        self._outlets = sinks
        self._layout = self.layout(rules.tables)
        self._snapshots = self._versioned(self.layout.name, self.layout.schema)
        self._sending = threading.Lock()
        self._last_sent: Payload | None = None
        self._last_sent_at = time.monotonic()

    def result(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if none exists yet."""
        return self._snapshots.latest()

    def republish(self, idle_seconds: float = 0) -> None:
        """Resend the latest snapshot, unless one was sent within the last `idle_seconds`.

        Spark runs no batch while the feed is idle, so without this a dashboard that was reloaded
        would stay blank until the next post.
        """
        with self._sending:
            if (
                self._outlets.transport
                and time.monotonic() - self._last_sent_at >= idle_seconds
            ):
                if payload := self._last_sent or self._stored_payload():
                    self._send(payload)

    @abstractmethod
    def _scored(self, source: DataFrame) -> DataFrame:
        """Return the rows of `source` to aggregate, with their grouping keys and `polarity`."""

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        # Register the view now so it is available after a restart, before the next post arrives.
        self._expose(self._layout.means(self.result()))
        return super()._writer(source)

    def _totals(self, source: DataFrame) -> DataFrame:
        return sentiment_totals(self._scored(source), *self.layout.keys)

    def _output(self, totals: DataFrame, batch_id: int) -> None:
        # A snapshot must fit in one message. Collect it to the driver to compute it once for all sinks.
        snapshot = self.spark.createDataFrame(
            self._layout.fill(totals).toArrow()
        ).coalesce(1)
        self._snapshots.write(snapshot, batch_id)
        means = self._layout.means(snapshot)
        self._expose(means)
        if self._outlets.show:
            means.orderBy("topic").show(DIMENSION_LIMIT, truncate=False)
        if self._outlets.transport:
            with self._sending:
                self._send(self._payload(snapshot, batch_id))

    def _payload(self, snapshot: DataFrame, batch_id: int) -> Payload:
        return Payload(batch_id, self.layout.content_type, self._layout.body(snapshot))

    def _stored_payload(self) -> Payload | None:
        batch_id = self._snapshots.latest_version()
        return (
            None
            if batch_id is None
            else self._payload(self._snapshots.read(batch_id), batch_id)
        )

    def _send(self, payload: Payload) -> None:
        self._last_sent, self._last_sent_at = payload, time.monotonic()
        with self._tolerating_errors(payload.batch_id):
            self._outlets.transport(payload)

    def _expose(self, means: DataFrame) -> None:
        if self._outlets.view:
            means.createOrReplaceTempView(self._outlets.view)


class NationalPostsJob(PublishingJob):
    """Aggregates a stream of decoded posts by topic and publishes the totals as form data."""

    layout = NationalLayout

    def _scored(self, source: DataFrame) -> DataFrame:
        return self.rules.score(source)


class NationalLinesJob(PublishingJob):
    """Aggregates the national relay's lines by topic and publishes the totals as form data."""

    layout = NationalLayout

    def _scored(self, source: DataFrame) -> DataFrame:
        return relay.score_lines(source, self.rules)


class NationalFeedJob(PublishingJob):
    """Combines the national relay and job, from raw feed messages to published form data."""

    layout = NationalLayout

    def _scored(self, source: DataFrame) -> DataFrame:
        return self.rules.score(relay.national_posts(source, self.rules))


class RegionalPostsJob(PublishingJob):
    """Aggregates a stream of decoded posts by region and topic and publishes the totals as JSON."""

    layout = RegionalLayout

    def _scored(self, source: DataFrame) -> DataFrame:
        return self.rules.score(self.rules.located(source))


class RegionalLinesJob(PublishingJob):
    """Aggregates the regional relay's tagged lines by region and topic and publishes JSON totals."""

    layout = RegionalLayout

    def _scored(self, source: DataFrame) -> DataFrame:
        return relay.score_tagged_lines(source, self.rules)


class RegionalFeedJob(PublishingJob):
    """Combines the regional relay and job.

    The region stays in its own column, so brackets in the text cannot break region tag parsing.
    """

    layout = RegionalLayout

    def _scored(self, source: DataFrame) -> DataFrame:
        return self.rules.score(relay.regional_posts(source, self.rules))


class CombinedSentimentJob(SnapshotJob):
    """Produces the national and regional snapshots from one stream of posts.

    One query maintains totals per topic and region, with a null region for unlocated posts, and
    both snapshots are derived from them. Each post is therefore read and scored once, both
    snapshots always reflect the same batch, and they resume from one checkpoint without contention.
    """

    def __init__(self, rules: Rules, run: RunConfig):
        super().__init__(rules, run)
        self._topics = NationalLayout(rules.tables)
        self._grid = RegionalLayout(rules.tables)
        self._national = self._versioned(NationalLayout.name, NationalLayout.schema)
        self._regional = self._versioned(RegionalLayout.name, RegionalLayout.schema)

    def result(self) -> DataFrame:
        """Return the union of both snapshots, with the national rows under region `ALL`."""
        batch_id = self._regional.latest_version()
        regional = self._regional.read(batch_id).select(
            "region", "topic", *TOTAL_COLUMNS
        )
        return regional.union(
            self._national.read(batch_id).select(F.lit(ALL), "topic", *TOTAL_COLUMNS)
        )

    def _totals(self, source: DataFrame) -> DataFrame:
        return sentiment_totals(
            self.rules.with_region(self.rules.score(source)), "region", "topic"
        )

    def _output(self, totals: DataFrame, batch_id: int) -> None:
        self._national.write(self._topics.fill(merge_totals(totals, "topic")), batch_id)
        self._regional.write(self._grid.fill(totals), batch_id)
