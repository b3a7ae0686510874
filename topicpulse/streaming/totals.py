"""Running totals that are stored but not published: plain, sliding-window, deduplicated, backfilled."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicpulse.operators.totals import (
    TOTAL_COLUMNS,
    merge_totals,
    mean_polarity,
    sentiment_totals,
    sum_columns,
)
from topicpulse.rules import Rules
from topicpulse.storage.versions import VersionedTable
from topicpulse.streaming.job import (
    TOTALS_SCHEMA,
    RunConfig,
    SnapshotJob,
    StreamJob,
    IncrementalCountJob,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class TopicTotalsJob(SnapshotJob):
    """Stores the all-time totals of every topic seen so far, versioned by batch ID."""

    # Retain all versions, since this job exists to record the history.
    default_keep = 0

    def __init__(self, rules: Rules, run: RunConfig):
        super().__init__(rules, run)
        self.snapshots = self._versioned("totals", f"topic string, {TOTALS_SCHEMA}")

    def result(self) -> DataFrame:
        """Return the latest totals. Use `snapshots.history()` to include earlier batches."""
        return self.snapshots.latest()

    def _totals(self, source: DataFrame) -> DataFrame:
        return sentiment_totals(self.rules.score(source), "topic")

    def _output(self, totals: DataFrame, batch_id: int) -> None:
        self.snapshots.write(totals, batch_id)


class SlidingWindowTotalsJob(IncrementalCountJob):
    """Maintains per-topic totals over sliding event-time windows.

    Windows never close, so a late post still updates the windows it falls in. The state grows by
    one row per topic and `slide`, regardless of the number of posts.
    """

    schema = (
        f"window_start timestamp, topic string, window_end timestamp, {TOTALS_SCHEMA}"
    )
    keys = ("window_start", "topic")
    dated_by = "window_start"

    def __init__(
        self,
        rules: Rules,
        run: RunConfig,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(rules, run)
        self._window = F.window("ts", length, slide)

    def result(self) -> DataFrame:
        """Return one row per window and topic that has posts, including open windows."""
        return self._current()

    def _tallies(self, source: DataFrame) -> DataFrame:
        totals = sentiment_totals(self.rules.score(source), self._window, "topic")
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return totals.withColumns(bounds).drop("window")


class DeduplicatedTotalsJob(StreamJob):
    """Maintains per-topic totals, deduplicating redelivered posts however late they arrive.

    This requires one state entry per post, so state is stored in RocksDB rather than on the heap.
    Deduplication uses an aggregation instead of `dropDuplicates`, because only an aggregation
    combines the duplicates of a hot key map-side, before they are shuffled to one task.
    """

    state_on_disk = True

    def __init__(self, rules: Rules, run: RunConfig):
        super().__init__(rules, run)
        self._totals = self._versioned("totals", f"topic string, {TOTALS_SCHEMA}")

    def result(self) -> DataFrame:
        """Return the totals of every topic seen so far."""
        return self._totals.latest()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        # In a stream, current_timestamp() is the batch's logged start time, so it is stable on replay.
        timestamped = self.rules.score(source).withColumn(
            "seen_at", F.current_timestamp()
        )
        seen_posts = timestamped.groupBy("post_id", "topic", "polarity").agg(
            F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
        )
        return seen_posts.writeStream.outputMode("update").foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_posts = batch_df.where(F.col("first_seen") == F.col("last_seen"))
        combined = sentiment_totals(new_posts, "topic").unionByName(
            self._totals.latest(before=batch_id)
        )
        self._totals.write(merge_totals(combined, "topic"), batch_id)


class BackfilledTotalsJob(SnapshotJob):
    """Maintains regional totals backfilled from an archive.

    Posts received before `cutover` are counted by `backfill` and all others by the stream, so the
    two inputs may overlap. The archive's totals are stored outside the streaming state and added
    to each snapshot, so a restart cannot double-count them.
    """

    def __init__(self, rules: Rules, run: RunConfig, cutover: datetime):
        if cutover.tzinfo is None:
            raise ValueError("the cutover needs a time zone")
        super().__init__(rules, run)
        self._cutover = (cutover - _EPOCH) // timedelta(microseconds=1)
        self._is_archived = F.col("received_at") < F.timestamp_micros(
            F.lit(self._cutover)
        )
        schema = f"region string, topic string, backfill_count bigint, {TOTALS_SCHEMA}"
        self._archive = VersionedTable(
            self.spark, f"{run.output}/archive", schema, "cutover"
        )
        self._snapshots = self._versioned("totals", schema)

    def backfill(self, archive: DataFrame) -> None:
        """Aggregate the archived posts and store the totals, unless already backfilled."""
        if not self._is_backfilled():
            totals = self._cell_totals(archive.where(self._is_archived))
            backfill_totals = totals.withColumn("backfill_count", F.col("post_count"))
            self._archive.write(backfill_totals, self._cutover)

    def result(self) -> DataFrame:
        """Return the latest totals, or the backfill totals until the stream has counted a post."""
        version = self._snapshots.latest_version()
        return (
            self._archive.latest() if version is None else self._snapshots.read(version)
        )

    def _is_backfilled(self) -> bool:
        stored_cutover = self._archive.latest_version()
        if stored_cutover not in (None, self._cutover):
            raise ValueError(f"{self.run.output} was backfilled up to another cutover")
        return stored_cutover is not None

    def _cell_totals(self, posts: DataFrame) -> DataFrame:
        return sentiment_totals(
            self.rules.score(self.rules.located(posts)), "region", "topic"
        )

    def _totals(self, source: DataFrame) -> DataFrame:
        if not self._is_backfilled():
            raise RuntimeError("call backfill before starting the stream")
        return self._cell_totals(source.where(~self._is_archived))

    def _output(self, totals: DataFrame, batch_id: int) -> None:
        stream_totals = totals.select(
            "region", "topic", F.lit(0).alias("backfill_count"), *TOTAL_COLUMNS
        )
        combined = (
            self._archive.read(self._cutover)
            .unionByName(stream_totals)
            .groupBy("region", "topic")
            .agg(*sum_columns("backfill_count", "polarity_sum", "post_count"))
        )
        self._snapshots.write(
            combined.withColumn("sentiment", mean_polarity()), batch_id
        )
