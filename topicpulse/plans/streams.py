"""Streaming and incremental queries, each run until all available input is processed.

Every query runs the production job with new output and checkpoint paths in the shared directory,
and returns the job's stored output.
"""

from __future__ import annotations

from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.batch.daily_totals import DailyTotals, get_arrival_dates
from topicpulse.functions.clock import HOUR, period_number, period_start
from topicpulse.operators.frames import create_literal_df
from topicpulse.operators.relay import filter_by_channel
from topicpulse.operators.totals import TOTAL_COLUMNS
from topicpulse.rules import Rules
from topicpulse.sources.locations import stream_lines
from topicpulse.sources.schemas import NATIONAL, REGIONAL
from topicpulse.sources.tables import Tables
from topicpulse.storage.scored_posts import DEFAULT_TARGET_BYTES, ScoredPostTable
from topicpulse.storage.workspace import new_run_path
from topicpulse.streaming import charts, feed, monitors, relays, sentiment, totals
from topicpulse.streaming.job import RunConfig, StreamJob
from topicpulse.streaming.replay import replaying
from topicpulse.streaming.transports import Payload, log_payload

DEFAULT_STOP = datetime(2024, 5, 14, 12, tzinfo=UTC)
DEFAULT_CUTOVER = datetime(2024, 5, 15, tzinfo=UTC)

_TO_LOG = sentiment.SnapshotSinks(transport=log_payload, show=False)
_TO_LOG_AND_CONSOLE = sentiment.SnapshotSinks(transport=log_payload)


def national_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the raw feed as cleaned text lines."""
    return _run_available_now(
        relays.NationalRelay, Tables(spark, data_dir), "raw_messages"
    )


def regional_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the raw feed as cleaned text lines tagged with the author's region."""
    return _run_available_now(
        relays.RegionalRelay, Tables(spark, data_dir), "raw_messages"
    )


def national_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the national job on the national lines and return the last published snapshot."""
    tables = Tables(spark, data_dir)
    job = sentiment.NationalLinesJob(
        Rules(tables), _create_run(spark), _TO_LOG_AND_CONSOLE
    )
    return job.catch_up(filter_by_channel(tables.stream("post_lines"), NATIONAL))


def regional_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional job on the region-tagged lines and return the last published grid."""
    tables = Tables(spark, data_dir)
    job = sentiment.RegionalLinesJob(
        Rules(tables), _create_run(spark), _TO_LOG_AND_CONSOLE
    )
    grid = job.catch_up(filter_by_channel(tables.stream("post_lines"), REGIONAL))
    return grid.select("region", "topic", *TOTAL_COLUMNS)


def line_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national totals with separate relay and sentiment jobs linked by text files."""
    tables = Tables(spark, data_dir)
    rules = Rules(tables)
    relay = relays.NationalRelay(rules, _create_run(spark))
    relay.catch_up(tables.stream("raw_messages"))
    job = sentiment.NationalLinesJob(rules, _create_run(spark), _TO_LOG)
    return job.catch_up(stream_lines(spark, relay.run.output)).drop("form_field")


def national_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the national pipeline as one job, from raw messages to stored mean sentiment."""
    tables = Tables(spark, data_dir)
    return _run_available_now(
        sentiment.NationalFeedJob, tables, "raw_messages", _TO_LOG
    ).drop("form_field")


def regional_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional pipeline as one job, from raw messages to the grid and leading topics."""
    tables = Tables(spark, data_dir)
    return _run_available_now(
        sentiment.RegionalFeedJob, tables, "raw_messages", _TO_LOG
    ).drop("leader")


def stream_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national running totals from a stream of decoded posts."""
    tables = Tables(spark, data_dir)
    return _run_available_now(
        sentiment.NationalPostsJob, tables, "posts", _TO_LOG
    ).drop("form_field")


def stream_region_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional running totals and leading topics from a stream of decoded posts."""
    return _run_available_now(
        sentiment.RegionalPostsJob, Tables(spark, data_dir), "posts", _TO_LOG
    )


def publish_topic_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form payloads that the national job sends to its transport."""
    return _capture_published_payloads(
        sentiment.NationalPostsJob, Tables(spark, data_dir)
    )


def publish_region_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payloads that the regional job sends to its transport."""
    return _capture_published_payloads(
        sentiment.RegionalPostsJob, Tables(spark, data_dir)
    )


def stream_both_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national and regional snapshots from a single stream."""
    return _run_available_now(
        sentiment.CombinedSentimentJob, Tables(spark, data_dir), "posts"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard's latest valid snapshot after processing the full payload log."""
    return _run_available_now(
        charts.LatestSnapshotsJob, Tables(spark, data_dir), "payloads"
    )


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each dashboard's stored trend lines and leading topics as payloads arrive."""
    return _run_available_now(
        charts.LiveDashboardsJob, Tables(spark, data_dir), "payloads"
    )


def feed_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend lines of both dashboards from the raw feed via a payload log."""
    return _run_available_now(
        feed.FeedToDashboardsJob, Tables(spark, data_dir), "raw_messages"
    )


def stream_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic totals from the raw feed, excluding posts retracted by deletion notices."""
    return _run_available_now(
        feed.PostRetractionJob, Tables(spark, data_dir), "raw_messages"
    )


def compact_scored_posts(
    spark: SparkSession, data_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> DataFrame:
    """Score posts in 12-hour batches, compact the small files, and return statistics per date."""
    tables = Tables(spark, data_dir)
    job = relays.PostScoringJob(Rules(tables), _create_run(spark))
    with replaying(
        tables.posts, period_number(F.col("received_at"), 12 * HOUR)
    ) as replay:
        for slot in replay.instalments or [0]:
            replay.release(slot)
            job.catch_up(replay.stream)
    table = ScoredPostTable(spark, job.run.output)
    files_before = table.files().select(
        "post_date", F.col("file_count").alias("files_before")
    )
    table.compact(target_bytes)
    files_after = table.files().select(
        "post_date", F.col("file_count").alias("files_after")
    )
    daily_stats = (
        table.read()
        .groupBy("post_date")
        .agg(
            F.count("*").alias("post_count"),
            F.count("region").alias("located_count"),
            F.sum("polarity").alias("polarity_sum"),
        )
    )
    return daily_stats.join(files_before, "post_date").join(files_after, "post_date")


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts as they arrive, append them to a table, and return its contents."""
    return _run_available_now(relays.PostScoringJob, Tables(spark, data_dir), "posts")


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per topic over one-hour windows that slide every 15 minutes."""
    return _run_available_now(
        totals.SlidingWindowTotalsJob, Tables(spark, data_dir), "posts"
    )


def stream_distinct_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per topic, deduplicating redelivered posts."""
    return _run_available_now(
        totals.DeduplicatedTotalsJob, Tables(spark, data_dir), "posts"
    )


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of posts per author and topic, and report each burst's sentiment."""
    return _run_available_now(
        monitors.AuthorBurstsJob, Tables(spark, data_dir), "posts"
    )


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-growing hashtags in each hour."""
    return _run_available_now(
        monitors.TrendingHashtagsJob, Tables(spark, data_dir), "posts"
    )


def stream_checkpoint_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP
) -> DataFrame:
    """Compute topic totals across restarts from a checkpoint.

    The job stops at `stop_at`, resumes, and then restarts once more with no new input.
    """
    tables = Tables(spark, data_dir)
    job = totals.TopicTotalsJob(Rules(tables), _create_run(spark))
    with replaying(
        _select_scoring_columns(tables), (F.col("received_at") >= stop_at).cast("int")
    ) as replay:
        replay.release(0)
        totals_at_stop = job.catch_up(replay.stream)
        replay.release(1)
        job.catch_up(replay.stream)
        final_totals = job.catch_up(replay.stream)
    counts_at_stop = totals_at_stop.select(
        "topic", F.col("post_count").alias("count_at_stop")
    )
    return (
        final_totals.join(counts_at_stop, "topic", "left")
        .select("topic", "count_at_stop", *TOTAL_COLUMNS)
        .fillna(0)
    )


def snapshot_sink(
    spark: SparkSession, data_dir: str, slot_seconds: int = 12 * HOUR
) -> DataFrame:
    """Run one micro-batch per arrival-time slot and return the snapshot history."""
    tables = Tables(spark, data_dir)
    job = totals.TopicTotalsJob(Rules(tables), _create_run(spark))
    with replaying(
        _select_scoring_columns(tables),
        period_number(F.col("received_at"), slot_seconds),
    ) as replay:
        for slot in replay.instalments:
            replay.release(slot)
            job.catch_up(replay.stream)
    batch_slots = create_literal_df(
        spark, enumerate(replay.instalments), "batch_id bigint, slot bigint"
    )
    slot_start = period_start(F.col("slot"), slot_seconds).alias("slot_start")
    history = job.snapshots.history().join(batch_slots, "batch_id")
    return history.select(slot_start, "topic", "batch_id", *TOTAL_COLUMNS)


def backfill_then_stream(
    spark: SparkSession, data_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Backfill regional totals from the archive up to `cutover`, then continue from the stream."""
    tables = Tables(spark, data_dir)
    job = totals.BackfilledTotalsJob(Rules(tables), _create_run(spark), cutover)
    job.backfill(tables.posts)
    return job.catch_up(tables.stream("posts"))


def merge_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each arrival date incrementally, reload the last one, and return the daily totals."""
    tables = Tables(spark, data_dir)
    daily_totals = DailyTotals(Rules(tables), new_run_path(spark, "daily-totals"))
    dates = get_arrival_dates(tables.posts)
    for load_date in dates + dates[-1:]:
        daily_totals.load(tables.posts, load_date)
    return daily_totals.read()


def _create_run(spark: SparkSession) -> RunConfig:
    run_dir = new_run_path(spark, "stream")
    return RunConfig(f"{run_dir}/output", f"{run_dir}/checkpoint")


def _run_available_now(
    job_cls: type[StreamJob], tables: Tables, source_table: str, *job_args: object
) -> DataFrame:
    return job_cls(Rules(tables), _create_run(tables.spark), *job_args).catch_up(
        tables.stream(source_table)
    )


def _capture_published_payloads(
    job_cls: type[sentiment.PublishingJob], tables: Tables
) -> DataFrame:
    payloads: list[Payload] = []
    _run_available_now(
        job_cls,
        tables,
        "posts",
        sentiment.SnapshotSinks(transport=payloads.append, show=False),
    )
    schema = "batch_id bigint, content_type string, body string"
    return create_literal_df(tables.spark, map(astuple, payloads), schema)


def _select_scoring_columns(tables: Tables) -> DataFrame:
    return tables.posts.select("received_at", "lang", "text")
