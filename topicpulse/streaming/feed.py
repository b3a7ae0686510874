"""Streaming jobs that use the raw feed's receive times or deletion notices as well as its posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicpulse.functions.clock import HOUR, MINUTE, next_period_number, period_number
from topicpulse.operators.frames import collect_dimension, inline_dimension
from topicpulse.operators.publishing import PUBLISH_SECONDS, build_payloads
from topicpulse.operators.relay import score_all_messages
from topicpulse.operators.totals import (
    merge_totals,
    fill_missing_topics,
    mean_polarity,
    sentiment_totals,
    sum_columns,
)
from topicpulse.rules import Rules
from topicpulse.sources.schemas import SCHEMAS
from topicpulse.storage.workspace import materialize
from topicpulse.streaming.charts import ChartTable
from topicpulse.streaming.job import TOTALS_SCHEMA, RunConfig, StreamJob

_METRIC_COLUMNS = ("deleted_count", "polarity_sum", "post_count")
_METRICS_SCHEMA = (
    "topic string, deleted_count bigint, polarity_sum bigint, post_count bigint"
)


class FeedToDashboardsJob(StreamJob):
    """Publishes both snapshots to a log every two seconds, even when idle, and charts that log.

    Event time is driven by the messages' `received_at`. The payload for the end of the current
    interval is published immediately, and updated if the next batch has more data for that
    interval. Late messages are counted from the current interval onward.
    """

    def __init__(self, rules: Rules, run_config: RunConfig):
        super().__init__(rules, run_config)
        self._reported = inline_dimension(rules.tables.topic_dim), inline_dimension(
            rules.tables.region_dim
        )
        key_schema = "slot bigint, region string, topic string"
        self._totals = self._versioned("totals", f"{key_schema}, {TOTALS_SCHEMA}")
        partition_expr = period_number(F.col("received_at"), HOUR)
        self.log = self._partitioned("payloads", SCHEMAS["payloads"], partition_expr)
        self.charts = ChartTable(rules.tables, self._folder("charts").path)

    def result(self) -> DataFrame:
        """Return both dashboards' trend lines, with the publish time of each tick's payload."""
        lines_df = self.charts.lines().withColumnRenamed("received_at", "published_at")
        return lines_df.select(
            "channel", "tick", "region", "topic", "published_at", "sentiment"
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        scored_df = self.rules.with_region(score_all_messages(source, self.rules))
        slot = next_period_number(F.col("received_at"), PUBLISH_SECONDS).alias("slot")
        with_slot_df = scored_df.select(slot, "region", "topic", "polarity")
        return with_slot_df.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        # Excluded messages are aggregated under a null topic, so they still advance event time.
        previous_df = self._totals.latest(before=batch_id)
        slot = F.greatest(
            "slot", F.lit(previous_df.agg(F.max("slot")).first()[0])
        ).alias("slot")
        totals_df = materialize(
            sentiment_totals(messages_df, slot, "region", "topic").union(previous_df)
        )
        first_slot, last_slot = totals_df.agg(F.min("slot"), F.max("slot")).first()
        if last_slot is None:
            return
        updated_hours = self.log.upsert(
            build_payloads(totals_df, *self._reported, last_slot), ["payload_id"]
        )
        is_new = period_number(F.col("received_at"), PUBLISH_SECONDS) >= first_slot
        self.charts.extend(self.log.read(updated_hours).where(is_new))
        current_slot = F.lit(last_slot).cast("bigint").alias("slot")
        self._totals.write(
            merge_totals(totals_df, current_slot, "region", "topic"), batch_id
        )


class PostRetractionJob(StreamJob):
    """Maintains scored posts and their totals, retracting posts that have a deletion notice.

    A post's deliveries and deletion notices are matched in Spark's state store, in any arrival
    order. Posts are partitioned by the time the job first saw them, and each batch rewrites only
    the partitions with changed posts. Only a delivery count is retained for a deleted post.
    """

    state_on_disk = True

    def __init__(
        self, rules: Rules, run_config: RunConfig, part_seconds: int = 10 * MINUTE
    ):
        super().__init__(rules, run_config)
        self._topics = inline_dimension(rules.tables.topic_dim.select("topic"))
        schema = f"post_id bigint, first_seen timestamp, {_METRICS_SCHEMA}"
        partition_expr = period_number(F.col("first_seen"), part_seconds)
        self._posts = self._partitioned("posts", schema, partition_expr)
        self._totals = self._versioned("totals", f"part bigint, {_METRICS_SCHEMA}")

    def posts(self) -> DataFrame:
        """Return non-deleted posts with the `post_count` and `polarity_sum` of their deliveries."""
        return self._posts.read().where(F.col("post_count") > 0).drop("deleted_count")

    def result(self) -> DataFrame:
        """Return each reported topic's `deleted_count` and the totals of its remaining posts."""
        totals_df = fill_missing_topics(
            self._totals.latest().groupBy("topic").agg(*sum_columns(*_METRIC_COLUMNS)),
            self._topics,
        )
        return totals_df.withColumn("sentiment", mean_polarity())

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        is_deletion = F.col("withdrawn_id").isNotNull()
        is_active = (~F.max(is_deletion)).cast("int")

        def build_topic_metrics(topic: str | None) -> Column:
            has_topic = (F.col("topic") == topic).eqNullSafe(True).cast("int")
            return F.struct(
                F.lit(topic).cast("string").alias("topic"),
                (F.sum(has_topic) * (1 - is_active)).alias("deleted_count"),
                (F.sum(has_topic * F.col("polarity")) * is_active).alias(
                    "polarity_sum"
                ),
                (F.sum(has_topic) * is_active).alias("post_count"),
            )

        topics = sorted(row.topic for row in collect_dimension(self._topics)) or [None]
        return (
            score_all_messages(source, self.rules)
            .where(is_deletion | F.col("topic").isNotNull())
            # In a stream this is the batch's checkpointed start time, so it is stable on replay.
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(F.coalesce("withdrawn_id", "post_id").alias("post_id"))
            .agg(
                F.min("seen_at").alias("first_seen"),
                F.array(*map(build_topic_metrics, topics)).alias("figures"),
            )
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        metrics_df = updates_df.select("post_id", "first_seen", F.inline("figures"))
        delivered_df = metrics_df.where(
            F.col("deleted_count") + F.col("post_count") > 0
        )
        partitions = self._posts.upsert(materialize(delivered_df), ["post_id", "topic"])
        recomputed_df = (
            self._posts.read(partitions)
            .groupBy(self._posts.part, "topic")
            .agg(*sum_columns(*_METRIC_COLUMNS))
        )
        unchanged_df = self._totals.latest(before=batch_id).where(
            ~F.col("part").isin(partitions)
        )
        self._totals.write(unchanged_df.union(recomputed_df).coalesce(1), batch_id)
