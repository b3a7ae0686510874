"""Dashboard payload consumers that maintain the latest snapshots and incremental charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicpulse.functions.clock import (
    HOUR,
    floor_div,
    next_period_number,
    period_number,
    period_start,
    tick_label,
)
from topicpulse.functions.leaders import leader_columns
from topicpulse.operators.dashboards import (
    DASHBOARD_KEYS,
    best_standing,
    newest,
    refresh_seconds,
)
from topicpulse.operators.frames import to_array_literal, repartition_fixed
from topicpulse.operators.payloads import PayloadDecoder
from topicpulse.operators.sequences import block_index, split_ranges, with_next_row
from topicpulse.operators.totals import RANK_COLUMNS
from topicpulse.rules import Rules
from topicpulse.sources.schemas import REGIONAL, SCHEMAS
from topicpulse.sources.tables import Tables
from topicpulse.storage.partitions import PartitionedTable
from topicpulse.storage.workspace import materialize
from topicpulse.streaming.job import RunConfig, StreamJob

_DASHBOARDS_PER_BUCKET = 4096
_RECENCY_COLUMNS = ("received_at", "payload_id")
_POINT_KEY = (*DASHBOARD_KEYS, "tick")
_POINT_SCHEMA = (
    "dashboard_id bigint, channel string, tick timestamp, payload_id bigint, "
    "received_at timestamp, cells array<struct<region: string, topic: string, sentiment: double>>, "
    "leaders array<struct<region: string, leader: string, leader_code: int>>"
)


class LatestPayloadTable:
    """Stores the latest accepted payload for each dashboard."""

    def __init__(self, tables: Tables, location: str):
        self.decoder = PayloadDecoder(tables.topic_dim, tables.region_dim)
        partition_expr = floor_div(F.col("dashboard_id"), _DASHBOARDS_PER_BUCKET)
        self._table = PartitionedTable(
            tables.spark, location, SCHEMAS["payloads"], partition_expr
        )

    def cells(self) -> DataFrame:
        """Return one row per cell of each dashboard's latest snapshot."""
        cells_df = self.decoder.decode(self._table.read()).select(
            "*", F.inline("cells")
        )
        return cells_df.select(
            *DASHBOARD_KEYS, "region", "topic", "payload_id", "received_at", "sentiment"
        )

    def with_held(self, incoming_df: DataFrame) -> DataFrame:
        """Union the materialized `incoming_df` with the stored payloads of the same dashboards.

        An incoming payload replaces a stored one with the same dashboard and `payload_id`.
        """
        existing_df = self._table.read(self._table.parts_of(incoming_df)).join(
            incoming_df, [*DASHBOARD_KEYS], "semi"
        )
        unmatched_df = existing_df.join(
            incoming_df, [*DASHBOARD_KEYS, "payload_id"], "anti"
        )
        return incoming_df.select(*existing_df.columns).unionByName(unmatched_df)

    def hold(self, candidates_df: DataFrame) -> None:
        """Upsert the latest payload for each dashboard from the output of `with_held`."""
        self._table.upsert(
            materialize(newest(candidates_df, *DASHBOARD_KEYS)), DASHBOARD_KEYS
        )


class ChartTable:
    """Stores the trend lines and leader maps of all dashboards, one row per dashboard and tick.

    The table is partitioned by tick hour, and only changed partitions are rewritten.
    """

    def __init__(self, tables: Tables, location: str):
        self.newest = LatestPayloadTable(tables, f"{location}/latest")
        self._ranks = to_array_literal(tables.topic_dim.select(*RANK_COLUMNS))
        self._regions = to_array_literal(tables.region_dim.select("region")).region
        partition_expr = period_number(F.col("tick"), HOUR)
        self._points = PartitionedTable(
            tables.spark, f"{location}/points", _POINT_SCHEMA, partition_expr
        )

    def lines(self, region: str | None = None) -> DataFrame:
        """Return one row per dashboard, tick and cell, optionally filtered to `region`.

        `received_at` comes from the displayed payload. `leader_code` is null for national rows.
        """
        cells_df = self._points.read().select("*", F.inline("cells"))
        region_leaders = F.filter(
            "leaders", lambda leader: leader.region == F.col("region")
        )
        return (
            cells_df if region is None else cells_df.where(F.col("region") == region)
        ).select(
            *(*_POINT_KEY, "region", "topic"),
            tick_label(F.col("tick")).alias("tick_label"),
            *("payload_id", "received_at", "sentiment"),
            F.get(region_leaders, 0).leader_code.alias("leader_code"),
        )

    def leader_maps(self) -> DataFrame:
        """Return the leader for each regional dashboard, tick and reported region."""
        return self._points.read().select("dashboard_id", "tick", F.inline("leaders"))

    def extend(self, accepted_df: DataFrame) -> None:
        """Idempotently merge accepted payloads into the charts, however late they arrive.

        The incoming payloads and the latest stored one span every tick that can change. Each is
        forward-filled up to the next, skipping ticks that already have a newer payload.
        """
        incoming_df = materialize(_get_latest_per_tick(accepted_df))
        if incoming_df.isEmpty():
            return
        candidates_df = materialize(
            _get_latest_per_tick(self.newest.with_held(incoming_df))
        )
        ranges_df = with_next_row(candidates_df, DASHBOARD_KEYS, "tick").withColumn(
            "last_tick", F.coalesce(F.col("next.tick") - 1, "tick")
        )
        # An idle publisher resends the same body, so decode it only once per block of ticks.
        bodies_df = (
            split_ranges(ranges_df, "tick", "last_tick")
            .groupBy(*DASHBOARD_KEYS, block_index(F.col("tick")).alias("block"), "body")
            .agg(
                F.collect_list(F.struct("tick", "last_tick", *_RECENCY_COLUMNS)).alias(
                    "stretches"
                )
            )
        )
        decoded_df = self.newest.decoder.decode(repartition_fixed(bodies_df))
        points_df = (
            materialize(decoded_df.withColumn("leaders", self._leaders()))
            .select("*", F.inline("stretches"))
            .withColumn("tick", F.explode(F.sequence("tick", "last_tick")))
            .withColumn("tick", period_start(F.col("tick"), refresh_seconds()))
            .select(*self._points.schema.names)
        )
        recency = F.struct(*_RECENCY_COLUMNS)
        existing_df = self._points.read(self._points.parts_of(points_df))
        existing_df = existing_df.select(
            *_POINT_KEY, recency.alias("shown"), F.col("cells").alias("shown_cells")
        )
        is_correction = (recency == F.col("shown")) & (
            F.col("cells") != F.col("shown_cells")
        )
        should_upsert = F.isnull("shown") | (recency > F.col("shown")) | is_correction
        self._points.upsert(
            points_df.join(existing_df, [*_POINT_KEY], "left").where(should_upsert),
            _POINT_KEY,
        )
        # Update this last, so a replay after a crash can still forward-fill from the old payload.
        self.newest.hold(candidates_df)

    def _leaders(self) -> Column:
        def build_leader_struct(region: Column) -> Column:
            top_standing = best_standing(self._ranks, region)
            return F.struct(region.alias("region"), *leader_columns(top_standing))

        return F.when(
            F.col("channel") == REGIONAL,
            F.transform(self._regions, build_leader_struct),
        )


def _get_latest_per_tick(payloads_df: DataFrame) -> DataFrame:
    with_tick_df = payloads_df.withColumn(
        "tick", next_period_number(F.col("received_at"), refresh_seconds())
    )
    return newest(with_tick_df, *_POINT_KEY)


class LatestSnapshotsJob(StreamJob):
    """Consumes published payloads and stores the latest valid one for each dashboard.

    A valid payload fully replaces the previous snapshot. A rejected one leaves it unchanged.
    """

    def __init__(self, rules: Rules, run_config: RunConfig):
        super().__init__(rules, run_config)
        self._newest = LatestPayloadTable(rules.tables, self._folder("latest").path)

    def result(self) -> DataFrame:
        """Return one row per cell of each dashboard's latest snapshot."""
        return self._newest.cells()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return self._newest.decoder.keep_accepted(source).writeStream.foreachBatch(
            self._on_batch
        )

    def _on_batch(self, accepted_df: DataFrame, batch_id: int) -> None:
        self._newest.hold(
            self._newest.with_held(materialize(newest(accepted_df, *DASHBOARD_KEYS)))
        )


class LiveDashboardsJob(StreamJob):
    """Consumes published payloads and updates each dashboard's trend lines and leader map."""

    def __init__(self, rules: Rules, run_config: RunConfig):
        super().__init__(rules, run_config)
        self.charts = ChartTable(rules.tables, self._folder("charts").path)

    def result(self) -> DataFrame:
        """Return the chart data so far, one row per dashboard, tick and cell."""
        return self.charts.lines().drop("received_at")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        accepted_df = self.charts.newest.decoder.keep_accepted(source)
        return accepted_df.writeStream.foreachBatch(
            lambda batch_df, _: self.charts.extend(batch_df)
        )
