"""Reconstruct dashboard history from the log of received payloads.

A dashboard refreshes at every tick and shows the latest accepted payload received before it.
Payloads are reduced to one per dashboard and tick before sorting, and the sort is partitioned by
blocks of ticks, so even a dashboard that dominates the log is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.clock import (
    MICROS_PER_SECOND,
    next_period_number,
    period_start,
    tick_label,
)
from topicpulse.functions.leaders import leader_columns, leader_sort_key
from topicpulse.operators.frames import (
    to_array_literal,
    typed_literal,
    cross_join_dimension,
)
from topicpulse.operators.payloads import PayloadDecoder
from topicpulse.operators.sequences import block_index, split_ranges, with_next_row
from topicpulse.operators.totals import RANK_COLUMNS
from topicpulse.sources.schemas import NATIONAL, REGIONAL
from topicpulse.storage.workspace import materialize

# Dashboard refresh interval for each channel.
REFRESH_SECONDS = {NATIONAL: 5, REGIONAL: 10}

DASHBOARD_KEYS = ("dashboard_id", "channel")


def newest(payloads: DataFrame, *keys: str) -> DataFrame:
    """Return the latest received row per `keys`, breaking ties by highest `payload_id`."""
    value_struct = F.struct(
        *(column for column in payloads.columns if column not in keys)
    )
    latest = F.max_by(value_struct, F.struct("received_at", "payload_id"))
    return payloads.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def build_trend_lines(
    payloads: DataFrame, decoder: PayloadDecoder, channel: str
) -> DataFrame:
    """Return one row per `channel` dashboard, tick and cell of the payload shown at that tick."""
    return (
        _explode_ticks(_get_displayed_payloads(payloads, decoder, channel), channel)
        .withColumn("tick_label", tick_label(F.col("tick")))
        .select("*", F.inline("cells"))
        .select(
            "dashboard_id",
            "tick",
            "region",
            "topic",
            "tick_label",
            "payload_id",
            "sentiment",
        )
    )


def build_leader_maps(
    payloads: DataFrame, topics: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the leading topic in the displayed payload per regional dashboard, tick and region."""
    displayed = _get_displayed_payloads(
        payloads, PayloadDecoder(topics, regions), REGIONAL
    )
    leader_key = best_standing(
        to_array_literal(topics.select(*RANK_COLUMNS)), F.col("region")
    )
    leader_maps = cross_join_dimension(displayed, regions).withColumn(
        "best", leader_key
    )
    return _explode_ticks(leader_maps, REGIONAL).select(
        "dashboard_id", "tick", "region", "region_name", *leader_columns(F.col("best"))
    )


def best_standing(ranks: Column, region: Column) -> Column:
    """Return the region leader's sort key from `cells`, given each topic's `RANK_COLUMNS` in `ranks`."""
    ranks_by_topic = F.map_from_arrays(ranks.topic, ranks)
    region_cells = F.filter("cells", lambda cell: cell.region == region)
    return F.array_min(
        F.transform(
            region_cells,
            lambda cell: leader_sort_key(cell.sentiment, ranks_by_topic[cell.topic]),
        )
    )


def refresh_seconds() -> Column:
    """Return the refresh interval for the row's `channel`, or null for an unknown channel."""
    return typed_literal(REFRESH_SECONDS, "map<string, bigint>")[F.col("channel")]


def _get_displayed_payloads(
    payloads: DataFrame, decoder: PayloadDecoder, channel: str
) -> DataFrame:
    """Decode the displayed payloads, each with its tick index range from `tick` to `last_tick`."""
    accepted = decoder.keep_accepted(payloads.where(F.col("channel") == channel))
    with_tick = accepted.withColumn(
        "tick", next_period_number(F.col("received_at"), REFRESH_SECONDS[channel])
    )
    latest_per_tick = materialize(newest(with_tick, "dashboard_id", "tick"))
    tick_ranges = with_next_row(latest_per_tick, ["dashboard_id"], "tick").withColumn(
        "last_tick", F.coalesce(F.col("next.tick") - 1, "tick")
    )
    return decoder.decode(split_ranges(tick_ranges, "tick", "last_tick"))


def _explode_ticks(displayed: DataFrame, channel: str) -> DataFrame:
    exploded = displayed.withColumn("tick", F.explode(F.sequence("tick", "last_tick")))
    return exploded.withColumn(
        "tick", period_start(F.col("tick"), REFRESH_SECONDS[channel])
    )


def find_outages(payloads: DataFrame, decoder: PayloadDecoder) -> DataFrame:
    """Find gaps of over one refresh interval between accepted payloads and count rejections in each.

    Payloads assigned to the same tick are less than one interval apart, so only the first and last
    can bound a gap. Rejected payloads are joined only to the gaps in the same block of ticks.
    """
    refresh_interval = refresh_seconds()
    received_at = F.col("received_at")
    arrivals = materialize(
        decoder.check(payloads.where(refresh_interval.isNotNull())).select(
            *DASHBOARD_KEYS,
            "accepted",
            received_at,
            next_period_number(received_at, refresh_interval).alias("tick"),
        )
    )
    tick_bounds = (
        arrivals.where("accepted")
        .groupBy(*DASHBOARD_KEYS, "tick")
        .agg(
            F.min(received_at).alias("earliest"), F.max(received_at).alias("gap_start")
        )
    )
    gap_seconds = (
        F.unix_micros("gap_end") - F.unix_micros("gap_start")
    ) / MICROS_PER_SECOND
    blocks = F.sequence(block_index(F.col("tick")), block_index(F.col("next.tick")))
    gaps = materialize(
        with_next_row(tick_bounds, DASHBOARD_KEYS, "tick", "earliest")
        .withColumn("gap_end", F.col("next.earliest"))
        .where(gap_seconds > refresh_interval)
        .select(
            *DASHBOARD_KEYS, "gap_start", "gap_end", F.explode(blocks).alias("block")
        )
    )
    rejected_in_gaps = (
        arrivals.where(~F.col("accepted"))
        .select(*DASHBOARD_KEYS, received_at, block_index(F.col("tick")).alias("block"))
        .join(gaps, [*DASHBOARD_KEYS, "block"])
        .where((F.col("gap_start") < received_at) & (received_at < F.col("gap_end")))
    )
    return (
        gaps.unionByName(rejected_in_gaps, allowMissingColumns=True)
        .groupBy(
            *DASHBOARD_KEYS, "gap_start", "gap_end", gap_seconds.alias("gap_seconds")
        )
        .agg(F.count(received_at).alias("rejected_count"))
    )
