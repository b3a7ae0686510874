"""Build the payloads published at a fixed interval from per-interval totals.

Intervals are numbered slots, and slot n ends at n times the interval since the epoch. All tables
here have one row per slot and key, so they scale with the time range rather than the post count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.clock import period_start
from topicpulse.operators import snapshots
from topicpulse.operators.frames import cross_join_dimension
from topicpulse.operators.sequences import split_ranges, with_next_row
from topicpulse.operators.totals import merge_totals, grid_cells, mean_polarity
from topicpulse.sources.schemas import NATIONAL, REGIONAL
from topicpulse.storage.workspace import materialize

PUBLISH_SECONDS = 2

# The dashboard that each channel publishes to.
DASHBOARD_IDS = {NATIONAL: 0, REGIONAL: 1}


def build_payloads(
    totals: DataFrame, topics: DataFrame, regions: DataFrame, last_slot: int
) -> DataFrame:
    """Build `payloads` rows from materialized `totals` per `slot`, `region` and `topic`.

    `region` is null for unlocated posts. A channel publishes its cumulative means at the end of
    every slot from its first post to `last_slot`. A body is encoded once per change and
    forward-filled through the idle slots after it.
    """
    topic_totals = totals.where(F.col("topic").isNotNull())
    national = _running_means(
        topic_totals, topics.select("topic", "form_field"), ["topic"]
    )
    regional_totals = topic_totals.where(F.col("region").isNotNull())
    regional = _running_means(
        regional_totals, grid_cells(regions, topics), ["region", "topic"]
    )
    bodies = {
        NATIONAL: snapshots.encode_form(national, "slot"),
        REGIONAL: snapshots.encode_document(
            snapshots.nest_by_region(regional, "slot"), "slot"
        ),
    }
    forms, documents = (
        df.withColumns(
            {"channel": F.lit(channel), "dashboard_id": F.lit(DASHBOARD_IDS[channel])}
        )
        for channel, df in bodies.items()
    )
    slot_ranges = with_next_row(
        materialize(forms.union(documents)), ["channel"], "slot"
    ).withColumn("until", F.coalesce(F.col("next.slot") - 1, F.lit(last_slot)))
    slot = F.col("slot")
    return (
        split_ranges(slot_ranges, "slot", "until")
        .withColumn("slot", F.explode(F.sequence("slot", "until")))
        .select(
            (slot * len(DASHBOARD_IDS) + F.col("dashboard_id")).alias("payload_id"),
            F.col("dashboard_id").cast("bigint"),
            period_start(slot, PUBLISH_SECONDS).alias("received_at"),
            "channel",
            "body",
        )
    )


def _running_means(
    totals: DataFrame, dimension: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the cumulative mean `sentiment` of each `dimension` row at every slot in `totals`."""
    window = Window.partitionBy(*keys).orderBy("slot")
    mean = mean_polarity(
        F.sum("polarity_sum").over(window), F.sum("post_count").over(window)
    )
    return (
        cross_join_dimension(totals.select("slot").distinct(), dimension)
        .join(merge_totals(totals, "slot", *keys), ["slot", *keys], "left")
        .withColumn("sentiment", mean)
    )
