"""Sentiment totals by post date, updated incrementally from the posts received each day."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.clock import utc_date
from topicpulse.operators.totals import (
    mean_polarity,
    region_or_default,
    sentiment_totals,
    sum_columns,
)
from topicpulse.rules import Rules
from topicpulse.storage.versions import VersionedTable

_KEY_COLUMNS = ("post_date", "region", "topic")
_LOAD_COLUMNS = ("load_date", "polarity_sum", "post_count")
_SCHEMA = (
    "post_date date, region string, topic string, "
    "polarity_sum bigint, post_count bigint, sentiment double, last_load_date date, "
    "loads array<struct<load_date: date, polarity_sum: bigint, post_count: bigint>>"
)


class DailyTotals:
    """Totals by UTC post date, region and topic. Late-arriving posts update earlier dates.

    Each row stores every load's contribution, and rerunning a load overwrites that contribution, so
    loads are idempotent and can run in any order. An interrupted load leaves the table unchanged.
    """

    def __init__(self, rules: Rules, location: str):
        self._rules = rules
        self._table = VersionedTable(rules.tables.spark, location, _SCHEMA, "version")

    def load(self, posts: DataFrame, load_date: date) -> None:
        """Score the posts received on `load_date` (UTC) and merge their totals into the table."""
        scored = self._rules.with_region(
            self._rules.score(posts.where(_is_received_on(load_date)))
        )
        post_date = utc_date(F.col("ts")).alias("post_date")
        load_totals = sentiment_totals(scored, post_date, region_or_default(), "topic")
        current_load = load_totals.withColumn("load_date", F.lit(load_date)).select(
            *_KEY_COLUMNS, *_LOAD_COLUMNS
        )

        version = self._table.latest_version()
        existing_loads = self._table.read(version).select(
            *_KEY_COLUMNS, F.inline("loads")
        )
        merged = (
            existing_loads.where(F.col("load_date") != load_date)
            .unionByName(current_load)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *sum_columns("polarity_sum", "post_count"),
                F.max("load_date").alias("last_load_date"),
                F.sort_array(F.collect_list(F.struct(*_LOAD_COLUMNS))).alias("loads"),
            )
        )
        self._table.write(
            merged.withColumn("sentiment", mean_polarity()), (version or 0) + 1
        )

    def read(self) -> DataFrame:
        """Return the current totals across all loads."""
        return self._table.latest().drop("loads")


def get_arrival_dates(posts: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates, sorted. Collects at most one row per calendar day."""
    dates = posts.select(utc_date(F.col("received_at")).alias("day")).distinct()
    return sorted(row.day for row in dates.collect())


def _is_received_on(day: date) -> Column:
    """Build a range predicate on `received_at` so the scan can skip other days' files and row groups."""
    start = datetime.combine(day, time.min, UTC)
    return (F.col("received_at") >= start) & (
        F.col("received_at") < start + timedelta(days=1)
    )
