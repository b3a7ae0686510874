"""Export jobs that each write a new table and read it back. Existing output is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicpulse.operators import dashboards, snapshots
from topicpulse.operators.messages import rejected_messages
from topicpulse.operators.payloads import PayloadDecoder
from topicpulse.operators.totals import fill_missing_cells, grid_cells, sentiment_totals
from topicpulse.rules import Rules
from topicpulse.sources.schemas import NATIONAL, REGIONAL
from topicpulse.sources.tables import Tables
from topicpulse.storage.workspace import write_and_reload


def store_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write a single string column as text to a new directory and read it back."""
    lines.write.text(output)
    return lines.sparkSession.read.text(output).toDF(*lines.columns)


def quarantine_messages(messages: DataFrame, output: str) -> DataFrame:
    """Quarantine the feed messages that a relay cannot process, with the rejection reason."""
    return write_and_reload(rejected_messages(messages), output)


def national_charts(payloads: DataFrame, tables: Tables, output: str) -> DataFrame:
    """Export the trend lines for each national dashboard."""
    trend_lines = dashboards.build_trend_lines(
        payloads, PayloadDecoder(tables.topic_dim), NATIONAL
    )
    return write_and_reload(trend_lines.drop("region"), output)


def regional_charts(payloads: DataFrame, tables: Tables, output: str) -> DataFrame:
    """Export the trend lines for each regional dashboard, one per region and topic."""
    decoder = PayloadDecoder(tables.topic_dim, tables.region_dim)
    return write_and_reload(
        dashboards.build_trend_lines(payloads, decoder, REGIONAL), output
    )


def leader_maps(payloads: DataFrame, tables: Tables, output: str) -> DataFrame:
    """Export the map of leading topics for each regional dashboard at each tick."""
    return write_and_reload(
        dashboards.build_leader_maps(payloads, tables.topic_dim, tables.region_dim),
        output,
    )


def export_regional_snapshot(posts: DataFrame, rules: Rules, output: str) -> DataFrame:
    """Aggregate archived posts into the regional snapshot and write it in two formats under `output`.

    `regions` holds the returned table, one row per region. `document` holds the full snapshot as JSON.
    """
    totals = sentiment_totals(rules.score(rules.located(posts)), "region", "topic")
    grid = fill_missing_cells(
        totals, grid_cells(rules.tables.region_dim, rules.tables.topic_dim)
    )
    nested = write_and_reload(snapshots.nest_by_region(grid), f"{output}/regions")
    snapshots.encode_document(nested).write.text(f"{output}/document")
    return nested
