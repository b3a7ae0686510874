"""National and regional layouts for storing and publishing live totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators import snapshots
from topicpulse.operators.frames import inline_dimension
from topicpulse.operators.totals import (
    fill_missing_cells,
    fill_missing_topics,
    keyed_by_cell,
    ranked_cells,
    with_leader,
)
from topicpulse.sources.schemas import NATIONAL, REGIONAL
from topicpulse.sources.tables import Tables
from topicpulse.streaming.job import TOTALS_SCHEMA


class NationalLayout:
    """The national snapshot: one row per reported topic, published as URL-encoded form data."""

    name = NATIONAL
    keys = ("topic",)
    schema = f"topic string, form_field string, {TOTALS_SCHEMA}"
    content_type = "application/x-www-form-urlencoded"

    def __init__(self, tables: Tables):
        self._topics = inline_dimension(tables.topic_dim)

    def fill(self, totals_df: DataFrame) -> DataFrame:
        """Build the snapshot from totals per topic, filling in missing topics."""
        return fill_missing_topics(totals_df, self._topics)

    def means(self, snapshot_df: DataFrame) -> DataFrame:
        """Return `(topic, sentiment)` for topics that have posts."""
        return snapshot_df.where(F.col("post_count") > 0).select("topic", "sentiment")

    def body(self, snapshot_df: DataFrame) -> str:
        """Serialize the snapshot as a form-encoded request body."""
        return snapshots.encode_form(snapshot_df).first().body


class RegionalLayout:
    """The regional snapshot: the full grid with each region's leader, published as JSON.

    The grid must fit in one message. Using a single partition avoids three shuffles per batch.
    """

    name = REGIONAL
    keys = ("region", "topic")
    schema = (
        f"region string, topic string, region_name string, {TOTALS_SCHEMA}, "
        "leader string, leader_code int"
    )
    content_type = "application/json"

    def __init__(self, tables: Tables):
        self._cells = ranked_cells(
            inline_dimension(tables.region_dim), tables.topic_dim
        )

    def fill(self, totals_df: DataFrame) -> DataFrame:
        """Build the snapshot from totals per region and topic, filling in missing cells."""
        return with_leader(fill_missing_cells(totals_df, self._cells).coalesce(1))

    def means(self, snapshot_df: DataFrame) -> DataFrame:
        """Return `(topic, sentiment)` for cells that have posts, with keys like 'IN_Lanterns'."""
        return keyed_by_cell(snapshot_df.where(F.col("post_count") > 0))

    def body(self, snapshot_df: DataFrame) -> str:
        """Serialize the snapshot as a JSON request body."""
        nested_df = snapshots.nest_by_region(snapshot_df.coalesce(1))
        return snapshots.encode_document(nested_df).first().body
