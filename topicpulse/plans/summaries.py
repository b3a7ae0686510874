"""Summary queries over an archive: sentiment by topic and region, snapshots, leaders and trends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.batch import exports
from topicpulse.functions import clock
from topicpulse.functions.forms import number_to_text
from topicpulse.operators import snapshots, totals
from topicpulse.operators.dashboards import REFRESH_SECONDS
from topicpulse.operators.trends import Timeline
from topicpulse.rules import Rules
from topicpulse.sources.schemas import NATIONAL, REGIONAL
from topicpulse.sources.tables import Tables
from topicpulse.storage.workspace import materialize, new_run_path

# Default region, lookup keys and form fields; callers can override each of them.
DEFAULT_REGION = "IN"
DEFAULT_KEYS = ("Lanterns", "Wardens", "OMA", "IN_Lanterns", "BW_OMA", "QV_OMA")
DEFAULT_FORM_FIELDS = {"Lanterns": "lantern", "Wardens": "warden", "OMA": "oma"}


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net sentiment of each reported topic over the whole archive."""
    tables = Tables(spark, data_dir)
    return totals.fill_missing_topics(
        _compute_topic_totals(tables), tables.topic_dim.select("topic")
    )


def fill_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported topic's form field and totals, zero-filling topics with no posts."""
    tables = Tables(spark, data_dir)
    return totals.fill_missing_topics(
        _compute_topic_totals(tables), tables.topic_dim.select("topic", "form_field")
    )


def score_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's mean sentiment, both as a number and as serialized in snapshots."""
    sentiment_text = number_to_text(F.col("sentiment")).alias("sentiment_text")
    return _compute_topic_totals(Tables(spark, data_dir)).select(
        "topic", "sentiment", sentiment_text
    )


def sorted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment of each topic that has posts, sorted by topic."""
    return (
        _compute_topic_totals(Tables(spark, data_dir))
        .select("topic", "sentiment")
        .orderBy("topic")
    )


def topic_snapshot_wide(
    spark: SparkSession, data_dir: str, fields: Mapping[str, str] = DEFAULT_FORM_FIELDS
) -> DataFrame:
    """Pivot the national snapshot into one row with a column per topic and the form payload."""
    return snapshots.pivot_topic_means(
        _compute_topic_totals(Tables(spark, data_dir)), fields
    )


def region_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net sentiment of each (region, topic) pair that has posts."""
    return _cell_totals(Tables(spark, data_dir))


def region_topic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sentiment for every reported (region, topic) pair, zero-filling missing ones."""
    tables = Tables(spark, data_dir)
    cells = totals.grid_cells(tables.region_dim, tables.topic_dim)
    return totals.fill_missing_cells(_cell_totals(tables), cells)


def region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported region with its display name and its totals across all topics."""
    tables = Tables(spark, data_dir)
    region_totals = totals.sentiment_totals(_score_located_posts(tables), "region")
    return tables.region_dim.join(region_totals, "region", "left").fillna(0)


def region_slice(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION
) -> DataFrame:
    """Compute mean sentiment per topic for one region, filtering posts before scoring."""
    tables = Tables(spark, data_dir)
    rules = Rules(tables)
    region_filter = F.col("region") == region
    scored = rules.score(rules.located(tables.posts).where(region_filter))
    cells = totals.grid_cells(tables.region_dim.where(region_filter), tables.topic_dim)
    grid = totals.fill_missing_cells(
        totals.sentiment_totals(scored, "region", "topic"), cells
    )
    return grid.select("topic", "region", "post_count", "sentiment")


def region_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading topic in each region, with its map code."""
    tables = Tables(spark, data_dir)
    cells = totals.ranked_cells(tables.region_dim, tables.topic_dim)
    return totals.find_leaders(
        totals.fill_missing_cells(_cell_totals(tables), cells), "region", "region_name"
    )


def region_snapshot_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the regional snapshot as one JSON document and return one row per region."""
    tables = Tables(spark, data_dir)
    return exports.export_regional_snapshot(
        tables.posts, Rules(tables), new_run_path(spark, "snapshot")
    )


def snapshot_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register national and regional mean sentiment as the temp view `topics` and return it.

    The result is materialized so that queries against the view do not rescan the archive.
    """
    tables = Tables(spark, data_dir)
    rules = Rules(tables)
    cell_totals = totals.sentiment_totals(
        rules.with_region(rules.score(tables.posts)), "region", "topic"
    )
    materialize(totals.keyed_by_topic_and_cell(cell_totals)).createOrReplaceTempView(
        "topics"
    )
    return spark.table("topics")


def lookup_sentiment(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Look up `keys` in the `topics` view. Keys with no posts are omitted."""
    return snapshot_sql_view(spark, data_dir).where(F.col("topic").isin(*keys))


def snapshot_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first `rows` regional means in key order, numbered as in the console output."""
    return totals.preview(
        totals.keyed_by_cell(_cell_totals(Tables(spark, data_dir))), rows
    )


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative sentiment per topic at each national dashboard refresh."""
    tables = Tables(spark, data_dir)
    scored = Rules(tables).score(tables.posts)
    series_keys = tables.topic_dim.select("topic")
    trend = Timeline(scored, series_keys, REFRESH_SECONDS[NATIONAL]).at_every_tick()
    label = clock.tick_label(F.col("tick")).alias("tick_label")
    return trend.select("tick", "topic", label, "post_count", "sentiment")


def region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative sentiment per region and topic at each regional dashboard refresh."""
    return _build_regional_timeline(Tables(spark, data_dir)).at_every_tick()


def leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tick at which a region's leading topic (its map colour) changes."""
    tables = Tables(spark, data_dir)
    return _build_regional_timeline(tables).leader_changes(tables.topic_dim)


def tick_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first national refresh tick that can include each delivery, and its chart label."""
    refresh_seconds = REFRESH_SECONDS[NATIONAL]
    tick = clock.period_start(
        clock.next_period_number(F.col("received_at"), refresh_seconds), refresh_seconds
    )
    post_ticks = Tables(spark, data_dir).posts.select("post_id", tick.alias("tick"))
    return post_ticks.withColumn("tick_label", clock.tick_label(F.col("tick")))


def _compute_topic_totals(tables: Tables) -> DataFrame:
    return totals.sentiment_totals(Rules(tables).score(tables.posts), "topic")


def _score_located_posts(tables: Tables) -> DataFrame:
    rules = Rules(tables)
    return rules.score(rules.located(tables.posts))


def _cell_totals(tables: Tables) -> DataFrame:
    return totals.sentiment_totals(_score_located_posts(tables), "region", "topic")


def _build_regional_timeline(tables: Tables) -> Timeline:
    series_keys = totals.grid_cells(tables.region_dim, tables.topic_dim).drop(
        "region_name"
    )
    return Timeline(
        _score_located_posts(tables), series_keys, REFRESH_SECONDS[REGIONAL]
    )
