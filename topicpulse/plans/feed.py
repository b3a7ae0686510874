"""Queries that parse and validate the raw feed and apply the subscription filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.batch import exports
from topicpulse.operators import relay
from topicpulse.operators.messages import POST_COLUMNS, parse_posts
from topicpulse.rules import Rules
from topicpulse.sources.schemas import REGIONAL
from topicpulse.sources.tables import Tables
from topicpulse.storage.workspace import new_run_path


def parse_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed messages into a flat table of posts, dropping other messages."""
    return parse_posts(Tables(spark, data_dir).raw_messages).select(
        "message_id", *POST_COLUMNS
    )


def project_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the post fields the relays need: the text and the author's location."""
    return parse_post_json(spark, data_dir).select("message_id", "text", "location")


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that a relay cannot process and return them with a rejection reason."""
    messages = Tables(spark, data_dir).raw_messages
    rejected = exports.quarantine_messages(messages, new_run_path(spark, "quarantine"))
    return rejected.select("message_id", "reason", "scope", "value")


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in a supported language, including redeliveries."""
    tables = Tables(spark, data_dir)
    return tables.posts.where(Rules(tables).in_language()).select(
        "post_id", "received_at", "lang"
    )


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived posts that match the feed subscription, with matched term counts."""
    tables = Tables(spark, data_dir)
    return (
        Rules(tables)
        .tracked(tables.posts)
        .select("post_id", "received_at", "matched_terms")
    )


def write_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tracked archive posts with a region as tagged lines for replay by the regional job."""
    tables = Tables(spark, data_dir)
    rules = Rules(tables)
    lines = relay.regional_lines(rules.tracked(rules.located(tables.posts)))
    return exports.store_lines(lines, new_run_path(spark, "lines"))


def extract_region_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region tags at the first bracket and at the end of each regional line."""
    lines = relay.filter_by_channel(Tables(spark, data_dir).post_lines, REGIONAL)
    return relay.with_region_tags(lines).select("line_id", "first_tag", "last_tag")


def feed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed messages that pass each pipeline stage, per hour."""
    tables = Tables(spark, data_dir)
    return relay.compute_hourly_funnel(tables.raw_messages, Rules(tables))
