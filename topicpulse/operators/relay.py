"""Transformations from raw feed messages to sentiment job input lines, and from lines to scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.clock import hour_start
from topicpulse.functions.text import (
    clean_text,
    first_tag,
    last_tag,
    format_tagged_line,
)
from topicpulse.operators.frames import to_array_literal
from topicpulse.operators.messages import decode_messages, parse_posts, deleted_post_id
from topicpulse.rules import Rules


def national_posts(messages: DataFrame, rules: Rules) -> DataFrame:
    """Parse `messages` and return the well-formed posts that match the subscription."""
    return rules.tracked(parse_posts(messages))


def regional_posts(messages: DataFrame, rules: Rules) -> DataFrame:
    """Return the `national_posts` whose author location resolves to a `region`."""
    return rules.tracked(rules.located(parse_posts(messages)))


def score_all_messages(messages: DataFrame, rules: Rules) -> DataFrame:
    """Return all messages, with `topic` and `polarity` for eligible posts and any `withdrawn_id`."""
    decoded = decode_messages(messages).withColumn("withdrawn_id", deleted_post_id())
    english = decoded.withColumn("text", F.when(rules.in_language(), F.col("text")))
    matched = rules.subscription.count_terms(
        english.drop("value", "well_formed", "document")
    )
    tracked = matched.withColumn(
        "text", F.when(F.col("matched_terms") > 0, F.col("text"))
    )
    return rules.score_keeping_all(tracked)


def national_lines(posts: DataFrame) -> DataFrame:
    """Format each post as a `line` of cleaned text with no line breaks."""
    return posts.select(clean_text(F.col("text")).alias("line"))


def regional_lines(posts: DataFrame) -> DataFrame:
    """Format each located post as a `line` of cleaned text followed by its region in brackets."""
    return posts.select(
        format_tagged_line(clean_text(F.col("text")), F.col("region")).alias("line")
    )


def filter_by_channel(df: DataFrame, channel: str) -> DataFrame:
    """Filter captured lines or payloads to a single channel."""
    return df.where(F.col("channel") == channel)


def with_region_tags(lines: DataFrame) -> DataFrame:
    """Parse the region tag from `value` under both rules, adding `first_tag` and `last_tag`."""
    line = F.col("value")
    return lines.withColumns({"first_tag": first_tag(line), "last_tag": last_tag(line)})


def score_lines(lines: DataFrame, rules: Rules) -> DataFrame:
    """Score the lines whose `value` matches a topic. The relay has already filtered by language."""
    return rules.with_polarity(rules.on_topic(lines.withColumn("text", F.col("value"))))


def score_tagged_lines(lines: DataFrame, rules: Rules) -> DataFrame:
    """Score the lines with a topic and a tag. `region` is the tag if it is a reported region.

    Any other tag gives a null region, so that stray brackets cannot add keys to a job's state.
    The tag is parsed from the first bracket, or from the last under the corrected rules.
    """
    tag = F.col("last_tag" if rules.corrected else "first_tag")
    scored = score_lines(with_region_tags(lines).where(tag.isNotNull()), rules)
    reported_regions = to_array_literal(rules.tables.region_dim.select("region")).region
    return scored.withColumn(
        "region", F.when(F.array_contains(reported_regions, tag), tag)
    )


def compute_hourly_funnel(messages: DataFrame, rules: Rules) -> DataFrame:
    """Count the messages that pass each pipeline stage, grouped by arrival hour."""
    # Each stage nulls out fields of the messages it rejects, so later stages skip work for them.
    english = decode_messages(messages).select(
        hour_start(F.col("received_at")).alias("hour_start"),
        F.col("text").isNotNull().alias("parsed"),
        F.when(rules.in_language(), F.col("text")).alias("text"),
        "location",
    )
    tracked = rules.subscription.count_terms(english).withColumns(
        {
            "english": F.col("text").isNotNull(),
            "text": F.when(F.col("matched_terms") > 0, F.col("text")),
        }
    )
    on_topic = rules.with_topic(tracked).withColumn(
        "location", F.when(F.col("topic").isNotNull(), F.col("location"))
    )
    return (
        rules.with_region(on_topic)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("parsed").alias("parsed_count"),
            F.count_if("english").alias("english_count"),
            F.count("text").alias("tracked_count"),
            F.count("topic").alias("topic_count"),
            F.count("region").alias("located_count"),
        )
    )
