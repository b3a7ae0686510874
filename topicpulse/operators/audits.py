"""Dictionary audits: match counts per entry and records missed by the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import is_token
from topicpulse.operators.regions import AliasResolver, NameResolver, count_by_location
from topicpulse.operators.relay import score_lines, with_region_tags
from topicpulse.operators.topics import PhraseMatcher
from topicpulse.operators.totals import (
    fill_missing_cells,
    mean_polarity,
    sentiment_totals,
)
from topicpulse.rules import Rules


def keyword_usage(posts: DataFrame, rules: Rules) -> DataFrame:
    """Count matches and topic assignments per keyword, with the sentiment of the assigned posts."""
    mentions = rules.keywords.with_mentions(rules.score(posts)).select(
        F.col("keyword.priority").alias("winner"),
        "polarity",
        F.explode("mentions.priority").alias("priority"),
    )
    is_winner = F.col("priority") == F.col("winner")
    usage = mentions.groupBy("priority").agg(
        F.count("*").alias("matched_count"),
        F.count_if(is_winner).alias("won_count"),
        F.avg(F.when(is_winner, F.col("polarity"))).alias("sentiment"),
    )
    keywords = rules.tables.keywords.withColumn("can_match", is_token(F.col("term")))
    return keywords.join(usage, "priority", "left").fillna(
        0, ["matched_count", "won_count"]
    )


def topic_overlap(posts: DataFrame, rules: Rules) -> DataFrame:
    """Count how often posts assigned to a topic mention each topic, including their own."""
    mentioned_topic = F.explode(F.array_distinct("mentions.topic"))
    scored = rules.keywords.with_mentions(rules.score(posts))
    pairs = scored.withColumn("mentioned_topic", mentioned_topic)
    # Every post mentions its own topic, so the maximum count is the topic's total.
    share = F.col("post_count") / F.max("post_count").over(Window.partitionBy("topic"))
    return sentiment_totals(pairs, "topic", "mentioned_topic").select(
        "topic", "mentioned_topic", "post_count", share.alias("share"), "sentiment"
    )


def alias_usage(
    posts: DataFrame, aliases: DataFrame, fragments: DataFrame
) -> DataFrame:
    """Count matching posts per alias by outcome: rejected by the prefilter, outranked or resolved."""
    resolver = AliasResolver(aliases, fragments)
    locations = resolver.with_aliases(resolver.resolve(count_by_location(posts)))
    matches_alias_region = F.col("region") == F.col("held.region")

    def count_posts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("post_count")))

    usage = (
        locations.withColumn("held", F.explode("aliases"))
        .groupBy("held.priority")
        .agg(
            F.sum("post_count").alias("matched_count"),
            count_posts_where(~F.col("gate_open")).alias("gated_count"),
            count_posts_where(~matches_alias_region).alias("outranked_count"),
            count_posts_where(matches_alias_region).alias("resolved_count"),
        )
    )
    return aliases.join(usage, "priority", "left").fillna(0)


def unresolved_locations(posts: DataFrame, rules: Rules) -> DataFrame:
    """Return the unresolved locations that exclude relevant posts from the regional metrics.

    `reason` is 'gate' if the location contains an alias but fails the prefilter, else 'no_alias'.
    """
    resolved = rules.aliases.resolve(posts.where(F.col("location").isNotNull()))
    unresolved = rules.relevant(resolved.where(F.col("region").isNull()))
    locations = unresolved.groupBy(F.trim("normalized").alias("normalized")).agg(
        F.count("*").alias("post_count"),
        F.count_distinct("author_id").alias("author_count"),
    )
    reason = F.when(F.array_size("aliases") > 0, "gate").otherwise("no_alias")
    return rules.aliases.with_aliases(
        locations.where(F.col("normalized") != "")
    ).select(
        F.col("normalized").alias("place"),
        reason.alias("reason"),
        "post_count",
        "author_count",
    )


def _compare_cell_counts(
    df: DataFrame, left_cell: Column, right_cell: Column
) -> DataFrame:
    """Compare two cell assignments: per cell, each one's count and sentiment, and their overlap."""
    in_left = F.col("cell") == F.col("one")
    in_right = F.col("cell") == F.col("other")

    def mean_polarity_where(condition: Column) -> Column:
        return mean_polarity(
            F.sum(F.when(condition, F.col("polarity"))), F.count_if(condition)
        )

    return (
        df.select("polarity", left_cell.alias("one"), right_cell.alias("other"))
        .withColumn("cell", F.explode(F.array_distinct(F.array("one", "other"))))
        .groupBy("cell.region", "cell.topic")
        .agg(
            F.count_if(in_left).alias("one_count"),
            F.count_if(in_right).alias("other_count"),
            F.count_if(in_left & in_right).alias("both_count"),
            mean_polarity_where(in_left).alias("one_sentiment"),
            mean_polarity_where(in_right).alias("other_sentiment"),
        )
    )


def _cell_key(region_col: str = "region") -> Column:
    is_complete = F.col(region_col).isNotNull() & F.col("topic").isNotNull()
    return F.when(is_complete, F.struct(F.col(region_col).alias("region"), "topic"))


def corrected_rules_impact(
    posts: DataFrame, rules: Rules, cells: DataFrame
) -> DataFrame:
    """Compare the region-topic grid under the stored and corrected rules, scoring each post once."""
    eligible = posts.where(rules.in_language() & F.col("location").isNotNull())
    with_old_cell = rules.with_region(rules.with_topic(eligible)).withColumn(
        "old", _cell_key()
    )
    rematched = PhraseMatcher(rules.tables.keywords).assign(with_old_cell)
    with_both_cells = (
        NameResolver(rules.tables.region_dim)
        .resolve(rematched)
        .withColumn("new", _cell_key())
    )
    scored = rules.with_polarity(
        with_both_cells.where(F.coalesce("old", "new").isNotNull())
    )
    return fill_missing_cells(
        _compare_cell_counts(scored, F.col("old"), F.col("new")), cells
    ).select(
        "region",
        "topic",
        F.col("one_count").alias("old_count"),
        F.col("other_count").alias("new_count"),
        F.col("both_count").alias("kept_count"),
        F.col("one_sentiment").alias("old_sentiment"),
        F.col("other_sentiment").alias("new_sentiment"),
    )


def region_tag_loss(lines: DataFrame, rules: Rules, cells: DataFrame) -> DataFrame:
    """Compare the region-topic grid of tagged lines by the first-bracket rule and by trailing tag.

    `lost_count` counts lines that belong to the cell but are missed by the first-bracket rule;
    `stray_count` counts lines that the rule wrongly assigns to it.
    """
    scored = with_region_tags(score_lines(lines, rules))
    return fill_missing_cells(
        _compare_cell_counts(scored, _cell_key("first_tag"), _cell_key("last_tag")),
        cells,
    ).select(
        "region",
        "topic",
        F.col("one_count").alias("first_count"),
        F.col("other_count").alias("last_count"),
        (F.col("other_count") - F.col("both_count")).alias("lost_count"),
        (F.col("one_count") - F.col("both_count")).alias("stray_count"),
        F.col("one_sentiment").alias("first_sentiment"),
        F.col("other_sentiment").alias("last_sentiment"),
    )
