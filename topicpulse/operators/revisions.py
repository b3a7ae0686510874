"""Validating the lines of a tab-separated lexicon file and merging them into a lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.valence import WORD
from topicpulse.operators.sentiment import LexiconScorer
from topicpulse.rules import Rules

_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Matches -4 to 4. Uses a regex because casting to double would accept 4.00000000000000001.
_IN_RANGE = r"\A[+-]?0*([0-3](\.[0-9]+)?|4(\.0+)?)\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse `value` into `token` and `valence`, and set `problem` for invalid lines.

    Only the first two fields are read. Quotes are treated literally, and token case is preserved.
    """
    fields = F.split("value", "\t", 3)
    token, raw_valence = (
        F.btrim(F.get(fields, index), F.lit(" \r")) for index in (0, 1)
    )
    error_code = (
        F.when(token.isNull() | (token == ""), "no_token")
        .when(raw_valence.isNull(), "no_valence")
        .when(~raw_valence.rlike(_DECIMAL), "not_a_number")
        .when(~raw_valence.rlike(_IN_RANGE), "out_of_range")
    )
    valence = raw_valence.try_cast("double")
    return lines.withColumns(
        {"token": token, "valence": valence, "problem": error_code}
    )


def invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that `validate_lines` flagged as invalid."""
    return validated.where(F.col("problem").isNotNull()).select(
        "line_no", "problem", "value"
    )


def merge_revision(lexicon: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert the valid lines from `validate_lines` into the lexicon and add each token's `status`.

    For duplicate tokens, the last line is used. New tokens are inserted as words; modifiers and
    negators are never updated.
    """
    revision = (
        validated.where(F.col("problem").isNull())
        .groupBy("token")
        .agg(F.max_by("valence", "line_no").alias("revised"))
    )
    kind, revised = F.col("kind"), F.col("revised")
    is_insert = kind.isNull()
    is_update = (kind == WORD) & (revised != F.col("valence"))
    return lexicon.join(revision, "token", "full").select(
        "token",
        F.coalesce(kind, F.lit(WORD)).alias("kind"),
        F.when(is_insert | is_update, revised)
        .otherwise(F.col("valence"))
        .alias("valence"),
        F.when(is_insert, "inserted")
        .when(is_update, "updated")
        .otherwise("kept")
        .alias("status"),
    )


def polarity_changes(
    posts: DataFrame, rules: Rules, revised_lexicon: DataFrame
) -> DataFrame:
    """Count posts by topic, old polarity and new polarity under `revised_lexicon`."""
    scored = rules.score(posts).select(
        "topic", "tokens", F.col("polarity").alias("old_polarity")
    )
    new_polarity = rules.thresholds.polarity(F.col("compound")).alias("new_polarity")
    share = F.col("post_count") / F.sum("post_count").over(Window.partitionBy("topic"))
    return (
        LexiconScorer(revised_lexicon)
        .score(scored)
        .groupBy("topic", "old_polarity", new_polarity)
        .agg(F.count("*").alias("post_count"))
        .withColumn("share", share)
    )
