"""Decode and validate the raw message feed."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from topicpulse.functions.documents import (
    to_variant_schema,
    may_exceed_safe_depth,
    cast_strictly,
)
from topicpulse.functions.json_outline import prune_json
from topicpulse.operators.frames import with_column_no_pushdown
from topicpulse.sources.schemas import REGIONAL

# The message fields that are used. All others, including quoted posts, are ignored.
MESSAGE_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("ts", TimestampType())
    .add("lang", StringType())
    .add("text", StringType())
    .add("user", StructType().add("id", LongType()).add("location", StringType()))
    .add("delete", StructType().add("id", LongType()))
)
_MEMBER_NAMES = {*MESSAGE_SCHEMA.names, *MESSAGE_SCHEMA["user"].dataType.names}

# Maps each post column to its source field in the message.
POST_COLUMNS = {
    "post_id": "id",
    "ts": "ts",
    "lang": "lang",
    "text": "text",
    "author_id": "user.id",
    "location": "user.location",
}


def with_parsed_json(
    df: DataFrame, text: Column, schema: str, field_names: Collection[str] | None = None
) -> DataFrame:
    """Parse `text` into `document`, and add `well_formed`: whether it is exactly one JSON value.

    `document` has the type `schema`, at most two levels deep, and is null wherever the value does
    not match it. For duplicate keys, the last value is kept. `field_names` lists all fields that
    `schema` reads, if known.

    Typical input is parsed once and never leaves the JVM. Only input that Spark's parser rejects,
    or that might overflow its stack, is validated in Python by `prune_json`, and the pruned JSON
    is parsed instead.
    """

    @F.arrow_udf(StringType())
    def prune_json_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and prune_json(text, field_names) for text in texts.to_pylist()],
            pa.string(),
        )

    first_pass = _with_single_json_value(
        df, "_direct", F.when(~may_exceed_safe_depth(text), text), schema
    )
    pruned = first_pass.withColumn(
        "_outline", prune_json_udf(F.when(F.col("_direct").isNull(), text))
    )
    second_pass = _with_single_json_value(pruned, "_retried", F.col("_outline"), schema)
    content = F.coalesce("_direct", "_retried")
    output_cols = {"well_formed": content.isNotNull(), "document": F.get(content, 0)}
    return second_pass.withColumns(output_cols).drop("_direct", "_outline", "_retried")


def _with_single_json_value(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add an array holding `text` parsed as `schema`, or null unless it is exactly one value."""
    # Spark's parser ignores anything after the first value, so parse `[text, sentinel]` and check
    # that the sentinel comes second. It is the text's own hash, which the text cannot contain.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    content = F.when(
        is_single_value, F.array(F.try_variant_get(output_col, "$[0]", schema))
    )
    return with_column_no_pushdown(
        df.withColumn(output_col, F.try_parse_json(wrapped)), output_col, content
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode `value` into the `POST_COLUMNS` and the `with_parsed_json` columns, keeping all rows.

    A message is a post if and only if its decoded `text` is not null.
    """
    schema = to_variant_schema(MESSAGE_SCHEMA).simpleString()
    parsed = with_parsed_json(messages, F.col("value"), schema, _MEMBER_NAMES)
    typed = parsed.withColumn(
        "_message", cast_strictly(F.col("document"), MESSAGE_SCHEMA)
    )
    post_cols = {
        column: F.col(f"_message.{field}") for column, field in POST_COLUMNS.items()
    }
    return typed.withColumns(post_cols).drop("_message")


def deleted_post_id() -> Column:
    """Return the post ID in a deletion notice, otherwise null. Use after `decode_messages`."""
    return F.when(
        F.col("text").isNull(), cast_strictly(F.col("document.delete.id"), LongType())
    )


def parse_posts(messages: DataFrame) -> DataFrame:
    """Return the decoded posts, skipping notices and malformed messages."""
    posts = decode_messages(messages).where(F.col("text").isNotNull())
    return posts.drop("value", "well_formed", "document")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that a relay cannot use, with the first `reason` that applies.

    `scope` is 'regional' if the national relay can still use the message, and otherwise 'both'.
    """
    value = F.col("value")
    document = F.col("document")
    reason = (
        F.when(value.isNull() | (F.btrim(value, F.lit(" \t\r\n")) == ""), "empty")
        .when(~F.col("well_formed"), "not_json")
        .when(document.isNull(), "not_object")
        .when(document.text.isNull(), "no_text")
        .when(F.col("text").isNull(), "bad_text")
        .when(document.user.isNull(), "no_user")
    )
    scope = F.when(F.col("reason") == "no_user", REGIONAL).otherwise("both")
    validated = with_column_no_pushdown(decode_messages(messages), "reason", reason)
    rejected = validated.where(F.col("reason").isNotNull())
    return rejected.select(*messages.columns, "reason", scope.alias("scope"))
