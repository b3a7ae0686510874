"""Snapshot serialization for publishing: the national form body and the regional JSON document."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.forms import encode_field, number_to_text


def encode_form(means: DataFrame, *keys: str) -> DataFrame:
    """Build a form-encoded `body` per `keys`, with a `form_field=sentiment` pair for each row."""
    field = encode_field(F.col("form_field"), number_to_text(F.col("sentiment")))
    body = F.array_join(F.sort_array(F.collect_list(field)), "&")
    return means.groupBy(*keys).agg(body.alias("body"))


def pivot_topic_means(means: DataFrame, field_by_topic: Mapping[str, str]) -> DataFrame:
    """Pivot `means` to one row with a column per topic's form field, plus the encoded `form_body`."""
    columns = [
        F.max(F.when(F.col("topic") == topic, F.col("sentiment"))).alias(name)
        for topic, name in field_by_topic.items()
    ]
    encoded = [
        encode_field(F.lit(name), number_to_text(F.col(name)))
        for name in field_by_topic.values()
    ]
    return (
        means.agg(*columns)
        .fillna(0)
        .withColumn("form_body", F.concat_ws("&", *encoded))
    )


def nest_by_region(grid: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and region into a topic-to-sentiment map, as `means` and `means_json`."""
    means = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("topic", "sentiment")))
    )
    formatted_means = F.transform_values(
        "means", lambda _, sentiment: number_to_text(sentiment)
    )
    nested = grid.groupBy(*keys, "region").agg(means.alias("means"))
    return nested.withColumn("means_json", F.to_json(formatted_means))


def encode_document(nested: DataFrame, *keys: str) -> DataFrame:
    """Build a JSON `body` per `keys` that maps each region to its `means_json`."""
    regions = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("region", "means_json")))
    )
    document = F.transform_values(
        regions, lambda _, means_json: F.parse_json(means_json)
    )
    return nested.groupBy(*keys).agg(F.to_json(document).alias("body"))
