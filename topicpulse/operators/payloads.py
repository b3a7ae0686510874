"""Decode published snapshots from form-encoded and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicpulse.functions.documents import cast_strictly
from topicpulse.functions.forms import decode_form, get_field_value, text_to_number
from topicpulse.operators.frames import to_array_literal, with_column_no_pushdown
from topicpulse.operators.messages import with_parsed_json
from topicpulse.operators.totals import ALL
from topicpulse.sources.schemas import NATIONAL, REGIONAL


class PayloadDecoder:
    """Decodes the `body` of payloads according to their `channel`.

    A national form must contain a number for every reported topic. A regional document yields the
    numeric cells of reported regions and topics, and must contain at least one.

    Most payloads are superseded before they are read. Validation is therefore a separate step that
    short-circuits on the first valid cell, so only the required payloads need to be fully decoded.
    """

    def __init__(self, topics: DataFrame, regions: DataFrame | None = None):
        """Without `regions`, only forms are accepted."""
        self._topics = to_array_literal(topics.select("topic", "form_field"))
        self._regions = (
            F.array()
            if regions is None
            else to_array_literal(regions.select("region")).region
        )

    def check(self, payloads: DataFrame) -> DataFrame:
        """Validate each payload and add an `accepted` flag."""

        def has_number(region: Column) -> Column:
            return F.exists(
                self._topics_in(region), lambda topic: _parse_number(topic).isNotNull()
            )

        is_valid = (F.array_size("form") > 0) | F.exists(
            self._regions_in_document(), has_number
        )
        validated = with_column_no_pushdown(
            self._parsed(payloads), "accepted", is_valid.eqNullSafe(True)
        )
        return validated.select(*payloads.columns, "accepted")

    def keep_accepted(self, payloads: DataFrame) -> DataFrame:
        """Return the payloads that pass validation, unchanged."""
        return self.check(payloads).where("accepted").drop("accepted")

    def decode(self, payloads: DataFrame) -> DataFrame:
        """Replace `body` with `cells` of `(region, topic, sentiment)`; rejected rows have none."""

        def build_region_cells(region: Column) -> Column:
            return F.transform(
                self._topics_in(region),
                lambda topic: _cell_struct(region.key, topic.key, _parse_number(topic)),
            )

        regional_cells = F.flatten(
            F.transform(self._regions_in_document(), build_region_cells)
        )
        cells = F.coalesce(
            "form", F.filter(regional_cells, lambda cell: cell.sentiment.isNotNull())
        )
        decoded = with_column_no_pushdown(self._parsed(payloads), "cells", cells)
        return decoded.select(*payloads.columns, "cells").drop("body")

    def _parsed(self, payloads: DataFrame) -> DataFrame:
        """Add `form` (the cells of a complete form) and `document` (a parsed regional body)."""
        channel = F.col("channel")
        body = F.col("body")
        fields = F.col("fields")

        def build_form_cell(topic: Column) -> Column:
            sentiment = text_to_number(get_field_value(fields, topic.form_field))
            return _cell_struct(F.lit(ALL), topic.topic, sentiment)

        is_complete = F.forall("form", lambda cell: cell.sentiment.isNotNull())
        schema = "map<string, map<string, variant>>"
        return (
            with_parsed_json(payloads, F.when(channel == REGIONAL, body), schema)
            .withColumn("fields", F.when(channel == NATIONAL, decode_form(body)))
            .withColumn(
                "form",
                F.when(fields.isNotNull(), F.transform(self._topics, build_form_cell)),
            )
            .withColumn("form", F.when(is_complete, F.col("form")))
        )

    def _regions_in_document(self) -> Column:
        return _members(F.col("document"), self._regions)

    def _topics_in(self, region: Column) -> Column:
        return _members(region.value, self._topics.topic)


def _members(mapping: Column, keys: Column) -> Column:
    return F.filter(
        F.map_entries(mapping),
        lambda entry: F.array_contains(keys, entry.key) & entry.value.isNotNull(),
    )


def _parse_number(entry: Column) -> Column:
    return text_to_number(cast_strictly(entry.value, StringType()))


def _cell_struct(region: Column, topic: Column, sentiment: Column) -> Column:
    return F.struct(
        region.alias("region"), topic.alias("topic"), sentiment.alias("sentiment")
    )
