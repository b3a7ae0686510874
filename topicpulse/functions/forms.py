"""Number serialization and URL-encoded forms (`name=value&...`) for dashboard payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional sign, fraction and exponent. Rejects special values such as 'nan'.
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def number_to_text(number: Column) -> Column:
    """Format `number` as a decimal string that round-trips exactly through `text_to_number`."""
    return number.cast("string")


def text_to_number(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is not a valid number."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")


def encode_field(name: Column, value: Column) -> Column:
    """Build a percent-encoded `name=value` field."""
    field = F.concat(F.url_encode(name), F.lit("="), F.url_encode(value))
    return F.replace(field, F.lit("+"), F.lit("%20"))


def decode_form(body: Column) -> Column:
    """Parse a form into ordered `(name, value)` structs. Parts with invalid escapes become null."""

    def percent_decode(part: Column) -> Column:
        return F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))

    def decode_field(field: Column) -> Column:
        parts = F.split(field, "=", 2)
        name = percent_decode(F.get(parts, 0))
        value = percent_decode(F.get(parts, 1))
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(F.split(body, "&"), decode_field)


def get_field_value(fields: Column, name: Column) -> Column:
    """Return the value of the first decoded field called `name`, or null if there is none."""
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]
