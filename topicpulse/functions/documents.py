"""Strict type checking for JSON.

Spark's readers coerce types, accepting 5 as a string and "5" as a number. To distinguish them,
parse the document with the schema from `to_variant_schema`, then validate each leaf's type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# ISO 8601 timestamp. The UTC offset is required because the time is ambiguous without it.
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# Spark traverses JSON recursively and overflows the executor stack at about twice this depth.
MAX_SAFE_DEPTH = 400


def may_exceed_safe_depth(text: Column) -> Column:
    """Check whether `text` has enough opening brackets to nest beyond `MAX_SAFE_DEPTH`."""
    without_open_brackets = F.replace(F.replace(text, F.lit("{")), F.lit("["))
    length = F.octet_length(text)
    return (length > MAX_SAFE_DEPTH) & (
        length - F.octet_length(without_open_brackets) > MAX_SAFE_DEPTH
    )


def to_variant_schema(schema: DataType) -> DataType:
    """Replace every leaf type with `VariantType`, preserving the struct nesting."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in schema
            ]
        )
    return VariantType()


def cast_strictly(value: Column, schema: DataType) -> Column:
    """Cast the variant leaves of `value` to `schema`. Leaves of the wrong JSON type become null.

    Supported leaf types are string, bigint and timestamp.
    """
    if isinstance(schema, StructType):
        return F.struct(
            *(
                cast_strictly(value[field.name], field.dataType).alias(field.name)
                for field in schema
            )
        )
    if isinstance(schema, TimestampType):
        timestamp_text = F.regexp_extract(
            cast_strictly(value, StringType()), _TIMESTAMP_PATTERN, 0
        )
        with_seconds = F.regexp_replace(timestamp_text, r"\A(.{16})(?!:)", "$1:00")
        return with_seconds.try_cast(schema)
    if isinstance(schema, StringType):
        # Any JSON value can be cast to string, but only strings can be cast to binary.
        return value.try_cast("binary").cast("string")
    # Check the cast first: schema_of_variant overflows the stack on deeply nested values.
    number = value.try_cast(schema)
    return F.when(number.isNotNull() & (F.schema_of_variant(value) == "BIGINT"), number)
