"""Native Spark column expressions for documents, evaluated in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All ASCII characters except a-z and 0-9 are word separators. Java matches an explicitly listed
# character class using a bit set, which is several times faster than a list of ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}"
    for code in range(128)
    if chr(code) not in string.ascii_lowercase + string.digits
)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the `doc_id` and `text` columns used by every operator. Null text becomes empty."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a compact, non-null join key from `doc_id` and a hash of `text`."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using Spark's much faster `lower` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def normalized_words(text: Column) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def filter_by_document_key(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join `documents` to `keys`, whose `key` column holds `document_key` values."""
    keyed_documents = documents.select(
        F.struct("*").alias("row"), document_key().alias("key")
    )
    return keyed_documents.join(keys, "key", how).select("row.*")
