"""Look up the words of each row in a dictionary table of any size."""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from topicpulse.operators.frames import (
    broadcast_if_small,
    collect_if_small,
    typed_literal,
    with_column_no_pushdown,
)
from topicpulse.operators.skew import SkewedLookup
from topicpulse.storage.workspace import materialize

# A dictionary with up to this many entries is inlined in the query plan as a literal.
INLINE_LIMIT = 30_000
# Up to this many entries, scanning the row for each entry is faster than looking up every word.
SCAN_LIMIT = 64

_WORDS_PER_BUCKET = 4
# The delimiters are punctuation, which never appears in a cleaned word.
_WORD_DELIMITER = ";"
_NUMBER_DELIMITER = "="


class Lookup:
    """A dictionary built from `table`, with entries of the given `fields` keyed by `word`.

    The dictionary's size is checked once. Within `INLINE_LIMIT` it becomes a literal in the plan,
    so that a lookup needs no shuffle. A larger dictionary is joined instead, with the same result.
    Both strategies support streaming DataFrames and can precede a streaming aggregation.
    """

    def __init__(self, table: DataFrame, word: Column, *fields: str):
        self._table = table.select(*fields, word.alias("_word")).where(
            F.col("_word").isNotNull()
        )
        self._fields = fields
        self._entry_type = StructType(self._table.schema.fields[:-1])
        self._inline = collect_if_small(
            self._table.select("*", F.hash("_word")), INLINE_LIMIT
        )

    def entry_per_word(self, rows: DataFrame, words: Column, name: str) -> DataFrame:
        """Add an array with each word's entry or null. Words must be unique in the dictionary."""
        return self._per_word(rows, words, name, unique=True)

    def entries_per_word(self, rows: DataFrame, words: Column, name: str) -> DataFrame:
        """Add a nested array with each word's entries, or null for an unmatched word."""
        return self._per_word(rows, words, name, unique=False)

    def all_entries(self, rows: DataFrame, words: Column, name: str) -> DataFrame:
        """Add a flat array of the entries that match the distinct `words`."""
        matched = self.entries_per_word(rows, F.array_distinct(words), name)
        return with_column_no_pushdown(matched, name, F.flatten(F.array_compact(name)))

    def first_entry(self, rows: DataFrame, words: Column, name: str) -> DataFrame:
        """Add the smallest entry that matches any of `words`, comparing fields in order."""
        if self._inline is None or len(self._inline) > SCAN_LIMIT:
            return self.all_entries(rows, words, name).withColumn(
                name, F.array_min(name)
            )
        sorted_rows = sorted(self._inline)
        keys = typed_literal([row["_word"] for row in sorted_rows], "array<string>")
        entries = [dict(zip(self._fields, row)) for row in sorted_rows]
        # array_intersect preserves the order of its first array.
        position = F.array_position(
            keys, F.get(F.array_intersect(keys, words), 0)
        ).cast("int")
        first_match = F.element_at(
            typed_literal(entries, ArrayType(self._entry_type)), position
        )
        return with_column_no_pushdown(rows, name, first_match)

    def _per_word(
        self, rows: DataFrame, words: Column, name: str, unique: bool
    ) -> DataFrame:
        if self._inline is None:
            join = self._joined_to_stream if rows.isStreaming else self._joined
            joined = join(rows.withColumn("_sought", words).drop(name))
            entries = F.transform(
                "_found", lambda matches: matches[0] if unique else matches
            )
            entries = F.when(
                F.col("_sought").isNotNull(), F.coalesce(entries, F.array())
            )
            return joined.withColumn(name, entries).drop("_sought", "_found")
        return rows.withColumn(name, self._hashed(words, unique))

    @cached_property
    def _hash_table(self) -> tuple[list[str], list[list[dict]]]:
        """Hash buckets such as ';good=0;bad=1', and the distinct entry lists they index into."""
        entries_by_word = defaultdict(list)
        for *entry, word, word_hash in self._inline:
            if _WORD_DELIMITER not in word and _NUMBER_DELIMITER not in word:
                entries_by_word[word, word_hash].append(dict(zip(self._fields, entry)))
        buckets = [""] * (1 << (len(entries_by_word) // _WORDS_PER_BUCKET).bit_length())
        distinct_values = {}
        for (word, word_hash), entries in entries_by_word.items():
            index, _ = distinct_values.setdefault(
                repr(entries), (len(distinct_values), entries)
            )
            buckets[
                word_hash % len(buckets)
            ] += f"{_WORD_DELIMITER}{word}{_NUMBER_DELIMITER}{index}"
        return buckets, [entries for _, entries in distinct_values.values()]

    def _hashed(self, words: Column, unique: bool) -> Column:
        """Probe a hash table whose buckets are strings of words and their value indexes.

        A map literal is too slow: Spark scans it linearly, and serializing its thousands of
        objects to every task exceeds the time budget of a micro-batch.
        """
        buckets, distinct_values = self._hash_table
        table = typed_literal(buckets, "array<string>")
        mask = len(buckets) - 1
        values = typed_literal(distinct_values, ArrayType(ArrayType(self._entry_type)))

        def probe(word: Column) -> Column:
            bucket = F.get(table, F.hash(word).bitwiseAND(mask))
            delimited_word = F.concat(
                F.lit(_WORD_DELIMITER), word, F.lit(_NUMBER_DELIMITER)
            )
            suffix = F.call_function(
                "substring_index", bucket, delimited_word, F.lit(-1)
            )
            index = F.substring_index(suffix, _WORD_DELIMITER, 1)
            entries = F.get(values, index.cast("int"))
            # The first check is redundant, but short-circuits most misses without a string copy.
            is_match = bucket.contains(word) & bucket.contains(delimited_word)
            return F.when(is_match, entries[0] if unique else entries)

        return F.transform(words, probe)

    @cached_property
    def _filed(self) -> tuple[DataFrame, int]:
        """The materialized table of entries (`_found`) per `_word`, and the total entry count."""
        entries = F.collect_list(F.struct(*self._fields)).alias("_found")
        return (
            materialize(self._table.groupBy("_word").agg(entries)),
            self._table.count(),
        )

    def _joined(self, rows: DataFrame) -> DataFrame:
        """Add `_found`: explode `_sought`, join with hot keys handled separately, and regroup."""
        dictionary, entry_count = self._filed
        # Materialize the row IDs first, so that a retried task cannot generate different ones.
        rows_with_id = materialize(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
        exploded = rows_with_id.select(
            "_row", F.posexplode("_sought").alias("_place", "_word")
        )
        vocabulary = materialize(
            exploded.groupBy("_word").count().join(dictionary, "_word", "left")
        )
        lookup = SkewedLookup(
            vocabulary, "_word", "count", max(entry_count, vocabulary.count())
        )
        sorted_matches = F.sort_array(F.collect_list(F.struct("_place", "_found")))[
            "_found"
        ]
        matches = (
            lookup.join(exploded, "left")
            .groupBy("_row")
            .agg(sorted_matches.alias("_found"))
        )
        return rows_with_id.join(matches, "_row", "left").drop("_row")

    def _joined_to_stream(self, rows: DataFrame) -> DataFrame:
        """Like `_joined`, but regroup with a grouped map, which is stateless on a stream.

        The original row is carried in a header record at position 0, ahead of its words. Each
        group is a subset of one input partition.
        """

        def regroup(group: pa.Table) -> pa.Table:
            keys = zip(group["_row"].to_pylist(), group["_place"].to_pylist())
            index_by_key = {key: index for index, key in enumerate(keys)}
            headers = group.filter(group["_whole"].is_valid())
            word_counts = headers["_size"].to_pylist()
            indices = [
                index_by_key.get((row_key, position))
                for row_key, word_count in zip(headers["_row"].to_pylist(), word_counts)
                for position in range(1, word_count + 1)
            ]
            entries = (
                group["_found"].combine_chunks().take(pa.array(indices, pa.int64()))
            )
            matches = pa.ListArray.from_arrays([0, *accumulate(word_counts)], entries)
            regrouped = pa.table({"_whole": headers["_whole"], "_found": matches})
            return regrouped.cast(to_arrow_schema(schema))

        dictionary, entry_count = self._filed
        padded_words = F.concat(F.array(F.lit(None)), F.coalesce("_sought", F.array()))
        keyed = rows.select(
            F.struct("*").alias("_whole"),
            F.sha2(F.to_json(padded_words), 256).alias("_row"),
            F.spark_partition_id().alias("_source"),
            padded_words.alias("_headed"),
        )
        is_header = F.col("_place") == 0
        exploded = keyed.select(
            "*", F.posexplode("_headed").alias("_place", "_word")
        ).select(
            *("_row", "_source", "_place"),
            F.when(is_header, F.col("_whole")).alias("_whole"),
            (F.size("_headed") - 1).alias("_size"),
            F.when(is_header, F.col("_row")).otherwise(F.col("_word")).alias("_word"),
        )
        schema = StructType([exploded.schema["_whole"]])
        schema.add("_found", ArrayType(dictionary.schema["_found"].dataType))
        return (
            exploded.join(broadcast_if_small(dictionary, entry_count), "_word", "left")
            .where(is_header | F.col("_found").isNotNull())
            .groupBy("_source", F.substring("_row", 1, 1))
            .applyInArrow(regroup, schema)
            .select("_whole.*", "_found")
        )
