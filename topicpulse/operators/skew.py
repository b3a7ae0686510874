"""Join strategies for skewed data, where a few hot keys may account for many of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.operators import frames
from topicpulse.session import partition_count
from topicpulse.storage.workspace import materialize

# Number of most frequent keys handled as hot keys. No other key can then account for more than
# 1 / FREQUENT_KEYS of the rows.
FREQUENT_KEYS = 20_000
# Size, in 64-bit words, of the Bloom filter used to avoid shuffling wide rows.
_SIEVE_WORDS = 1 << 17


class SkewedLookup:
    """A materialized lookup table of narrow rows, one per key, for joins with skewed input.

    A small table is broadcast. For a larger one, only the `FREQUENT_KEYS` rows with the highest
    `frequency` are broadcast, so input rows with those keys are never shuffled, and the remaining
    shuffle has no hot key.
    """

    def __init__(
        self, table: DataFrame, key: str, frequency: str, size: int | None = None
    ):
        """Runs a count on the table unless its `size`, measured in narrow rows, is given."""
        self._table = table
        self._key = key
        self._frequent = None
        if (table.count() if size is None else size) > self.broadcast_limit():
            self._frequent = _get_hot_keys(table, key, frequency)

    @staticmethod
    def broadcast_limit() -> int:
        """Return the maximum row count for broadcasting the whole table."""
        return frames.BROADCAST_LIMIT

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the table's columns to `rows` with an inner or left join on the key."""
        if self._frequent is None:
            return rows.join(F.broadcast(self._table), self._key, how)
        hot_joined = rows.join(F.broadcast(self._frequent), self._key)
        remaining = rows.join(
            F.broadcast(self._frequent.select(self._key)), self._key, "left_anti"
        )
        return hot_joined.unionByName(
            remaining.join(self._table.hint("merge"), self._key, how)
        )


class BoundedBroadcastLookup(SkewedLookup):
    """A lookup that broadcasts at most `FREQUENT_KEYS` rows, for jobs with many such joins.

    A broadcast stays in memory until a garbage collection after its last use, so they accumulate.
    """

    @staticmethod
    def broadcast_limit() -> int:
        return min(FREQUENT_KEYS, frames.BROADCAST_LIMIT)


def join_prefiltered(
    rows: DataFrame, keys: DataFrame, key: str, probe_col: str, how: str
) -> DataFrame:
    """Join wide `rows` to any number of materialized `keys`, as `left_semi` or `left_anti`.

    `probe_col` is a cheap column in both tables that must be equal whenever `key` is. For a large
    key set, only a fixed-size, single-hash Bloom filter on `probe_col` is broadcast. Rows that it
    rules out are not shuffled; the rest are shuffled for the exact join.
    """
    if keys.count() <= BoundedBroadcastLookup.broadcast_limit():
        return rows.join(F.broadcast(keys.select(key)), key, how)
    probe_hash = F.xxhash64(probe_col)
    word_index = F.pmod(F.shiftright(probe_hash, 6), _SIEVE_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(probe_hash, 64).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    joined = rows.join(bitmap, is_set, "left_semi").join(
        keys.select(key).hint("merge"), key, how
    )
    if how == "left_semi":
        return joined
    return joined.unionByName(rows.join(bitmap, is_set, "left_anti"))


def join_salted(
    rows: DataFrame,
    right: DataFrame,
    key: str,
    key_counts: DataFrame,
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner, left or semi join to a `right` side that is too large to broadcast.

    `key_counts` holds each `key` and its `count` in `rows`. Rows with a hot key are salted by the
    hash of `salt_source`, with a bucket count proportional to the key's share of all rows. The
    matching rows of `right` are replicated for each salt value.
    """
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 1
    buckets_per_key = F.ceil(
        F.col("count") * (4 * partition_count(rows.sparkSession) / total_rows)
    )
    hot_keys = F.broadcast(
        _get_hot_keys(key_counts, key, "count").select(
            key, buckets_per_key.alias("_lanes")
        )
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_lane", salt).drop("_lanes")

    salted = with_salt(rows, F.pmod(F.xxhash64(salt_source), num_buckets))
    replicated = with_salt(
        right, F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "_lane"], how).drop("_lane")


def join_skewed_references(
    rows: DataFrame, targets: DataFrame, key: str, id_col: str, how: str = "inner"
) -> DataFrame:
    """Join materialized, narrow `rows` to `targets` on a possibly skewed foreign `key`.

    Input that fits in a single task is joined without salting. For larger input, references are
    counted per key first, and hot keys are salted by `id_col`.
    """
    if rows.count() <= frames.BROADCAST_LIMIT:
        return (F.broadcast(rows) if how == "inner" else rows).join(targets, key, how)
    key_counts = materialize(rows.groupBy(key).count())
    return join_salted(rows, targets, key, key_counts, F.col(id_col), how)


def _get_hot_keys(table: DataFrame, key: str, frequency: str) -> DataFrame:
    return table.orderBy(F.desc(frequency), key).limit(FREQUENT_KEYS)
