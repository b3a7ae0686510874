"""Detect benchmark items in training documents using a prefix-filtered join on word shingles.

Items are split into sliding windows, and windows into overlapping shingles. A document containing
enough of a window's shingles must contain at least one from its prefix (its few rarest shingles),
so only prefix shingles are joined to the documents. Each match determines a candidate start
position. If the window is within bounds there, it is verified against the document word by word.
Everything runs in the JVM, and full document text is never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import (
    normalized_words,
    document_key,
    select_id_and_text,
    filter_by_document_key,
    text_or_empty,
)
from topicpulse.operators.frames import broadcast_if_small, with_column_no_pushdown
from topicpulse.operators.skew import SkewedLookup, join_salted
from topicpulse.storage.workspace import materialize

# Maximum number of 64-bit words in the Bloom filter of benchmark shingles. Each shingle sets three
# bits in one word. An oversized benchmark only sends more false positives to the join.
_FILTER_WORDS = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_size: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and matched benchmark `item_ids` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    (`item_id`, `text`) is split into sliding windows of `window` words; a shorter item forms one
    window. A window matches when at least the `containment` fraction of its shingles align with
    the document, so the default requires an exact match. `hit_words` holds the sorted, zero-based
    positions of the words covered by any match, and `item_ids` holds distinct, sorted strings.

    Null or empty texts in either table have no words, and long texts are never truncated. Duplicate
    documents and those with null ids each produce a row. Duplicate items count once, and an item
    with a null id contributes to `hit_words` but not `item_ids`. An empty benchmark matches nothing,
    empty `documents` gives an empty result, and other columns are ignored.
    """
    lengths, hits = _compute_lengths_and_hits(
        documents, benchmark, window, shingle_size, containment
    )
    return lengths.join(
        broadcast_if_small(hits, _count_hit_elements(hits)), "key", "left"
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_size: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Drop rows for which `find_contamination` reports a match, preserving all columns."""
    _, hits = _compute_lengths_and_hits(
        documents, benchmark, window, shingle_size, containment
    )
    return filter_by_document_key(
        documents, broadcast_if_small(hits.select("key")), "left_anti"
    )


def _compute_lengths_and_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    shingle_size: int,
    containment: float,
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents and hits for contaminated ones, both keyed by `key`."""
    if not 1 <= shingle_size <= window or not 0 < containment <= 1:
        raise ValueError("a shingle fits into a window, and containment lies in (0, 1]")
    windows = materialize(
        _build_benchmark_windows(benchmark, window, shingle_size, containment)
    )
    shingles = materialize(_explode_shingles(windows, shingle_size))
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        shingle_size
    ]

    candidates = materialize(
        _find_candidate_positions(documents, shingles, sorted(widths), window)
    )
    occurrences = candidates.where(F.col("context").isNotNull())
    frequencies = materialize(occurrences.groupBy("shingle").count())
    prefixes = _select_prefix_shingles(windows, shingles, frequencies)

    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.size("words") <= F.col("n_words"))
    candidate_span = F.slice(
        "context", start - F.col("context_start") + 1, F.size("words")
    )
    hit_positions = F.sequence(start, start + F.size("words") - 1)
    hits = (
        join_salted(
            occurrences, prefixes, "shingle", frequencies, F.struct("key", "position")
        )
        .where(
            F.when(
                in_bounds, _count_aligned_shingles(candidate_span) >= F.col("required")
            )
        )
        .groupBy("key")
        .agg(
            _array_union_agg(hit_positions).alias("hit_words"),
            _array_union_agg(F.col("item_ids")).alias("item_ids"),
        )
    )
    return candidates.where("is_first").select("key", "doc_id", "n_words"), materialize(
        hits
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, shingle_size: int, containment: float
) -> DataFrame:
    """Return distinct windows with `words`, `item_ids`, shingle `width` and `required` matches."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items = with_column_no_pushdown(
        items, "all_words", normalized_words(text_or_empty())
    )
    last_start = F.greatest(F.size("all_words") - window + 1, F.lit(1))
    width = F.least(F.size("words"), F.lit(shingle_size))
    shingle_count = F.size("words") - width + 1
    return (
        items.where(F.size("all_words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("all_words", F.col("start"), window).alias("words"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumns(
            {
                "window": F.unhex(F.sha2(F.concat_ws(" ", "words"), 256)),
                "width": width,
                "shingle_count": shingle_count,
                "required": F.greatest(
                    F.ceil(F.round(shingle_count * containment, 9)), F.lit(1)
                ),
            }
        )
    )


def _explode_shingles(windows: DataFrame, max_width: int) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.col("shingle_count") - 1))
    return windows.withColumn("offset", offsets).select(
        "window",
        "offset",
        _shingle_hash_at(F.col("offset"), max_width).alias("shingle"),
    )


def _shingle_hash_at(position: Column, max_width: int) -> Column:
    """Hash `width` words starting at `position`. `xxhash64` ignores the trailing null padding."""
    return F.xxhash64(
        *(
            F.when(F.col("width") > i, F.get("words", position + i))
            for i in range(max_width)
        )
    )


def _find_candidate_positions(
    documents: DataFrame, shingles: DataFrame, widths: list[int], window: int
) -> DataFrame:
    """Find positions that may match a benchmark shingle, with the surrounding words as `context`.

    Also emit one `is_first` row per document, so that documents only need to be scanned once.
    """
    slot = F.pmod("shingle", F.lit(_FILTER_WORDS))
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))")
        for shift in (32, 38, 44)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = shingles.groupBy(slot.alias("slot")).agg(
        F.bit_or(mask).alias("bits")
    )

    texts = select_id_and_text(documents).select(
        "doc_id", document_key().alias("key"), "text"
    )
    positions = (
        with_column_no_pushdown(texts, "words", normalized_words(F.col("text")))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .withColumn("shingle", _shingle_hash_at(F.col("position"), widths[-1]))
        .join(F.broadcast(bloom_filter), slot == F.col("slot"), "left")
    )
    is_first = (F.col("position") == 0) & (F.col("width") == widths[0])
    is_candidate = F.col("bits").bitwiseAND(mask) == mask
    context_margin = window - F.col("width")
    context_start = F.greatest(F.col("position") - context_margin, F.lit(0))
    return positions.where(is_first | is_candidate).select(
        *("key", "doc_id", "position", "shingle"),
        F.size("words").alias("n_words"),
        is_first.alias("is_first"),
        context_start.alias("context_start"),
        F.when(
            is_candidate, F.slice("words", context_start + 1, window + context_margin)
        ).alias("context"),
    )


def _select_prefix_shingles(
    windows: DataFrame, shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each window's k + 1 rarest shingles in the corpus, given k allowed mismatches."""
    benchmark_counts = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    shingle_stats = materialize(benchmark_counts.join(frequencies, "shingle", "left"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "uses", "offset"
    )
    return (
        SkewedLookup(shingle_stats, "shingle", "uses")
        .join(shingles)
        .withColumn("rank", F.row_number().over(by_frequency))
        .join(windows, "window")
        .where(F.col("rank") <= F.col("shingle_count") - F.col("required") + 1)
        .where(F.col("count").isNotNull())
        .select(
            "shingle",
            "offset",
            "words",
            "width",
            "shingle_count",
            "required",
            "item_ids",
        )
    )


def _count_aligned_shingles(span: Column) -> Column:
    """Count the window's shingles that match at the same offset in an equal-length `span`."""

    def matches_at(start: Column) -> Column:
        return F.slice(span, start, F.col("width")) == F.slice(
            "words", start, F.col("width")
        )

    match_count = F.size(
        F.filter(F.sequence(F.lit(1), F.col("shingle_count")), matches_at)
    )
    return F.when(span == F.col("words"), F.col("shingle_count")).otherwise(match_count)


def _array_union_agg(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _count_hit_elements(hits: DataFrame) -> int:
    return hits.agg(F.sum(F.size("hit_words") + F.size("item_ids"))).first()[0] or 0
