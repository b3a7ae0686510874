"""Cross-document substring deduplication using Rabin-Karp hashes of sliding windows.

A word is a sequence of characters other than ASCII whitespace, and a window is a fixed number of
consecutive words in one document. Each window gets two independent 64-bit rolling hashes: a routing
hash that selects its bucket and a fingerprint that identifies it within the bucket. Buckets have a
fixed size, so the collision probability per window stays near 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm import arrays
from topicpulse.llm.census import MapReduceJob, Columns, run_map_reduce
from topicpulse.llm.columns import document_key, select_id_and_text
from topicpulse.operators.frames import broadcast_if_small
from topicpulse.storage.workspace import materialize

_INTERVALS_TYPE = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, removed {_INTERVALS_TYPE}"
)
_KNOWN_DUPLICATE = -1


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove all words in windows that also occur in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `text` (the remaining words, joined by single spaces),
    `n_words`, `n_removed` and `removed` (merged, half-open intervals of zero-based word positions).
    Duplicates are detected on the original input, before any words are removed.

    Null or empty texts have no words. Texts shorter than the window are kept, and long texts are
    never truncated. Repeats within a document, or across rows with the same `doc_id`, do not count
    as duplicates. Rows with a null `doc_id` keep all their words and do not affect other rows.
    Empty input produces an empty result, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_docs = select_id_and_text(documents).select(
        "doc_id", document_key().alias("key"), "text"
    )
    docs_with_id = keyed_docs.where(F.col("doc_id").isNotNull())
    intervals = run_map_reduce(_RepeatedWindowJob(window), docs_with_id)
    removals = materialize(intervals.dropDuplicates(["key"]))
    interval_count = removals.agg(F.sum(F.size("removed"))).first()[0] or 0
    removed = F.coalesce("removed", F.array().cast(_INTERVALS_TYPE))
    return (
        keyed_docs.join(broadcast_if_small(removals, interval_count), "key", "left")
        .select("doc_id", "text", removed.alias("removed"))
        .mapInArrow(_remove_intervals, _RESULT_SCHEMA)
    )


class _RepeatedWindowJob(MapReduceJob):
    """Finds the intervals to remove from each document that contains duplicate windows.

    Positions are word offsets within a chunk. Only a window's first occurrence in the chunk
    (`leader`) is compared with the rest of the corpus. A later occurrence (`echo`) is a known
    duplicate if its `doc_id` is larger, and otherwise inherits the first occurrence's status.
    """

    # Positions are split into 16-bit halves because the upper half rarely varies and compresses well.
    questions = {
        "hash": pa.int64(),
        "doc_id": pa.int64(),
        "upper": pa.int16(),
        "lower": pa.int16(),
    }
    answers = {"lost": pa.int32()}
    notes = {
        "key": pa.string(),
        "n_words": pa.int32(),
        "echo": pa.int32(),
        "leader": pa.int32(),
    }
    result = pa.schema(
        {
            "key": pa.string(),
            "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        }
    )

    def __init__(self, window: int):
        self.window = window

    def ask(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, Columns, Columns]:
        words = arrays.split_words(chunk["text"])
        fingerprints, routing_hashes = arrays.hash_vocabulary(words)
        window_counts = np.maximum(words.counts - self.window + 1, 0)
        positions = arrays.concat_ranges(
            arrays.lengths_to_offsets(words.counts)[:-1], window_counts
        )
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), window_counts)

        hashes = arrays.rabin_karp(fingerprints[words.codes], positions, self.window)
        codes, unique_hashes = pd.factorize(hashes.view(np.int64))
        first_indices = arrays.run_starts(np.maximum.accumulate(codes))
        repeat_indices = np.flatnonzero(first_indices[codes] != np.arange(len(codes)))
        source_indices = first_indices[codes[repeat_indices]]

        first_positions = positions[first_indices]
        routing_keys = (
            arrays.rabin_karp(routing_hashes[words.codes], first_positions, self.window)
            >> 24
        )
        requests = {
            "hash": unique_hashes,
            "doc_id": doc_ids[first_indices],
            "upper": (first_positions >> 16).astype(np.int16),
            "lower": first_positions.astype(np.int16),
        }
        chunk_state = {
            "key": chunk["key"],
            "n_words": words.counts,
            "echo": positions[repeat_indices],
            "leader": np.where(
                doc_ids[repeat_indices] > doc_ids[source_indices],
                _KNOWN_DUPLICATE,
                positions[source_indices],
            ),
        }
        return routing_keys, requests, chunk_state

    def answer(
        self, bucket: pa.Table, senders: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        codes, unique_hashes = pd.factorize(arrays.flatten_list_array(bucket["hash"]))
        repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
        codes = codes[repeated]
        doc_ids = arrays.flatten_list_array(bucket["doc_id"])[repeated]
        min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        duplicates = repeated[doc_ids > min_doc_ids[codes]]
        upper, lower = (
            arrays.flatten_list_array(bucket[half])[duplicates]
            for half in ("upper", "lower")
        )
        return duplicates, {
            "lost": upper.astype(np.int32) << 16 | lower.view(np.uint16)
        }

    def conclude(self, chunk: pa.Table) -> Columns:
        offsets = arrays.lengths_to_offsets(arrays.flatten_list_array(chunk["n_words"]))
        is_duplicate = np.zeros(offsets[-1], bool)
        is_duplicate[arrays.flatten_list_array(chunk["lost"])] = True
        first_positions = arrays.flatten_list_array(chunk["leader"])
        is_duplicate[arrays.flatten_list_array(chunk["echo"])] = (
            first_positions == _KNOWN_DUPLICATE
        ) | is_duplicate[first_positions]

        starts = np.flatnonzero(is_duplicate)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        group_ids = np.cumsum(np.diff(starts, prepend=0) > self.window)
        first = arrays.run_starts(rows, group_ids)
        last = first + np.diff(first, append=len(starts)) - 1
        doc_offsets = offsets[rows[first]]
        intervals = pa.StructArray.from_arrays(
            [starts[first] - doc_offsets, starts[last] + self.window - doc_offsets],
            ["start", "end"],
        )
        affected_rows, interval_counts = np.unique(rows[first], return_counts=True)
        return {
            "key": pc.list_flatten(chunk["key"]).combine_chunks().take(affected_rows),
            "removed": arrays.to_list_array(intervals, interval_counts),
        }


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        words = arrays.split_words(chunk["text"])
        starts, ends = (
            bound.to_numpy() for bound in chunk["removed"].flatten().flatten()
        )
        rows = arrays.parent_indices(chunk["removed"].value_lengths().to_numpy())
        removed = arrays.concat_ranges(
            arrays.lengths_to_offsets(words.counts)[rows] + starts, ends - starts
        )
        n_removed = np.bincount(rows, ends - starts, chunk.num_rows).astype(np.int64)
        remaining_words = words.vocabulary.take(np.delete(words.codes, removed))
        separator = pa.scalar(" ", remaining_words.type)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.binary_join(
                    arrays.to_list_array(remaining_words, words.counts - n_removed),
                    separator,
                ),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": chunk["removed"],
            }
        )
