"""Word shingling and prefix-filter blocking, which guarantees similar documents share a block."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from topicpulse.llm import arrays
from topicpulse.llm.census import MapReduceJob, Columns


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their counts.

    ASCII letters are lowercased. A text with at least one word but fewer than `width` forms a
    single shingle.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = arrays.concat_ranges(arrays.lengths_to_offsets(words.counts)[:-1], counts)
    word_hashes = arrays.hash_vocabulary(words)[0][words.codes]
    hashes = arrays.rabin_karp(word_hashes, starts, np.repeat(widths, counts))
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    rows = arrays.parent_indices(counts)
    first_occurrences = arrays.run_starts(rows, hashes)
    return hashes[first_occurrences], np.bincount(
        rows[first_occurrences], minlength=len(texts)
    )


class PrefixBlockingJob(MapReduceJob):
    """Assign documents to blocks so that any two similar documents share at least one.

    With shingles ordered by ascending document frequency, two sets with a Jaccard similarity of at
    least t share a shingle in their prefixes of length `size - ceil(t * size) + 1`. A shingle's
    block key identifies the first document containing it, so the many shingles shared by
    near-duplicates map to only a few blocks. A document whose prefix shingles occur in no other
    document is not assigned to any block.

    The result also includes the number of shingles `shared` with any other document, and the total
    shingle `rarity`, which is lowest for the most central document of a group.

    Within a bucket, shingles are counted by 32 bits of their hash. A collision only inflates a
    shingle's frequency, equally for all documents, so it cannot cause a missed pair. A shingle that
    occurs in several documents of a chunk is looked up once, using a positive `slot`.
    """

    questions = {
        "hash": pa.int32(),
        "row": pa.int16(),
        "holders": pa.int16(),
        "slot": pa.int32(),
    }
    answers = {
        "row": pa.int16(),
        "slot": pa.int32(),
        "frequency": pa.int64(),
        "block": pa.int64(),
    }
    notes = {
        "doc_id": pa.int64(),
        "node": pa.binary(),
        "size": pa.int64(),
        "held_slot": pa.int32(),
        "held_by": pa.int16(),
    }
    result = pa.schema(
        {
            "doc_id": pa.int64(),
            "node": pa.binary(),
            "size": pa.int64(),
            "shared": pa.int64(),
            "rarity": pa.float64(),
            "blocks": pa.list_(pa.int64()),
        }
    )

    def __init__(self, width: int, threshold: Fraction):
        self.width = width
        self.threshold = threshold

    def ask(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, Columns, Columns]:
        hashes, sizes = compute_shingle_sets(chunk["text"], self.width)
        rows = arrays.parent_indices(sizes).astype(np.int16)
        codes, unique_hashes = pd.factorize(hashes)
        doc_counts = np.bincount(codes).astype(np.int16)
        slots = np.cumsum(doc_counts > 1, dtype=np.int32) * (doc_counts > 1)
        shared_indices = np.flatnonzero(slots[codes])
        requests = {
            "hash": (unique_hashes >> 32).astype(np.int32),
            "row": rows[arrays.run_starts(np.maximum.accumulate(codes))],
            "holders": doc_counts,
            "slot": slots,
        }
        chunk_state = {
            "doc_id": chunk["doc_id"],
            "node": chunk["node"],
            "size": sizes,
            "held_slot": slots[codes[shared_indices]],
            "held_by": rows[shared_indices],
        }
        return unique_hashes.astype(np.uint32), requests, chunk_state

    def answer(
        self, bucket: pa.Table, chunk_ids: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        codes, unique_hashes = pd.factorize(arrays.flatten_list_array(bucket["hash"]))
        frequencies = np.bincount(
            codes, arrays.flatten_list_array(bucket["holders"])
        ).astype(np.int64)
        shared_indices = np.flatnonzero(frequencies[codes] > 1)
        codes = codes[shared_indices]
        rows = arrays.flatten_list_array(bucket["row"])[shared_indices]
        blocks = np.full(len(unique_hashes), np.iinfo(np.int64).max)
        np.minimum.at(
            blocks, codes, chunk_ids[shared_indices] << arrays.CHUNK_ROW_BITS | rows
        )
        return shared_indices, {
            "row": rows,
            "slot": arrays.flatten_list_array(bucket["slot"])[shared_indices],
            "frequency": frequencies[codes],
            "block": blocks[codes],
        }

    def conclude(self, chunk: pa.Table) -> Columns:
        sizes = arrays.flatten_list_array(chunk["size"])
        rows, frequencies, blocks = _get_shared_shingles(chunk)
        shared_counts = np.bincount(rows, minlength=len(sizes))
        rarity = sizes - shared_counts + np.bincount(rows, 1 / frequencies, len(sizes))

        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = -(-sizes * numerator // denominator)
        prefix_counts = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
        candidates = np.flatnonzero(prefix_counts[rows])
        rarity_order = candidates[
            np.lexsort((blocks[candidates], frequencies[candidates], rows[candidates]))
        ]
        starts = arrays.lengths_to_offsets(shared_counts * (prefix_counts > 0))[:-1]
        prefix_indices = rarity_order[arrays.concat_ranges(starts, prefix_counts)]
        prefix_indices = prefix_indices[
            np.lexsort((blocks[prefix_indices], rows[prefix_indices]))
        ]
        unique_indices = prefix_indices[
            arrays.run_starts(rows[prefix_indices], blocks[prefix_indices])
        ]
        block_counts = np.bincount(rows[unique_indices], minlength=len(sizes))
        return {
            "doc_id": pc.list_flatten(chunk["doc_id"]).combine_chunks(),
            "node": pc.list_flatten(chunk["node"]).combine_chunks(),
            "size": sizes,
            "shared": shared_counts,
            "rarity": rarity,
            "blocks": arrays.to_list_array(blocks[unique_indices], block_counts),
        }


def _get_shared_shingles(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, frequency and block of each shared shingle.

    The response for a slot is expanded to every document that contains its shingle.
    """
    slots = arrays.flatten_list_array(chunk["slot"])
    response_index_by_slot = np.zeros(slots.max(initial=0) + 1, np.int64)
    response_index_by_slot[slots] = np.arange(len(slots))
    single_doc_indices = np.flatnonzero(slots == 0)
    response_indices = np.concatenate(
        [
            single_doc_indices,
            response_index_by_slot[arrays.flatten_list_array(chunk["held_slot"])],
        ]
    )
    return (
        np.concatenate(
            [
                arrays.flatten_list_array(chunk["row"])[single_doc_indices],
                arrays.flatten_list_array(chunk["held_by"]),
            ]
        ),
        arrays.flatten_list_array(chunk["frequency"])[response_indices],
        arrays.flatten_list_array(chunk["block"])[response_indices],
    )
