"""Vectorised helpers for processing Arrow batches of text within Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at once. Intermediate arrays use about 20 times as much memory.
CHUNK_BYTES = 4 << 20
# Row indices within a chunk fit in this many bits.
CHUNK_ROW_BITS = 14

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class EncodedWords(NamedTuple):
    """Flattened words of multiple texts, dictionary-encoded as `codes` into a `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def chunk_bounds(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (offset, length) per chunk of up to `max_bytes`. A larger text gets its own chunk."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_offset = end_offsets[start - 1] if start else 0
        row_count = (
            int(np.searchsorted(end_offsets, byte_offset + max_bytes, side="right"))
            - start
        )
        length = min(max(row_count, 1), 1 << CHUNK_ROW_BITS)
        yield start, length
        start += length


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the size of `text`. Individual texts are never split."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], max_bytes):
            yield batch.slice(*bounds)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS at the end of a task.

    Spark reuses Python workers across tasks, and their allocators would otherwise retain their
    peak allocation while the executor JVM needs that memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy()[is_word], counts)


def count_words(texts: pa.Array) -> np.ndarray:
    """Compute `split_words(texts).counts` from the raw bytes without materializing the words."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    text_bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_space = (text_bytes == 32) | (text_bytes - np.uint8(9) <= 4)
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_boundary[:-1] & ~is_space), offsets)
    )


def hash_vocabulary(words: EncodedWords) -> np.ndarray:
    """Return two independent 64-bit hashes per vocabulary entry, as an array of shape (2, n)."""
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(map(xxhash.xxh3_128_digest, word_bytes))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T.copy()


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each window of `values`, in O(1) per window.

    Equal windows have the same hash regardless of position. The high bits are the best mixed.
    """
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all `columns`."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
