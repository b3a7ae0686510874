"""Sparse TF-IDF vectors of hashed character n-grams, for the texts of a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicpulse.llm.arrays import CHUNK_ROW_BITS, run_starts

# A row number and a feature share 32 bits.
FEATURE_BITS = 32 - CHUNK_ROW_BITS
FEATURES = 1 << FEATURE_BITS
# There are three n-grams per character, so pieces are small enough for the processor's cache.
NGRAM_CHUNK_BYTES = 1 << 16

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """The non-zero entries of a matrix, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    row_count: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """The product with `weights`, which has one line of column weights per output."""
        products = np.zeros((self.row_count, len(weights)))
        starts = run_starts(self.rows)
        for output, line in enumerate(weights):
            terms = line.take(self.columns) * self.values
            products[self.rows[starts], output] = np.add.reduceat(terms, starts)
        return products


class Vocabulary(NamedTuple):
    """The `column` and `idf` of every hashed n-gram. One that is not in use has an idf of 0."""

    column: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Sublinear term frequency times idf, scaled to unit length."""
        rows, features, counts, row_count = count_ngrams(texts)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf.take(features)
        starts = run_starts(rows)
        lengths = np.maximum(np.sqrt(np.add.reduceat(values * values, starts)), 1e-12)
        values /= np.repeat(lengths, np.diff(starts, append=len(rows)))
        return SparseRows(rows, self.column.take(features), values, row_count)


def count_ngrams(texts: pa.Array) -> SparseRows:
    """How often each text of a piece has each n-gram of one to three characters.

    Texts are lower-cased, and every ASCII character but a letter counts as a space.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    codes = np.where(
        (codes < 128) & (codes - ord("a") >= 26), np.uint32(ord(" ")), codes
    )
    rows = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    rows = np.repeat(rows, list(map(len, padded)))

    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for last in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + codes[last:]) * _HASH_MULTIPLIER
        within_one_text = rows[last:] == rows[: len(hashes)]
        keys.append((rows[last:] | (hashes >> CHUNK_ROW_BITS))[within_one_text])
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    return SparseRows(
        keys >> FEATURE_BITS, (keys % FEATURES).astype(np.intp), counts, len(padded)
    )
