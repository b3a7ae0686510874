"""Wavelet matrix (Claude, Navarro and Ordonez, 2015) for storing the token ids of one shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Ranks are sampled once per block of this many 64-bit words.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Ids are partitioned in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class WaveletMatrix:
    """Stores ids as one bit-plane per bit, most significant bit first.

    Between planes, the ids are stably partitioned by the current bit, with zeros before ones.
    Rank and select queries map a position through that permutation in either direction.
    """

    def __init__(self, planes: bytes, length: int):
        self.planes = planes
        self.length = length
        self._blocks = np.frombuffer(planes, "<u8").reshape(
            -1, _block_count(length), _BLOCK_WORDS
        )

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Encode non-negative `ids`, using one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros(
            (max_id.bit_length(), _block_count(len(ids)) * _BLOCK_BITS // 8), np.uint8
        )
        reordered = np.empty_like(ids)
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = (ids & (1 << shift)) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            for chunk, indices, destination in _iter_partition_moves(bits):
                reordered[destination] = ids[chunk].take(indices)
            ids, reordered = reordered, ids
        return cls(planes.tobytes(), len(ids))

    def decode(self) -> np.ndarray:
        """Return all ids in their original order."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self._blocks)) - 1))
        restored = np.empty_like(ids)
        for shift, plane in enumerate(self._blocks[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            ids[self.length - np.count_nonzero(bits) :] |= 1 << shift
            for chunk, indices, source in _iter_partition_moves(bits):
                restored[chunk][indices] = ids[source]
            ids, restored = restored, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at `positions` without decoding the rest of the sequence."""
        ids = np.zeros(len(positions), np.int64)
        for level in range(len(self._blocks)):
            bits = self._rank(level, 1, positions + 1) - self._rank(level, 1, positions)
            ids = ids << 1 | bits
            positions = self._down(level, bits, positions)
        return ids

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token_id` in the range [`start`, `end`)."""
        range_start, range_end = self._bottom_range(
            token_id, start, self.length if end is None else end
        )
        return int(range_end - range_start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        positions = np.arange(*self._bottom_range(token_id, 0, self.length))
        for shift, level in enumerate(reversed(range(len(self._blocks)))):
            bit = token_id >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _bottom_range(self, token_id: int, start: int, end: int) -> np.ndarray:
        if not 0 <= token_id < 1 << len(self._blocks):
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for level, shift in enumerate(reversed(range(len(self._blocks)))):
            bounds = self._down(level, token_id >> shift & 1, bounds)
        return bounds

    @cached_property
    def _ones_before(self) -> np.ndarray:
        counts = np.bitwise_count(self._blocks).sum(axis=2, dtype=np.int64)
        return np.pad(counts.cumsum(axis=1), ((0, 0), (1, 0)))

    def _zeros(self, level: int) -> int:
        return self.length - self._ones_before[level, -1]

    def _down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        return self._rank(level, bits, positions) + bits * self._zeros(level)

    def _rank(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        """Count the bits equal to `bits` before each position in the plane."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self._blocks[level, blocks] & ~(~np.uint64(0) << mask_widths)
        ones_in_block = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        ones = self._ones_before[level, blocks] + ones_in_block
        return np.where(bits, ones, positions - ones)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        ones = self._ones_before[level, :-1]
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS // 2
        while step:
            positions += step * (self._rank(level, bit, positions + step) <= ranks)
            step //= 2
        return positions


def _block_count(length: int) -> int:
    return length // _BLOCK_BITS + 1


def _iter_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk slice, indices in chunk, destination slice) for a stable partition by `bits`."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            indices = np.flatnonzero(mask)
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
