"""Signature tree for a set similarity self-join within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd

from topicpulse.llm.arrays import parent_indices

_FAN_OUT = 4
# Above this many distinct tokens, bits collide and candidate pairs need exact verification.
MAX_BITS = 1 << 15
# Limits on the node pairs tested per batch and on the 64-bit bitmap words they span.
_MAX_PAIRS_PER_STEP = 1 << 12
_MAX_WORDS_PER_STEP = 1 << 18
_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)


class _Level(NamedTuple):
    """Nodes at one tree level. `hidden` is the maximum per-set count of bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_shared: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.smallest), _FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """A tree of bitmap signatures whose leaves are non-empty sets in input order.

    Internal nodes store the bitwise OR of their children's bitmaps and the range of set sizes.
    Tokens that occur in only one set get no bit, since they cannot contribute to an overlap.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], threshold: Fraction, max_bits: int = MAX_BITS
    ):
        self._sets = sets
        self._threshold = threshold
        self.pairs_tested = 0

        sizes = np.array([len(tokens) for tokens in sets])
        codes, _ = pd.factorize(np.concatenate(sets))
        is_shared = np.bincount(codes) > 1
        num_shared_tokens = int(is_shared.sum())
        self._bits_are_exact = num_shared_tokens <= max_bits
        words_per_bitmap = min(num_shared_tokens, max_bits) // 64 + 1
        shared_mask = is_shared[codes]
        rows = parent_indices(sizes)[shared_mask]
        bits = (np.cumsum(is_shared)[codes[shared_mask]] - 1) % max_bits

        bitmaps = np.zeros((len(sets), words_per_bitmap), np.uint64)
        bit_masks = np.uint64(1) << (bits & 63).astype(np.uint64)
        np.bitwise_or.at(
            bitmaps.reshape(-1), rows * words_per_bitmap + (bits >> 6), bit_masks
        )
        shared_counts = np.bincount(rows, minlength=len(sets))
        self._levels = [
            _Level(
                bitmaps,
                sizes,
                sizes,
                shared_counts,
                shared_counts - _bit_counts(bitmaps),
            )
        ]
        while len(self._levels[-1].smallest) > 1:
            self._levels.append(self._levels[-1].parents())

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all pairs of sets that meet the threshold, in batches of (left, right, overlap)."""
        return self._traverse(np.arange(len(self._sets)))

    def components(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        All `labels` must be less than the number of sets. Node pairs within the same component are
        skipped, so a large group of near-duplicates needs far fewer comparisons than it has edges.
        """
        labels = labels.copy()
        for left, right, _ in self._traverse(labels):
            while (labels_differ := labels[left] != labels[right]).any():
                left = left[labels_differ]
                right = right[labels_differ]
                min_labels, max_labels = np.sort([labels[left], labels[right]], axis=0)
                label_map = np.arange(len(labels))
                np.minimum.at(label_map, max_labels, min_labels)
                while (label_map[label_map] != label_map).any():
                    label_map = label_map[label_map]
                labels[:] = label_map[labels]
        return labels

    def _traverse(
        self, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse depth-first. The caller may merge `labels` in place between batches."""
        batch_size = max(
            1,
            min(
                _MAX_PAIRS_PER_STEP,
                _MAX_WORDS_PER_STEP // self._levels[0].bitmaps.shape[1],
            ),
        )
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            labels_differ = ~_have_same_label(labels, _FAN_OUT**height, left, right)
            left, right, overlaps = self._promising(
                height, left[labels_differ], right[labels_differ]
            )
            if height == 0:
                yield self._verified(left, right, overlaps)
                continue
            left = (left[:, None] * _FAN_OUT + _LEFT_CHILD).ravel()
            right = (right[:, None] * _FAN_OUT + _RIGHT_CHILD).ravel()
            is_valid = (left <= right) & (
                right < len(self._levels[height - 1].smallest)
            )
            left, right = left[is_valid], right[is_valid]
            for start in range(0, len(left), batch_size):
                stack.append(
                    (
                        height - 1,
                        left[start : start + batch_size],
                        right[start : start + batch_size],
                    )
                )

    def _promising(self, height: int, left: np.ndarray, right: np.ndarray):
        """Keep node pairs whose overlap upper bound meets the threshold for their smallest sets."""
        level = self._levels[height]
        self.pairs_tested += len(left)
        overlaps = np.minimum(
            _bit_counts(level.bitmaps[left] & level.bitmaps[right])
            + np.minimum(level.hidden[left], level.hidden[right]),
            np.minimum(level.most_shared[left], level.most_shared[right]),
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        passes_size_filter = denominator * np.minimum(
            level.largest[left], level.largest[right]
        ) >= (numerator * np.maximum(level.smallest[left], level.smallest[right]))
        is_candidate = passes_size_filter & self._suffices(
            overlaps, level.smallest[left] + level.smallest[right]
        )
        return left[is_candidate], right[is_candidate], overlaps[is_candidate]

    def _verified(self, left: np.ndarray, right: np.ndarray, overlaps: np.ndarray):
        if self._bits_are_exact:
            return left, right, overlaps
        sets, sizes = self._sets, self._levels[0].smallest
        intersections = (
            np.intersect1d(sets[a], sets[b], assume_unique=True)
            for a, b in zip(left, right)
        )
        overlaps = np.fromiter(map(len, intersections), np.int64, len(left))
        is_match = self._suffices(overlaps, sizes[left] + sizes[right])
        return left[is_match], right[is_match], overlaps[is_match]

    def _suffices(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return denominator * overlaps >= numerator * (size_sums - overlaps)


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _have_same_label(
    labels: np.ndarray, leaves_per_node: int, left: np.ndarray, right: np.ndarray
):
    """Return, for each node pair, whether all leaves under both nodes have the same label."""
    starts = np.arange(0, len(labels), leaves_per_node)
    min_labels = np.minimum.reduceat(labels, starts)
    max_labels = np.maximum.reduceat(labels, starts)
    return (min_labels[left] == max_labels[right]) & (
        max_labels[left] == min_labels[right]
    )
