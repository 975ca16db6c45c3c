"""Exact Jaccard self-join of token sets by dual traversal of a signature tree."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_BITS_PER_TOKEN = 16
_PAIRS_PER_BATCH = 512


class _Level(NamedTuple):
    """The nodes at one height. ``hidden`` is the maximum bit collision count of a node's sets."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_tokens: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return _Level(
            *(merge(*_sibling_pairs(values)) for merge, values in zip(reducers, self))
        )


def _sibling_pairs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each parent's left and right children. A single child is paired with itself."""
    return (
        values[::2],
        values[np.minimum(np.arange(1, len(values) + 1, 2), len(values) - 1)],
    )


class SignatureTree:
    """A binary tree whose nodes hold the OR of their sets' bitmaps and the range of their sizes.

    ``tokens[i]`` holds the sorted hashes of set ``i``, optionally omitting those unique to that
    set, and ``sizes[i]`` is its full size. Pruning works best when similar sets are adjacent.
    """

    def __init__(
        self, tokens: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ):
        self._tokens, self._sizes = tokens, sizes
        self._above = threshold.numerator
        self._below = threshold.denominator
        counts = np.array([len(hashes) for hashes in tokens])
        width = max(64, 1 << int(_BITS_PER_TOKEN * counts.mean()).bit_length())
        bits = np.zeros((len(tokens), width), dtype=bool)
        bits[
            np.repeat(np.arange(len(tokens)), counts),
            np.concatenate(tokens) & width - 1,
        ] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self._levels = [
            _Level(bitmaps, sizes, sizes, counts, counts - _popcount(bitmaps))
        ]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def links(self, groups: np.ndarray | None = None) -> Iterator[tuple[int, int, int]]:
        """Yield ``(i, j, overlap)`` for each pair of sets that meets the threshold.

        If ``groups`` gives a label for each set, only links between different groups are yielded,
        and linked groups are merged. A cluster of near-duplicates then needs only one exact
        comparison per member.
        """
        labels = None if groups is None else np.unique(groups, return_inverse=True)[1]
        labels_by_height = self._node_labels(labels)
        # Any two sets fall under exactly one pair of siblings. Process the lowest pairs first.
        stack = []
        for height, level in reversed(list(enumerate(self._levels))):
            lefts = np.arange(0, len(level.bitmaps) - 1, 2)
            stack += _batch_pairs(height, lefts, lefts + 1)
        while stack:
            height, lefts, rights = stack.pop()
            if labels is not None:
                node_labels = labels_by_height[height]
                is_cross_group = (node_labels[lefts] != node_labels[rights]) | (
                    node_labels[lefts] < 0
                )
                lefts = lefts[is_cross_group]
                rights = rights[is_cross_group]
            lefts, rights = self._promising(self._levels[height], lefts, rights)
            if height > 0:
                stack += _batch_pairs(
                    height - 1, *self._child_pairs(height, lefts, rights)
                )
            elif matches := self._verified(lefts, rights, labels):
                labels_by_height = self._node_labels(labels)
                yield from matches

    def _promising(
        self, level: _Level, lefts: np.ndarray, rights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate node pairs that pass the size filter and the overlap upper bound."""
        larger_min_size = np.maximum(level.smallest[lefts], level.smallest[rights])
        max_overlap = np.minimum(level.most_tokens[lefts], level.most_tokens[rights])
        is_candidate = self._below * max_overlap >= self._above * larger_min_size
        lefts = lefts[is_candidate]
        rights = rights[is_candidate]
        max_overlap = max_overlap[is_candidate]
        common_bits = _popcount(level.bitmaps[lefts] & level.bitmaps[rights])
        max_overlap = np.minimum(
            max_overlap,
            common_bits + np.minimum(level.hidden[lefts], level.hidden[rights]),
        )
        is_candidate = self._suffices(
            max_overlap, level.smallest[lefts] + level.smallest[rights]
        )
        return lefts[is_candidate], rights[is_candidate]

    def _suffices(self, overlap: np.ndarray | int, size_sum: np.ndarray) -> np.ndarray:
        return self._below * overlap >= self._above * (size_sum - overlap)

    def _child_pairs(
        self, height: int, lefts: np.ndarray, rights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lefts = (2 * lefts[:, None] + [0, 0, 1, 1]).ravel()
        rights = (2 * rights[:, None] + [0, 1, 0, 1]).ravel()
        in_bounds = rights < len(self._levels[height - 1].bitmaps)
        return lefts[in_bounds], rights[in_bounds]

    def _verified(
        self, lefts: np.ndarray, rights: np.ndarray, labels: np.ndarray | None
    ) -> list[tuple[int, int, int]]:
        """Verify candidate pairs by exact token overlap, merging ``labels`` in place."""
        matches = []
        for left, right in zip(lefts.tolist(), rights.tolist()):
            if labels is not None and labels[left] == labels[right]:
                continue
            merged = np.sort(
                np.append(self._tokens[left], self._tokens[right]), kind="stable"
            )
            overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
            if self._suffices(overlap, self._sizes[left] + self._sizes[right]):
                matches.append((left, right, overlap))
                if labels is not None:
                    labels[labels == labels[right]] = labels[left]
        return matches

    def _node_labels(self, labels: np.ndarray | None) -> list[np.ndarray]:
        """Return, by height, the label shared by all sets under each node, or -1 if they differ."""
        if labels is None:
            return []
        labels_by_height = [labels]
        for _ in self._levels[1:]:
            left, right = _sibling_pairs(labels_by_height[-1])
            labels_by_height.append(np.where(left == right, left, -1))
        return labels_by_height


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _batch_pairs(height: int, lefts: np.ndarray, rights: np.ndarray) -> list[tuple]:
    batches = (
        slice(i, i + _PAIRS_PER_BATCH) for i in range(0, len(lefts), _PAIRS_PER_BATCH)
    )
    return [(height, lefts[batch], rights[batch]) for batch in batches]
