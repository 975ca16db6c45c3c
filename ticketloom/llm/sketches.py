"""Parity sketches that filter out most dissimilar pairs of sets, with no false negatives.

Each token flips one bit. Shared tokens cancel out, so the Hamming distance between two sketches is
at most the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). Widths are
powers of two, and a wider sketch is XOR-folded for comparison with a narrower one.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa

from ticketloom.functions.arrays import iter_block_slices, column_to_numpy
from ticketloom.llm.texts import Texts

_WORDS_PER_BATCH = 1 << 17


def parity_sketch(tokens: np.ndarray) -> bytes:
    """Build a sketch of a set of 64-bit hashes, using one to two bits per hash and at least 64."""
    width = max(64, 1 << len(tokens).bit_length())
    flip_counts = np.bincount((tokens & width - 1).astype(np.int64), minlength=width)
    return np.packbits(flip_counts & 1).tobytes()


def may_reach_threshold(
    probes: pa.Table, targets: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Flag each probe that could meet the Jaccard ``threshold`` with a target in another group.

    Both tables must have ``sketch``, ``size`` and ``group`` columns.
    """
    num, denom = threshold.as_integer_ratio()
    is_candidate = np.zeros(len(probes), bool)
    for (rows, *probe_cols), (_, *target_cols) in product(
        _group_by_width(probes), _group_by_width(targets)
    ):
        (sketches, sizes, groups), (target_sketches, target_sizes, target_groups) = (
            probe_cols,
            target_cols,
        )
        n_words = min(sketches.shape[1], target_sketches.shape[1])
        left = _fold_sketches(sketches, n_words)
        right = _fold_sketches(target_sketches, n_words).T
        for block in iter_block_slices(len(left), _WORDS_PER_BATCH // right.size + 1):
            distance = np.bitwise_count(left[block, :, None] ^ right).sum(
                axis=1, dtype=np.int64
            )
            distance = np.maximum(distance, np.abs(sizes[block, None] - target_sizes))
            may_match = (denom + num) * distance <= (denom - num) * (
                sizes[block, None] + target_sizes
            )
            is_candidate[rows[block]] |= (
                may_match & (groups[block, None] != target_groups)
            ).any(axis=1)
    return is_candidate


def _group_by_width(sets: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices, sketches, sizes and groups for each sketch width."""
    widths = Texts.of(sets["sketch"]).lengths
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        sketches = (
            Texts.of(sets["sketch"].take(rows))
            .data.view(np.uint64)
            .reshape(len(rows), -1)
        )
        yield rows, sketches, column_to_numpy(sets, "size")[rows], column_to_numpy(
            sets, "group"
        )[rows]


def _fold_sketches(sketches: np.ndarray, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, n_words), axis=1)
