"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

from itertools import pairwise

import numpy as np

from ticketloom.functions.arrays import splitmix64_mix
from ticketloom.llm.texts import (
    GOLDEN_RATIO,
    LOWER_CASE,
    SPACE,
    Texts,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
)

_WORD_TRANSLATION_TABLE = LOWER_CASE.translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def shingle_sets(texts: Texts, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets of the sets.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``n_words``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_counts = _word_hashes(texts.translated(_WORD_TRANSLATION_TABLE))
    padding = np.where(word_counts > 0, np.maximum(n_words - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), padding), 0)
    word_counts = word_counts + padding

    rolling_hashes = word_hashes[: max(len(word_hashes) - n_words + 1, 0)].copy()
    for step in range(1, n_words):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += word_hashes[step : step + len(rolling_hashes)]
    sizes = np.maximum(word_counts - n_words + 1, 0)
    shingles = splitmix64_mix(
        rolling_hashes[concat_ranges(lengths_to_offsets(word_counts)[:-1], sizes)]
    )

    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each space-delimited word and the word count of each text."""
    padded = np.insert(texts.data, texts.offsets[:-1], SPACE)
    padded = np.pad(padded, (0, 8), constant_values=SPACE)
    starts, ends = (np.flatnonzero(np.diff(padded == SPACE)) + 1).reshape(-1, 2).T
    lengths = ends - starts
    windows = sliding_uint64_view(padded)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        mixed = splitmix64_mix(
            windows[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64_mix(mixed + remaining_bytes.view(np.uint64))

    # Hash each 8-byte chunk with its distance from the end of the word, then sum per word.
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes, np.diff(
        np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    )
