"""Train a pair of zstandard dictionaries, each built from byte segments of one class of text.

Zstandard's built-in trainer keeps segments with frequent substrings (Liao et al., 2016). Both
classes are mostly in the same language, so its two dictionaries would differ far more by noise
than by signal. This trainer treats the classes symmetrically and keeps two types of segment: those
overrepresented in the class, and those needed to stop the other dictionary from compressing the
class better than its own. It operates on bytes rather than words, so it supports any script.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard

from ticketloom.functions.arrays import iter_block_slices, splitmix64_mix
from ticketloom.llm.texts import (
    GOLDEN_RATIO,
    LETTERS_ONLY,
    SPACE,
    Texts,
    sliding_uint64_view,
    lengths_to_offsets,
    run_starts,
)

DICTIONARY_BYTES = 1 << 17
# Below 64 bytes zstandard leaves literals uncompressed, so a match saves the bytes it covers.
WINDOW_BYTES, WINDOW_STRIDE = 60, 44

# A wide separator makes a whole-word match longer than a match inside another word.
_WORD_SEPARATOR = b"  "
_MIN_MATCH = 6
# N-grams of these lengths are counted, then extended into segments while most occurrences agree.
_SEED_LENGTHS = (6, 8, 11)
_MIN_AGREEMENT = 0.7
# Minimum frequency ratio and G statistic for an n-gram to count as overrepresented in a class.
_MIN_RATIO, _MIN_G = 12.0, 20.0
_CONTEXT_BYTES, _CONTEXT_BITS = 8, 20
_POSITIONS_PER_BATCH = 1 << 16
# Zstandard stores a block raw unless it compresses well. Padding makes every window compressible.
_FILLER_BYTES = 32


@dataclass(frozen=True)
class DictionaryPair:
    """The contents of the two dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and bytes saved by the toxic vs. ordinary dictionary."""
        compressors = [make_compressor(self.ordinary), make_compressor(self.toxic)]
        text_indices = [np.empty(0, np.int64)]
        savings = [np.empty(0, np.int64)]
        for batch_text_indices, windows in _normalize_texts(texts).windows(
            WINDOW_BYTES, WINDOW_STRIDE
        ):
            padded = np.pad(windows, ((0, 0), (0, _FILLER_BYTES)), constant_values=1)
            frames = padded.view(f"S{padded.shape[1]}").ravel().tolist()
            ordinary_sizes, toxic_sizes = (
                list(map(len, map(c.compress, frames))) for c in compressors
            )
            text_indices.append(batch_text_indices)
            savings.append(np.subtract(ordinary_sizes, toxic_sizes))
        return np.concatenate(text_indices), np.concatenate(savings)


def train_dictionary_pair(
    toxic: Sequence[bytes], ordinary: Sequence[bytes], max_bytes: int = DICTIONARY_BYTES
) -> DictionaryPair:
    """Train a dictionary of up to ``max_bytes`` per class, preferring its most common segments."""
    corpora = [_Examples(toxic), _Examples(ordinary)]
    seeds = [[], []]
    for length in _SEED_LENGTHS:
        counts = [corpus.count_strings(length) for corpus in corpora]
        overrepresented = _find_overrepresented_hashes(
            *counts
        ), _find_overrepresented_hashes(*reversed(counts))
        del counts
        for class_seeds, corpus, scored_hashes in zip(seeds, corpora, overrepresented):
            class_seeds += corpus.locate(*scored_hashes, length)
    bases = [
        _append_segments(b"", corpus.cover(class_seeds), max_bytes // 2)
        for corpus, class_seeds in zip(corpora, seeds)
    ]
    contents = (
        _append_segments(
            base, corpus.segments_shared_with(other, other_base), max_bytes
        )
        for corpus, base, other, other_base in zip(
            corpora, bases, corpora[::-1], bases[::-1]
        )
    )
    return DictionaryPair(*contents)


def make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that finds the longest matches, using ``content`` as its dictionary."""
    size_bits = max(len(content).bit_length(), 15)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH,
        window_log=size_bits + 3,
        hash_log=size_bits,
        chain_log=size_bits,
        search_log=5,
    )
    # Zstandard doesn't index a dictionary's last eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(9), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class _Seed(NamedTuple):
    """An overrepresented n-gram: its G statistic, length and start positions."""

    significance: float
    length: int
    starts: np.ndarray


class _Examples:
    """One class's texts, normalised as for scoring and zero-padded to keep contexts separate."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        normalized = _normalize_texts(
            Texts.of(pa.array([*texts, b""], pa.large_binary()))
        ).to_arrow()
        padding = bytes(_CONTEXT_BYTES + max(_SEED_LENGTHS))
        self._texts = Texts.of(
            pa.array([text + padding for text in normalized.to_pylist()])
        )
        self._data = self._texts.data

    def count_strings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-gram hashes with distinct context counts, so duplicates count once."""
        occurrences = _hash_ngrams(self._data, length)
        context_view = sliding_uint64_view(np.pad(self._data, _CONTEXT_BYTES))
        for block in iter_block_slices(len(occurrences), _POSITIONS_PER_BATCH):
            right_context = context_view[_CONTEXT_BYTES + length :][block]
            context = splitmix64_mix(
                context_view[block][: len(right_context)] * GOLDEN_RATIO + right_context
            )
            occurrences[block] = (
                occurrences[block] << _CONTEXT_BITS | context >> 64 - _CONTEXT_BITS
            )
        occurrences.sort()
        occurrences = occurrences[run_starts(occurrences)]
        occurrences >>= _CONTEXT_BITS
        starts = run_starts(occurrences)
        return occurrences[starts], np.diff(starts, append=len(occurrences)).astype(
            np.int32
        )

    def locate(
        self, hashes: np.ndarray, significance: np.ndarray, length: int
    ) -> Iterator[_Seed]:
        """Return a seed with all occurrences of each n-gram in the sorted ``hashes``."""
        all_hashes = _hash_ngrams(self._data, length)
        starts = np.flatnonzero(_isin_prefiltered(all_hashes, hashes))
        starts = starts[np.argsort(all_hashes[starts], kind="stable")]
        starts_by_hash = np.split(starts, run_starts(all_hashes[starts])[1:])
        return (
            _Seed(g, length, positions)
            for g, positions in zip(significance, starts_by_hash)
        )

    def cover(self, seeds: Sequence[_Seed]) -> Counter:
        """Extend the most significant seeds into segments and return the segment counts.

        A seed's significance is discounted for repeats within a text and for occurrences that
        overlap an earlier segment.
        """
        is_covered = np.zeros(len(self._data), bool)
        segments = Counter()
        for g, length, starts in sorted(seeds, key=lambda seed: -seed.significance):
            is_uncovered = ~reduce(
                np.logical_or, (is_covered[starts + offset] for offset in range(length))
            )
            if g * len(
                np.unique(self._texts.owners(starts[is_uncovered]))
            ) >= _MIN_G * len(starts):
                starts = starts[is_uncovered]
                left = self._agreed(starts - 1, -1)
                right = self._agreed(starts + length, 1)
                seed = self._data[starts[0] : starts[0] + length].tobytes()
                segments[left[::-1] + seed + right] += len(starts)
                for offset in range(-len(left), length + len(right)):
                    is_covered.put(starts + offset, True, mode="clip")
        return segments

    def segments_shared_with(self, other: "_Examples", content: bytes) -> Counter:
        """Count spans that match the other class's ``content`` but aren't overrepresented there."""
        own_spans = self._stretches_in(content)
        other_spans = other._stretches_in(content)
        matcher = _make_substring_matcher([*own_spans, *content.split(b"\0")])
        own_counts, other_counts = Counter(), Counter()
        for spans, occurrences in (
            (own_spans, own_counts),
            (other_spans, other_counts),
        ):
            for span, count in spans.items():
                occurrences.update(dict.fromkeys(matcher(span), count))
        min_ratio = _MIN_RATIO * len(other._data) / len(self._data)
        overrepresented = {
            segment
            for segment, count in other_counts.items()
            if count >= min_ratio * own_counts[segment]
        }
        return Counter(
            {
                segment: n
                for segment, n in own_spans.items()
                if overrepresented.isdisjoint(matcher(segment))
            }
        )

    def _stretches_in(self, content: bytes) -> Counter:
        content_hashes = np.unique(
            _hash_ngrams(np.frombuffer(content, np.uint8), _MIN_MATCH)
        )
        matches = _isin_prefiltered(
            _hash_ngrams(self._data, _MIN_MATCH), content_hashes
        )
        data = self._data.tobytes()
        bounds = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        return Counter(
            data[start : end + _MIN_MATCH - 1] for start, end in bounds.tolist()
        )

    def _agreed(self, positions: np.ndarray, step: int) -> bytes:
        """Return the consensus extension from ``positions`` in the direction of ``step``.

        It is capped at the window size, since anything longer could never be matched.
        """
        consensus = bytearray()
        while len(consensus) < WINDOW_BYTES:
            byte_counts = np.bincount(
                self._data.take(positions + step * len(consensus), mode="clip")
            )
            if byte_counts[1:].max(initial=0) < _MIN_AGREEMENT * len(positions):
                break
            consensus.append(byte_counts.argmax())
        return bytes(consensus)


def _normalize_texts(texts: Texts) -> Texts:
    """Keep only letters, lowercase A-Z, and put a separator before and after each word."""
    data = np.insert(
        texts.translated(LETTERS_ONLY).data, np.repeat(texts.offsets, 2)[1:-1], SPACE
    )
    starts = texts.offsets[:-1] + 2 * np.arange(len(texts))
    is_space = data == SPACE
    repeats = np.where(
        is_space, np.uint8(len(_WORD_SEPARATOR)) * ~np.roll(is_space, 1), np.uint8(1)
    )
    repeats[starts] = len(_WORD_SEPARATOR)
    return Texts(
        np.repeat(data, repeats),
        lengths_to_offsets(np.add.reduceat(repeats, starts, dtype=int)),
    )


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram at each position, leaving ``_CONTEXT_BITS`` free for a context hash."""
    hashes = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    uint64_view = sliding_uint64_view(np.pad(data, (0, 8)))
    for block in iter_block_slices(len(hashes), _POSITIONS_PER_BATCH):
        block_hashes = hashes[block]
        for start in range(0, length, 8):
            limb = uint64_view[start:][block][: len(block_hashes)] << 8 * max(
                start + 8 - length, 0
            )
            block_hashes[:] = splitmix64_mix(block_hashes ^ limb)
        block_hashes >>= _CONTEXT_BITS
    return hashes


def _isin_prefiltered(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute ``np.isin``, first ruling out most hashes with a lookup table of their low bits."""
    bitmap = np.zeros(1 << 20, bool)
    low_bits = hashes.astype(np.uint32) & (1 << 20) - 1
    bitmap[targets & (1 << 20) - 1] = True
    mask = bitmap[low_bits]
    mask[mask] = np.isin(hashes[mask], targets)
    return mask


def _make_substring_matcher(
    patterns: Sequence[bytes],
) -> Callable[[bytes], list[bytes]]:
    """Build an Aho-Corasick matcher that lists the ``patterns`` found in its input."""
    automaton = ahocorasick.Automaton()
    for pattern in patterns:
        automaton.add_word(pattern.decode("latin-1"), pattern)
    automaton.make_automaton()
    return lambda text: [
        pattern for _, pattern in automaton.iter(text.decode("latin-1"))
    ]


def _find_overrepresented_hashes(
    target: Sequence[np.ndarray], other: Sequence[np.ndarray]
) -> Sequence[np.ndarray]:
    """Return the hashes significantly more frequent in ``target``, with their G statistics."""
    (hashes, counts), (other_hashes, other_counts) = target, other
    if len(other_hashes) == 0:
        return hashes[:0], counts[:0]
    totals = np.array([counts.sum(), other_counts.sum()])
    hashes = hashes[counts > 1]
    counts = counts[counts > 1]
    indices = np.searchsorted(other_hashes, hashes).clip(max=len(other_hashes) - 1)
    observed = np.column_stack(
        [counts, other_counts[indices] * (other_hashes[indices] == hashes)]
    )
    expected = observed.sum(axis=1, keepdims=True) * totals / totals.sum()
    g = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=1)
    rates = observed / totals
    is_overrepresented = (rates[:, 0] >= _MIN_RATIO * rates[:, 1]) & (g >= _MIN_G)
    return hashes[is_overrepresented], g[is_overrepresented]


def _append_segments(content: bytes, segments: Counter, max_bytes: int) -> bytes:
    """Append the most common segments that fit, delimited by NUL, which no window contains."""
    selected = []
    remaining_bytes = max_bytes - len(content)
    for segment in sorted(segments, key=lambda segment: (-segments[segment], segment)):
        if len(segment) < remaining_bytes:
            selected.append(segment)
            remaining_bytes -= len(segment) + 1
    for segment in sorted(selected, key=len, reverse=True):
        if segment not in content:
            content += b"\0" + segment
    return content
