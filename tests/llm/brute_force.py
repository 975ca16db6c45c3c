"""Brute-force reference implementations of the corpus operators over ``(doc_id, text)`` rows."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby

Rows = Sequence[tuple[int | None, str | None]]


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def shingles(text: str | None, n_words: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def jaccard_pairs(
    sets: Sequence[frozenset], threshold: Fraction
) -> dict[tuple, Fraction]:
    """Return the Jaccard similarity of each pair that meets ``threshold``, keyed by index pair."""
    inverted_index, pairs = defaultdict(list), {}
    for right, tokens in enumerate(sets):
        overlaps = Counter(left for token in tokens for left in inverted_index[token])
        for left, overlap in overlaps.items():
            similarity = Fraction(overlap, len(tokens) + len(sets[left]) - overlap)
            if similarity >= threshold:
                pairs[left, right] = similarity
        for token in tokens:
            inverted_index[token].append(right)
    return pairs


def jaccard_components(
    rows: Rows, n_words: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list:
    """Return ``(doc_id, n_shingles, component_id)`` for each row."""
    sets = [shingles(text, n_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in jaccard_pairs(sets, threshold):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (
            doc_id,
            len(tokens),
            min((rows[member][0] for member in component), key=id_order),
        )
        for (doc_id, _), tokens, component in zip(rows, sets, components)
    ]


def repeated_spans(rows: Rows, width: int = 50) -> list:
    """Return ``(doc_id, n_bytes, spans, remaining_bytes)`` for each row."""
    seen, results = set(), []
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: id_order(row[0])), lambda r: r[0]
    ):
        texts = [(text or "").encode() for _, text in group]
        for data in texts:
            spans = []
            for start in range(len(data) - width + 1):
                if data[start : start + width] in seen:
                    span_start = (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start
                    )
                    spans.append((span_start, start + width))
            boundaries = [0, *(offset for span in spans for offset in span), len(data)]
            remaining_bytes = b"".join(
                data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
            )
            results.append((doc_id, len(data), tuple(spans), remaining_bytes))
        for data in texts:
            seen.update(
                data[start : start + width] for start in range(len(data) - width + 1)
            )
    return results
