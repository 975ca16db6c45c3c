"""Top-k search over the posting lists of one index segment, using range maximum queries.

A sparse table per list (Bender and Farach-Colton, 2000) returns the maximum impact in any document
interval in constant time. Summing these over the query terms gives an upper bound on the scores in
the interval. Branch and bound splits the intervals with the highest bounds at their highest-impact
document, scoring that document, until no interval can beat the k-th best result.
"""

import numpy as np

# A key packs an impact or list id into its high bits and a document id into this many low bits.
_DOCUMENT_BITS = 32
_DOCUMENT_MASK = (1 << _DOCUMENT_BITS) - 1
# Split intervals in batches to amortise NumPy overhead. Very long queries use smaller batches.
_INTERVALS_PER_STEP = 192
_LOOKUPS_PER_STEP = 1 << 18


class RangeMaxima:
    """Sparse tables over concatenated lists. A query range must not cross a list boundary."""

    def __init__(self, values: np.ndarray, max_length: int) -> None:
        # Row j + 1 holds the maxima of windows of 2**j values. Row 0 returns 0 for empty ranges.
        self._table = np.zeros((max_length.bit_length() + 1, len(values) + 1), np.int64)
        self._table[1:2, :-1] = values
        for row in range(2, len(self._table)):
            prev_row = self._table[row - 1]
            half = 1 << (row - 2)
            np.maximum(prev_row[:-half], prev_row[half:], out=self._table[row, :-half])
        row_by_length = np.frexp(np.arange(max_length + 1))[1].astype(np.int64)
        self._from_start = row_by_length * self._table.shape[1]
        self._from_end = self._from_start - (1 << row_by_length >> 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each ``values[start:end]``, using two overlapping windows."""
        lengths = ends - starts
        return np.maximum(
            self._table.take(self._from_start.take(lengths) + starts),
            self._table.take(self._from_end.take(lengths) + ends),
        )


class ImpactLists:
    """Posting lists with an impact for each posting. ``n_scored`` counts the documents scored."""

    def __init__(
        self,
        sizes: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ) -> None:
        """Build the index. List ``i`` holds the next ``sizes[i]`` ``doc_ids``, sorted ascending."""
        self._keys = np.repeat(np.arange(len(sizes)), sizes) << _DOCUMENT_BITS | doc_ids
        self._impacts = impacts
        self._n_documents = n_documents
        impact_keys = impacts << _DOCUMENT_BITS | _reverse_bits(doc_ids)
        self._maxima = RangeMaxima(impact_keys, int(sizes.max()))
        self.n_scored = 0

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents by weighted sum of impacts, and their scores.

        Ties go to the lower document id. Scores below ``min_score``, which must be positive, are
        excluded.
        """
        base_keys = list_ids[:, None] << _DOCUMENT_BITS
        weights = weights[:, None]
        batch_size = max(
            min(_INTERVALS_PER_STEP, _LOOKUPS_PER_STEP // len(list_ids)), 1
        )
        full_range = np.array([0]), np.array([self._n_documents])
        pending = self._bounded(
            *full_range, *(self._place(base_keys + end) for end in full_range), weights
        )
        doc_ids = scores = np.empty(0, np.int64)
        kth_doc_id = self._n_documents
        while True:
            low, _, _, upper_bound = pending
            can_win_tie = low < kth_doc_id
            pending = pending[:, upper_bound + can_win_tie > min_score]
            if pending.shape[1] == 0:
                return doc_ids, scores
            if pending.shape[1] > batch_size:
                pending = pending[:, np.argpartition(-pending[-1], batch_size)]
            pivots, pivot_scores, subintervals = self._split(
                pending[:, :batch_size], base_keys, weights
            )
            pending = np.hstack([pending[:, batch_size:], subintervals])

            qualifies = pivot_scores >= min_score
            if qualifies.any():
                doc_ids = np.append(doc_ids, pivots[qualifies])
                scores = np.append(scores, pivot_scores[qualifies])
                order = np.lexsort((doc_ids, -scores))[:k]
                doc_ids, scores = doc_ids[order], scores[order]
                if len(order) == k:
                    min_score, kth_doc_id = scores[-1], doc_ids[-1]

    def _split(
        self, intervals: np.ndarray, base_keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split intervals at their pivots and return the pivots, their scores and subintervals."""
        low, high, pivot, _ = intervals[:, intervals[0].argsort()]
        starts, pivot_pos, ends = (
            self._place(base_keys + doc_id) for doc_id in (low, pivot, high)
        )
        has_posting = self._keys.take(pivot_pos, mode="clip") == base_keys + pivot
        scores = (
            self._impacts.take(pivot_pos, mode="clip") * has_posting * weights
        ).sum(axis=0)
        self.n_scored += len(pivot)
        sides = (
            [low, pivot + 1],
            [pivot, high],
            [starts, pivot_pos + has_posting],
            [pivot_pos, ends],
        )
        return (
            pivot,
            scores,
            self._bounded(*(np.concatenate(x, axis=-1) for x in sides), weights),
        )

    def _bounded(
        self,
        low: np.ndarray,
        high: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return one column per interval: its endpoints, its pivot and its score upper bound.

        The pivot is the document with the highest weighted impact.
        """
        maxima = self._maxima.between(starts, ends)
        weighted = (maxima >> _DOCUMENT_BITS) * weights
        pivot = _reverse_bits(
            maxima[weighted.argmax(axis=0), np.arange(len(low))] & _DOCUMENT_MASK
        )
        return np.array([low, high, pivot, weighted.sum(axis=0)])

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.searchsorted(keys)


_BIT_REVERSAL_TABLE = np.array(
    [int(f"{byte:08b}"[::-1], 2) for byte in range(256)], np.uint8
)


def _reverse_bits(values: np.ndarray) -> np.ndarray:
    """Reverse the 32 bits of each value.

    This breaks ties between equal impacts in a scattered order. In plain id order, a run of
    duplicates would always be split at one end and take one step per document.
    """
    return (
        _BIT_REVERSAL_TABLE[values.astype(">u4").view(np.uint8)]
        .view("<u4")
        .astype(np.int64)
    )
