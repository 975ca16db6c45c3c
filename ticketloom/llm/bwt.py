"""Suffix arrays, and longest common prefix (LCP) arrays computed from a Burrows-Wheeler transform.

Uses the breadth-first interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013). The
text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from ticketloom.llm.texts import concat_ranges, run_starts

# Two ranks and a position must fit into one 64-bit sort key.
MAX_TEXT_BYTES = 1 << 21


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the cyclic suffix array of ``data``, sorted by at least the first ``depth`` bytes."""
    if len(data) > MAX_TEXT_BYTES:
        raise ValueError(
            f"one index holds at most {MAX_TEXT_BYTES} bytes, not {len(data)}"
        )
    position_bits = max(len(data) - 1, 1).bit_length()
    positions = np.arange(len(data), dtype=np.uint64)
    ranks = data.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        # Prefix doubling, generalised to pack as many ranks as fit into each sort key.
        fan_in = min((64 - position_bits) // rank_bits, -(-depth // prefix_length))
        keys = ranks
        for step in range(1, fan_in):
            keys = keys << rank_bits | np.roll(ranks, -step * prefix_length)
        keys = np.sort(keys << position_bits | positions)
        order = (keys & (1 << position_bits) - 1).view(np.int64)
        prefix_length *= fan_in
        if prefix_length >= depth:
            return order
        keys >>= position_bits
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        rank_bits = max(int(ranks[order[-1]]), 1).bit_length()


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Suffixes that share a prefix form an interval. Level ``k`` holds the intervals of prefixes of
    ``k + 1`` bytes. If one ends at a boundary that no shorter prefix has set, the LCP there is
    ``k``. Only those intervals are extended by another byte to the left.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    starts = run_starts(bwt[symbol_order])
    ends = np.append(starts[1:], size)
    extend_left = _BackwardStep(symbol_order, starts, ends)

    lcp = np.full(size + 1, limit, dtype=np.int32)
    lcp[[0, size]] = 0
    for length in range(limit):
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        if len(ends) == 0:
            break
        lcp[ends] = length
        starts, ends = extend_left(starts, ends)
    return lcp[:size]


class _BackwardStep:
    """Backward search step that maps suffix intervals to all their one-byte left extensions."""

    def __init__(
        self, symbol_order: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        size = len(symbol_order)
        self.last_to_first, self.previous_same, self.next_same = np.empty(
            (3, size), np.int32
        )
        self.last_to_first[symbol_order] = np.arange(size)
        self.previous_same[symbol_order[1:]] = symbol_order[:-1]
        self.previous_same[symbol_order[starts]] = -1
        self.next_same[symbol_order[:-1]] = symbol_order[1:]
        self.next_same[symbol_order[ends - 1]] = size

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[self.previous_same[rows] < np.repeat(starts, widths)]
        last_rows = rows[self.next_same[rows] >= np.repeat(ends, widths)]
        # The new intervals are disjoint, so sorting starts and ends separately pairs them up.
        return (
            np.sort(self.last_to_first[first_rows]),
            np.sort(self.last_to_first[last_rows]) + 1,
        )
