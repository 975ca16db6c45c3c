"""Histogram-based regression trees: the gradient boosting computation that runs inside a task.

The method follows Friedman (2001), with the regularised gain of Chen and Guestrin (2016) and the
histogram subtraction and leaf cap of Ke et al. (2017). Residuals are quantized to multiples of a
small step, so their sums are exact and do not depend on how rows are partitioned across tasks.
"""

import heapq
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ticketloom.functions.arrays import iter_block_slices

# Sentinel cut for unsplit nodes. No bin exceeds it, so every row goes left.
NO_SPLIT = 255

# Block sizes that keep intermediate arrays within the CPU cache.
_PREDICTION_BLOCK = 100
_SLOTS_PER_BATCH = 32768
# Up to this many rows per problem, node histograms are sparse and scanning rows is faster.
_SHORT_ROWS = 1500
# Limits for bundling low-cardinality columns: bins per column and bin combinations per bundle.
_FEW_BINS, _FEW_PATTERNS = 12, 64
# A count and a scaled residual pack exactly into one float64 below this row limit.
_COUNT_UNIT, _MOST_COUNTED = 2.0**32, 2**20
# Number of strips (ranges of adjacent bins) per column, and the largest row count they can pack.
_STRIPS, _MOST_IN_STRIPS = 36, 2**14 - 1
# Minimum leaf and batch sizes at which strip search outweighs its per-node and per-call overhead.
_LARGE_LEAF_ROWS, _LARGE_BUNDLE_ROWS = 20, 10_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a boosted ensemble with squared-error loss.

    With ``max_leaves``, splits are kept in best-first order. ``leaf_penalty`` is the L2
    regularisation term: it shrinks a leaf as if it had that many extra rows with zero residual.
    """

    trees: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    row_fraction: float = 0.8
    column_fraction: float = 0.8
    min_leaf_rows: int = 5
    max_leaves: int | None = None
    leaf_penalty: float = 1.0
    bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= NO_SPLIT + 1:
            raise ValueError(f"bins must be between 2 and {NO_SPLIT + 1}")
        if min(self.trees, self.depth, self.min_leaf_rows) < 1:
            raise ValueError("trees, depth and min_leaf_rows must be at least 1")


class Ensemble(NamedTuple):
    """An additive ensemble, one tree per row. Node 1 is the root; node i has children 2i, 2i + 1.

    A sample goes right if its ``feature`` value exceeds the ``threshold``. Unsplit nodes have an
    infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of ``features``."""
        features, rows = (
            np.ascontiguousarray(features),
            np.arange(len(features))[:, None],
        )
        predictions = np.full(len(features), float(self.base))
        trees = np.arange(len(self.feature))
        for batch in iter_block_slices(len(trees), _PREDICTION_BLOCK):
            for block in iter_block_slices(len(features), _PREDICTION_BLOCK):
                leaves = find_leaves(
                    features, rows[block], self.feature, self.threshold, trees[batch]
                )
                predictions[block] += self.leaf_value.take(leaves).sum(axis=-1)
        return predictions

    def first(self, trees: int | None) -> "Ensemble":
        """Truncate to ``trees`` trees. This equals a shorter fit: no tree depends on later ones."""
        return Ensemble(self.base, *(array[:trees] for array in self[1:]))


def fit_ensembles(
    problems: Sequence[tuple[np.ndarray, np.ndarray]], settings: TreeSettings
) -> list[Ensemble]:
    """Fit one ensemble per problem, given as a (features, target) pair.

    Call overhead dominates for short series, so each boosting round is vectorized across all
    problems. The results are identical to fitting each problem separately.
    """
    return [model for model, _ in fit_with_values(problems, settings, stages=())]


def fit_with_values(
    problems: Sequence[tuple[np.ndarray, np.ndarray]],
    settings: TreeSettings,
    stages: Collection[int],
) -> list[tuple[Ensemble, dict[int, np.ndarray]]]:
    """Fit like ``fit_ensembles``, also returning fitted values at each tree count in ``stages``."""
    sizes = [len(target) for _, target in problems]
    edges = [_bin_edges(features, settings.bins) for features, _ in problems]
    bins = np.vstack(
        [to_bins(features, bounds) for (features, _), bounds in zip(problems, edges)]
    )
    problem_ids = np.repeat(np.arange(len(problems)), sizes)
    position = np.concatenate([np.arange(size) for size in sizes])
    base = np.array([target.mean() for _, target in problems])
    steps = quantization_step(
        np.array(sizes), np.array([abs(target).max() for _, target in problems])
    )
    residual = quantize(
        np.concatenate([target for _, target in problems]), steps[problem_ids]
    )
    residual -= quantize(np.bincount(problem_ids, residual) / sizes, steps)[problem_ids]
    n_bins = bins.max(axis=0).astype(int) + 1
    column_bins = np.ascontiguousarray(bins.T)
    grower = _presort(column_bins, n_bins, problem_ids, settings)
    starts = np.cumsum(sizes) - sizes

    shape = (len(problems), settings.trees, 2**settings.depth)
    by_problem = (
        np.zeros(shape, np.int16),
        np.full(shape, NO_SPLIT, np.uint8),
        np.zeros(shape),
    )
    feature, cut, leaf_value = (array.swapaxes(0, 1) for array in by_problem)
    fitted = {}
    prev_fitted = base[problem_ids]
    prev_residual = residual.copy()
    for tree in range(settings.trees):
        columns, is_sampled = draw(settings, tree, max(sizes), len(column_bins))
        is_sampled, leaves = _gather(is_sampled, position), None
        values = residual * is_sampled
        l1_norm = np.add.reduceat(np.abs(values), starts)
        if grower is None:
            sampled_problem_ids = problem_ids[is_sampled]
            sampled_bins = column_bins[columns].compress(is_sampled, 1)
            histograms = Histograms(
                sampled_bins,
                n_bins[columns],
                values[is_sampled],
                l1_norm[sampled_problem_ids],
            )
            column, cut[tree], gain = _grow(
                histograms, sampled_problem_ids, len(problems), settings
            )
        else:
            scaled = np.rint(values * residual_scale(l1_norm).repeat(sizes))
            column, cut[tree], gain, leaves = grower.grow(
                columns, is_sampled, scaled, settings
            )
        feature[tree] = columns[column]
        prune_best_first(cut[tree], gain, settings.max_leaves)

        if leaves is None or (cut[tree][gain > 0] == NO_SPLIT).any():
            leaves = find_leaves(
                bins, np.arange(len(bins)), feature[tree], cut[tree], problem_ids
            )
        sums, counts = (
            np.bincount(leaves, w, gain.size).reshape(gain.shape)
            for w in (values, is_sampled)
        )
        leaf_value[tree] = leaf_values(sums, counts, cut[tree], steps, settings)
        residual -= _gather(leaf_value[tree], leaves)

        # Accumulate trees in the same blocks as ``predict`` to get identical rounding.
        if tree + 1 in stages:
            fitted[tree + 1] = np.split(
                prev_fitted + (prev_residual - residual), starts[1:]
            )
        if (tree + 1) % _PREDICTION_BLOCK == 0:
            prev_fitted = prev_fitted + (prev_residual - residual)
            prev_residual = residual.copy()
    feature, cut, leaf_value = (
        array.swapaxes(0, 1) for array in (feature, cut, leaf_value)
    )
    return [
        (
            Ensemble(base[i], feature[i], bounds[feature[i], cut[i]], leaf_value[i]),
            {trees: values[i] for trees, values in fitted.items()},
        )
        for i, bounds in enumerate(edges)
    ]


def has_large_leaves(settings: TreeSettings) -> bool:
    """Return whether leaves are large enough for strip search to be the fastest method."""
    return settings.min_leaf_rows >= _LARGE_LEAF_ROWS


def _presort(
    column_bins: np.ndarray,
    n_bins: np.ndarray,
    problem_ids: np.ndarray,
    settings: TreeSettings,
) -> "_Presorted | _Strips | None":
    """Build the faster presorted tree grower, or return None if the series are too long."""
    sizes = np.bincount(problem_ids)
    if sizes.mean() > _SHORT_ROWS or len(problem_ids) >= _MOST_COUNTED:
        return None
    can_use_strips = (
        len(problem_ids) >= _LARGE_BUNDLE_ROWS and sizes.max() <= _MOST_IN_STRIPS
    )
    if can_use_strips and has_large_leaves(settings):
        return _StripGrower(column_bins, problem_ids, settings.min_leaf_rows)
    return _Presorted(column_bins, n_bins, problem_ids)


def quantization_step(n_rows: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """Return a power of two just large enough that sums of its multiples are exact."""
    return np.ldexp(1.0, np.frexp(np.maximum(n_rows * largest, 1e-150))[1] - 50)


def residual_scale(l1_norm: np.ndarray) -> np.ndarray:
    """Return the power of two that scales residuals with this L1 norm to fill 30 bits."""
    return np.ldexp(1.0, 30 - np.frexp(np.maximum(l1_norm, 1e-200))[1])


def quantize(values: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Round ``values`` to the nearest multiple of ``step``."""
    return np.rint(values / step) * step


def draw(
    settings: TreeSettings, tree: int, n_rows: int, n_columns: int, first: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's sampled columns and its row sampling mask, starting at row ``first``."""
    rng = np.random.default_rng([settings.seed, tree])
    columns = rng.permutation(n_columns)[
        : max(1, int(settings.column_fraction * n_columns))
    ]
    rng.bit_generator.advance(first)
    return columns, rng.random(n_rows) < settings.row_fraction


def leaf_values(
    sums: np.ndarray,
    counts: np.ndarray,
    cut: np.ndarray,
    steps: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Compute quantized leaf values. An unsplit tree gets zeros, so its problem keeps its mean."""
    rate = settings.learning_rate * (cut[:, 1:2] != NO_SPLIT)
    return quantize(
        rate * sums / np.maximum(counts + settings.leaf_penalty, 1), steps[:, None]
    )


def select_edge_positions(n_gaps: int, n_bins: int) -> np.ndarray:
    """Select the gaps between distinct values to use as bin edges: all, or evenly spaced ones."""
    if n_gaps < n_bins:
        return np.arange(n_gaps)
    return np.linspace(0, n_gaps - 1, n_bins + 1)[1:-1].round().astype(int)


def _bin_edges(features: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute per-feature edges midway between distinct values, at quantiles if too many."""
    edges = np.full((features.shape[1], NO_SPLIT + 1), np.inf)
    for column, values in enumerate(np.sort(features, axis=0).T):
        gaps = np.flatnonzero(values[1:] > values[:-1])
        gaps = gaps[select_edge_positions(len(gaps), n_bins)]
        edges[column, : len(gaps)] = values[gaps] / 2 + values[gaps + 1] / 2
    return edges


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index using the per-feature ``edges``."""
    bins = [
        np.searchsorted(bounds, values) for bounds, values in zip(edges, features.T)
    ]
    return np.column_stack(bins).astype(np.uint8)


def find_leaves(
    values: np.ndarray,
    rows: np.ndarray,
    feature: np.ndarray,
    cut: np.ndarray,
    trees: np.ndarray,
) -> np.ndarray:
    """Return the flat leaf index for each of ``rows`` in the corresponding tree of ``trees``."""
    n_leaves = feature.shape[1]
    row_start = rows * values.shape[1]
    tree_start = trees * n_leaves
    node = 1
    for _ in range(n_leaves.bit_length() - 1):
        idx = tree_start + node
        node = 2 * node + (
            _gather(values, row_start + _gather(feature, idx)) > _gather(cut, idx)
        )
    return node + (tree_start - n_leaves)


def _gather(
    values: np.ndarray, places: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Take ``values`` at the flat indices ``places``. Wrapping is faster than bounds checking."""
    return values.take(places, out=out, mode="wrap")


def slot_layout(n_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and bin of each slot when the bins of all columns are concatenated."""
    column = np.repeat(np.arange(len(n_bins)), n_bins)
    return column, np.arange(len(column)) - (n_bins.cumsum() - n_bins)[column]


class Histograms:
    """Builds cumulative histograms for one tree: the row count and residual sum left of each cut.

    The bins of all columns are concatenated into *slots*. A histogram array has shape
    (2, nodes, slots), with counts in the first plane and residual sums in the second.
    """

    def __init__(
        self,
        columns: np.ndarray,
        n_bins: np.ndarray,
        residual: np.ndarray,
        l1_norm: np.ndarray,
    ) -> None:
        """``l1_norm`` holds, for each row, the sum of absolute residuals over its whole problem."""
        self._widths = n_bins.astype(np.int32)
        self._first_slot = self._widths.cumsum(dtype=np.int32) - self._widths
        self._slots = np.ascontiguousarray((columns + self._first_slot[:, None]).T)
        self.slot_column, self.slot_bin = slot_layout(n_bins)
        # Pack a 32-bit count and a 32-bit scaled residual into one int64 to sum them together.
        # Integer sums are exact, which keeps problems that share an array independent.
        scaled = np.rint(residual * residual_scale(l1_norm))
        self._tally = (scaled.astype(np.int64) << 32) + 1

    def of_nodes(self, node: np.ndarray, n_nodes: int) -> np.ndarray:
        """Build histograms for ``n_nodes`` nodes, given the ``node`` of each row."""
        histograms = np.empty((2, n_nodes, len(self.slot_column)), np.int32)
        self._fill(histograms, np.arange(len(node)), node)
        return histograms

    def of_children(
        self,
        level: np.ndarray,
        parents: np.ndarray,
        rows: np.ndarray,
        parent_idx: np.ndarray,
    ) -> np.ndarray:
        """Build histograms for the smaller children of ``parents``, followed by the larger ones.

        ``rows`` covers only the smaller children; their siblings come from histogram subtraction.
        """
        children = np.empty((2, 2 * len(parents), len(self.slot_column)), np.int32)
        smaller = children[:, : len(parents)]
        larger = children[:, len(parents) :]
        self._fill(smaller, rows, parent_idx)
        for plane in range(2):
            level[plane].take(parents, axis=0, out=larger[plane], mode="clip")
        larger -= smaller
        return children

    def goes_right(self, rows: np.ndarray, cut_slot: np.ndarray) -> np.ndarray:
        """Return whether each of ``rows`` falls above its corresponding cut."""
        row_slot = self._slots.take(
            rows * len(self._widths) + self.slot_column.take(cut_slot)
        )
        return row_slot > cut_slot

    def _fill(self, histograms: np.ndarray, rows: np.ndarray, node: np.ndarray) -> None:
        sums = np.zeros(histograms.shape[1:], "<i8")
        n_columns = len(self._widths)
        for block in iter_block_slices(len(rows), _SLOTS_PER_BATCH // n_columns):
            cells = (node[block] * len(self.slot_column)).repeat(n_columns)
            cells += self._slots.take(rows[block], axis=0).ravel()
            np.add.at(
                sums.ravel(), cells, self._tally.take(rows[block]).repeat(n_columns)
            )
        # Subtract the node total at each column boundary to reset the cumulative sum.
        sums[:, self._first_slot[1:]] -= sums[:, : self._widths[0]].sum(
            axis=1, keepdims=True
        )
        pairs = sums.cumsum(axis=1, out=sums).view("<i4")
        histograms[0], histograms[1] = pairs[:, ::2], pairs[:, 1::2]


def _grow(
    histograms: Histograms,
    problem_ids: np.ndarray,
    n_problems: int,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree per problem, level by level, and return each node's column, cut and gain."""
    column = np.zeros((n_problems, 2**settings.depth), int)
    cut = np.full(column.shape, NO_SPLIT)
    gain = np.zeros(column.shape)

    # Active nodes are numbered across all trees. Track each one's problem and index in its tree.
    rows = np.arange(len(problem_ids))
    node = problem_ids
    problem = np.arange(n_problems)
    heap_idx = np.ones(n_problems, int)
    level = histograms.of_nodes(problem_ids, n_problems)
    for depth in range(1, settings.depth + 1):
        best, best_gain, left_is_smaller = find_best_splits(*level, settings)
        is_split = best_gain > 0
        problem = problem[is_split]
        heap_idx = heap_idx[is_split]
        best = best[is_split]
        column[problem, heap_idx] = histograms.slot_column[best]
        cut[problem, heap_idx] = histograms.slot_bin[best]
        gain[problem, heap_idx] = best_gain[is_split]
        if depth == settings.depth or not len(best):
            break

        active = np.flatnonzero(is_split.take(node))
        rows = rows.take(active)
        parent = (np.cumsum(is_split) - 1).take(node.take(active))
        left_is_smaller = left_is_smaller[is_split]
        in_larger = histograms.goes_right(
            rows, best.take(parent)
        ) == left_is_smaller.take(parent)
        smaller_idx = np.flatnonzero(~in_larger)
        level = histograms.of_children(
            level, np.flatnonzero(is_split), rows[smaller_idx], parent[smaller_idx]
        )
        node = parent + in_larger * len(best)
        problem = np.concatenate([problem, problem])
        heap_idx = np.concatenate(
            [2 * heap_idx + ~left_is_smaller, 2 * heap_idx + left_is_smaller]
        )
    return column, cut, gain


class _Presorted:
    """Grows the same trees as ``_grow``, in time proportional to rows instead of nodes times bins.

    A high-cardinality column has one *entry* per row, packing the scaled residual, row index and
    bin into 64 bits. A node's entries are contiguous, sorted by bin, and occupy the same range in
    every column. Partitioning them between children is stable, so they never need re-sorting.

    Low-cardinality columns, such as flags and months, are bundled instead. A row's combination of
    bins in a bundle is its *pattern*; one aggregation by pattern gives all the bundle's histograms.
    """

    def __init__(
        self, column_bins: np.ndarray, n_bins: np.ndarray, problem_ids: np.ndarray
    ) -> None:
        self._bins = column_bins
        self._owner = problem_ids
        self._is_wide = n_bins > _FEW_BINS
        self._starts = np.flatnonzero(np.diff(problem_ids, prepend=-1))
        self._rows = np.argsort(problem_ids << 8 | column_bins, axis=1, kind="stable")
        self._entries = self._rows << 8 | np.take_along_axis(
            column_bins, self._rows, axis=1
        )
        self._slot_feature, self._slot_bin = slot_layout(
            np.where(self._is_wide, 0, n_bins - 1)
        )

        groups: list[list[int]] = []
        for column in sorted(
            set(self._slot_feature), key=lambda col: (n_bins[col], col)
        ):
            if (
                not groups
                or len(_patterns(column_bins[[*groups[-1], column]])[0]) > _FEW_PATTERNS
            ):
                groups.append([])
            groups[-1].append(column)
        # For each group, store every row's pattern ID and the slots each pattern falls left of.
        self._patterns, self._is_left = [], np.zeros((0, len(self._slot_bin)))
        for group in groups:
            first_rows, pattern_ids = _patterns(column_bins[group])
            self._patterns.append(pattern_ids + len(self._is_left))
            is_left = (
                column_bins[self._slot_feature, first_rows[:, None]] <= self._slot_bin
            )
            self._is_left = np.vstack(
                [self._is_left, is_left & np.isin(self._slot_feature, group)]
            )

    def grow(
        self,
        columns: np.ndarray,
        is_sampled: np.ndarray,
        scaled: np.ndarray,
        settings: TreeSettings,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's column, cut and gain, and the leaf of every row, sampled or not."""
        sizes = np.add.reduceat(is_sampled, self._starts, dtype=int)
        column = np.zeros((len(sizes), 2**settings.depth), int)
        cut = np.full(column.shape, NO_SPLIT, np.uint8)
        gain = np.zeros(column.shape)
        wide = np.flatnonzero(self._is_wide[columns])
        rows = np.arange(len(scaled))
        entries = self._drawn_entries(columns[wide], is_sampled, scaled)
        slot_column, slots = np.nonzero(columns[:, None] == self._slot_feature)
        stats = scaled + is_sampled * _COUNT_UNIT
        is_left = self._is_left[:, slots]

        # Nodes in a level are numbered across all problems, so node i has children 2i and 2i + 1.
        node, nodes = self._owner, np.flatnonzero(sizes)
        sizes = sizes[nodes]
        sums = np.add.reduceat(scaled, self._starts)[nodes].astype(int)
        for depth in range(settings.depth):
            terms = _node_terms(sizes, sums, settings)
            candidates = [np.zeros((6, 0), int)]
            if entries.size:
                candidates.append(
                    _best_rows(entries, wide, sizes, sums, terms, settings)
                )
            if len(slots):
                active_idx = np.full(len(column) << depth, len(nodes))
                active_idx[nodes] = np.arange(len(nodes))
                row_node = _gather(active_idx, node)
                count, total = self._left_of_slots(row_node, len(nodes), stats, is_left)
                score = _split_scores(count, total, terms[..., None], settings).view(
                    np.int32
                )
                idx = np.arange(len(nodes)), score.argmax(axis=1)
                split = slot_column[idx[1]], self._slot_bin[slots[idx[1]]]
                candidates.append(
                    np.array([idx[0], score[idx], *split, count[idx], total[idx]], int)
                )
            idx, _, best_column, best_cut, n_left, left_sum = _select_best_splits(
                np.hstack(candidates), len(nodes)
            )
            best_gain = _split_gain(sizes[idx], n_left, sums[idx], left_sum, settings)
            is_split = best_gain > 0
            idx = idx[is_split]
            n_left = n_left[is_split]
            left_sum = left_sum[is_split]
            level = slice(2**depth, 2 << depth)
            position = np.divmod(nodes[idx], 2**depth)
            for table, values in (
                (column, best_column),
                (cut, best_cut),
                (gain, best_gain),
            ):
                table[:, level][position] = values[is_split]
            flat_idx = _gather(columns[column[:, level]] * len(rows), node) + rows
            node = (
                node
                + node
                + (_gather(self._bins, flat_idx) > _gather(cut[:, level], node))
            )
            if depth + 1 == settings.depth:
                break

            sizes = np.concatenate([n_left, sizes[idx] - n_left])
            is_active = sizes >= 2 * settings.min_leaf_rows
            nodes = np.concatenate([2 * nodes[idx], 2 * nodes[idx] + 1])[is_active]
            sizes = sizes[is_active]
            sums = np.concatenate([left_sum, sums[idx] - left_sum])[is_active]
            side = np.zeros(len(column) << (depth + 1), np.uint8)
            side[nodes] = 1 + nodes % 2
            entries = _partition_by_side(entries, _gather(side, node), sizes.sum())
        return column, cut, gain, node

    def _drawn_entries(
        self, columns: np.ndarray, is_sampled: np.ndarray, scaled: np.ndarray
    ) -> np.ndarray:
        residual_bits = (scaled.astype(np.int64) << 32) - ~is_sampled
        entries = np.empty((len(columns), np.count_nonzero(is_sampled)), "<i8")
        for column_entries, column in zip(entries, columns):
            packed = _gather(residual_bits, self._rows[column])
            packed |= self._entries[column]
            _gather(packed, (packed != -1).nonzero()[0], column_entries)
        return entries

    def _left_of_slots(
        self, node: np.ndarray, n_active: int, stats: np.ndarray, is_left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum left counts and residuals by node and slot. Inactive nodes share ID ``n_active``."""
        n_patterns = len(is_left)
        offset = node * n_patterns
        n_cells = (n_active + 1) * n_patterns
        cells = sum(
            np.bincount(offset + pattern, stats, n_cells) for pattern in self._patterns
        )
        left = cells.reshape(-1, n_patterns)[:-1] @ is_left
        count = np.rint(left / _COUNT_UNIT)
        return count, left - count * _COUNT_UNIT


def _patterns(column_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row of each distinct bin combination, and each row's combination ID."""
    pattern_ids = np.zeros(column_bins.shape[1], int)
    for bins in column_bins:
        keys = pattern_ids << 8 | bins
        _, first_rows, pattern_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
    return first_rows, pattern_ids


def _partition_by_side(
    entries: np.ndarray, side: np.ndarray, n_active: int
) -> np.ndarray:
    """Stably partition ``entries`` in place: ``side`` 1, then side 2, dropping all other rows."""
    side_ids = np.array([[1], [2]], np.uint8)
    for column_entries in entries:
        rows = column_entries >> 8
        rows &= 0xFFFFFF
        # Flat indices for side 2 are offset by the array length; ``_gather`` wraps them around.
        column_entries[:n_active] = _gather(
            column_entries, np.flatnonzero(_gather(side, rows) == side_ids)
        )
    return entries[:, :n_active]


def _best_rows(
    entries: np.ndarray,
    columns: np.ndarray,
    sizes: np.ndarray,
    whole: np.ndarray,
    terms: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Return the candidate splits between ``entries`` that maximise each node's ``_split_scores``.

    A cut's weights depend only on its position, so they are shared by all columns.
    """
    starts = sizes.cumsum() - sizes
    n_entries = entries.shape[1]
    count = np.arange(1, n_entries + 1, dtype=np.int32) - starts.astype(
        np.int32
    ).repeat(sizes)
    expected, divisor = _split_terms(count, terms.repeat(sizes, axis=1), settings)
    sum_offset = (whole.cumsum() - whole).astype(np.int32).repeat(sizes)

    total = np.empty(entries.shape, np.int32)
    excess = np.empty(entries.shape, np.float32)
    max_score = np.zeros(n_entries, np.float32)
    for column_entries, running_sum, column_excess in zip(entries, total, excess):
        np.add.accumulate(
            column_entries.view("<i4")[1::2], dtype=np.int32, out=running_sum
        )
        bins = column_entries.astype(np.uint8)
        running_sum -= sum_offset
        column_excess[:] = running_sum
        column_excess -= expected
        column_excess *= column_excess
        column_excess[:-1] *= bins[:-1] != bins[1:]
        np.maximum(max_score, column_excess, out=max_score)

    max_score /= divisor
    node_max = np.maximum.reduceat(max_score, starts)
    pos = np.flatnonzero(
        max_score == np.where(node_max > 0, node_max, -1).repeat(sizes)
    )
    idx = (excess.take(pos, axis=1) / divisor[pos]).argmax(axis=0), pos
    node = np.searchsorted(starts, pos, side="right") - 1
    score = max_score[pos].view(np.int32)
    return np.array(
        [node, score, columns[idx[0]], entries[idx] & 0xFF, count[pos], total[idx]]
    )


def _select_best_splits(candidates: np.ndarray, n_nodes: int) -> np.ndarray:
    """Select each node's best positive-scoring candidate. Ties go to the lowest column, then cut.

    Each candidate is (node, score bits, column, cut, left count, left residual sum).
    """
    node, score, column, cut = candidates[:4]
    rank_key = (score << 32) - (column << 8) - cut
    best = np.ones(n_nodes, int)
    np.maximum.at(best, node, rank_key)
    selected = np.flatnonzero(rank_key == best[node])
    return candidates.take(selected[node[selected].argsort(kind="stable")], axis=1)


class _StripGrower:
    """Grows the same trees as ``_grow``, optimised for many short series with large leaves.

    Adjacent bins form a *strip*, and a node's cumulative histogram has one slot per strip. This
    also bounds the scores within a strip, so rows are scanned only for the few strips that may
    contain the best cut. The first bin, which often holds many zeros, gets its own strip.

    A row's *label* identifies its node within its problem. The larger child inherits its parent's
    label and histogram, so a split only updates the rows of the smaller child.
    """

    def __init__(
        self, column_bins: np.ndarray, problem_ids: np.ndarray, min_leaf_rows: int
    ) -> None:
        sizes = np.bincount(problem_ids)
        self._owner = problem_ids
        self._starts = sizes.cumsum() - sizes
        order = np.argsort(problem_ids << 8 | column_bins, axis=1, kind="stable")
        self._rows = order.astype(np.min_scalar_type(len(problem_ids)))

        # A *segment* is one column of one problem. No valid cut separates its outermost rows, so
        # their bins are merged. Store the offset of each of its 256 bins in the sorted rows.
        margin = np.minimum(min_leaf_rows - 1, (sizes - 1) // 2)
        self._lowest, highest = (
            np.take_along_axis(column_bins, order[:, self._starts + offset], axis=1)
            for offset in (margin, sizes - 1 - margin)
        )
        bins = (
            column_bins.clip(self._lowest[:, problem_ids], highest[:, problem_ids])
            - self._lowest[:, problem_ids]
        )
        bin_counts = [
            np.bincount(problem_ids << 8 | col, None, len(sizes) << 8) for col in bins
        ]
        self._bin_starts = np.concatenate([[0], *bin_counts], dtype=np.int32).cumsum(
            dtype=np.int32
        )

        self._span = np.maximum(np.ceil((highest - self._lowest) / _STRIPS), 1).astype(
            np.int32
        )
        strips = np.ceil(bins / self._span[:, problem_ids]).astype(np.uint8)
        self._strips = np.ascontiguousarray(strips.T)
        self._widths = strips.max(axis=1) + np.int_(1)
        self._is_wide = self._span.max(axis=1) > 1
        self._steps = np.arange(self._span.max(), dtype=np.int32)[:, None]
        # Per column: the sorted rows after the first bin; each strip's offset, problem and index.
        self._runs = []
        for strip_ids, rows in zip(strips, order):
            rows = rows[strip_ids[rows] > 0]
            starts = np.flatnonzero(
                np.diff(problem_ids[rows] << 8 | strip_ids[rows], prepend=-1)
            )
            self._runs.append(
                (
                    rows,
                    starts,
                    problem_ids[rows[starts]],
                    strip_ids[rows[starts]].astype(int),
                )
            )

    def grow(
        self,
        columns: np.ndarray,
        is_sampled: np.ndarray,
        scaled: np.ndarray,
        settings: TreeSettings,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's column, cut and gain, and the leaf of every row, sampled or not."""
        column, leaf = np.zeros((2, len(self._starts), 2**settings.depth), int)
        cut = np.full(column.shape, NO_SPLIT, np.uint8)
        gain = np.zeros(column.shape)
        self._columns, self._tally = columns, _pack_row_stats(scaled, is_sampled)
        self._slot_column, self._slot_strip = slot_layout(self._widths[columns])
        self._first_slots = np.flatnonzero(self._slot_strip == 0)
        self._label = np.zeros(len(scaled), np.min_scalar_type(column.shape[1]))

        # Nodes in a level are numbered across all problems, so node i has children 2i and 2i + 1.
        roots, leaf[:, 0] = self._of_roots(), np.arange(len(column)) << settings.depth
        nodes = np.flatnonzero(
            _unpack_counts(roots[:, -1]) >= 2 * settings.min_leaf_rows
        )
        level = roots[nodes]
        labels = np.zeros(len(nodes), self._label.dtype)
        for depth in range(settings.depth):
            idx, best_column, best_cut, left, gains = self._splits(
                level, nodes >> depth, labels, settings
            )
            problem = nodes[idx] >> depth
            heap_idx = nodes[idx] % 2**depth + 2**depth
            segment = columns[best_column] * len(column) + problem
            column[problem, heap_idx], gain[problem, heap_idx] = best_column, gains
            cut[problem, heap_idx] = best_cut + _gather(self._lowest, segment)

            child_stats = np.array([left, level[idx, -1] - left])
            right_is_larger = _unpack_counts(child_stats[1]) > _unpack_counts(left)
            child_stats = np.where(right_is_larger, child_stats[::-1], child_stats)
            nodes = 2 * nodes[idx] + np.array([right_is_larger, ~right_is_larger])
            labels = np.array([labels[idx], heap_idx], labels.dtype)
            leaf[problem, labels] = nodes << (settings.depth - depth - 1)
            rows, parent = self._move(segment, best_cut, right_is_larger, *labels)
            is_active = _unpack_counts(child_stats) >= 2 * settings.min_leaf_rows
            if depth + 1 == settings.depth or not is_active.any():
                break

            smaller = self._of_smaller(rows, parent, child_stats[1], is_active[0])
            level = level.take(idx[is_active.nonzero()[1]], axis=0)
            level[: len(smaller)] -= smaller
            level[len(smaller) :] = smaller[is_active[1][is_active[0]]]
            nodes = nodes[is_active]
            labels = labels[is_active]
        return (
            column,
            cut,
            gain,
            _gather(leaf, (self._owner << settings.depth) + self._label),
        )

    def _of_roots(self) -> np.ndarray:
        sums = np.zeros((len(self._starts), len(self._slot_strip)), "<i8")
        for column, slot in zip(self._columns.tolist(), self._first_slots.tolist()):
            rows, starts, problem, strip = self._runs[column]
            strip_sums = np.add.reduceat(_gather(self._tally, rows), starts)
            sums.ravel()[slot:][problem * sums.shape[1] + strip] = strip_sums
        # The cumulative sum enters each column at the node total, so subtracting the other
        # strips gives the value of the first bin.
        sums[:, self._first_slots] = -np.add.reduceat(sums, self._first_slots, axis=1)
        sums[:, 0] += np.add.reduceat(self._tally, self._starts)
        return sums.cumsum(axis=1, out=sums)

    def _of_smaller(
        self,
        rows: np.ndarray,
        parent: np.ndarray,
        totals: np.ndarray,
        is_needed: np.ndarray,
    ) -> np.ndarray:
        """Build histograms for the needed smaller children, given the ``rows`` of all of them."""
        sums = np.zeros((np.count_nonzero(is_needed), len(self._slot_strip)), "<i8")
        sums[:, self._first_slots[1:]] = -totals[is_needed, None]
        stats = _gather(self._tally, rows)
        (idx,) = (_gather(is_needed, parent) & (stats != 0)).nonzero()
        cells = _gather((is_needed.cumsum() - 1) * sums.shape[1], _gather(parent, idx))
        strips = self._strips.take(_gather(rows, idx), axis=0).T
        stats = _gather(stats, idx)
        for column, slot in zip(self._columns.tolist(), self._first_slots.tolist()):
            np.add.at(sums.ravel()[slot:], cells + strips[column], stats)
        return sums.cumsum(axis=1, out=sums)

    def _splits(
        self,
        level: np.ndarray,
        problem: np.ndarray,
        labels: np.ndarray,
        settings: TreeSettings,
    ) -> list[np.ndarray]:
        """Return the nodes to split, with each one's column, cut, packed left stats and gain."""
        sizes = _unpack_counts(level[:, -1])
        sums = _unpack_residual_sums(level[:, -1])
        terms = _node_terms(sizes, sums, settings)
        slot_feature = self._columns[self._slot_column]
        cell = _promising(level, self._is_wide[slot_feature], terms, settings)
        node = cell // level.shape[1]
        slot = cell - node * level.shape[1]
        segment = _gather(slot_feature * len(self._starts), slot) + _gather(
            problem, node
        )
        strip = _gather(self._slot_strip, slot).astype(np.int32)
        cuts, left = self._within(segment, strip, _gather(labels, node))
        left += _gather(level, cell - 1) * (strip > 0)
        left[-1] = _gather(level, cell)

        score = _split_scores(
            _unpack_counts(left),
            _unpack_residual_sums(left),
            terms.take(node, axis=1),
            settings,
        )
        best = _argmax_by_node(score, node, len(level))
        idx, column, left = node[best[1]], self._slot_column[slot[best[1]]], left[best]
        gain = _split_gain(
            sizes[idx],
            _unpack_counts(left),
            sums[idx],
            _unpack_residual_sums(left),
            settings,
        )
        return [array[gain > 0] for array in (idx, column, cuts[best], left, gain)]

    def _within(
        self, segment: np.ndarray, strip: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cuts by step and strip, with in-strip left stats for all but the last step."""
        span = _gather(self._span, segment)
        cuts = np.minimum(
            np.maximum((strip - 1) * span + 1, 0) + self._steps, strip * span
        )
        starts = _gather(self._bin_starts, (segment << 8) + cuts)
        rows, is_member, lengths = self._between(starts[0], starts[-1], labels)
        prefix_sum = np.zeros(len(rows) + 1, np.int64)
        _gather(self._tally, rows, prefix_sum[1:])
        prefix_sum[1:] &= -is_member.view(np.int8)
        left = _gather(
            prefix_sum.cumsum(out=prefix_sum), starts + (lengths.cumsum() - starts[-1])
        )
        left[:-1] = left[1:] - left[0]
        return cuts, left

    def _move(
        self,
        segment: np.ndarray,
        cut: np.ndarray,
        from_left: np.ndarray,
        labels: np.ndarray,
        new_labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relabel the rows on one side of each ``cut``; return them with the index of their cut."""
        bins = (segment << 8) + np.where([from_left, ~from_left], [[0], [256]], cut + 1)
        rows, is_member, lengths = self._between(
            *_gather(self._bin_starts, bins), labels
        )
        (idx,) = is_member.nonzero()
        rows = _gather(rows, idx)
        parent = _gather(np.arange(len(cut)).repeat(lengths), idx)
        self._label[rows] = _gather(new_labels, parent)
        return rows, parent

    def _between(
        self, start: np.ndarray, end: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each range's sorted rows, a mask of those matching its label, and the lengths."""
        lengths = (end - start).astype(int)
        indices = (end - lengths.cumsum()).repeat(lengths)
        indices += np.arange(len(indices))
        indices[:] = _gather(self._rows, indices)
        return indices, _gather(self._label, indices) == labels.repeat(lengths), lengths


def _pack_row_stats(scaled: np.ndarray, is_sampled: np.ndarray) -> np.ndarray:
    """Pack each sampled row into an int64: residual in the high 32 bits, *mass* in the low 32.

    The mass is the absolute residual plus a margin larger than the float32 error in a node's sums.
    It is rounded up so that its lowest bits hold the row count.
    """
    residual = scaled.astype(np.int32)
    mass = ((np.abs(residual) + 4096) | _MOST_IN_STRIPS) + 2
    return (residual.astype(np.int64) << 32) + mass * is_sampled


def _unpack_counts(stats: np.ndarray) -> np.ndarray:
    return stats.astype(np.int32) & _MOST_IN_STRIPS


def _unpack_residual_sums(stats: np.ndarray) -> np.ndarray:
    return stats[..., None].view("<i4")[..., 1]


def _promising(
    level: np.ndarray, is_wide: np.ndarray, terms: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Return flat indices of strips where a cut may match or beat the best strip-boundary score.

    Within a strip, the total variation of the excess in ``_split_scores`` is bounded by the strip's
    mass plus its absolute expected sum. Only strips marked ``is_wide`` have interior cuts.
    """
    stats, (weight, expected, min_product) = level.ravel(), terms.repeat(
        level.shape[1], axis=1
    )
    penalty = max(settings.leaf_penalty, 1e-9)
    mass = stats.astype(np.int32)
    excess = _unpack_residual_sums(stats).astype(np.float32)
    a = (mass & _MOST_IN_STRIPS).astype(np.float32)
    a += penalty
    b = np.subtract(weight, a, out=weight)
    left_valid, right_valid = (
        side > settings.min_leaf_rows - 0.5 + penalty for side in (a, b)
    )
    expected *= a
    excess -= expected
    a *= b
    divisor = np.maximum(a, min_product, out=a)
    score = np.square(excess, out=b)
    score /= divisor
    score *= left_valid & right_valid
    best = score.reshape(level.shape).max(axis=1, initial=1e-30).repeat(level.shape[1])

    mass = mass[1:] - mass[:-1]
    upper_bound = np.abs(excess[1:] + excess[:-1], out=min_product[:-1])
    upper_bound += np.abs(expected[1:] - expected[:-1], out=excess[:-1])
    upper_bound += mass.astype(np.float32)
    upper_bound *= upper_bound
    # The weight product is smallest at a strip boundary. The tolerance covers rounding error.
    threshold = np.minimum(divisor[1:], divisor[:-1], out=excess[:-1])
    threshold *= best[1:]
    threshold *= 4 - 1e-4
    is_candidate = np.zeros(level.shape, bool)
    is_candidate.ravel()[1:] = (
        (upper_bound >= threshold) & (mass > 0) & left_valid[1:] & right_valid[:-1]
    )
    is_candidate &= is_wide
    return np.flatnonzero(is_candidate.ravel() | (score >= best))


def _argmax_by_node(
    score: np.ndarray, node: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step and strip of the first maximum score for each ``node``, if it is positive."""
    strip_max = score.max(axis=0)
    node_max = np.zeros(n_nodes, np.float32)
    np.maximum.at(node_max, node, strip_max)
    (best_strips,) = (
        (strip_max == _gather(node_max, node)) & (strip_max > 0)
    ).nonzero()
    best_strips = best_strips[np.unique(node[best_strips], return_index=True)[1]]
    return score[:, best_strips].argmax(axis=0), best_strips


def find_best_splits(
    count: np.ndarray, total: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best slot, its gain, and whether at most half of the rows go left."""
    nodes = np.arange(len(count))
    terms = _node_terms(count[:, -1:], total[:, -1:], settings)
    best = np.empty(len(count), int)
    for block in iter_block_slices(len(count), _SLOTS_PER_BATCH // count.shape[1] + 1):
        best[block] = _split_scores(
            count[block], total[block], terms[:, block], settings
        ).argmax(axis=1)

    n, n_left = count[:, -1], count[nodes, best]
    return (
        best,
        _split_gain(n, n_left, total[:, -1], total[nodes, best], settings),
        2 * n_left <= n,
    )


def _split_scores(
    count: np.ndarray, total: np.ndarray, terms: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Compute scores that rank a node's cuts by gain, from their left counts and residual sums.

    With child weights a and b, the gain is (a + b) * excess^2 / (a * b) plus a constant, where the
    excess is the left residual sum minus its expected value (a times the node mean).
    """
    expected, divisor = _split_terms(count, terms, settings)
    excess = total.astype(np.float32) - expected
    return excess * excess / divisor


def _split_terms(
    count: np.ndarray, terms: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected left residual sum and the weight product (infinite if too small)."""
    weight, mean, min_product = terms
    a = count.astype(np.float32) + max(settings.leaf_penalty, 1e-9)
    product = a * (weight - a)
    return a * mean, np.maximum(
        product, _gather(np.float32([1, np.inf]), product < min_product)
    )


def _node_terms(
    n: np.ndarray, residual: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Return each node's weight, mean residual, and minimum weight product for a valid cut."""
    penalty = max(settings.leaf_penalty, 1e-9)
    weight = n + 2 * penalty
    min_weight = settings.min_leaf_rows - 0.5 + penalty
    min_product = np.where(
        weight > 2 * min_weight, min_weight * (weight - min_weight), np.inf
    )
    return np.array([weight, residual / weight, min_product], np.float32)


def _split_gain(
    n: np.ndarray,
    n_left: np.ndarray,
    residual: np.ndarray,
    left_sum: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Compute each node's split gain in double precision, or 0 if a child has too few rows."""
    sums = np.array([left_sum, residual - left_sum, residual], float)
    scores = sums**2 / (
        np.array([n_left, n - n_left, n]) + max(settings.leaf_penalty, 1e-9)
    )
    is_valid = np.minimum(n_left, n - n_left) >= settings.min_leaf_rows
    return is_valid * (scores[0] + scores[1] - scores[2] * (1 + 1e-9))


def prune_best_first(cut: np.ndarray, gain: np.ndarray, max_leaves: int | None) -> None:
    """Prune ``cut`` in place to ``max_leaves``, keeping the splits best-first growth would make."""
    for problem in np.flatnonzero((gain > 0).sum(axis=1) >= (max_leaves or np.inf)):
        gains = gain[problem].tolist()
        frontier = [(-gains[1], 1)]
        keep_mask = np.zeros(len(gains), bool)
        for _ in range(max_leaves - 1):
            _, node = heapq.heappop(frontier)
            keep_mask[node] = True
            for child in (2 * node, 2 * node + 1):
                if child < len(gains) and gains[child] > 0:
                    heapq.heappush(frontier, (-gains[child], child))
        cut[problem, ~keep_mask] = NO_SPLIT
