"""Distributed gradient boosting for groups too large for one task, matching single-task trees.

Rows stay distributed in cached blocks. For each level of each tree, one pass aggregates the block
histograms of each node's smaller child; the sibling's is derived by subtracting from the parent's.
The best splits and final leaf values come from these totals. All sums are exact and rows are sampled
by position, so neither the block layout nor the cluster affects the model. Groups share each pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.arrays import columns_to_matrix, column_to_numpy
from ticketloom.models import trees
from ticketloom.models.trees import NO_SPLIT, Ensemble, TreeSettings, draw, find_leaves
from ticketloom.operators.ordered import OrderedGroups
from ticketloom.operators.points import reduce_batches
from ticketloom.runtime import (
    get_rows_per_block,
    create_local_dataframe,
    materialize,
    get_max_group_rows,
    compute_task_count,
)

# Each pass applies the trees added since the last cache refresh. Residuals are re-cached and
# checkpointed at these intervals, which bounds recomputation after an executor is lost.
_TREES_PER_CACHE, _TREES_PER_CHECKPOINT = 5, 50
# In groups of more than 2**20 rows, scaled residuals get one extra bit per extra bit of row count.
_TASK_ROW_BITS = 20
_BLOCKS_SCHEMA = "group long, first long, bins binary, residual binary"


class _Tree(NamedTuple):
    """One tree per group, each stored as an array row. Split thresholds are bin indices."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class _Block:
    """Consecutive rows of one group, starting at position ``first``."""

    group: int
    first: int
    bins: np.ndarray
    residual: np.ndarray

    def after(self, new_trees: Sequence[_Tree]) -> "_Block":
        prediction = sum(tree.value.take(self.leaves(tree)) for tree in new_trees)
        return replace(self, residual=self.residual - prediction)

    def leaves(self, tree: _Tree) -> np.ndarray:
        return find_leaves(
            self.bins, np.arange(len(self.bins)), tree.feature, tree.cut, self.group
        )

    def nodes(self, tree: _Tree, depth: int) -> np.ndarray:
        """Return each row's node index at ``depth``, numbered from the left."""
        truncated = _Tree(*(field[:, : 2**depth] for field in tree))
        return np.broadcast_to(
            self.leaves(truncated) - (self.group << depth), len(self.bins)
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize the block to one row, storing arrays as raw bytes for zero-copy reads."""
        buffers = {
            "bins": [self.bins.tobytes()],
            "residual": [self.residual.astype("<f8").tobytes()],
        }
        return pa.record_batch(
            {"group": [self.group], "first": [self.first], **buffers}
        )


class _Level(NamedTuple):
    """Inputs to a histogram pass at one tree ``depth``. ``is_tallied`` is a node mask per group."""

    number: int
    tree: _Tree
    depth: int
    is_tallied: np.ndarray
    scales: np.ndarray


def fit_distributed_groups(
    rows: DataFrame,
    order: Sequence[str],
    features: Sequence[str],
    target_col: str,
    settings: TreeSettings,
) -> list[Ensemble]:
    """Fit an ensemble for each ``_group``, numbered from 0. Costs ``depth`` passes per tree."""
    ordered_groups = OrderedGroups.of(rows, ["_group"], order, split=True)
    rows = materialize(ordered_groups.with_totals(running={"_position": F.lit(1)}).rows)
    stats_df = rows.groupBy("_group").agg(
        F.count("*"), F.max(F.abs(target_col)), F.avg(target_col)
    )
    _, sizes, max_abs, means = np.array(sorted(stats_df.collect())).T
    quant_steps = trees.quantization_step(sizes, max_abs)
    edges = _bin_edges(rows, features, settings.bins)
    blocks = _build_binned_blocks(
        rows, features, target_col, edges, quant_steps, int(sizes.sum())
    )

    widths = np.isfinite(edges).sum(axis=2).max(axis=0) + 1
    fitted_trees = _TreeGrower(blocks, sizes, quant_steps, widths, settings).grow_all()
    feature, cut, value = (np.stack(field, axis=1) for field in zip(*fitted_trees))
    return [
        Ensemble(
            means[group],
            feature[group],
            group_edges[feature[group], cut[group]],
            value[group],
        )
        for group, group_edges in enumerate(edges)
    ]


class _TreeGrower:
    """Grow trees from histograms of counts, scaled and exact residuals, indexed by node and slot."""

    def __init__(
        self,
        blocks: DataFrame,
        sizes: np.ndarray,
        quant_steps: np.ndarray,
        widths: np.ndarray,
        settings: TreeSettings,
    ) -> None:
        self._sizes = sizes
        self._quanta = quant_steps
        self._widths = widths
        self._settings = settings
        self._stored = self._cached = blocks
        self._n_stored = self._n_cached = 0
        self._grown: list[_Tree] = []
        self._scales = np.ones(len(sizes))

    def grow_all(self) -> list[_Tree]:
        try:
            self._grown.append(self._means())
            for tree_index in range(self._settings.trees):
                if tree_index % _TREES_PER_CACHE == 0:
                    self._renew_cache()
                self._grown.append(self._grow(tree_index))
        finally:
            self._cached.unpersist()
        return self._grown[1:]

    def _means(self) -> _Tree:
        """Build a baseline tree that predicts the group mean for every row."""
        baseline = _empty_tree(len(self._sizes), self._settings.depth)
        one_hot = np.eye(len(self._sizes))

        def sum_residuals(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                one_hot[block.group] * block.residual.sum() for block in _blocks(batch)
            )

        totals = reduce_batches(self._stored, int(self._sizes.sum()), sum_residuals)
        baseline.value[:] = trees.quantize(totals / self._sizes, self._quanta)[:, None]
        return baseline

    def _grow(self, tree_index: int) -> _Tree:
        settings = self._settings
        n_groups = len(self._sizes)
        tree = _empty_tree(n_groups, settings.depth)
        columns = self._drawn_columns(tree_index)
        tree.feature[:] = columns[0]
        gain, (slot_column, slot_bin) = tree.value.copy(), trees.slot_layout(
            self._widths[columns]
        )
        hist = self._roots(tree_index, tree)
        for depth in range(settings.depth):
            best_slot, best_gain, left_is_smaller = trees.find_best_splits(
                hist[0], hist[1], settings
            )
            nodes = slice(2**depth, 2 ** (depth + 1))
            shape = (n_groups, -1)
            is_split = best_gain > 0
            tree.feature[:, nodes] = columns[slot_column[best_slot] * is_split].reshape(
                shape
            )
            tree.cut[:, nodes] = np.where(
                is_split, slot_bin[best_slot], NO_SPLIT
            ).reshape(shape)
            gain[:, nodes] = (best_gain * is_split).reshape(shape)
            if depth + 1 < settings.depth:
                # A node without a split sends all its rows left, so its right child is the smaller.
                is_smaller = (left_is_smaller & is_split)[:, None] == [True, False]
                child_level = _Level(
                    tree_index, tree, depth + 1, is_smaller.reshape(shape), self._scales
                )
                smaller_hist = (
                    self._histograms(child_level)[:, :, None] if is_split.any() else 0.0
                )
                child_hist = np.where(
                    is_smaller[..., None], smaller_hist, hist[:, :, None] - smaller_hist
                )
                hist = child_hist.reshape(len(hist), -1, len(slot_column))

        node_totals = hist[..., -1]
        left_totals = np.where(
            is_split, hist[:, np.arange(len(best_slot)), best_slot], node_totals
        )
        counts, _, sums = np.stack(
            [left_totals, node_totals - left_totals], axis=-1
        ).reshape(3, n_groups, -1)
        trees.prune_best_first(tree.cut, gain, settings.max_leaves)
        sums, counts = (
            _remap_pruned_leaf_totals(tree.cut, totals) for totals in (sums, counts)
        )
        tree.value[:] = trees.leaf_values(
            sums, counts, tree.cut, self._quanta, settings
        )
        return tree

    def _roots(self, tree_index: int, tree: _Tree) -> np.ndarray:
        """Build root histograms with the previous tree's residual scale; retry if it has changed."""
        extra_bits = np.maximum(np.frexp(self._sizes)[1] - _TASK_ROW_BITS, 0)
        while True:
            root_level = _Level(
                tree_index, tree, 0, np.ones((len(self._sizes), 1), bool), self._scales
            )
            hist = self._histograms(root_level)
            self._scales = np.ldexp(trees.residual_scale(hist[3, :, -1]), extra_bits)
            if np.array_equal(self._scales, root_level.scales):
                return hist[:3]

    def _histograms(self, level: _Level) -> np.ndarray:
        """Compute the selected nodes' cumulative totals left of each candidate split in one pass."""
        latest = self._grown[self._n_cached :]
        build_histograms = partial(_tally, level, latest, self._widths, self._settings)
        hist = reduce_batches(self._cached, int(self._sizes.sum()), build_histograms)
        end_slots = self._widths[self._drawn_columns(level.number)].cumsum()
        return np.dstack(
            [column.cumsum(axis=2) for column in np.dsplit(hist, end_slots[:-1])]
        )

    def _drawn_columns(self, tree_index: int) -> np.ndarray:
        return draw(self._settings, tree_index, 0, len(self._widths))[0]

    def _renew_cache(self) -> None:
        latest = self._grown[self._n_stored :]

        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in _blocks(batch)):
                yield block.after(latest).as_row()

        self._cached.unpersist()
        updated_df = self._stored.mapInArrow(update_residuals, _BLOCKS_SCHEMA)
        if len(latest) >= _TREES_PER_CHECKPOINT:
            self._stored = updated_df = materialize(updated_df)
            self._n_stored = len(self._grown)
        self._cached, self._n_cached = updated_df.persist(), len(self._grown)


def _empty_tree(n_groups: int, depth: int) -> _Tree:
    shape = (n_groups, 2**depth)
    return _Tree(
        np.zeros(shape, np.int16), np.full(shape, NO_SPLIT, np.uint8), np.zeros(shape)
    )


def _blocks(batch: pa.RecordBatch) -> Iterator[_Block]:
    for group, offset, bins, residual in zip(*batch.columns):
        residual = np.frombuffer(residual.as_buffer(), "<f8")
        bins = np.frombuffer(bins.as_buffer(), np.uint8).reshape(len(residual), -1)
        yield _Block(group.as_py(), offset.as_py(), bins, residual)


def _tally(
    level: _Level,
    latest: Sequence[_Tree],
    widths: np.ndarray,
    settings: TreeSettings,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Build one batch's histograms for the selected nodes, with one slot per feature bin.

    Root histograms have a fourth channel, whose last slot holds the sum of absolute residuals.
    """
    n_groups = len(level.tree.cut)
    n_nodes = max(2**level.depth // 2, 1)
    columns, _ = draw(settings, level.number, 0, len(widths))
    slot_offsets = widths[columns].cumsum() - widths[columns]
    n_slots = widths[columns].sum()
    hist = np.zeros((3 if level.depth else 4, n_groups, n_nodes * n_slots))
    for block in _blocks(batch):
        _, is_sampled = draw(
            settings, level.number, *block.bins.shape, first=block.first
        )
        nodes = block.nodes(level.tree, level.depth)
        row_indices = np.flatnonzero(
            is_sampled & level.is_tallied[block.group].take(nodes)
        )
        sample = replace(
            block,
            bins=block.bins.take(row_indices, axis=0),
            residual=block.residual[row_indices],
        )
        residual = sample.after(latest).residual
        hist_indices = sample.bins.T[columns] + slot_offsets[:, None]
        hist_indices += n_slots * (nodes[row_indices] >> 1)
        scaled = np.rint(residual * level.scales[block.group])
        counts, scaled_sums, sums = hist[:3, block.group]
        np.add.at(counts, hist_indices.ravel(), 1.0)
        np.add.at(scaled_sums, hist_indices.ravel(), np.tile(scaled, len(columns)))
        np.add.at(sums, hist_indices.ravel(), np.tile(residual, len(columns)))
        if level.depth == 0:
            hist[3, block.group, -1] += np.abs(residual).sum()
    return hist.reshape(len(hist), -1, n_slots)


def _remap_pruned_leaf_totals(cut: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Reassign each leaf's total to the leaf that its rows reach after pruning."""
    groups, leaves = np.indices(cut.shape)
    node = np.ones(cut.shape, int)
    remapped = np.zeros(cut.shape)
    for bit in reversed(range(cut.shape[1].bit_length() - 1)):
        node = 2 * node + (leaves >> bit & 1) * (cut[groups, node] != NO_SPLIT)
    np.add.at(remapped, (groups, node - cut.shape[1]), totals)
    return remapped


def _bin_edges(rows: DataFrame, features: Sequence[str], n_bins: int) -> np.ndarray:
    """Compute bin edges per group and feature from a distributed ranking of the distinct values."""
    values = F.posexplode(F.array(*features).cast("array<double>")).alias(
        "feature", "value"
    )
    distinct_df = rows.select("_group", values).distinct()
    keys = ["_group", "feature"]
    ranked = OrderedGroups.of(distinct_df, keys, ["value"], split=True)
    ranked = materialize(ranked.with_totals(running={"rank": F.lit(1)}).rows)
    edge_ranks = [
        (group, feature, edge, rank)
        for group, feature, n_values in ranked.groupBy(keys).count().collect()
        for edge, position in enumerate(
            trees.select_edge_positions(n_values - 1, n_bins)
        )
        for rank in (position + 1, position + 2)
    ]
    edge_ranks_df = create_local_dataframe(
        rows.sparkSession, edge_ranks, "_group int, feature int, edge int, rank long"
    )
    bounds_df = ranked.join(F.broadcast(edge_ranks_df), [*keys, "rank"])
    midpoints_df = bounds_df.groupBy(*keys, "edge").agg(
        F.min("value") / 2 + F.max("value") / 2
    )

    n_groups = rows.agg(F.max("_group")).first()[0] + 1
    edges = np.full((n_groups, len(features), NO_SPLIT + 1), np.inf)
    for group, feature, edge, value in midpoints_df.collect():
        edges[group, feature, edge] = value
    return edges


def _build_binned_blocks(
    rows: DataFrame,
    features: Sequence[str],
    target_col: str,
    edges: np.ndarray,
    quant_steps: np.ndarray,
    n_rows: int,
) -> DataFrame:
    def encode_block(table: pa.Table) -> pa.Table:
        table, group = table.sort_by("_position"), table["_group"][0].as_py()
        bins = trees.to_bins(columns_to_matrix(table, features), edges[group])
        residual = trees.quantize(
            column_to_numpy(table, target_col), quant_steps[group]
        )
        block = _Block(group, table["_position"][0].as_py() - 1, bins, residual)
        return pa.Table.from_batches([block.as_row()])

    spark = rows.sparkSession
    keys = ["_group", "_block"]
    n_partitions = compute_task_count(
        spark,
        n_rows,
        get_rows_per_block(spark),
        max(get_max_group_rows(spark), 100_000),
    )
    keyed_df = rows.withColumn(
        "_block", F.expr(f"_position div {get_rows_per_block(spark)}")
    )
    blocks = keyed_df.repartition(n_partitions, *keys).groupBy(keys)
    return materialize(blocks.applyInArrow(encode_block, _BLOCKS_SCHEMA))
