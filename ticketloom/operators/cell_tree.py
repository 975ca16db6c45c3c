"""KD-tree partitioning for distance joins, with bounding boxes to route queries to partitions."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.arrays import as_matrix, stack_vectors, column_to_numpy
from ticketloom.operators.points import Points, score_vectors
from ticketloom.runtime import compute_task_count

CELL_ROWS_SETTING = "spark.ticketloom.cellRows"
DEFAULT_CELL_ROWS = 1024

# Cap the tree at 2**15 cells to bound its size, its sample and its bounding boxes. Larger inputs
# produce larger cells with more tiles each.
_MAX_DEPTH = 15
_SAMPLE_PER_CELL = 24
_MIN_SAMPLE_SIZE = 512
_MAX_ROWS_PER_TASK = 100_000

# Rotating points onto the principal axes adds rounding error, so pad the search radius slightly.
_ROUTING_TOLERANCE = 1e-7
_ELEMENTWISE_MIN = "(these, those) -> zip_with(these, those, (a, b) -> least(a, b))"


@dataclass(frozen=True)
class Cells:
    """A balanced KD-tree of median splits on principal axes, in heap order. Leaves are cells."""

    axes: np.ndarray
    cut_axis: np.ndarray
    cut_value: np.ndarray
    rows_each: int

    @classmethod
    def fit(cls, points: Points) -> "Cells":
        """Fit the splits on a sample. Sample quality affects performance but never the results."""
        sample, n_cells, rows_per_cell = _sample_for_splits(points)
        centred = sample - sample.mean(axis=0)
        return cls._cut(
            sample,
            np.linalg.eigh(centred.T @ centred).eigenvectors,
            n_cells,
            rows_per_cell,
        )

    @classmethod
    def fit_forest(cls, points: Points, n_trees: int, seed: int) -> list["Cells"]:
        """Fit trees on randomly rotated axes, so that each partitions the points differently."""
        sample, n_cells, rows_per_cell = _sample_for_splits(points)
        random_matrices = np.random.default_rng(seed).normal(
            size=(n_trees, *[sample.shape[1]] * 2)
        )
        return [
            cls._cut(sample, np.linalg.qr(matrix).Q, n_cells, rows_per_cell)
            for matrix in random_matrices
        ]

    @classmethod
    def _cut(
        cls, sample: np.ndarray, axes: np.ndarray, n_cells: int, rows_per_cell: int
    ) -> "Cells":
        cut_axis = np.zeros(n_cells, int)
        cut_value = np.zeros(n_cells)
        points_by_node = {1: sample @ axes}
        for node in range(1, n_cells):
            node_points = points_by_node.pop(node)
            if len(node_points):
                median = np.median(node_points, axis=0)
                cut_axis[node] = np.abs(node_points - median).sum(axis=0).argmax()
                cut_value[node] = median[cut_axis[node]]
            is_right = node_points[:, cut_axis[node]] > cut_value[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, cut_axis, cut_value, rows_per_cell)

    @property
    def count(self) -> int:
        """The number of cells, a power of two."""
        return len(self.cut_axis)

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each vector."""
        rotated = vectors @ self.axes
        row_indices = np.arange(len(vectors))
        node = np.ones(len(vectors), int)
        for _ in range(self.count.bit_length() - 1):
            node = 2 * node + (
                rotated[row_indices, self.cut_axis[node]] > self.cut_value[node]
            )
        return node - self.count

    def arrange(
        self, points: Points, whole_cells: bool = False, adjacent: bool = False
    ) -> DataFrame:
        """Add a ``cell`` column and co-locate nearby points in partitions of similar size.

        The points the tree was fitted on fill the cells evenly, so ``whole_cells`` can keep each
        cell in one partition. Other points may be skewed towards one cell, which range
        partitioning spreads over several tasks. Whole cells are assigned to partitions
        round-robin, or in contiguous ranges if ``adjacent`` is set.
        """
        spark = points.rows.sparkSession
        n_partitions = compute_task_count(
            spark, points.size, self.rows_each, _MAX_ROWS_PER_TASK
        )
        assigned_df = points.rows.withColumn(
            "cell", score_vectors(self.locate).cast("long")
        )
        if whole_cells:
            partition_id = F.expr(
                f"cell * {n_partitions} div {self.count}" if adjacent else "cell"
            )
            assigned_df = assigned_df.repartitionById(
                n_partitions, partition_id.cast("int")
            )
        else:
            assigned_df = assigned_df.repartitionByRange(n_partitions, "cell", "id")
        return assigned_df.sortWithinPartitions("cell", "id")


@dataclass(frozen=True)
class Boxes:
    """The bounding box and minimum label of the points under each node of the cell tree.

    Points may carry a list of labels, one for each of several labellings.
    """

    cells: Cells
    low: np.ndarray
    high: np.ndarray
    label: np.ndarray

    @classmethod
    def around(cls, tiles: DataFrame, cells: Cells) -> "Boxes":
        """Aggregate tiles into one bounding box per cell, then merge the boxes bottom-up."""
        dimensions = range(len(cells.axes))
        labels_sql = "collect_list(label)"
        cell_bounds = (
            tiles.groupBy("cell")
            .agg(
                F.expr(
                    f"array({', '.join(f'min(low[{i}])' for i in dimensions)}) AS low"
                ),
                F.expr(
                    f"array({', '.join(f'max(high[{i}])' for i in dimensions)}) AS high"
                ),
                F.expr(
                    f"aggregate({labels_sql}, {labels_sql}[0], {_ELEMENTWISE_MIN}) AS label"
                ),
            )
            .toArrow()
        )

        def merge_bottom_up(
            cell_values: np.ndarray, fill_value: float, merge: np.ufunc
        ) -> np.ndarray:
            nodes = np.full(
                (2 * cells.count, *cell_values.shape[1:]), fill_value, cell_values.dtype
            )
            nodes[cells.count + column_to_numpy(cell_bounds, "cell")] = cell_values
            for level in reversed(range(cells.count.bit_length() - 1)):
                parents = np.arange(2**level, 2 ** (level + 1))
                nodes[parents] = merge(nodes[2 * parents], nodes[2 * parents + 1])
            return nodes

        return cls(
            cells,
            merge_bottom_up(stack_vectors(cell_bounds["low"]), np.inf, np.minimum),
            merge_bottom_up(stack_vectors(cell_bounds["high"]), -np.inf, np.maximum),
            merge_bottom_up(
                stack_vectors(cell_bounds["label"]), np.iinfo(np.int64).max, np.minimum
            ),
        )

    def gap(self, rotated: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the distances from points, given on the tree's axes, to the boxes of ``nodes``."""
        axis_distances = np.maximum(
            self.low[nodes] - rotated, rotated - self.high[nodes]
        ).clip(min=0)
        return np.sqrt(np.einsum("ij,ij->i", axis_distances, axis_distances))

    def cells_in_reach(
        self, queries: pa.RecordBatch, root: int = 1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(cell, query indices)`` for each cell under ``root`` within a query's radius.

        A query with a ``label`` also prunes every subtree that has no smaller label. With several
        labels it has one search radius per label, and visits a node if any of them qualifies.
        """
        leaves = self._walk(
            queries, root, self.cells.count, np.zeros(queries.num_rows, bool)
        )
        return ((leaf - self.cells.count, row_indices) for leaf, row_indices in leaves)

    def nodes_in_reach(self, queries: pa.RecordBatch, width: int) -> list[int]:
        """Return the nodes spanning ``width`` cells that are within any query's search radius."""
        nodes = self._walk(
            queries, 1, self.cells.count // width, np.zeros(queries.num_rows, bool)
        )
        return [node for node, _ in nodes]

    def reach_any_cell(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the queries for which ``cells_in_reach`` yields at least one cell."""
        has_match = np.zeros(queries.num_rows, bool)
        for _, row_indices in self._walk(queries, 1, self.cells.count, has_match):
            has_match[row_indices] = True
        return has_match

    def _walk(
        self, queries: pa.RecordBatch, root: int, level_start: int, is_done: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse depth-first from ``root`` to the level whose first node is ``level_start``.

        Queries that the caller marks in ``is_done`` during iteration are skipped from then on.
        """
        rotated = stack_vectors(queries["vector"]) @ self.cells.axes
        radii = as_matrix(queries["reach"]) + _ROUTING_TOLERANCE
        labels = (
            as_matrix(queries["label"]) if "label" in queries.schema.names else None
        )
        stack = [(root, np.arange(queries.num_rows))]
        while stack:
            node, row_indices = stack.pop()
            row_indices = row_indices[~is_done[row_indices]]
            should_visit = (
                self.gap(rotated[row_indices], node)[:, None] <= radii[row_indices]
            )
            if labels is not None:
                should_visit &= labels[row_indices] > self.label[node]
            row_indices = row_indices[should_visit.any(axis=1)]
            if len(row_indices) and node >= level_start:
                yield node, row_indices
            elif len(row_indices):
                stack += [(2 * node, row_indices), (2 * node + 1, row_indices)]


def _sample_for_splits(points: Points) -> tuple[np.ndarray, int, int]:
    """Return a sample for fitting splits, the number of cells and the target rows per cell."""
    rows_per_cell = int(
        points.rows.sparkSession.conf.get(CELL_ROWS_SETTING, str(DEFAULT_CELL_ROWS))
    )
    n_cells = 2 ** min(
        math.ceil(math.log2(max(points.size / rows_per_cell, 1))), _MAX_DEPTH
    )
    return (
        points.sample(max(n_cells * _SAMPLE_PER_CELL, _MIN_SAMPLE_SIZE), seed=0),
        n_cells,
        rows_per_cell,
    )
