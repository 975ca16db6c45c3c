"""Pivot-based space partitioning and routing of queries to candidate cells."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.arrays import (
    iter_block_slices,
    split_by_keys,
    stack_vectors,
    column_to_numpy,
)
from ticketloom.functions.distances import (
    TIE_TOLERANCE,
    exact_distances,
    squared_distances,
)
from ticketloom.functions.pivots import bisector_lower_bound, rounding_error_bound

# Number of nearest pivots per query used for bisector pruning.
_ANCHORS = 4
_ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class PivotCells:
    """Per-cell statistics: the pivot, point count and radius (maximum distance to the pivot).

    ``margins[other, cell]`` is the minimum, over the cell's points, of the squared distance to the
    other pivot minus that to the cell's own. The statistics are computed from the data, so they
    hold for any assignment of points to cells.
    """

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    margins: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, pivots: np.ndarray) -> "PivotCells":
        """Compute cell statistics in one pass over the ``cell`` and ``vector`` columns."""

        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in (
                group for batch in batches for group in split_by_keys(batch, ["cell"])
            ):
                cell = group["cell"][0].as_py()
                centred_points = stack_vectors(group["vector"]) - pivots[cell]
                centred_pivots = pivots - pivots[cell]
                distances = exact_distances(centred_points, 0.0)
                margins = (
                    squared_distances(centred_points, centred_pivots)
                    - distances[:, None] ** 2
                ).min(axis=0)
                margins -= rounding_error_bound(centred_points, centred_pivots)
                partial_stats = (
                    cell,
                    np.arange(len(pivots)),
                    len(group),
                    distances.max(),
                    margins,
                )
                yield pa.record_batch(
                    list(np.broadcast_arrays(*partial_stats)), columns
                )

        columns = ["cell", "other", "size", "radius", "margin"]
        schema = "cell long, other long, size long, radius double, margin double"
        grouped = (
            df.select("cell", "vector")
            .mapInArrow(compute_partial_stats, schema)
            .groupBy("cell", "other")
        )
        stats = (
            grouped.agg(F.sum("size"), F.max("radius"), F.min("margin"))
            .toDF(*columns)
            .toArrow()
        )
        cell = column_to_numpy(stats, "cell")
        other = column_to_numpy(stats, "other")
        n_cells = len(pivots)
        sizes = np.zeros(n_cells, int)
        radii = np.zeros(n_cells)
        margins = np.zeros((n_cells, n_cells))
        sizes[cell], radii[cell], margins[other, cell] = (
            column_to_numpy(stats, name) for name in columns[2:]
        )
        return cls(pivots, sizes, radii, margins)

    def next_cells(
        self, vectors: pa.Array, search_radii: pa.Array, visited: pa.Array, limit: int
    ) -> pa.ListArray:
        """Return up to ``limit`` unvisited cells that may be in range of each query, nearest first."""
        inter_pivot_sq_dists = squared_distances(self.pivots, self.pivots)
        chunks = []
        for block in iter_block_slices(len(vectors), _ROUTING_BATCH_SIZE):
            sq_dists, bounds = self._bounds(
                stack_vectors(vectors[block]), inter_pivot_sq_dists
            )
            is_candidate = (
                bounds <= search_radii[block].to_numpy()[:, None] + 2 * TIE_TOLERANCE
            ) & (self.sizes > 0)
            n_visited = pc.list_value_length(visited[block]).to_numpy()
            query_idx = np.repeat(np.arange(len(is_candidate)), n_visited)
            is_candidate[query_idx, pc.list_flatten(visited[block]).to_numpy()] = False
            nearest_cells = np.where(is_candidate, sq_dists, np.inf).argsort(axis=1)[
                :, :limit
            ]
            is_selected = np.take_along_axis(is_candidate, nearest_cells, axis=1)
            offsets = np.append(0, is_selected.sum(axis=1).cumsum())
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, nearest_cells[is_selected].astype(np.int32)
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _bounds(
        self, queries: np.ndarray, inter_pivot_sq_dists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return squared query-to-pivot distances and lower bounds on query-to-cell distances."""
        sq_dists = np.abs(squared_distances(queries, self.pivots))
        error = rounding_error_bound(queries, self.pivots)
        query_idx = np.arange(len(queries))
        bounds = np.sqrt(sq_dists) - np.sqrt(error) - self.radii
        for anchors in sq_dists.argsort(axis=1)[:, :_ANCHORS].T:
            excess = (
                self.margins[anchors] + sq_dists - sq_dists[query_idx, anchors, None]
            )
            bounds = np.maximum(
                bounds,
                bisector_lower_bound(excess, inter_pivot_sq_dists[anchors], error),
            )
        return sq_dists, bounds
