"""A materialized index of points that supports exact k-nearest-neighbour search.

Each point is assigned to the cell of its nearest pivot (Lu et al., 2012). The search is iterative:
a query scans its own cell first, then the nearest cells that could still contain a point within
its current k-th distance. That search radius shrinks between rounds and within each cell.

Cell size scales with the square root of the row count. Even for unclustered data, the number of
shuffled rows is therefore at most O(n^1.5), until cells reach the per-task row limit.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.arrays import stack_vectors, column_to_numpy
from ticketloom.functions.distances import TIE_TOLERANCE
from ticketloom.functions.pivots import (
    Pairs,
    Tile,
    choose_pivots,
    partition_into_balls,
    nearest_pivot,
)
from ticketloom.operators.cell_tree import CELL_ROWS_SETTING, DEFAULT_CELL_ROWS
from ticketloom.operators.pivot_cells import PivotCells
from ticketloom.operators.points import Points, score_vectors
from ticketloom.runtime import materialize, get_max_group_rows, compute_task_count

# Neighbour lists sort by distance rounded to nine decimals, with ties broken by ascending id.
NEAREST_SCHEMA = (
    "array<struct<tie_class: double, id: string, distance: double, copies: long>>"
)

# Caps the pivot count, sample size and margin matrix. Past the cap, cells split into several tiles.
_MAX_CELLS = 1024
_SAMPLE_PER_CELL = 128
_CELL_ROWS_PER_ROOT = 16


@dataclass
class SearchMetrics:
    """Counts of queries ``routed`` to tiles and of pairs ``compared`` during a search."""

    compared: Accumulator
    routed: int = 0


@dataclass(frozen=True)
class NeighbourIndex:
    """A pivot-based nearest-neighbour index.

    ``rows`` holds each point's ``id``, ``vector``, ``copies``, ``cell``, ``tile`` and ``ball``.
    """

    rows: DataFrame
    cells: PivotCells
    tiles_by_cell: list[int]
    tile_rows: int

    @classmethod
    def build(cls, points: Points) -> "NeighbourIndex":
        """Index a non-empty set of points. Pivot quality affects run time but not results."""
        spark = points.rows.sparkSession
        cell_rows = _cell_rows(spark, points.size)
        n_cells = min(math.ceil(points.size / cell_rows), _MAX_CELLS)
        tile_rows = 2 * cell_rows
        sample = points.sample(n_cells * _SAMPLE_PER_CELL, seed=0)
        pivots, assignments = choose_pivots(sample, n_cells)
        estimated_sizes = np.bincount(assignments) * points.size / len(sample)
        tile_counts = np.ceil(estimated_sizes / tile_rows).astype(int).tolist()

        def assign_balls(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            return tile.append_column(
                "ball", pa.array(partition_into_balls(stack_vectors(tile["vector"])))
            )

        cell = (
            score_vectors(partial(nearest_pivot, pivots=pivots))
            .cast("int")
            .alias("cell")
        )
        assigned_df = points.rows.select("id", "vector", "copies", cell)
        assigned_df = assigned_df.withColumn("tile", _hash_salt(tile_counts, "tile"))
        n_tasks = compute_task_count(
            spark, points.size, cell_rows // 2 + 1, get_max_group_rows(spark)
        )
        rows = assigned_df.repartition(n_tasks, "cell", "tile").groupBy("cell", "tile")
        rows = rows.applyInArrow(
            assign_balls, f"{assigned_df.schema.toNullable().toDDL()}, ball long"
        )
        rows = materialize(rows.withColumn("ball", F.xxhash64("cell", "tile", "ball")))
        return cls(rows, PivotCells.measure(rows, pivots), tile_counts, tile_rows)

    def among(self, ids: DataFrame) -> "NeighbourIndex":
        """Restrict the index to ``ids``, keeping cell assignments and tightening the bounds."""
        subset_df = materialize(self._rows_of(ids).sortWithinPartitions("cell"))
        return replace(
            self, rows=subset_df, cells=PivotCells.measure(subset_df, self.cells.pivots)
        )

    def nearest(
        self,
        k: int,
        kept: int | None = None,
        *,
        of: DataFrame | None = None,
        targets: "NeighbourIndex | None" = None,
        within: float = math.inf,
        effort: SearchMetrics | None = None,
    ) -> DataFrame:
        """Return each ``id`` with its ``k`` ``nearest`` neighbours inside the radius ``within``.

        Pass ``of`` to query only the ids in that DataFrame. A point counts as its own neighbour,
        unless ``targets`` is a subset of the index that excludes it.

        If ``kept`` is set, a point with all ``k`` neighbours is flagged ``is_full`` and its list is
        truncated to ``kept`` entries before the shuffle. The last entry bounds its search radius.
        """
        targets = targets or self
        truncated_size = kept or k
        cells = targets.cells

        @F.arrow_udf("array<int>")
        def select_next_cells(
            vectors: pa.Array, radii: pa.Array, visited: pa.Array, limit: pa.Array
        ) -> pa.Array:
            return cells.next_cells(vectors, radii, visited, limit[0].as_py())

        def truncate_lists(neighbours_df: DataFrame) -> DataFrame:
            is_full = F.col("is_full") | (F.size("nearest") == k)
            entries = F.slice(
                "nearest", 1, F.when(is_full, truncated_size).otherwise(k)
            )
            return neighbours_df.withColumns({"nearest": entries, "is_full": is_full})

        active_df = (self.rows if of is None else self._rows_of(of)).selectExpr(
            "id",
            "struct(vector, ball, CAST(array() AS array<int>) AS visited) AS query",
            f"CAST(array() AS {NEAREST_SCHEMA}) AS nearest",
            "false AS is_full",
        )
        radius = F.least(
            F.when(F.col("is_full"), search_radius(truncated_size)), F.lit(within)
        )
        finished_dfs = []
        n_unvisited = np.count_nonzero(cells.sizes)
        cells_per_round = 1
        while n_unvisited > 0:
            next_cells = select_next_cells(
                "query.vector", "reach", "query.visited", F.lit(cells_per_round)
            )
            routed_df = materialize(
                active_df.withColumn("reach", radius).withColumn("due", next_cells)
            )
            query_counts = dict(
                routed_df.select(F.explode("due")).groupBy("col").count().collect()
            )
            if not query_counts:
                active_df = routed_df
                break
            finished_dfs.append(routed_df.filter("size(due) = 0"))
            updated_query = F.col("query").withField(
                "visited", F.concat("query.visited", "due")
            )
            pending_df = (
                routed_df.filter("size(due) > 0")
                .withColumn("query", updated_query)
                .drop("reach", "due")
            )
            candidates_df = targets._visit(
                routed_df, query_counts, k, effort
            ).withColumn("is_full", F.lit(False))
            any_full = F.bool_or("is_full").alias("is_full")
            active_df = truncate_lists(
                merge_neighbour_lists(
                    pending_df, truncate_lists(candidates_df), k, any_full
                )
            )
            n_unvisited = n_unvisited - cells_per_round
            cells_per_round = 4 * cells_per_round
        columns = ["id", "nearest", "is_full"] if kept else ["id", "nearest"]
        return reduce(
            DataFrame.union, (df.select(columns) for df in (*finished_dfs, active_df))
        )

    def _visit(
        self,
        routed_df: DataFrame,
        query_counts: Mapping[int, int],
        k: int,
        effort: SearchMetrics | None,
    ) -> DataFrame:
        """Search every tile of each query's ``due`` cells, salting hot cells to limit skew."""
        tile_counts = self.tiles_by_cell
        comparison_counter = effort.compared if effort else None
        salt_counts = [
            math.ceil(query_counts.get(cell, 0) / self.tile_rows)
            for cell in range(len(tile_counts))
        ]
        n_routed = sum(
            n_queries * tile_counts[cell] for cell, n_queries in query_counts.items()
        )
        if effort is not None:
            effort.routed += n_routed

        def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
            if len(queries) == 0 or len(points) == 0:
                return pairs_to_neighbour_lists(
                    queries, points, (np.empty(0, int), np.empty(0, int), np.empty(0))
                )
            queries = queries.sort_by("ball")
            points = points.sort_by("id")
            tile = Tile(
                stack_vectors(points["vector"]), column_to_numpy(points, "ball")
            )
            query_balls = column_to_numpy(queries, "ball")
            radii = column_to_numpy(queries, "reach")
            pairs = tile.nearest(
                stack_vectors(queries["vector"]), query_balls, radii, k
            )
            if comparison_counter is not None:
                comparison_counter.add(tile.compared)
            return pairs_to_neighbour_lists(queries, points, pairs)

        queries_df = (
            routed_df.selectExpr(
                "id", "query.vector", "query.ball", "reach", "explode(due) AS cell"
            )
            .withColumn("tile", _explode_salts(tile_counts))
            .withColumn("sitting", _hash_salt(salt_counts, "sitting"))
        )
        # Both sides share a lineage. Re-alias one side to avoid ambiguous column references.
        points_df = self.rows.toDF(*self.rows.columns).withColumn(
            "sitting", _explode_salts(salt_counts)
        )
        spark = routed_df.sparkSession
        keys = ["cell", "tile", "sitting"]
        n_tasks = compute_task_count(
            spark, 2 * n_routed, self.tile_rows // 4 + 1, 4 * get_max_group_rows(spark)
        )
        query_groups, point_groups = (
            df.repartition(n_tasks, *keys).groupBy(keys)
            for df in (queries_df, points_df)
        )
        return query_groups.cogroup(point_groups).applyInArrow(
            search_tile, f"id string, nearest {NEAREST_SCHEMA}"
        )

    def _rows_of(self, ids: DataFrame) -> DataFrame:
        return self.rows.join(ids.select("id"), "id", "left_semi")


def search_radius(k: int) -> Column:
    """Return the maximum distance at which a candidate can still enter the ``k`` ``nearest``."""
    return F.coalesce(
        F.get("nearest", k - 1)["distance"] + 2 * TIE_TOLERANCE, F.lit(math.inf)
    )


def merge_neighbour_lists(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, *extra: Column
) -> DataFrame:
    """Merge candidates into each query's neighbour list and keep the ``k`` nearest.

    Return ``id``, ``query`` and ``nearest``, followed by any ``extra`` aggregates.
    """
    entries = F.array_distinct(F.flatten(F.collect_list("nearest")))
    return (
        queries_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.any_value("query", True).alias("query"),
            F.slice(F.sort_array(entries), 1, k).alias("nearest"),
            *extra,
        )
    )


def pairs_to_neighbour_lists(
    queries: pa.Table, points: pa.Table, pairs: Pairs
) -> pa.Table:
    """Group pairs, already sorted by query, into one (``id``, ``nearest``) row per matched query."""
    query_idx, point_idx, distances = pairs
    unique_query_idx, starts = np.unique(query_idx, return_index=True)
    ids, copies = (
        points[name].take(point_idx).combine_chunks() for name in ("id", "copies")
    )
    entries = pa.StructArray.from_arrays(
        [np.rint(distances / TIE_TOLERANCE), ids, distances, copies],
        ["tie_class", "id", "distance", "copies"],
    )
    neighbour_lists = pa.ListArray.from_arrays(
        np.append(starts, len(query_idx)), entries
    )
    return pa.table(
        {"id": queries["id"].take(unique_query_idx), "nearest": neighbour_lists}
    )


def _cell_rows(spark: SparkSession, n_points: int) -> int:
    target_rows = max(DEFAULT_CELL_ROWS, _CELL_ROWS_PER_ROOT * math.isqrt(n_points))
    return int(
        spark.conf.get(
            CELL_ROWS_SETTING, str(min(target_rows, get_max_group_rows(spark) // 2 + 1))
        )
    )


def _hash_salt(counts_by_cell: list[int], namespace: str) -> Column:
    """Hash ``id`` to a salt in ``[0, counts_by_cell[cell])``."""
    return F.pmod(
        F.xxhash64("id", F.lit(namespace)), _lookup_cell_count(counts_by_cell)
    ).cast("int")


def _explode_salts(counts_by_cell: list[int]) -> Column:
    """Replicate each row once per salt in ``[0, counts_by_cell[cell])``."""
    count = _lookup_cell_count(counts_by_cell)
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _lookup_cell_count(counts: list[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, counts))})[cell]")
