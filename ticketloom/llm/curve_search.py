"""Approximate nearest neighbours along shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Each curve sorts all distinct vectors by a range-partitioned key. A query is compared with a window
of its neighbours in each ordering, and the candidates from all curves are merged by exact
distance.

The required window size depends on the data, so it is calibrated against brute-force search.
Vectors of low intrinsic dimension only need small windows. For high-dimensional noise no ordering
helps, and the windows cover much of the table.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.arrays import (
    iter_block_slices,
    stack_vectors,
    column_to_numpy,
)
from ticketloom.llm.corpus import checkpoint_and_clean_shuffle, salt_skewed_keys
from ticketloom.llm.hilbert import fit_curves
from ticketloom.operators.skew import lookup
from ticketloom.runtime import create_local_dataframe

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query long, entry long, ids array<long>, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class CurveSettings:
    """Settings for the Hilbert curve search.

    The curves are fitted on ``sample_rows`` vectors. ``window`` is the number of vectors compared
    on each side of a query. If omitted, it is the smallest that reaches ``target_recall`` on
    ``trial_queries`` sampled queries. A task compares at most ``page_rows`` vectors with about as
    many queries.
    """

    n_curves: int = 4
    n_axes: int = 12
    window: int | None = None
    target_recall: float = 0.96
    sample_rows: int = 8192
    trial_queries: int = 256
    page_rows: int = 4096
    seed: int = 42


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. The score is the Euclidean distance in double
    precision, and ties go to the smaller id. A query never matches its own id.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Vectors of different dimensions are not comparable, so each dimension is searched
    separately. A duplicate vector id is returned once, for its nearest vector, and a duplicate
    query id uses only its smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector"))
        .toDF("query_id", "vector")
    )
    dim_col = F.size("vector")
    query_dims, vector_dims = (
        set(df.select(dim_col).distinct().collect()) for df in (queries, vectors)
    )
    results = [
        _search(
            queries.filter(dim_col == dim), vectors.filter(dim_col == dim), k, settings
        )
        for (dim,) in query_dims & vector_dims
    ]
    return reduce(
        DataFrame.union,
        results or [create_local_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)],
    )


def _search(
    queries: DataFrame, vectors: DataFrame, k: int, settings: CurveSettings
) -> DataFrame:
    # Fetch k + 1 neighbours, since one of them may be the query itself.
    index = _CurveIndex(_entries(queries, vectors, k + 1), k + 1, settings)
    neighbours = index.search(settings.window or index.calibrated_window())
    joined = lookup(queries, neighbours, ["vector"], ["query_id"], "inner")
    top_k_expr = f"slice(filter(nearest, found -> found.vec_id != query_id), 1, {k})"
    ranked = joined.selectExpr(
        "query_id", f"posexplode({top_k_expr}) AS (place, found)"
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "found.vec_id", "found.score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.schema["embedding"].dataType.simpleString() == "array<float>"
    typed = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS vector",
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _entries(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Build one ``entry`` per distinct ``vector``, with its ``k`` smallest ``ids`` for ties."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    smallest_ids = (
        vectors.distinct().withColumn("place", row_number).filter(F.col("place") <= k)
    )
    by_vector = smallest_ids.unionByName(queries, allowMissingColumns=True).groupBy(
        "vector"
    )
    entries = by_vector.agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"),
        (F.count("query_id") > 0).alias("is_asked"),
    )
    return checkpoint_and_clean_shuffle(
        entries.withColumn("entry", F.monotonically_increasing_id())
    )


class _CurveIndex:
    """Index of each entry's ``position`` on each Hilbert ``curve``."""

    def __init__(self, entries: DataFrame, k: int, settings: CurveSettings) -> None:
        self.entries = entries
        self.wanted = k
        self.settings = settings
        sample = _matrix(_sample(entries, settings.sample_rows))
        curves = fit_curves(sample, settings.n_curves, settings.n_axes, settings.seed)

        def compute_hilbert_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for curve_id, curve in enumerate(curves):
                    columns = [
                        np.full(len(batch), curve_id),
                        curve.keys(_matrix(batch)),
                    ]
                    yield pa.record_batch(
                        [*columns, batch["tie"], batch["entry"]], sort_cols
                    )

        sort_cols = ["curve", "key", "tie", "entry"]
        keys = entries.withColumn("tie", F.xxhash64("vector"))
        keys = keys.mapInArrow(
            compute_hilbert_keys, ", ".join(f"{name} long" for name in sort_cols)
        )
        ordered = keys.repartitionByRange(*sort_cols).sortWithinPartitions(sort_cols)
        row_id = F.monotonically_increasing_id()
        partition_id = F.spark_partition_id()
        numbered = checkpoint_and_clean_shuffle(
            ordered.select(
                "curve", "entry", row_id.alias("n"), partition_id.alias("part")
            )
        )

        # Row ids are consecutive only within a partition; per-partition offsets close the gaps.
        partition_stats = sorted(
            numbered.groupBy("part").agg(F.min("n"), F.count("*")).collect()
        )
        starts = [0, *accumulate(size for _, _, size in partition_stats)]
        offsets = [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, starts)
        ]
        offsets = create_local_dataframe(
            entries.sparkSession, offsets, "part int, shift long"
        )
        self.size = starts[-1] // settings.n_curves
        self.positions = numbered.join(F.broadcast(offsets), "part").selectExpr(
            "entry", "curve", f"n + shift - curve * {self.size} AS position"
        )

    def calibrated_window(self) -> int:
        """Estimate the window size for the target recall from sampled queries' exact neighbours."""
        sample_queries = _sample(
            self.entries.filter("is_asked"), self.settings.trial_queries
        )
        k = self.wanted

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_entries(
                    sample_queries, pa.table(batch), k
                ).to_batches()

        matches = self.entries.filter("size(ids) > 0").mapInArrow(
            brute_force, _MATCHES_SCHEMA
        )
        pairs = checkpoint_and_clean_shuffle(
            self._best(matches).filter("query != entry").select("query", "entry")
        )
        query_positions = self.positions.toDF("query", "curve", "origin")
        query_positions = query_positions.join(F.broadcast(pairs), "query")
        pair_positions = self.positions.join(
            F.broadcast(query_positions), ["entry", "curve"]
        )
        min_gaps = pair_positions.groupBy("query", "entry").agg(
            F.expr("min(abs(position - origin)) AS gap")
        )
        gaps = column_to_numpy(min_gaps.toArrow(), "gap")
        if len(gaps) == 0:
            return k
        window = max(
            int(np.quantile(gaps, self.settings.target_recall, method="higher")), k
        )
        recall = np.mean(gaps <= window)
        logger.info(
            "window of %d among %d vectors: trial recall %.3f",
            window,
            self.size,
            recall,
        )
        return window

    def search(self, window: int) -> DataFrame:
        """Return the ``nearest`` ids within the window on any curve for each query ``vector``."""
        page_rows = self.settings.page_rows
        k = self.wanted
        first_page = f"curve * {math.ceil(self.size / page_rows)}"
        indexed = self.positions.join(self.entries, "entry")
        pages = (
            f"sequence({first_page} + greatest(position - {window}, 0) DIV {page_rows}, "
            f"{first_page} + least(position + {window}, {self.size - 1}) DIV {page_rows})"
        )
        queries = checkpoint_and_clean_shuffle(indexed.filter("is_asked")).withColumn(
            "page", F.explode(F.expr(pages))
        )
        queries = salt_skewed_keys(queries, "page", F.lit(1), page_rows, ["entry"])
        candidates = indexed.filter("size(ids) > 0").selectExpr(
            "*", f"{first_page} + position DIV {page_rows} AS page"
        )
        candidates = candidates.join(queries.select("page", "part").distinct(), "page")
        columns = ["page", "part", "entry", "position", "ids", "vector", "is_asked"]
        combined = queries.select(columns).union(
            candidates.withColumn("is_asked", F.lit(False)).select(columns)
        )

        def search_page(page: pa.Table) -> pa.Table:
            is_query = column_to_numpy(page, "is_asked")
            return _find_nearest_entries(
                page.filter(is_query), page.filter(~is_query), k, window
            )

        top_k = self._best(
            combined.groupBy("page", "part").applyInArrow(search_page, _MATCHES_SCHEMA)
        )
        nearest = F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias(
            "nearest"
        )
        neighbours = top_k.groupBy(F.col("query").alias("entry")).agg(nearest)
        return neighbours.join(self.entries.filter("is_asked"), "entry").select(
            "vector", "nearest"
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        """Deduplicate matches and keep the nearest ids for each query."""
        by_id = matches.withColumn("vec_id", F.explode("ids")).groupBy(
            "query", "vec_id"
        )
        deduped = by_id.agg(
            F.min("score").alias("score"), F.min_by("entry", "score").alias("entry")
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy("score", "vec_id")
        )
        return deduped.withColumn("place", rank).filter(F.col("place") <= self.wanted)


def _sample(entries: DataFrame, n_rows: int) -> pa.Table:
    return entries.orderBy(F.xxhash64("vector")).limit(n_rows).toArrow()


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return stack_vectors(table["vector"]).astype(np.float64)


def _find_nearest_entries(
    queries: pa.Table, candidates: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return each query's ``k`` nearest candidates, including ties, with exact distances."""
    query_matrix = _matrix(queries)
    candidate_matrix = _matrix(candidates)
    squared_norms = np.einsum("ij,ij->i", candidate_matrix, candidate_matrix)
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for block in iter_block_slices(
        len(query_matrix) if len(candidate_matrix) else 0, 128
    ):
        # Shortlist with a matrix product, allowing for rounding error, then rerank exactly.
        approx_scores = squared_norms - 2 * query_matrix[block] @ candidate_matrix.T
        tolerance = 1e-13 * (
            squared_norms + np.square(query_matrix[block]).sum(axis=1, keepdims=True)
        )
        if window is not None:
            gaps = (
                column_to_numpy(candidates, "position")
                - column_to_numpy(queries, "position")[block, None]
            )
            approx_scores[np.abs(gaps) > window] = np.inf
        kth = min(k, len(candidate_matrix)) - 1
        bound = np.partition(approx_scores + tolerance, kth, axis=1)[:, [kth]]
        for row, is_close in enumerate(
            (approx_scores - tolerance <= bound) & (approx_scores < np.inf), block.start
        ):
            shortlist = np.flatnonzero(is_close)
            scores = np.sqrt(
                np.square(candidate_matrix[shortlist] - query_matrix[row]).sum(axis=1)
            )
            is_top_k = scores <= np.sort(scores)[:k].max(initial=0)
            matches.append(
                (np.full(is_top_k.sum(), row), shortlist[is_top_k], scores[is_top_k])
            )
    query_indices, candidate_indices, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query": queries["entry"].take(query_indices),
            "entry": candidates["entry"].take(candidate_indices),
            "ids": candidates["ids"].take(candidate_indices).cast(pa.list_(pa.int64())),
            "score": scores,
        }
    )
