"""Sampling, aggregation, iterative model fitting and scoring over DataFrames of vectors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.errors import NotConvergedError
from ticketloom.functions.arrays import (
    from_bytes,
    splitmix64_mix,
    stack_vectors,
    serialize_arrays,
    column_to_numpy,
)
from ticketloom.functions.numeric import hash_fraction
from ticketloom.runtime import (
    get_rows_per_block,
    cached,
    get_max_group_rows,
    compute_task_count,
)

Contribution = Callable[[pa.RecordBatch], np.ndarray]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]
Finish = Callable[[np.ndarray], np.ndarray]
# One pass over all rows. Takes a per-batch contribution function and a combiner (default: sum).
# If ``finish`` is given, the pass returns ``finish(total)`` instead of the total.
AggregationPass = Callable[..., np.ndarray]

_COMBINING_TASKS = 16


@dataclass(frozen=True)
class Points:
    """``size`` rows with an ``id``, a ``vector`` and optionally a duplicate count, ``copies``."""

    rows: DataFrame
    size: int

    def sample_rows(self, n_samples: int, seed: int) -> DataFrame:
        """Uniformly sample up to ``n_samples`` rows. The result is independent of partitioning."""
        # Oversample so the pre-filter almost certainly keeps enough rows, yet leaves few to sort.
        fraction = (2 * n_samples + 100) / max(self.size, 1)
        hashed_df = self.rows.withColumn("draw", hash_fraction("id", seed))
        return (
            hashed_df.filter(F.col("draw") <= fraction)
            .orderBy("draw", "id")
            .limit(n_samples)
        )

    def sample(self, n_samples: int, seed: int) -> np.ndarray:
        """Collect the vectors from ``sample_rows`` into a matrix."""
        return stack_vectors(
            self.sample_rows(n_samples, seed).select("vector").toArrow()["vector"]
        )

    def sum(self, contribution: Contribution) -> np.ndarray:
        """Sum a fixed-shape array over all record batches. Requires at least one row."""
        return reduce_batches(self.rows, self.size, contribution)

    def fit(self, algorithm: Callable[[AggregationPass], np.ndarray]) -> np.ndarray:
        """Run an algorithm that reads the data only through aggregation passes.

        Each pass is a Spark job, except on small tables, where all passes run in a single task to
        avoid the job overhead. Adds ``luck``, a hash of ``id`` used by ``sample_weighted``.
        Requires at least one row.
        """
        df = self.rows.withColumn("luck", F.xxhash64("id")).drop("id")
        spark = df.sparkSession
        if self.size > get_max_group_rows(spark) // 4:
            # Every task returns a partial aggregate per pass, so base the task count on the number
            # of points rather than on the much larger table they were aggregated from.
            n_tasks = compute_task_count(
                spark, self.size, get_rows_per_block(spark), get_max_group_rows(spark)
            )
            df = df.coalesce(n_tasks)
            with cached(df):
                return algorithm(partial(reduce_batches, df, self.size))

        def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffered_batches = list(batches)

            def aggregate_locally(
                contribution: Contribution,
                combine: Combine = np.add,
                finish: Finish | None = None,
            ) -> np.ndarray:
                total = reduce(combine, map(contribution, buffered_batches))
                return total if finish is None else finish(total)

            try:
                result = {"values": algorithm(aggregate_locally)}
            except NotConvergedError as error:
                result = {"unfinished": str(error)}
            yield pa.record_batch({"outcome": [serialize_arrays(result)]})

        single_partition_df = df.coalesce(1).sortWithinPartitions("luck")
        result = from_bytes(
            single_partition_df.mapInArrow(fit_in_task, "outcome binary").collect()[0][
                0
            ]
        )
        if "unfinished" in result:
            raise NotConvergedError(str(result["unfinished"]))
        return result["values"]


def reduce_batches(
    rows: DataFrame,
    size: int,
    contribution: Contribution,
    combine: Combine = np.add,
    finish: Finish | None = None,
) -> np.ndarray:
    """Combine the contributions of all batches, using a two-level tree reduce if ``size`` is large.

    If given, ``finish`` is applied to the total in a final task, so a large total is never
    collected to the driver.
    """

    def reduce_partials(
        partials: Iterator[np.ndarray], finalize: Finish | None
    ) -> Iterator[pa.RecordBatch]:
        first = next(partials, None)
        if first is not None:
            total = reduce(combine, partials, first)
            yield _serialize_total(total if finalize is None else finalize(total))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_partials(map(contribution, batches), None)

    def merge_partials(
        partials_df: DataFrame, finalize: Finish | None = None
    ) -> DataFrame:
        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                _deserialize_total(payload.as_py())
                for batch in batches
                for payload in batch["total"]
            )
            return reduce_partials(partials, finalize)

        return partials_df.mapInArrow(merge_partition, "total binary")

    partials_df = rows.mapInArrow(reduce_partition, "total binary")
    if size > _COMBINING_TASKS * get_max_group_rows(rows.sparkSession):
        partials_df = merge_partials(partials_df.repartition(_COMBINING_TASKS))
    if finish is not None:
        # Sort by partition id: shuffle order is nondeterministic and affects floating-point sums.
        numbered_df = partials_df.withColumn("part", F.spark_partition_id())
        partials_df = merge_partials(
            numbered_df.repartition(1).sortWithinPartitions("part"), finish
        )
    return reduce(
        combine, (_deserialize_total(row.total) for row in partials_df.collect())
    )


def sample_weighted(
    aggregate: AggregationPass, weight_fn: Contribution, n_samples: int, seed: int
) -> list[np.ndarray]:
    """Sample up to ``n_samples`` vectors without replacement for each weight row from ``weight_fn``.

    Uses weighted reservoir sampling (Efraimidis and Spirakis, 2006). Sampling keys are derived from
    the ``luck`` hash column, so the result is independent of partitioning.
    """

    def take_smallest(entries: np.ndarray) -> np.ndarray:
        order = np.argsort(entries[..., :1], axis=1, kind="stable")[:, :n_samples]
        return np.take_along_axis(entries, order, axis=1)

    def sample_batch(batch: pa.RecordBatch) -> np.ndarray:
        weights = weight_fn(batch)
        row_hashes = column_to_numpy(batch, "luck").view(np.uint64)
        salts = np.random.default_rng(seed).integers(
            2**63, size=(len(weights), 1), dtype=np.uint64
        )
        exp_variates = -np.log(
            ((splitmix64_mix(row_hashes ^ salts) >> 11) + 1) / 2.0**53
        )
        keys = np.divide(
            exp_variates,
            weights,
            out=np.full(exp_variates.shape, np.inf),
            where=weights > 0,
        )
        indices = (
            np.argsort(keys, axis=1)[:, :n_samples]
            if n_samples > 1
            else keys.argmin(1)[:, None]
        )
        return np.dstack(
            [
                np.take_along_axis(keys, indices, axis=1),
                stack_vectors(batch["vector"])[indices],
            ]
        )

    reservoirs = aggregate(
        sample_batch, lambda left, right: take_smallest(np.hstack([left, right]))
    )
    return [entries[entries[:, 0] < np.inf, 1:] for entries in reservoirs]


def score_vectors(
    score_fn: Callable[[np.ndarray], np.ndarray], vector_col: Column | str = "vector"
) -> Column:
    """Score vectors in Arrow batches, where ``score_fn`` maps a matrix to one double per row."""

    @F.arrow_udf("double")
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(score_fn(stack_vectors(vectors)), pa.float64())

    return score_batch(vector_col)


def _serialize_total(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"total": [serialize_arrays({"values": values})]})


def _deserialize_total(payload: bytes) -> np.ndarray:
    return from_bytes(payload)["values"]
