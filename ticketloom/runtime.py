"""Spark execution helpers: checkpoints, task sizing, size-aware broadcasts and concurrency."""

import logging
import math
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

MAX_GROUP_ROWS_SETTING = "spark.ticketloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_checkpoint_setup_lock = threading.Lock()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for a single key in one task, which also applies to broadcasts."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_rows_per_block(spark: SparkSession) -> int:
    """Return the block size for splitting a group, small enough to balance load across tasks."""
    return max(get_max_group_rows(spark) // 20, 1)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then uses a folder in its own warehouse.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse during an iterative fit, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python tasks that a list would require."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is within the limit, and a sort-merge join otherwise."""
    return (
        F.broadcast(rows)
        if n_rows <= get_max_group_rows(rows.sparkSession)
        else rows.hint("merge")
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return a task count for compute-heavy work: one per core, subject to per-task row limits."""
    preferred_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_task_rows)
    )
    return max(1, preferred_tasks, math.ceil(n_rows / max_task_rows))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` across all cores, for work that is expensive for its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce such input into a few.
    """
    return rows.repartition(_get_max_parallelism(rows.sparkSession), *keys)


def repartition_by_range(
    rows: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Like ``repartition_by_keys``, but balance partition sizes at the cost of a sampling pass.

    With few groups per task, hash partitioning gives some tasks twice the average load.
    If ``n_rows`` is given, task size is bounded and the task count is the smallest multiple of the
    core count that meets the bound, since a task with many groups can process them as a batch.
    """
    spark = rows.sparkSession
    if n_rows is None:
        return rows.repartitionByRange(_get_max_parallelism(spark), *keys)
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = max(math.ceil(n_rows / (n_cores * get_max_group_rows(spark))), 1)
    return rows.repartitionByRange(n_waves * n_cores, *keys)


def _get_max_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class ModelAttempt(NamedTuple):
    """The outcome of one candidate model: its materialized ``rows`` or a ``failure`` message."""

    name: str
    rows: DataFrame | None
    seconds: float
    failure: str | None


def run_model_attempts(
    spark: SparkSession, names: Iterable[str], build: Callable[[str], DataFrame]
) -> list[ModelAttempt]:
    """Materialize ``build(name)`` for all names concurrently, isolating failures per model.

    Raises ``RuntimeError`` if all of them fail, since the cause is then unlikely to be the models.
    """

    def run_attempt(name: str) -> ModelAttempt:
        start_time = time.perf_counter()
        rows = None
        failure = None
        try:
            rows = materialize(build(name))
        except Exception as error:
            logger.exception("model %s failed", name)
            failure = f"{type(error).__name__}: {error}"
        return ModelAttempt(name, rows, time.perf_counter() - start_time, failure)

    attempts = run_concurrently(spark, *(partial(run_attempt, name) for name in names))
    if all(attempt.failure for attempt in attempts):
        raise RuntimeError(
            f"no model ran to its end: {[attempt.failure for attempt in attempts]}"
        )
    return attempts
