"""Helpers for writing streams to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketloom.functions.arrays import coalesce_batches
from ticketloom.runtime import get_max_group_rows
from ticketloom.sources.folders import Folder
from ticketloom.sources.tables import Table
from ticketloom.sources.workspace import Workspace

TRIGGER_SETTING = "spark.ticketloom.triggerInterval"

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
    *,
    once: bool = False,
    feeder: StreamingQuery | None = None,
) -> None:
    """Process each micro-batch of ``df`` with ``batch_handler``.

    The handler must be idempotent, because the last batch may be replayed. The query stops after
    processing all available input, unless the session sets a trigger interval and ``once`` is
    false. It fails if the upstream ``feeder`` query fails. If the stream has never had any input,
    the handler receives one empty batch so that its tables are created.
    """
    query = (
        _build_stream_writer(df, workspace, name, once)
        .outputMode(output_mode)
        .foreachBatch(batch_handler)
        .start()
    )
    try:
        while not query.awaitTermination(1):
            if feeder is not None and feeder.exception() is not None:
                raise feeder.exception()
    finally:
        query.stop()
    if not any(
        Folder(workspace.spark, workspace.stream_progress(name)).children(
            "commits/[0-9]*"
        )
    ):
        batch_handler(workspace.spark.createDataFrame([], df.schema), -1)


def run_chained_streams(
    upstream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    name: str,
    batch_handler: BatchHandler,
) -> None:
    """Chain an append-mode query into an update-mode query.

    Spark can't run both stateful stages in one query, so ``upstream_df`` is written to a staging
    folder. The downstream ``transform`` sees only fully committed batches.
    """
    spark = workspace.spark
    staging_path = f"{workspace.root}/relays/{name}"
    upstream_query = _build_stream_writer(
        upstream_df, workspace, f"{name}_relay"
    ).start(staging_path, "parquet")
    try:
        if spark.conf.get(TRIGGER_SETTING, None) is None:
            upstream_query.awaitTermination()
        staged_df = spark.readStream.schema(upstream_df.schema).parquet(staging_path)
        run_stream(
            transform(staged_df),
            workspace,
            name,
            batch_handler,
            "update",
            feeder=upstream_query,
        )
    finally:
        upstream_query.stop()


def stream_to_table(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    keys: Sequence[str] = (),
    once: bool = False,
) -> Table:
    """Write a stateful stream to the table ``name``: upsert on ``keys`` if given, else append."""
    table = get_upsert_table(workspace, name, keys) if keys else workspace.table(name)
    write = table.upsert if keys else table.append

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = f"batch {batch_id}"
        if table.has_applied(token):
            # Spark only commits state when a batch is evaluated, so a replay must still run.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(with_batch_id(batch_df, batch_id), token)

    run_stream(
        df, workspace, name, write_batch, "update" if keys else "append", once=once
    )
    return table


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that wrote each row."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


def get_upsert_table(workspace: Workspace, name: str, keys: Sequence[str]) -> Table:
    """Return a table that keeps the row with the latest ``batch_id`` for each key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        )
        return df.withColumn("age", row_number).filter(F.col("age") == 1).drop("age")

    return workspace.table(name, merge=get_latest_records)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys`` over the lifetime of a stream, however late the duplicates arrive.

    Streaming deduplication shuffles every input row, so each Arrow batch is deduplicated locally
    first. Otherwise a hot key would overload one task. Each batch is also sorted by the keys in
    ``order``, since adjacent similar rows compress better in the shuffle.
    """
    sort_keys = [(name, "ascending") for name in (*order, "row_min")]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows.sort_by(sort_keys)["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def sum_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute map-side partial sums of the non-key columns by ``keys``, without a shuffle.

    Custom stateful operators have no partial aggregation, so they would otherwise receive every
    row of a hot key.
    """
    chunk_size = get_max_group_rows(df.sparkSession)
    value_columns = [name for name in df.columns if name not in keys]
    df = df.select(*keys, *value_columns)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, coalesce_batches(batches, chunk_size)):
            sums = chunk.group_by(keys, use_threads=False).aggregate(
                [(name, "sum") for name in value_columns]
            )
            yield from sums.rename_columns(chunk.column_names).to_batches()

    return df.mapInArrow(sum_batches, df.schema)


def _build_stream_writer(
    df: DataFrame, workspace: Workspace, name: str, once: bool = False
) -> DataStreamWriter:
    interval = None if once else workspace.spark.conf.get(TRIGGER_SETTING, None)
    writer = df.writeStream.option(
        "checkpointLocation", workspace.stream_progress(name)
    )
    return writer.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    )
