"""Fit one small model per group in parallel, and apply each model to its group's rows."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.functions.arrays import iter_groups, coalesce_batches, get_group_key
from ticketloom.operators.skew import with_shards
from ticketloom.runtime import repartition_by_keys

Fitted = Mapping[str, Any]


def fit_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fit_fn: Callable[[pa.Table], Fitted],
    result_ddl: str,
) -> DataFrame:
    """Fit each group and return its keys, ``fit_fn`` result, ``fit_seconds`` and ``failure``.

    Each group must fit in one task. A numerical error fails only the group that raised it.
    """
    rows = repartition_by_keys(rows, *keys)
    return fit_partitioned_groups(
        rows, keys, order_by, lambda groups: [fit_fn(groups[0])], result_ddl, 1
    )


def fit_partitioned_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fit_fn: Callable[[list[pa.Table]], list[Fitted]],
    result_ddl: str,
    rows_per_batch: int,
) -> DataFrame:
    """Fit like ``fit_groups``, for rows that are already partitioned by their keys.

    Groups are passed to ``fit_fn`` in batches, accumulated until they reach ``rows_per_batch``.
    """
    result_fields = StructType.fromDDL(
        f"{result_ddl}, fit_seconds double, failure string"
    )
    schema = StructType([*(rows.schema[key] for key in keys), *result_fields])
    arrow_schema = to_arrow_schema(schema)

    def try_fit(groups: list[pa.Table]) -> list[Fitted]:
        start_time = time.perf_counter()
        try:
            with np.errstate(over="raise", invalid="raise", divide="raise"):
                results = fit_fn(groups)
        except (ArithmeticError, ValueError) as error:
            if len(groups) > 1:
                return [row for group in groups for row in try_fit([group])]
            results = [{"failure": f"fit failed: {error}"}]
        seconds_per_row = (time.perf_counter() - start_time) / sum(map(len, groups))
        return [
            {
                **get_group_key(group, keys),
                "fit_seconds": seconds_per_row * len(group),
                **result,
            }
            for group, result in zip(groups, results)
        ]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every model has a fixed memory cost, so tiny groups count as a minimum number of rows.
        for groups in coalesce_batches(
            iter_groups(batches, keys), rows_per_batch, least_each=200
        ):
            yield pa.RecordBatch.from_pylist(try_fit(groups), arrow_schema)

    return rows.sortWithinPartitions(*keys, *order_by).mapInArrow(fit_partition, schema)


def apply_models(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    predict_fn: Callable[[pa.Table, Fitted], Mapping[str, np.ndarray]],
    output_columns: Sequence[str],
    shard_by: str | None = None,
) -> DataFrame:
    """Compute ``output_columns`` as doubles from each group's model, or null if it has none.

    Set ``shard_by`` to split large groups on that column; the model is replicated to each shard.
    """
    passthrough_columns = [name for name in rows.columns if name not in output_columns]
    output_fields = StructType.fromDDL(
        ", ".join(f"{name} double" for name in output_columns)
    )
    schema = StructType(
        [*(rows.schema[name] for name in passthrough_columns), *output_fields]
    )

    def apply_to_group(group: pa.Table, model: pa.Table) -> pa.Table:
        predictions = (
            predict_fn(group, model.to_pylist()[0]) if len(group) and len(model) else {}
        )
        result = group.select(passthrough_columns)
        for name in output_columns:
            column = predictions.get(name, [None] * len(group))
            result = result.append_column(name, pa.array(column, pa.float64()))
        return result

    if shard_by is not None:
        rows, models = with_shards(rows, models, keys, shard_by)
        keys = [*keys, "shard"]
    groups = repartition_by_keys(rows, *keys).groupBy(*keys)
    return groups.cogroup(models.groupBy(*keys)).applyInArrow(apply_to_group, schema)
