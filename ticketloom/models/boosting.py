"""Gradient-boosted trees, one model per group of rows.

Groups that fit in a task, such as the history of one game, are fitted in parallel across the
cluster. Larger groups are never collected; distributed aggregation produces the same trees.
"""

import time
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.arrays import (
    from_bytes,
    columns_to_matrix,
    serialize_arrays,
    column_to_numpy,
)
from ticketloom.functions.lags import LagFeatures
from ticketloom.models.grouped import Fitted, apply_models, fit_partitioned_groups
from ticketloom.models.spread_boosting import fit_distributed_groups
from ticketloom.models.trees import (
    Ensemble,
    TreeSettings,
    fit_ensembles,
    fit_with_values,
    has_large_leaves,
)
from ticketloom.runtime import (
    broadcast_if_small,
    create_local_dataframe,
    materialize,
    get_max_group_rows,
    repartition_by_range,
)

# Short series are fitted together in batches of about this many rows.
_ROWS_PER_BATCH = 64_000
# Maximum large groups per aggregation pass. Bounds the size of the histograms a task returns.
_LARGE_GROUPS_PER_BATCH = 16
_FIT_RESULT_SCHEMA = "struct<predictions: map<long, double>, fit_error: double>"


def fit_boosted(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    features: Sequence[str],
    target: str,
    settings: TreeSettings,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Fit each group's complete ``rows`` and return ``payload``, ``fit_seconds`` and ``failure``.

    ``order_by`` must have no ties within a group. It determines which rows each tree samples, so
    a model is reproducible and depends only on its own rows. Groups larger than ``max_group_rows``
    (by default, the per-task row limit) use distributed training.
    """
    rows = rows.select(*keys, *order_by, *features, target)
    small_groups_df, large_models = _fit_large_groups(
        rows, keys, order_by, features, target, settings, max_group_rows
    )

    def fit_batch(groups: list[pa.Table]) -> list[Fitted]:
        training_sets = [
            (columns_to_matrix(group, features), column_to_numpy(group, target))
            for group in groups
        ]
        return [
            {"payload": _serialize_ensemble(model)}
            for model in fit_ensembles(training_sets, settings)
        ]

    models = fit_partitioned_groups(
        small_groups_df,
        keys,
        order_by,
        fit_batch,
        "payload binary",
        _rows_per_batch(settings),
    )
    return models if large_models is None else models.unionByName(large_models)


def fit_and_predict(
    rows: DataFrame,
    keys: Sequence[str],
    position_column: str,
    features: Sequence[str],
    target: str,
    settings: TreeSettings,
) -> DataFrame:
    """Fit like ``fit_boosted`` on the complete, labelled ``rows`` and predict the unlabelled ones.

    Returns one row per group with labelled data: ``predictions`` keyed by ``position_column``, the
    mean absolute ``fit_error``, ``fit_seconds`` and ``failure``. Models stay local to their task.
    """
    stages = [settings.trees]
    return fit_and_predict_stages(
        rows, keys, position_column, features, target, settings, stages
    )[0]


def fit_and_predict_stages(
    rows: DataFrame,
    keys: Sequence[str],
    position_column: str,
    features: Sequence[str],
    target: str,
    settings: TreeSettings,
    stages: Sequence[int],
) -> list[DataFrame]:
    """Return the ``fit_and_predict`` result for each tree count in ``stages``, fitting once."""
    rows = rows.select(*keys, position_column, *features, target)
    settings, stage_columns = replace(settings, trees=max(stages)), {
        n: f"_after_{n}" for n in stages
    }
    small_groups_df, large_models = _fit_large_groups(
        rows, keys, [position_column], features, target, settings
    )

    def build_stage_results(
        model: Ensemble,
        fitted_values: dict[int, np.ndarray],
        x: np.ndarray,
        y: np.ndarray,
        positions: pa.ChunkedArray,
    ) -> Fitted:
        return {
            name: _build_fit_result(model.first(n), fitted_values[n], x, y, positions)
            for n, name in stage_columns.items()
        }

    def fit_batch(groups: list[pa.Table]) -> list[Fitted]:
        inputs = [
            (columns_to_matrix(group, features), column_to_numpy(group, target))
            for group in groups
        ]
        training_sets = [
            (x[~np.isnan(y)], y[~np.isnan(y)])
            for x, y in inputs
            if not np.isnan(y).all()
        ]
        models = iter(
            fit_with_values(training_sets, settings, stages) if training_sets else []
        )
        return [
            (
                {}
                if np.isnan(y).all()
                else build_stage_results(*next(models), x, y, group[position_column])
            )
            for group, (x, y) in zip(groups, inputs)
        ]

    result_ddl = ", ".join(
        f"{name} {_FIT_RESULT_SCHEMA}" for name in stage_columns.values()
    )
    results_df = fit_partitioned_groups(
        small_groups_df,
        keys,
        [position_column],
        fit_batch,
        result_ddl,
        _rows_per_batch(settings),
    )
    results_df = results_df.filter(
        f"{stage_columns[settings.trees]} IS NOT NULL OR failure IS NOT NULL"
    )
    results_df = materialize(results_df) if len(stages) > 1 else results_df

    def select_stage(trees: int) -> DataFrame:
        small_results_df = results_df.select(
            *keys, f"{stage_columns[trees]}.*", "fit_seconds", "failure"
        )
        if large_models is None:
            return small_results_df
        predictions_df = predict_boosted(
            rows, large_models, keys, features, "_value", position_column, trees
        )
        prediction_entry = F.when(
            F.col(target).isNull(), F.struct(position_column, "_value")
        )
        large_results_df = predictions_df.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(prediction_entry)).alias("predictions"),
            F.avg(F.abs(F.col("_value") - F.col(target))).alias("fit_error"),
        )
        return small_results_df.unionByName(
            large_results_df.join(large_models.drop("payload"), list(keys))
        )

    return [select_stage(trees) for trees in stages]


def predict_boosted(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    output: str,
    shard_by: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Add predictions as ``output``, with null where a feature or the group's model is missing.

    If ``trees`` is set, only the first ``trees`` trees of each model are used.
    """

    def predict(group: pa.Table, model: Fitted) -> dict[str, np.ndarray]:
        matrix = columns_to_matrix(group, features)
        predictions = load_ensemble(model).first(trees).predict(matrix)
        return {output: np.ma.masked_array(predictions, np.isnan(matrix).any(axis=1))}

    return apply_models(
        rows, _select_fitted_models(models, keys), keys, predict, [output], shard_by
    )


def predict_recursively(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    lags: LagFeatures,
    output: str,
    path: str | None = None,
) -> DataFrame:
    """Predict ``step`` 1, 2, ... in order, feeding each prediction into the next step's lags.

    ``models`` must include ``recent``, the latest actual values of each series. If a series has
    several forecast paths, the ``path`` column identifies them. The lag features used are also
    returned, with 0 wherever the history is too short.
    """
    exogenous_features = [name for name in features if name not in lags.names]
    feature_order = [
        [*exogenous_features, *lags.names].index(name) for name in features
    ]

    def predict(group: pa.Table, model: Fitted) -> dict[str, np.ndarray]:
        ensemble = load_ensemble(model)
        steps = column_to_numpy(group, "step")
        exogenous_values = columns_to_matrix(group, exogenous_features)
        path_ids = column_to_numpy(group, path) if path else np.zeros(len(group))
        path_indices = np.unique(path_ids, return_inverse=True)[1]
        series = np.full((path_indices.max() + 1, lags.reach + steps.max()), np.nan)
        history = model["recent"][-lags.reach :]
        series[:, lags.reach - len(history) : lags.reach] = history

        lag_values = np.zeros((len(group), len(lags.names)))
        for step in range(1, steps.max() + 1):
            step_mask = steps == step
            end = lags.reach + step - 1
            lag_values[step_mask] = np.nan_to_num(
                lags.after(series[path_indices[step_mask], :end])
            )
            inputs = np.hstack([exogenous_values[step_mask], lag_values[step_mask]])[
                :, feature_order
            ]
            series[path_indices[step_mask], end] = ensemble.predict(inputs)
        return {
            **dict(zip(lags.names, lag_values.T)),
            output: series[path_indices, lags.reach + steps - 1],
        }

    fitted_models = _select_fitted_models(models, keys, "recent")
    return apply_models(rows, fitted_models, keys, predict, [*lags.names, output], path)


def _select_fitted_models(
    models: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    return models.filter(F.col("payload").isNotNull()).select(
        *keys, "payload", *extra_columns
    )


def load_ensemble(model: Fitted) -> Ensemble:
    """Deserialize the ensemble from a model's ``payload``."""
    arrays = from_bytes(model["payload"])
    if "is_used" not in arrays:
        return Ensemble(**arrays)
    shape = arrays["shape"]
    is_used = np.unpackbits(arrays["is_used"], count=2 * shape.prod()).astype(bool)
    is_split, is_nonzero_leaf = is_used.reshape(2, *shape)
    tree_arrays = np.zeros(shape, np.int16), np.full(shape, np.inf), np.zeros(shape)
    for name, array, mask in zip(
        Ensemble._fields[1:], tree_arrays, (is_split, is_split, is_nonzero_leaf)
    ):
        array[mask] = arrays[name]
    return Ensemble(arrays["base"], *tree_arrays)


def _serialize_ensemble(model: Ensemble) -> bytes:
    """Serialize only the splits and nonzero leaves, since the tree arrays are sparse."""
    is_split = model.threshold != np.inf
    is_nonzero_leaf = model.leaf_value != 0
    sparse_values = (
        model.feature[is_split],
        model.threshold[is_split],
        model.leaf_value[is_nonzero_leaf],
    )
    layout = {
        "shape": is_split.shape,
        "is_used": np.packbits([is_split, is_nonzero_leaf]),
    }
    return serialize_arrays(Ensemble(model.base, *sparse_values)._asdict() | layout)


def _rows_per_batch(settings: TreeSettings) -> int:
    """Return the batch size, doubled to amortize call overhead when large leaves cut row cost."""
    return 2 * _ROWS_PER_BATCH if has_large_leaves(settings) else _ROWS_PER_BATCH


def _build_fit_result(
    model: Ensemble,
    fitted_values: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    positions: pa.ChunkedArray,
) -> Fitted:
    is_unlabelled = np.isnan(targets)
    predictions = model.predict(features[is_unlabelled])
    return {
        "predictions": list(
            zip(positions.filter(is_unlabelled).to_pylist(), predictions)
        ),
        "fit_error": np.abs(fitted_values - targets[~is_unlabelled]).mean(),
    }


def _fit_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    features: Sequence[str],
    target: str,
    settings: TreeSettings,
    max_group_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Fit groups too large for one task. Return the remaining rows and the models, if any."""
    spark = rows.sparkSession
    training_df = rows.filter(F.col(target).isNotNull())
    is_large = F.col("count") > (max_group_rows or get_max_group_rows(spark))
    group_sizes_df = training_df.groupBy(*keys).count()
    small_row_count = F.coalesce(F.sum(F.when(~is_large, F.col("count"))), F.lit(0))
    n_large_groups, n_small_rows = group_sizes_df.agg(
        F.count_if(is_large), small_row_count
    ).first()
    if n_large_groups == 0:
        return repartition_by_range(rows, *keys, n_rows=n_small_rows), None
    group_index = F.row_number().over(Window.orderBy(*keys)) - 1
    large_keys_df = materialize(
        group_sizes_df.filter(is_large).select(*keys, group_index.alias("_group"))
    )

    def fit_batch(offset: int) -> DataFrame:
        start_time = time.perf_counter()
        batch_keys_df = large_keys_df.withColumn("_group", F.col("_group") - offset)
        batch_keys_df = F.broadcast(
            batch_keys_df.filter(
                F.col("_group").between(0, _LARGE_GROUPS_PER_BATCH - 1)
            )
        )
        ensembles = fit_distributed_groups(
            training_df.join(batch_keys_df, list(keys)),
            order_by,
            features,
            target,
            settings,
        )
        fit_seconds = (time.perf_counter() - start_time) / len(ensembles)
        models = [
            (group, _serialize_ensemble(model), fit_seconds, None)
            for group, model in enumerate(ensembles)
        ]
        schema = "_group int, payload binary, fit_seconds double, failure string"
        return materialize(
            create_local_dataframe(spark, models, schema)
            .join(batch_keys_df, "_group")
            .drop("_group")
        )

    small_groups_df = rows.join(
        broadcast_if_small(large_keys_df, n_large_groups), list(keys), "left_anti"
    )
    models = map(fit_batch, range(0, n_large_groups, _LARGE_GROUPS_PER_BATCH))
    return repartition_by_range(small_groups_df, *keys, n_rows=n_small_rows), reduce(
        DataFrame.unionByName, models
    )
