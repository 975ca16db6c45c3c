"""Tests for gradient-boosted trees: in-task fitting and the Spark operators that wrap it."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import sort_rows
from ticketloom.models import spread_boosting, trees
from ticketloom.models.boosting import (
    fit_and_predict,
    fit_and_predict_stages,
    fit_boosted,
    load_ensemble,
    predict_boosted,
)
from ticketloom.models.grouped import fit_groups
from ticketloom.models.trees import TreeSettings, fit_ensembles
from ticketloom.operators.points import reduce_batches
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING

FAST_TREE_SETTINGS = TreeSettings(trees=30, depth=3, learning_rate=0.3)


def make_regression_data(seed: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.normal(size=(n_rows, 2)), rng.integers(3, size=n_rows)]
    )
    return features, features[:, 0] ** 2 + 3 * features[:, 2] + rng.normal(
        0, 0.1, n_rows
    )


def make_training_df(spark, sizes):
    tables = []
    for seed, (name, size) in enumerate(sizes.items()):
        features, target = make_regression_data(seed, size)
        columns = {
            "group": [name] * size,
            "n": range(size),
            **dict(zip("abc", features.T)),
        }
        tables.append(pa.table({**columns, "y": target}))
    return spark.createDataFrame(pa.concat_tables(tables))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    rows=st.integers(1, 40),
    depth=st.integers(1, 4),
    min_rows=st.integers(1, 6),
    leaves=st.integers(2, 16),
    penalty=st.sampled_from([0.0, 1.0]),
)
def test_single_tree_matches_brute_force(seed, rows, depth, min_rows, leaves, penalty):
    features, target = make_regression_data(seed, rows)
    params = TreeSettings(1, depth, 1.0, 1.0, 1.0, min_rows, leaves, penalty)
    (model,) = fit_ensembles([(features, target)], params)
    centred = target - target.mean()
    expected = brute_force.tree_predictions(
        features, centred, depth, min_rows, leaves, penalty
    )
    np.testing.assert_allclose(
        model.predict(features), expected + target.mean(), atol=1e-9
    )


def test_batched_fit_matches_individual_fits():
    constant = (np.ones((9, 3)), np.full(9, 4.0))
    datasets = [
        make_regression_data(1, 300),
        make_regression_data(2, 1),
        constant,
        make_regression_data(3, 40),
    ]
    for batched_model, (features, target) in zip(
        fit_ensembles(datasets, FAST_TREE_SETTINGS), datasets
    ):
        (expected_model,) = fit_ensembles([(features, target)], FAST_TREE_SETTINGS)
        np.testing.assert_array_equal(
            batched_model.predict(features), expected_model.predict(features)
        )


@pytest.mark.parametrize(
    ("min_rows", "leaves", "penalty"), [(1, None, 1.0), (20, 5, 0.0)]
)
def test_row_scan_matches_histogram_fit_for_short_series(min_rows, leaves, penalty):
    params = TreeSettings(
        trees=40, min_leaf_rows=min_rows, max_leaves=leaves, leaf_penalty=penalty
    )
    tied = tuple(values.round() for values in make_regression_data(4, 200))
    datasets = [
        make_regression_data(1, 400),
        make_regression_data(2, 1),
        (np.ones((9, 3)), np.arange(9.0)),
        tied,
    ]
    with mock.patch.object(trees, "Histograms", side_effect=AssertionError):
        row_scan_models = fit_ensembles(datasets, params)
    with mock.patch.object(trees, "_SHORT_ROWS", 0):
        np.testing.assert_equal(row_scan_models, fit_ensembles(datasets, params))


@pytest.mark.parametrize("n_wide", [0, 2])
@pytest.mark.parametrize(
    ("min_rows", "leaves", "penalty"), [(1, None, 1.0), (20, 5, 0.0)]
)
def test_low_cardinality_features_skip_sorted_row_scan(
    n_wide, min_rows, leaves, penalty
):
    def add_calendar_features(features, target):
        day = np.arange(len(target))
        # Sign and quarter duplicate other features' splits, so tie-breaking must be consistent.
        discrete = [
            day % 7 == 0,
            day % 7 > 4,
            day // 30 % 12,
            day // 90 % 4,
            features[:, 0] > 0,
        ]
        columns = np.column_stack(
            [features[:, :n_wide], *discrete, features[:, 2], 0 * day]
        )
        return columns, target + discrete[1] + discrete[3] + 5 * discrete[4]

    params = TreeSettings(
        trees=40, min_leaf_rows=min_rows, max_leaves=leaves, leaf_penalty=penalty
    )
    datasets = [
        add_calendar_features(*make_regression_data(seed, n_rows))
        for seed, n_rows in enumerate([700, 1, 30, 150])
    ]
    with mock.patch.object(trees, "_best_rows", wraps=trees._best_rows) as row_scan_spy:
        row_scan_models = fit_ensembles(datasets, params)
    assert (
        max((len(call.args[0]) for call in row_scan_spy.call_args_list), default=0)
        == n_wide
    )
    with mock.patch.object(trees, "_SHORT_ROWS", 0):
        np.testing.assert_equal(row_scan_models, fit_ensembles(datasets, params))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    sizes=st.lists(
        st.sampled_from([1, 39, 40, 41, 90, 257, 900]), min_size=1, max_size=4
    ),
    depth=st.integers(1, 9),
    min_rows=st.sampled_from([1, 20, 50]),
    leaves=st.sampled_from([None, 4, 31]),
    penalty=st.sampled_from([0.0, 0.3, 100.0]),
)
def test_strip_search_finds_best_split(seed, sizes, depth, min_rows, leaves, penalty):
    def make_series(n_rows):
        x = rng.normal(size=n_rows)
        day = np.arange(n_rows)
        # Features with equivalent splits and low-cardinality targets produce ties.
        columns = [x, -x, x.clip(0), x * (day % 3 == 0), day, day // 7, 0 * day]
        targets = [
            rng.standard_cauchy(n_rows),
            day % 2.0,
            1e6 * x,
            np.full(n_rows, 3.3),
        ]
        return (
            np.column_stack([*columns, day % 7 == 0]),
            targets[rng.integers(len(targets))],
        )

    rng = np.random.default_rng(seed)
    datasets = [make_series(n_rows) for n_rows in sizes]
    params = TreeSettings(6, depth, 0.5, 0.8, 0.8, min_rows, leaves, penalty)
    strip_only_patches = {
        "_LARGE_LEAF_ROWS": 0,
        "_LARGE_BUNDLE_ROWS": 0,
        "_Presorted": None,
    }
    with mock.patch.multiple(trees, **strip_only_patches), np.errstate(all="raise"):
        strip_models = fit_ensembles(datasets, params)
    with mock.patch.object(trees, "_SHORT_ROWS", 0):
        np.testing.assert_equal(strip_models, fit_ensembles(datasets, params))


def test_fitted_values_match_in_sample_predictions():
    datasets = [
        make_regression_data(1, 120),
        make_regression_data(2, 1),
        make_regression_data(3, 40),
    ]
    stages = [1, 100, 230]
    fits = trees.fit_with_values(
        datasets, replace(FAST_TREE_SETTINGS, trees=230), stages
    )
    for (model, fitted), (features, _) in zip(fits, datasets, strict=True):
        np.testing.assert_equal(
            fitted, {n: model.first(n).predict(features) for n in stages}
        )


def test_predicts_mean_when_too_few_rows_to_split():
    features, target = make_regression_data(0, 39)
    (model,) = fit_ensembles(
        [(features, target)], replace(FAST_TREE_SETTINGS, min_leaf_rows=20)
    )
    assert set(model.predict(features)) == {target.mean()}


def test_model_generalizes_to_unseen_rows():
    (model,), (features, target) = fit_ensembles(
        [make_regression_data(0, 800)], FAST_TREE_SETTINGS
    ), make_regression_data(1, 200)
    assert np.abs(model.predict(features) - target).mean() < 0.1 * target.std()


def test_fit_parallelism_depends_on_row_count_not_shuffle_partitions(spark, configure):
    def count_groups_per_task():
        models_df = fit_boosted(
            df, ["group"], ["n"], "abc", "y", replace(FAST_TREE_SETTINGS, trees=1)
        )
        return [
            n for _, n in models_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    df = make_training_df(spark, {f"series {i}": 25 for i in range(80)})
    configure("spark.sql.shuffle.partitions", 16)
    assert len(count_groups_per_task()) == spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", 2)
    configure(MAX_GROUP_ROWS_SETTING, 250)
    assert max(count_groups_per_task()) < 20


def test_short_series_are_fitted_in_one_batch_per_task(spark):
    n_tasks = spark.sparkContext.defaultParallelism
    df = make_training_df(spark, {f"series {i}": 1000 for i in range(40 * n_tasks)})
    models = fit_boosted(
        df, ["group"], ["n"], "abc", "y", replace(FAST_TREE_SETTINGS, trees=1)
    ).collect()
    # A batch's fit time is divided evenly among series of equal length.
    assert len({model.fit_seconds for model in models}) == n_tasks
    for model in models:
        features, target = make_regression_data(int(model.group.split()[1]), 1000)
        (expected_model,) = fit_ensembles(
            [(features, target)], replace(FAST_TREE_SETTINGS, trees=1)
        )
        assert list(load_ensemble(model).predict(features)) == list(
            expected_model.predict(features)
        )


def test_partitioning_and_sharding_do_not_change_predictions(spark, configure):
    def get_predictions(df, **options):
        models_df = fit_boosted(
            df.filter("group != 'new'"),
            ["group"],
            ["n"],
            "abc",
            "y",
            FAST_TREE_SETTINGS,
        )
        with_nulls_df = df.withColumn("a", F.when(F.col("n") > 0, F.col("a")))
        return sort_rows(
            predict_boosted(with_nulls_df, models_df, ["group"], "abc", "p", **options)
        )

    df = make_training_df(spark, {"x": 90, "y": 20, "new": 5})
    baseline = get_predictions(df)
    configure(MAX_GROUP_ROWS_SETTING, 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    np.testing.assert_array_equal(
        baseline.p, get_predictions(df.repartition(5), shard_by="n").p
    )
    assert list(baseline.p.isna()) == list(
        (baseline.n == 0) | (baseline.group == "new")
    )


@pytest.mark.parametrize("max_leaves", [None, 5])
def test_distributed_fit_of_large_groups_matches_single_task_fit(
    spark, configure, max_leaves
):
    def fit_models(df):
        fits = (
            fit_boosted(df, ["group"], ["n"], "abc", "y", params)
            .orderBy("group")
            .collect()
        )
        return [load_ensemble(fit) for fit in fits]

    params = replace(FAST_TREE_SETTINGS, trees=6, max_leaves=max_leaves)
    df = make_training_df(spark, {"large": 3000, "larger": 5000, "small": 400})
    single_task_models = fit_models(df)
    configure(MAX_GROUP_ROWS_SETTING, 1600)
    for distributed, single_task in zip(
        fit_models(df.repartition(3)), single_task_models, strict=True
    ):
        assert distributed.base == pytest.approx(single_task.base, rel=1e-12)
        np.testing.assert_equal(distributed[1:], single_task[1:])


def test_distributed_fit_uses_one_pass_per_level_and_survives_cache_eviction(
    spark, configure
):
    def fit_model():
        return load_ensemble(
            fit_boosted(df, ["group"], ["n"], "abc", "y", params).first()
        )

    def reduce_with_cache_eviction(blocks_df, *args):
        cached_flags.append(blocks_df.is_cached)
        if len(cached_flags) == 30:
            spark.catalog.clearCache()
        return reduce_batches(blocks_df, *args)

    params = replace(FAST_TREE_SETTINGS, trees=22, depth=2)
    df = make_training_df(spark, {"x": 900})
    cached_flags = []
    single_task_model = fit_model()
    configure(MAX_GROUP_ROWS_SETTING, 800)
    patches = {
        "reduce_batches": reduce_with_cache_eviction,
        "_TREES_PER_CHECKPOINT": 10,
    }
    with mock.patch.multiple(spread_boosting, **patches):
        np.testing.assert_equal(fit_model()[1:], single_task_model[1:])
    # Expect one pass per level, plus one for the mean and one each time the residuals halve.
    assert 2 * 22 < len(cached_flags) <= 2 * 22 + 8 and all(cached_flags[1:])


def test_histogram_pass_traverses_only_grown_levels():
    bins = np.random.default_rng(0).integers(4, size=(50, 3), dtype=np.uint8)
    block = spread_boosting._Block(1, 0, bins, np.arange(50.0))
    tree = spread_boosting._empty_tree(2, depth=6)
    tree.feature[1, 1], tree.cut[1, 1] = 2, 1
    level = spread_boosting._Level(
        0, tree, 1, np.array([[False, True]] * 2), np.ones(2)
    )
    with mock.patch.object(
        spread_boosting, "find_leaves", wraps=trees.find_leaves
    ) as find_leaves_spy:
        counts, _, sums = spread_boosting._tally(
            level, [], np.full(3, 4), TreeSettings(row_fraction=1.0), block.as_row()
        )
    assert [call.args[2].shape for call in find_leaves_spy.call_args_list] == [(2, 2)]
    right_residuals = block.residual[bins[:, 2] > 1]
    assert list(counts[:, :4].sum(axis=1)) == [0, len(right_residuals)]
    assert list(sums[:, :4].sum(axis=1)) == [0, right_residuals.sum()]


@pytest.mark.parametrize("task_rows", [1000, 100])
def test_fit_and_predict_matches_local_fit(spark, configure, task_rows):
    configure(MAX_GROUP_ROWS_SETTING, task_rows)
    params, (features, target) = replace(
        FAST_TREE_SETTINGS, trees=2
    ), make_regression_data(0, 210)
    df = make_training_df(spark, {"x": 210, "untrained": 5})
    df = df.withColumn("y", F.expr("if(n < 200 AND group = 'x', y, NULL)"))
    (actual,) = fit_and_predict(df, ["group"], "n", "abc", "y", params).collect()
    expected = fit_ensembles([(features[:200], target[:200])], params)[0].predict(
        features
    )
    assert actual.predictions == pytest.approx(dict(enumerate(expected[200:], 200)))
    assert actual.fit_error == pytest.approx(np.abs(expected - target)[:200].mean())


@pytest.mark.parametrize("task_rows", [1000, 100])
def test_staged_predictions_match_separate_fits(spark, configure, task_rows):
    configure(MAX_GROUP_ROWS_SETTING, task_rows)
    features, target = make_regression_data(0, 210)
    df = make_training_df(spark, {"x": 210}).withColumn(
        "y", F.expr("if(n < 200, y, NULL)")
    )
    stage_dfs = fit_and_predict_stages(
        df, ["group"], "n", "abc", "y", FAST_TREE_SETTINGS, [1, 2]
    )
    for n_trees, (actual,) in zip(
        [1, 2], (stage_df.collect() for stage_df in stage_dfs), strict=True
    ):
        (expected_model,) = fit_ensembles(
            [(features[:200], target[:200])], replace(FAST_TREE_SETTINGS, trees=n_trees)
        )
        expected = expected_model.predict(features)
        assert actual.predictions == pytest.approx(dict(enumerate(expected[200:], 200)))
        assert actual.fit_error == pytest.approx(np.abs(expected - target)[:200].mean())


def test_fit_failure_is_isolated_to_its_group(spark):
    def invert(group):
        return {"inverse": 1 / group["id"][0].as_py()}

    fits = sort_rows(fit_groups(spark.range(3), ["id"], [], invert, "inverse double"))
    assert list(fits.inverse[1:]) == [1, 0.5]
    assert list(fits.failure) == ["fit failed: division by zero", None, None]


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="bins"):
        TreeSettings(bins=1000)
