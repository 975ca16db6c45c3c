"""Tests for anomaly detectors, their evaluation, and scoring with a saved detector."""

import json
import subprocess
import sys
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    column,
    copy_tables,
    write_input_file,
    sort_rows,
    make_population,
)
from ticketloom.errors import NotConvergedError
from ticketloom.models.detectors import DETECTORS, elliptic_envelope, one_class_svm
from ticketloom.models.isolation import (
    IsolationDetector,
    fit_isolation,
    with_fixed_scale_scores,
)
from ticketloom.models.one_class import OneClassSettings
from ticketloom.models.robust import RobustSettings
from ticketloom.models.trees import Ensemble
from ticketloom.operators.metrics import evaluate_detectors
from ticketloom.operators.points import Points
from ticketloom.operators.scaling import Scaling
from ticketloom.plans import anomalies as jobs
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING, create_local_dataframe
from ticketloom.sources.schemas import RETAILER_FEATURES


@pytest.fixture(scope="module")
def results(sample):
    return sample.prepare(
        jobs.detector_comparison,
        jobs.train_retailer_anomaly,
        jobs.flag_threshold_sweep,
        jobs.isolation_scores,
        jobs.one_class_scores,
        jobs.robust_distance_scores,
        jobs.retailer_neighbours_approx,
    )


@pytest.fixture(scope="module")
def retailers(sample):
    return sample.sql("retailer_profiles_scaled")[list(RETAILER_FEATURES)].to_numpy()


@pytest.fixture(scope="module")
def planted(spark):
    """Build 900 inliers, 300 duplicates of one, then 30 outliers. Two features are collinear."""
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(900, 4))
    outliers = rng.choice([-1, 1], (30, 4)) * rng.uniform(4, 7, (30, 4))
    values = np.vstack([inliers, np.tile(inliers[0], (300, 1)), outliers])
    return make_population(
        spark, np.column_stack([values, 2 * values[:, 0], np.ones(len(values))])
    )


def test_isolation_scores_match_reference_forest(planted, configure):
    configure(MAX_GROUP_ROWS_SETTING, 50)
    population, points = planted
    actual = sort_rows(fit_isolation(population)[1])
    assert (
        np.abs(actual.isolation_score - brute_force.isolation_scores(points)).mean()
        < 0.015
    )
    assert set(actual.isolation_score.nlargest(30).index) == set(range(1200, 1230))
    assert actual.isolation_score[900:1200].nunique() == 1
    expected = np.percentile(actual.isolation_score, 95) - actual.isolation_score
    np.testing.assert_allclose(actual.decision_value, expected, atol=1e-12)


def test_one_class_svm_fits_on_all_points(planted, configure):
    configure(MAX_GROUP_ROWS_SETTING, 500)
    population, points = planted
    actual = sort_rows(one_class_svm(population)).support_value
    exact = brute_force.one_class_svm_scores(points)
    assert (
        np.abs(actual - exact).mean() < 0.003
        and np.corrcoef(actual, exact)[0, 1] > 0.95
    )
    assert actual[900:1200].nunique() == 1


def test_one_class_solver_does_not_collect_matrices_to_driver(
    planted, configure, monkeypatch
):
    def collect_and_record_sizes(df):
        rows = collect(df)
        byte_sizes.extend(
            len(value) for row in rows for value in row if isinstance(value, bytes)
        )
        return rows

    (population, _), settings, byte_sizes = planted, OneClassSettings(landmarks=96), []
    single_task_scores = sort_rows(one_class_svm(population, settings)).support_value
    collect = type(population.profiles).collect
    monkeypatch.setattr(type(population.profiles), "collect", collect_and_record_sizes)
    configure(MAX_GROUP_ROWS_SETTING, 500)
    distributed_scores = sort_rows(one_class_svm(population, settings)).support_value
    np.testing.assert_allclose(distributed_scores, single_task_scores, atol=1e-9)
    # The Hessian for 96 landmarks is 75 kB, so collecting it would exceed this limit.
    assert 0 < max(byte_sizes) < 10_000


def test_one_class_solver_does_not_hang_after_fork():
    script = """
import os
import numpy as np
from ticketloom.models import one_class

if os.fork() == 0:
    os._exit(0)
sample = np.random.default_rng(0).normal(size=(201, 15))
one_class._orthonormalize(sample, 1 / 15)
bowl = lambda model: np.concatenate([[model @ model / 2], model, np.eye(201).ravel()])
one_class._minimize(bowl, np.zeros(201), 20)
"""
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, timeout=120, check=True
    )


@pytest.mark.parametrize("task_rows", [100_000, 500])
def test_elliptic_envelope_converges_to_stable_support(planted, configure, task_rows):
    configure(MAX_GROUP_ROWS_SETTING, task_rows)
    population, points = planted
    actual = sort_rows(elliptic_envelope(population))
    in_support = actual.in_support.to_numpy()
    assert in_support.sum() == 1107 and not in_support[1200:].any()
    expected = brute_force.mahalanobis(points, in_support)
    np.testing.assert_allclose(actual.squared_distance, expected, rtol=1e-6)
    assert (
        actual.squared_distance[in_support].max()
        <= actual.squared_distance[~in_support].min()
    )


def test_fits_raise_when_not_converged(planted):
    population, _ = planted
    with pytest.raises(NotConvergedError):
        elliptic_envelope(population, RobustSettings(max_steps=1))
    with pytest.raises(NotConvergedError):
        one_class_svm(population, OneClassSettings(max_steps=1))


@pytest.mark.parametrize("name", DETECTORS)
def test_identical_profiles_get_identical_scores(spark, name):
    population, _ = make_population(spark, np.full((30, 3), 0.1))
    scores = column(DETECTORS[name](population), "anomaly_score")
    assert scores == [1 if name == "dbscan_outlier" else 0] * 30


@pytest.mark.parametrize(
    ("decision", "verdict"),
    [(0.05, (0.4167, False)), (-0.15, (0.75, True)), (0.4, (0, False))],
)
def test_fixed_scale_scores_and_flags(spark, decision, verdict):
    constant_forest = Ensemble(
        0.0, np.zeros((1, 1), int), np.zeros((1, 1)), np.ones((1, 1))
    )
    detector = IsolationDetector(
        Scaling.identity(["id"]), constant_forest, 0.5 + decision, 0.6
    )
    scored_df = with_fixed_scale_scores(spark.range(1), detector)
    assert scored_df.select("anomaly_score", "is_flagged").first() == verdict


def test_detection_metrics_match_hand_computed_values(spark):
    scores = [
        ("m", "a", 0.9),
        ("m", "b", 0.6),
        ("m", "c", 0.6 + 1e-12),
        ("m", "d", 0.1),
    ]
    scores = create_local_dataframe(
        spark,
        [*scores, ("none", "d", 0.1)],
        "model string, location_id string, anomaly_score double",
    )
    labels = scores.filter("location_id IN ('a', 'c')").selectExpr(
        "location_id", "true AS is_anomalous"
    )
    assert sorted(evaluate_detectors(scores, labels).collect()) == [
        ("m", 0.6667, 1, 0.8, 0.5, 3, 2, 4),
        ("none", 0, 0, 0, None, 0, 0, 1),
    ]


def test_sample_scores_match_brute_force(results, retailers):
    isolation = results[jobs.isolation_scores].isolation_score
    assert np.abs(isolation - brute_force.isolation_scores(retailers)).mean() < 0.015
    support = results[jobs.one_class_scores].support_value
    exact = brute_force.one_class_svm_scores(retailers)
    assert (
        np.abs(support - exact).mean() < 0.003
        and np.corrcoef(support, exact)[0, 1] > 0.99
    )
    robust = results[jobs.robust_distance_scores]
    expected = brute_force.mahalanobis(retailers, robust.in_support.to_numpy())
    np.testing.assert_allclose(robust.squared_distance, expected, rtol=1e-6)
    kth_distances = brute_force.nearest(retailers, 20)[1][:, -1].repeat(20)
    assert (
        results[jobs.retailer_neighbours_approx].distance <= kth_distances + 1e-9
    ).mean() >= 0.9


def test_ranking_puts_labelled_anomalies_first(results):
    ranking = results[jobs.train_retailer_anomaly]
    raw = results[jobs.isolation_scores].isolation_score
    np.testing.assert_allclose(
        ranking.anomaly_score, (raw - raw.min()) / (np.ptp(raw) + 1e-9)
    )
    assert list(ranking.score_rank) == list(raw.rank(method="first", ascending=False))
    precision = ranking.is_anomalous[
        ranking.score_rank <= ranking.is_anomalous.sum()
    ].mean()
    comparison = results[jobs.detector_comparison].set_index("model")
    assert (
        precision >= 0.5 and comparison.precision_at_k["isolation_forest"] == precision
    )
    ranks = comparison.precision_at_k.rank(method="first", ascending=False)
    assert set(comparison.index) == set(DETECTORS) and list(
        comparison.model_rank
    ) == list(ranks)


def test_threshold_sweep_counts_match_ranking_scores(results):
    ranking = results[jobs.train_retailer_anomaly]
    sweep = results[jobs.flag_threshold_sweep]
    flag_masks = [
        ranking.anomaly_score >= percent / 100 for percent in range(0, 100, 5)
    ]
    assert list(sweep.n_flagged) == [mask.sum() for mask in flag_masks]
    assert list(sweep.n_hits) == [
        (mask & ranking.is_anomalous).sum() for mask in flag_masks
    ]


def test_reloaded_detector_reproduces_training_scores(
    spark, small_dir, tmp_path, workspace
):
    data_dir = copy_tables(small_dir, tmp_path, "retailer_claims")
    profiles = sort_rows(jobs.retailer_profiles(spark, data_dir))
    requests = profiles.assign(request_id=profiles.index).to_dict("records")
    write_input_file(tmp_path, "score_requests", requests + requests[:1])
    assert jobs.score_retailer_requests(spark, data_dir, workspace).isEmpty()

    jobs.train_retailer_anomaly(spark, data_dir, workspace)
    scores = sort_rows(jobs.score_retailer_requests(spark, data_dir, workspace))
    training_scores = sort_rows(workspace.table("retailer_scores").read())
    is_valid = (profiles[list(RETAILER_FEATURES)] >= 0).all(axis=1)
    assert list(scores.decision_value) == list(training_scores.decision_value[is_valid])
    quarantined_ids = column(
        workspace.quarantine("score_requests").read(), "request_id"
    )
    assert (
        quarantined_ids == list(profiles.index[~is_valid])
        and 0 < len(quarantined_ids) < 5
    )


def test_detector_failure_is_recorded_and_does_not_block_others(
    spark, small_dir, workspace
):
    def failing_detector(population):
        raise RuntimeError("out of memory")

    models = {
        "isolation_forest": DETECTORS["isolation_forest"],
        "own": failing_detector,
    }
    ranking = jobs.detector_comparison(spark, small_dir, workspace, models=models)
    assert column(ranking, "model") == ["isolation_forest"]
    forest_run, failed_run = map(json.loads, column(workspace.runs.read(), "results"))
    assert forest_run["run_seconds"] > 0 and "out of memory" in failed_run["failure"]
    with pytest.raises(RuntimeError, match="no model ran"):
        jobs.detector_comparison(spark, small_dir, models={"own": failing_detector})


def test_results_propagate_to_duplicate_profiles_without_broadcast(spark):
    population, _ = make_population(spark, np.arange(30)[:, None] % 10)
    results_df = population.distinct.rows.selectExpr(
        "id", "array_repeat(id, 3) AS peers"
    )
    with mock.patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy:
        actual = dict(
            population.to_members(results_df).select("member", "peers").collect()
        )
    assert actual == {f"m{n:05d}": [f"m{n % 10:05d}"] * 3 for n in range(30)}
    assert not any(
        "peers" in call.args[0].columns for call in broadcast_spy.call_args_list
    )


def test_partial_aggregate_count_is_bounded_regardless_of_partitioning(
    spark, configure
):
    def count_rows_by_task(batch):
        return np.eye(20)[TaskContext.get().partitionId()] * batch.num_rows

    configure(MAX_GROUP_ROWS_SETTING, 1000)
    df = spark.range(0, 400, 1, 20).selectExpr("id", "array(double(id)) AS vector")
    counts = Points(df, 400).fit(lambda aggregate: aggregate(count_rows_by_task))
    assert (
        counts.sum() == 400
        and np.count_nonzero(counts) <= spark.sparkContext.defaultParallelism
    )
