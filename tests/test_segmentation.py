"""Tests for player segmentation: centroids, segment names, cluster quality and model reuse."""

from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.support import make_population
from ticketloom.models.kmeans import KMeansSettings, fit_kmeans
from ticketloom.models.segments import NAMING_RULES, mean_silhouette, name_segments
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING


@pytest.mark.parametrize("task_rows", [100_000, 100], ids=["in one task", "in passes"])
def test_centroids_are_initialized_and_fitted_on_all_points(
    spark, configure, task_rows
):
    configure(MAX_GROUP_ROWS_SETTING, task_rows)
    rng = np.random.default_rng(0)
    blobs = [
        rng.normal(mean, 1, (size, 2)) for mean, size in ((0, 900), (9, 600), (20, 300))
    ]
    population, points = make_population(spark, np.vstack([*blobs, [[900, -900]]]))
    centroids = fit_kmeans(population.distinct, KMeansSettings(4, tolerance=1e-12))
    expected = [cluster.mean(axis=0) for cluster in np.split(points, [900, 1500, 1800])]
    np.testing.assert_allclose(centroids, expected, atol=1e-9)


def test_distinct_profiles_become_centroids_when_fewer_than_k(spark):
    population, points = make_population(
        spark, np.array([[1.0, 5.0]] * 30 + [[2.0, 5.0]] * 4)
    )
    np.testing.assert_allclose(fit_kmeans(population.distinct), points[[0, -1]])


@pytest.mark.parametrize(
    ("means", "names"),
    [
        ([(1, 1, 0, 0)] * 2, ["dormant", "high_value"]),
        (
            [
                (1, 1, 0, 0),
                (9, 9, 0.9, 0.9),
                (1, 5, 0.8, 0),
                (1, 1, 0.2, 0.8),
                (1, 1, 0.5, 0.9),
            ],
            ["casual", "dormant", "high_value", "regular_scratcher", "draw_enthusiast"],
        ),
    ],
)
def test_assigns_each_name_to_best_remaining_segment(means, names):
    columns = [mean_col for _, mean_col, _ in NAMING_RULES]
    rows = [
        {"kmeans_segment": n, **dict(zip(columns, values))}
        for n, values in enumerate(means)
    ]
    assert name_segments(rows[::-1]) == dict(enumerate(names))


def test_sampled_silhouette_approximates_exact_score(spark):
    rng = np.random.default_rng(1)
    values = np.vstack(
        [rng.normal(0, 1, (1500, 4)), rng.normal(3, 1, (500, 4)), [[30] * 4]]
    )
    population, points = make_population(spark, values)
    segment_expr = "int(id >= 'm01500') + int(id >= 'm02000') AS kmeans_segment"
    assignments_df = population.members.rows.selectExpr(
        "id AS player_id", "vector", segment_expr
    )
    expected = brute_force.silhouette(points, np.repeat([0, 1, 2], [1500, 500, 1]))
    actual = mean_silhouette(assignments_df, {0: 1500, 1: 500, 2: 1}, peers=400)
    assert actual == pytest.approx(expected, abs=0.02)
