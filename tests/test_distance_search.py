"""Check neighbour search, components and density models against brute force across partitionings."""

import itertools
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    Results,
    assert_same_rows,
    write_input_file,
    sort_rows,
    make_population,
)
from ticketloom.errors import NotConvergedError
from ticketloom.functions.pivots import Tile, partition_into_balls
from ticketloom.models.detectors import dbscan_outlier, local_outlier_factor
from ticketloom.operators import neighbour_index
from ticketloom.operators.cell_tree import CELL_ROWS_SETTING
from ticketloom.operators.components import connected_components
from ticketloom.operators.neighbour_descent import (
    DescentSettings,
    _RecallEstimator,
    _NeighbourSearch,
)
from ticketloom.operators.neighbour_index import SearchMetrics
from ticketloom.operators.neighbours import nearest_peers
from ticketloom.operators.scaling import Population
from ticketloom.plans import anomalies
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING, create_local_dataframe


def make_edge_case_points() -> np.ndarray:
    """Generate blobs, a line, a grid with tied distances, an outlier, and one-third duplicates."""
    rng = np.random.default_rng(5)
    parts = [
        rng.normal(0, 0.4, (150, 3)),
        rng.normal(3, 0.6, (100, 3)),
        np.outer(np.linspace(0, 9, 90), [1, 0, 0]) + [0, 8, 0],
        np.array(list(itertools.product(range(4), repeat=3))) - 7.0,
        [[40, 0, 0]],
        np.tile([3.0, 3.0, 4.0], (200, 1)),
    ]
    return rng.permutation(np.vstack(parts))


def spy_on(target: type, method: str):
    return mock.patch.object(
        target, method, autospec=True, side_effect=getattr(target, method)
    )


def ids_to_row_indices(ids) -> np.ndarray:
    return ids.str[1:].astype(int).to_numpy()


@pytest.fixture(params=[1024, 8], ids=["one cell", "many cells"])
def awkward(request, spark, configure):
    configure(CELL_ROWS_SETTING, request.param)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    return make_population(spark, make_edge_case_points())


def test_nearest_peers_match_brute_force(awkward):
    population, points = awkward
    actual = sort_rows(nearest_peers(population, 10))
    neighbours, distances = brute_force.nearest(points, 10)
    np.testing.assert_array_equal(
        ids_to_row_indices(actual.neighbour_id), neighbours.ravel()
    )
    np.testing.assert_allclose(actual.distance, distances.ravel(), atol=1e-12)


def test_only_neighbour_lists_involving_duplicates_are_expanded(spark):
    population, points = make_population(spark, np.array([*range(50), 0])[:, None])
    with spy_on(Population, "to_members") as to_members_spy:
        actual = sort_rows(nearest_peers(population, 2))
    assert list(sort_rows(to_members_spy.call_args.args[1]).id) == ["m00000", "m00001"]
    assert sorted(population.copies.collect()) == [
        ("m00000", "m00000"),
        ("m00000", "m00050"),
    ]
    expected = brute_force.nearest(points, 2)[0]
    np.testing.assert_array_equal(
        ids_to_row_indices(actual.neighbour_id), expected.ravel()
    )


def test_hot_profile_excluded_from_own_list_by_ties_expands_to_all_duplicates(
    spark, configure
):
    configure(MAX_GROUP_ROWS_SETTING, 100)
    values = [0, 1e-12, 2e-12, 3e-12, *[4e-12] * 30, 5, 9]
    population, points = make_population(spark, np.array(values)[:, None])
    actual = sort_rows(nearest_peers(population, 2))
    expected = brute_force.nearest(points, 2)[0]
    assert population.distinct.size == 7
    np.testing.assert_array_equal(
        ids_to_row_indices(actual.neighbour_id), expected.ravel()
    )


@pytest.mark.parametrize("size", [1, 2, 4])
def test_small_population_returns_all_other_members(spark, size):
    population, _ = make_population(
        spark, np.array([[1.0], [1.0], [2.0], [5.0]])[:size]
    )
    assert nearest_peers(population).count() == size * (size - 1)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.integers(1, 40), st.integers(1, 8)
)
def test_tile_pruning_never_drops_true_neighbours(seed, size, k, dimensions):
    rng = np.random.default_rng(seed)
    vectors = rng.standard_cauchy((size + 50, dimensions)).round(seed % 2)
    queries, points = vectors[:50], vectors[50:]
    radii = rng.choice([0.0, 1.0, 3.0, np.inf], len(queries))
    tile = Tile(points, partition_into_balls(points))
    query_idx, point_idx, _ = tile.nearest(
        queries, partition_into_balls(queries), radii, k
    )
    for row, distances in enumerate(brute_force.pairwise_distances(queries, points)):
        order = np.argsort(distances.round(9), kind="stable")
        assert list(point_idx[query_idx == row]) == list(
            order[distances[order] <= radii[row]][:k]
        )


def test_many_queries_against_few_distant_targets_are_split_across_tiles(
    spark, configure, monkeypatch
):
    configure(CELL_ROWS_SETTING, 20)
    monkeypatch.setattr("ticketloom.operators.neighbour_index._MAX_CELLS", 4)
    population, points = make_population(
        spark, np.random.default_rng(0).normal(size=(400, 4))
    )
    index = population.index
    targets = index.among(index.rows.filter("vector[0] > 1.5"))
    actual = sort_rows(
        index.nearest(3, targets=targets).select("id", "nearest.distance")
    )
    expected = np.sort(
        brute_force.pairwise_distances(points, points[points[:, 0] > 1.5])
    )[:, :3]
    assert max(index.tiles_by_cell) > 1
    np.testing.assert_allclose(np.vstack(actual.distance), expected, atol=1e-12)


def compute_recall(peers, points, k) -> float:
    assert (
        len(peers) == k * len(points)
        and not peers.duplicated(["member", "neighbour_id"]).any()
    )
    diffs = (
        points[ids_to_row_indices(peers.member)]
        - points[ids_to_row_indices(peers.neighbour_id)]
    )
    np.testing.assert_allclose(peers.distance, np.linalg.norm(diffs, axis=1))
    return (
        peers.distance <= brute_force.nearest(points, k)[1][:, -1].repeat(k) + 1e-9
    ).mean()


def test_nn_descent_improves_low_initial_forest_recall(spark, configure):
    configure(CELL_ROWS_SETTING, 40)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    values = np.vstack(
        [np.random.default_rng(0).normal(size=(1200, 6)), np.full((1, 6), 30.0)]
    )
    population, points = make_population(spark, values)
    with pytest.raises(NotConvergedError, match=r"recall is 0\.[0-6]"):
        nearest_peers(population, 10, DescentSettings(0.93, max_steps=0))
    with spy_on(_NeighbourSearch, "plant") as plant_spy:
        actual = sort_rows(nearest_peers(population, 10, DescentSettings(0.93)))
    assert 0.9 <= compute_recall(actual, points, 10) < 1 and plant_spy.call_count == 1


def test_fresh_sample_corrects_overestimated_recall_and_stalled_search_adds_trees(
    spark, configure
):
    configure(CELL_ROWS_SETTING, 40)
    population, points = make_population(
        spark, np.random.default_rng(0).normal(size=(1200, 4))
    )
    # The leaves of a single tree share no neighbours, so refinement alone cannot improve recall.
    with mock.patch.object(_RecallEstimator, "on_used_samples", return_value=1.0):
        actual = sort_rows(
            nearest_peers(population, 10, DescentSettings(trees=1, sample_rows=100))
        )
    assert compute_recall(actual, points, 10) >= 0.9


@pytest.mark.parametrize(("jitter", "most_growth"), [(0.1, 7), (0.3, 8)])
def test_search_cost_scales_subquadratically(spark, jitter, most_growth):
    def measure_cost(size):
        values = centres[np.arange(size) % len(centres)] + rng.normal(
            0, jitter, (size, 15)
        )
        metrics = SearchMetrics(spark.sparkContext.accumulator(0))
        neighbours_df = make_population(spark, values)[0].index.nearest(
            10, effort=metrics
        )
        assert neighbours_df.filter("size(nearest) = 10").count() == size
        return np.array([metrics.compared.value, metrics.routed])

    rng = np.random.default_rng(0)
    centres = rng.normal(size=(500, 15))
    assert all(measure_cost(12_000) < most_growth * measure_cost(3000))


def test_approximate_search_returns_k_neighbours_when_cells_are_too_small(
    spark, configure
):
    configure(CELL_ROWS_SETTING, 2)
    population, _ = make_population(
        spark, np.random.default_rng(0).normal(size=(60, 2))
    )
    assert nearest_peers(population, 20, DescentSettings(0.01)).count() == 60 * 20


def test_local_outlier_factors_match_brute_force(awkward):
    population, points = awkward
    actual = sort_rows(local_outlier_factor(population, 10))
    np.testing.assert_allclose(
        actual.outlier_factor, brute_force.local_outlier_factors(points, 10)
    )


def test_neighbour_list_filled_across_tiles_is_truncated_to_nearest(
    spark, configure, monkeypatch
):
    configure(CELL_ROWS_SETTING, 20)
    monkeypatch.setattr(neighbour_index, "_MAX_CELLS", 6)
    population, points = make_population(
        spark, np.random.default_rng(0).normal(size=(400, 2))
    )
    neighbours_df = population.index.nearest(20, 3, within=0.5)
    actual = sort_rows(neighbours_df.select("id", "is_full", "nearest.distance"))
    assert (
        max(population.index.tiles_by_cell) > 1
        and 0 < actual.is_full.sum() < len(actual) == 400
    )
    for row, distances in zip(
        actual.itertuples(), np.sort(brute_force.pairwise_distances(points, points))
    ):
        in_radius = distances[distances <= 0.5]
        assert row.is_full == (len(in_radius) >= 20)
        np.testing.assert_allclose(
            row.distance, in_radius[:3] if row.is_full else in_radius, atol=1e-12
        )


def test_detection_metrics_handle_null_blank_and_duplicate_claims(spark, tmp_path):
    data_dir = write_input_file(tmp_path, "retailer_claims", [])
    assert anomalies.detection_metrics(spark, data_dir).isEmpty()
    amounts = [*range(70), 5, 5, 900, 4000, None, np.nan]
    rows = [
        {"location_id": f"r{n}", "claim_amount": amount, "is_anomalous": n > 71 or None}
        for n, amount in enumerate(amounts)
    ]
    rows += [
        rows[0],
        {"location_id": ""},
        {"claim_amount": 7, "is_anomalous": True},
        {},
    ]
    write_input_file(tmp_path, "retailer_claims", rows)
    expected = Results(spark, tmp_path).sql_table("detection_metrics")
    assert_same_rows(anomalies.detection_metrics(spark, data_dir), expected)


@pytest.mark.parametrize("task_rows", [1000, 40])
def test_connected_components_of_path_and_star_graphs(spark, configure, task_rows):
    configure(MAX_GROUP_ROWS_SETTING, task_rows)
    edges = (
        [(n, n + 2) for n in range(100)]
        + [(-1, n) for n in range(200, 230)]
        + [(7, 7), (2, 0)]
    )
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == {n: n % 2 for n in range(102)} | dict.fromkeys(
        [-1, *range(200, 230)], -1
    )


def test_connected_components_raises_when_not_converged(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 2)
    with pytest.raises(NotConvergedError):
        connected_components(
            spark.range(50).selectExpr("id a", "id + 1 b"), max_contractions=1
        )
