"""Tests for spectrum slicing against a dense eigensolver, and for embedding whitening."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, row_multiset
from tests.support import sort_rows
from ticketloom.llm import jobs
from ticketloom.llm.spectrum import Spectrum
from ticketloom.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    identity_error,
    whiten,
)

EDGE_CASE_EIGENVALUES = (0, 1e-9, 1, 1 + 1e-13, 1 + 1e-8, 2, 3.5, 1e4, -2)


def make_symmetric_matrix(eigenvalues, seed: int = 0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_vector_table(vectors, ids=None) -> pa.Table:
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def make_embeddings_df(spark, vectors, ids=None):
    df = spark.createDataFrame(make_vector_table(vectors, ids)).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_valid_eigendecomposition(matrix: np.ndarray) -> None:
    pairs = Spectrum(matrix).leading(len(matrix))
    values = np.array([p.value for p in pairs])
    vectors = np.array([p.vector for p in pairs])
    scale = max(np.abs(values).max(), 1e-300)
    np.testing.assert_allclose(
        values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-11 * scale
    )
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-12)
    np.testing.assert_allclose(
        vectors @ matrix, values[:, None] * vectors, atol=1e-11 * scale
    )


def test_inertia_counts_eigenvalues_above_shift():
    values = np.arange(-5.0, 12.0)
    spectrum = Spectrum(make_symmetric_matrix(values))
    for shift in np.arange(-6.5, 13):
        assert spectrum.count_above(shift) == (values > shift).sum()
    assert Spectrum(np.array([[0.0, 1], [1, 0]])).count_above(0) == 1


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_EIGENVALUES), min_size=1, max_size=14),
    st.integers(0, 99),
)
def test_handles_repeated_clustered_and_near_zero_eigenvalues(values, seed):
    assert_valid_eigendecomposition(make_symmetric_matrix(values, seed))
    assert_valid_eigendecomposition(np.diag(np.array(values, float)))


def test_rayleigh_iteration_reaches_double_precision_in_few_steps():
    covariance = np.cov(np.random.default_rng(1).normal(size=(64, 5000)))
    pairs = Spectrum(covariance).leading(8)
    expected = np.linalg.eigh(covariance).eigenvectors.T[::-1]
    assert max(pair.steps for pair in pairs) <= 8
    for pair, vector in zip(pairs, expected):
        np.testing.assert_allclose(
            pair.vector, vector * np.sign(vector @ pair.vector), atol=1e-12
        )


def test_whitening_gives_identity_covariance_with_large_mean(spark, tiny_tasks):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 7)) @ rng.normal(size=(7, 7)) + 1e7
    df = make_embeddings_df(spark, list(vectors))
    model = fit_whitening(df)
    whitened = np.vstack(sort_rows(whiten(df, model)).whitened)
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(7), atol=1e-8)
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    np.testing.assert_allclose(model.variances, expected, rtol=1e-8)
    assert identity_error(df, model) < 1e-8
    assert identity_error(
        make_embeddings_df(spark, list(2 * vectors)), model
    ) == pytest.approx(3)


def test_handles_invalid_ragged_and_duplicate_vectors(spark):
    valid = [[1.0, 2, 0], [1.0, 2, 0], [1.0, 2], [], [0.0, 0, 0], [5.0, -1, 0]]
    invalid = [None, [1.0, None, 2], [np.nan, 0, 0], [0, -np.inf, 0]]
    df = make_embeddings_df(spark, valid + invalid, [1, 1, None, 2, 3, 4, 5, 6, 7, 8])
    model = fit_whitening(df, 4)
    assert (model.n_vectors, model.components.shape) == (6, (2, 3))
    actual = whiten(df, model)
    assert row_multiset(actual, "vec_id") == row_multiset(
        [(1,), (1,), (None,), (2,), (3,), (4,)]
    )
    by_id = {row.vec_id: row.whitened for row in actual.collect()}
    assert by_id[1] == pytest.approx(by_id[None]) and by_id[2] == pytest.approx(
        by_id[3]
    )
    (truncated_row,) = whiten(
        make_embeddings_df(spark, [[1.0, 2, 0, 9]]), model
    ).collect()
    assert truncated_row.whitened == pytest.approx(by_id[1])


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert len(model.variances) == 0 and identity_error(df, model) == 0
    assert all(row.whitened == [] for row in whiten(df, model).collect())
    pq.write_table(make_vector_table(vectors), tmp_path / "embeddings.parquet")
    assert jobs.embedding_whitening(spark, str(tmp_path)).collect() == []


def test_whitens_components_with_equal_variance(spark):
    isotropic_df = make_embeddings_df(spark, list(np.vstack([np.eye(5), -np.eye(5)])))
    model = fit_whitening(isotropic_df, 3)
    assert (
        model.explained == pytest.approx([0.2] * 3)
        and identity_error(isotropic_df, model) < 1e-12
    )


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="entries"):
        fit_whitening(make_embeddings_df(spark, [np.ones(MAX_DIMENSIONS + 1)]))


def test_job_matches_dense_decomposition_of_distinct_vectors(
    spark, small_dir, tmp_path
):
    vectors = pq.read_table(f"{small_dir}/embeddings.parquet")["embedding"].to_pylist()
    vectors += vectors[:1] * 200
    pq.write_table(
        make_vector_table([*vectors, None, [np.nan] * 64]),
        tmp_path / "embeddings.parquet",
    )
    actual = jobs.embedding_whitening(spark, str(tmp_path))
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in actual.dtypes] == expected_dtypes
    actual = sort_rows(actual)

    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened, expected * np.sign(expected[0] * whitened[0]), atol=1e-10
    )
    deviations = np.square(len(distinct) * quantized - distinct.sum(axis=0)).sum(axis=1)
    np.testing.assert_array_equal(actual.deviation, deviations.repeat(4))
    np.testing.assert_allclose(actual.explained[:4], values[:-5:-1] / values.sum())
    assert set(actual.n) == {len(distinct)} and actual.identity_error.max() < 1e-12
