"""Tests that Hilbert curves are continuous and calibrated search windows meet the target recall."""

import logging
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import sample_dir
from ticketloom.llm import jobs
from ticketloom.llm.curve_search import CurveSettings, nearest_neighbours
from ticketloom.llm.hilbert import hilbert_keys
from ticketloom.runtime import create_local_dataframe


def make_embeddings_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["vector", "score", "rank", "query_id"], F.lit("x"))
    )


def validate_and_compute_recall(result_df, vectors):
    """Validate ranks and scores, then return the query count and mean recall@10."""
    recalls = []
    for query_id, rows in (
        result_df.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(rows.score, distances[rows.vec_id], rtol=1e-12)
        recalls.append(
            np.isin(rows.vec_id, np.argsort(distances, kind="stable")[:10]).mean()
        )
    return len(recalls), np.mean(recalls)


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_job_meets_target_recall(spark):
    data_dir = sample_dir("sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    result_df = jobs.curve_neighbours(spark, data_dir)
    n_queries, recall = validate_and_compute_recall(
        result_df, np.array(table["embedding"].to_pylist())
    )
    assert n_queries == len(table) // 100 and recall >= 0.9


def test_narrow_window_generalises_to_held_out_queries_on_clustered_vectors(
    spark, tiny_tasks, caplog
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(100, 32)).repeat(30, axis=0) + rng.normal(
        0, 0.05, (3000, 32)
    )
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    with caplog.at_level(logging.INFO, "ticketloom.llm.curve_search"):
        settings = CurveSettings(trial_queries=100, page_rows=16)
        result_df = nearest_neighbours(
            df.where("vec_id % 3 = 0"), df, settings=settings
        )
    window, size, _ = caplog.records[-1].args
    n_queries, recall = validate_and_compute_recall(result_df, vectors)
    assert n_queries == 1000 and recall >= 0.9 and window < size / 50


def test_handles_ties_duplicates_and_invalid_rows(spark):
    offset = 1e9
    rows = [(vec_id, [offset, 1.0]) for vec_id in range(100, 400)]
    rows += [
        (1, [offset, 4.0]),
        (1, [offset, 4.0]),
        (2, [offset, 7.0]),
        (2, [offset, 90.0]),
        (3, [offset, 4.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [offset, None],
        [offset, np.nan],
        [-np.inf, 4.0],
        [offset, 4.0, 0.0],
    ]
    df = make_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, 10), (None, [offset, 4.0])]
    )
    result_df = nearest_neighbours(df.where("vec_id IN (1, 12, 14, 399)"), df, k=3)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 0.5),
        (1, 2, 2, 3.0),
        (1, 3, 100, 3.0),
        (399, 1, 100, 0.0),
        (399, 2, 101, 0.0),
        (399, 3, 102, 0.0),
    ]


def test_finds_neighbours_for_vectors_with_uncommon_dimensions(spark):
    rows = [
        (1, [1.0]),
        (2, [2.0]),
        (3, [4.0]),
        (4, [1.0, 1.0]),
        (5, [4.0, 5.0]),
        (6, [1.0] * 3),
    ]
    df = make_embeddings_df(spark, rows)
    result_df = nearest_neighbours(df.where("vec_id > 2"), df, k=1)
    assert sorted(result_df.collect()) == [
        (3, 1, 2, 2.0),
        (4, 1, 5, 5.0),
        (5, 1, 4, 5.0),
    ]


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = make_embeddings_df(spark, [(0, [1.0]), (1, [3.0])])
    empty_df = make_embeddings_df(spark, [])
    query_df = make_embeddings_df(spark, [(7, [2.5])])
    assert sorted(nearest_neighbours(query_df, df).collect()) == [
        (7, 1, 1, 0.5),
        (7, 2, 0, 1.5),
    ]
    assert nearest_neighbours(empty_df, df).collect() == []
    assert nearest_neighbours(df, empty_df).collect() == []
