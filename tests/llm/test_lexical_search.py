"""Tests that BM25 search with range-maximum pruning ranks exactly like exhaustive scoring."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    prose,
    run_duckdb_query,
)
from tests.support import assert_same_rows, get_query_plan, sample_dir
from ticketloom.llm import jobs
from ticketloom.llm.definitions import LEXICAL_RANKING_SQL
from ticketloom.llm.lexical_index import LexicalIndex
from ticketloom.llm.lexical_search import Bm25, search
from ticketloom.llm.range_maxima import ImpactLists, RangeMaxima


def term_frequencies(text) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(rows, queries, k, k1=12, b=25):
    docs = [
        (doc_id, term_frequencies(text))
        for doc_id, text in rows
        if term_frequencies(text)
    ]
    doc_frequencies = Counter(term for _, terms in docs for term in terms)
    n_terms = sum(terms.total() for _, terms in docs)
    terms_by_query = defaultdict(Counter)
    for query_id, text in set(queries):
        terms_by_query[query_id] += term_frequencies(text)

    def score(query, terms):
        length_norm = k1 * (100 - b + b * terms.total() * len(docs) // n_terms)
        return sum(
            query[term]
            * math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + length_norm))
            for term in query.keys() & terms.keys()
        )

    for query_id, query in terms_by_query.items():
        hits = [(doc_id, score(query, terms)) for doc_id, terms in docs]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1] > 0
        )


def make_queries_df(spark, queries):
    return make_documents_df(spark, queries).withColumnRenamed("doc_id", "query_id")


def make_impact_lists(impacts: np.ndarray) -> ImpactLists:
    term_indices, doc_indices = np.nonzero(impacts)
    posting_counts = np.bincount(term_indices, minlength=len(impacts))
    return ImpactLists(
        posting_counts,
        doc_indices,
        impacts[term_indices, doc_indices],
        impacts.shape[1],
    )


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40))
def test_range_maxima_match_brute_force(values):
    starts, ends = np.triu_indices(len(values) + 1)
    expected = [max(values[start:end], default=0) for start, end in zip(starts, ends)]
    assert (
        RangeMaxima(np.array(values), len(values)).between(starts, ends).tolist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6), st.integers(1, 700), st.integers(1, 30), st.integers(1, 25)
)
def test_interval_pruning_preserves_top_k_and_tie_order(
    seed, n_documents, k, min_score
):
    rng = np.random.default_rng(seed)
    shape = (6, n_documents)
    impacts = rng.integers(1, 4, shape) * (rng.random(shape) < rng.random((6, 1)))
    impacts[:, -1] = 1
    query_terms = rng.permutation(6)[:4]
    weights = rng.integers(1, 4, 4)
    scores = weights @ impacts[query_terms]
    expected = [
        i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] >= min_score
    ]
    top_indices, top_scores = make_impact_lists(impacts).best(
        query_terms, weights, k, min_score
    )
    assert (top_indices.tolist(), top_scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_pruning_skips_most_documents_even_with_many_duplicates():
    rng = np.random.default_rng(0)
    term_rates = np.array([[0.9], [0.5], [0.01], [0.005]])
    random_impacts = make_impact_lists(
        rng.integers(500, 999, (4, 20_000)) * (rng.random((4, 20_000)) < term_rates)
    )
    random_impacts.best(np.arange(4), np.array([1, 7, 46, 53]), 10)
    identical_impacts = make_impact_lists(np.full((3, 20_000), 7))
    assert identical_impacts.best(np.arange(3), np.ones(3, int), 10)[
        0
    ].tolist() == list(range(10))
    assert random_impacts.n_scored < 1000 and identical_impacts.n_scored < 1000


def test_handles_edge_case_documents_and_queries(spark):
    rows = [*edge_case_rows(), (1, "ÉCOLE école_Kari, x²"), (2, "École KARI")]
    queries = [
        (1, "kari école"),
        (2, None),
        (3, "?!"),
        (4, "nowhere"),
        (5, prose("twice")),
        (5, prose("twice")),
        (6, "46 46"),
        (6, "x" * 30_000),
        (None, prose("one text")),
        (2**62 + 1, prose("long", 40_000)),
    ]
    actual = search(
        LexicalIndex.build(make_documents_df(spark, rows)),
        make_queries_df(spark, queries),
        5,
    )
    assert row_multiset(actual.collect()) == row_multiset(
        brute_force_bm25(rows, queries, 5)
    )


def test_searches_across_segments_and_query_blocks_with_duplicates(
    spark, tmp_path, tiny_tasks
):
    rows = [
        (n, prose("copy" if n % 3 == 0 else n, 20 + n % 3 * (n % 70)))
        for n in range(900)
    ]
    queries = [(n, replace_random_words(prose(n, 12), n, 2)) for n in range(40)] + [
        (None, prose("copy", 9))
    ]
    LexicalIndex.build(
        make_documents_df(spark, rows), str(tmp_path / "index"), segment_bytes=5000
    )
    index = LexicalIndex.open(spark, str(tmp_path / "index"))
    n_scored = spark.sparkContext.accumulator(0)
    actual = search(index, make_queries_df(spark, queries), 7, Bm25(20, 75), n_scored)
    assert row_multiset(actual.collect()) == row_multiset(
        brute_force_bm25(rows, queries, 7, k1=20, b=75)
    )
    assert index.n_segments > 40 and 0 < n_scored.value < len(rows) * len(queries) / 2
    assert not re.search("Cartesian|NestedLoop", get_query_plan(actual))


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_index_or_queries_return_no_results(spark, rows, queries):
    index = LexicalIndex.build(make_documents_df(spark, rows))
    assert search(index, make_queries_df(spark, queries)).collect() == []


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_duckdb_query(LEXICAL_RANKING_SQL, data_dir)
    assert_same_rows(jobs.lexical_search(spark, data_dir), expected)
