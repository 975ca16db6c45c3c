"""Tests for LCP array construction by interval expansion and exact substring deduplication."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    row_multiset,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    prose,
)
from ticketloom.llm import jobs
from ticketloom.llm.bwt import lcp_array, suffix_array
from ticketloom.llm.substring_dedup import drop_repeated_spans, repeated_spans


def collect_dedup_results(spark, rows, **options):
    result = repeated_spans(make_documents_df(spark, rows), **options).collect()
    return row_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=1),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_lcp_array_matches_brute_force(symbols, n_repeats, limit):
    text = bytes(symbols) * n_repeats
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data, limit)
    suffixes = [(text * (limit + 1))[start : start + limit] for start in suffix_order]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data[suffix_order - 1], limit).tolist() == expected_lcp


def test_spans_respect_min_length_and_document_boundaries(spark):
    text = prose("original", 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"%{text[10:59]}%"),
        (4, f"#{text[10:60]}#"),
        (5, text[60:140]),
        (6, text[250:310] * 2),
        (7, text[:50] + text[120:170]),
    ]
    spans = {
        doc_id: spans for doc_id, _, spans, _ in collect_dedup_results(spark, rows)
    }
    assert spans == {1: (), 2: (), 3: (), 4: ((1, 51),), 5: (), 6: (), 7: ((0, 100),)}


@pytest.mark.parametrize("min_bytes", [13, 50])
def test_handles_frequent_passage_near_duplicates_and_edge_case_rows(
    spark, tiny_tasks, min_bytes
):
    passage = prose("passage", 40, "жу")
    base_text = prose("base", 150, "br")
    rows = [
        (n * 37 % 150, f"{prose(n, 9)} {passage} {prose(n % 40, 9)}")
        for n in range(150)
    ]
    rows += (
        [(400 - n, replace_random_words(base_text, n, 3)) for n in range(40)]
        + [(500, "x" * 20_000)]
        + edge_case_rows()
    )
    expected = row_multiset(brute_force.repeated_spans(rows, min_bytes))
    assert collect_dedup_results(spark, rows, min_bytes=min_bytes) == expected


def test_job_report_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = brute_force.repeated_spans(list(zip(docs["doc_id"], docs["text"])))
    report = row_multiset(
        jobs.substring_dedup(spark, small_dir), "doc_id", "n_removed", "n_spans"
    )
    assert report == row_multiset(
        (doc_id, n_bytes - len(retained), len(spans))
        for doc_id, n_bytes, spans, retained in expected
    )


def test_drop_repeated_spans_preserves_utf8_boundaries_and_columns(spark):
    passage = prose("passage", 20)
    # The two letters at each end share a UTF-8 byte, so the repeated span starts and ends mid-character.
    rows = [
        (1, f"é{passage}ä"),
        (2, f"<ũ{passage}ö>"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_repeated_spans(docs)
    assert row_multiset(deduplicated, "doc_id", "text") == row_multiset(
        [rows[0], (2, "<>"), (4, None), (5, "")]
    )
    assert_columns_preserved(deduplicated, docs)


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert collect_dedup_results(spark, []) == row_multiset([])
    assert collect_dedup_results(spark, [(1, "short"), (2, None)]) == row_multiset(
        [(1, 5, (), b"short"), (2, 0, (), b"")]
    )
