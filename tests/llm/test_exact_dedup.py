"""Tests for sort-based exact deduplication."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_columns_preserved,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    prose,
    run_duckdb_query,
)
from tests.support import assert_same_rows, get_query_plan
from ticketloom.llm import jobs
from ticketloom.llm.definitions import EXACT_DUPLICATES_SQL
from ticketloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING


def expected_duplicates(rows, pick):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        canonical_id = pick(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(content).hexdigest()
        for i, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), i == ids.index(canonical_id), digest


def make_skewed_rows():
    prefix = prose("shared start")
    hot_key_rows = [(doc_id, prefix) for doc_id in range(120)] + [(5, prefix)] * 40
    return (
        hot_key_rows
        + [(200 + n, f"{prefix} {n % 70}") for n in range(150)]
        + [(1, "É"), (2, "é")]
    )


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(EXACT_DUPLICATES_SQL, small_dir)
    assert_same_rows(jobs.exact_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_handles_groups_spanning_range_partitions_and_edge_cases(
    spark, tiny_tasks, keep, pick
):
    rows = make_skewed_rows() + edge_case_rows()
    result_df = exact_duplicates(make_documents_df(spark, rows), keep=keep)
    assert row_multiset(result_df, "*") == row_multiset(expected_duplicates(rows, pick))


@pytest.mark.parametrize("stretch_rows", [1, 7])
def test_compares_partitions_in_batches_and_skips_broadcast_for_many_boundaries(
    spark, configure, stretch_rows
):
    configure(MAX_GROUP_ROWS_SETTING, stretch_rows)
    rows = make_skewed_rows() + edge_case_rows()
    result_df = exact_duplicates(make_documents_df(spark, rows), keep="largest")
    assert "Broadcast" not in get_query_plan(result_df)
    assert row_multiset(result_df, "*") == row_multiset(expected_duplicates(rows, max))


def test_hash_collisions_do_not_cause_false_duplicates(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    rows = make_skewed_rows()
    assert row_multiset(
        exact_duplicates(make_documents_df(spark, rows)), "*"
    ) == row_multiset(expected_duplicates(rows, min))


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (1, "Same"),
        (2, "sAME"),
        (2, "sAME"),
        (2, "other"),
        (None, "lone"),
        (3, None),
        (0, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs, keep="largest")
    assert row_multiset(deduped_df, "doc_id", "text") == row_multiset(rows[2:6])
    assert_columns_preserved(deduped_df, docs)
    assert drop_exact_duplicates(docs, fold_case=False).count() == 5


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="keep"):
        exact_duplicates(make_documents_df(spark, []), keep="first")


@pytest.mark.parametrize("task_rows", [1, 1000])
def test_dedup_breaks_ties_by_extra_columns(spark, configure, task_rows):
    configure(MAX_GROUP_ROWS_SETTING, task_rows)
    rows = [
        (1, "same"),
        (1, "same"),
        (1, "same"),
        (2, "SAME"),
        (None, "other"),
        (None, "other"),
    ]
    docs = make_documents_df(spark, rows, source=["c", "a", "b", "0", "z", "y"])
    assert row_multiset(
        drop_exact_duplicates(docs), "doc_id", "source"
    ) == row_multiset([(1, "a"), (None, "y")])


def test_dedup_with_few_duplicates_does_not_shuffle_full_rows(spark, small_dir):
    deduped_df = drop_exact_duplicates(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert ") Exchange" not in get_query_plan(deduped_df)
