"""Tests that extendible hashing splits exactly the buckets that exceed the size limit."""

import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    assert_columns_preserved,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    prose,
)
from tests.support import get_query_plan
from ticketloom.llm import jobs
from ticketloom.llm.sharding import assign_shards, write_shards


def reference_shard_assignments(entries, limit, prefix=""):
    """Map hash bits to shard names by recursively splitting ``(hash_bits, size)`` entries."""
    if (
        sum(size for _, size in entries) <= limit
        or len({hash_bits for hash_bits, _ in entries}) == 1
    ):
        return {hash_bits: f"b{prefix}" for hash_bits, _ in entries}
    shards = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        child_entries = [
            entry for entry in entries if entry[0].startswith(child_prefix)
        ]
        shards |= reference_shard_assignments(child_entries, limit, child_prefix)
    return shards


def test_shard_assignments_match_recursive_splitting(spark, tiny_tasks):
    rows = [(n, prose(n, 5 + n * n % 250, "br")) for n in range(300)] + [
        (300, prose(0, 2000))
    ]
    sharded_docs = assign_shards(make_documents_df(spark, rows), max_bytes=2000)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(sharded_docs))
    hash_bits_expr = "lpad(bin(xxhash64(doc_id, text) >>> 1), 63, '0')"
    actual = sharded_docs.selectExpr(
        hash_bits_expr, "octet_length(text)", "shard"
    ).collect()
    assert len(actual) == len(rows)
    expected = reference_shard_assignments([row[:2] for row in actual], 2000)
    assert {hash_bits: shard for hash_bits, _, shard in actual} == expected


def test_write_shards_keeps_edge_case_and_duplicate_rows_within_size_limit(
    spark, tmp_path
):
    rows = (
        edge_case_rows() + [(5, prose("hot"))] * 60 + [(6, prose(n)) for n in range(30)]
    )
    docs = make_documents_df(spark, rows, shard=["stale"] * len(rows))
    written = write_shards(docs, f"{tmp_path}/shards", max_bytes=5000)
    assert row_multiset(written, "doc_id", "text") == row_multiset(rows)
    assert_columns_preserved(written.drop("shard"), docs.drop("shard"))
    sizes_by_shard = defaultdict(list)
    for row in written.collect():
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 5000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shards(docs.limit(1), f"{tmp_path}/shards")


def test_null_and_empty_texts_do_not_skew_shards(spark):
    rows = [(None, None)] * 200 + [(n, "") for n in range(200)]
    row_counts = row_multiset(
        assign_shards(make_documents_df(spark, rows), max_bytes=25), "shard"
    )
    assert row_counts.total() == len(rows) and max(row_counts.values()) <= 25


def test_job_reports_every_document(spark, small_dir):
    report = jobs.hash_shards(spark, small_dir, max_bytes=100_000).toArrow().to_pandas()
    assert sorted(report.doc_id) == list(range(200))
    assert report.shard.nunique() > 4 and report.shard_bytes.max() <= 100_000


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), f"{tmp_path}/shards").collect() == []
    )
