"""Tests that the signature-tree similarity join has no false negatives or false positives."""

import random
from fractions import Fraction
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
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
    run_duckdb_query,
)
from tests.support import assert_same_rows
from ticketloom.functions.arrays import splitmix64_mix
from ticketloom.llm import jaccard_join, jobs
from ticketloom.llm.blocks import BLOCK_BYTES_CONF_KEY
from ticketloom.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from ticketloom.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from ticketloom.llm.shingles import shingle_sets
from ticketloom.llm.signature_tree import SignatureTree
from ticketloom.llm.sketches import may_reach_threshold, parity_sketch
from ticketloom.llm.texts import Texts


def build_signature_tree(sets, threshold=Fraction(4, 5)):
    tokens = [
        np.sort(splitmix64_mix(np.array(list(members), np.uint64))) for members in sets
    ]
    return SignatureTree(tokens, np.array(list(map(len, sets))), threshold)


def make_near_duplicate_rows():
    """Build rows with a dense cluster, a long transitive chain, borderline pairs and boilerplate."""
    base_text = prose("crowd", 120)
    chain_words = prose("chain", 600).split()
    texts = [replace_random_words(base_text, n, n % 5) for n in range(160)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 480, 11)]
    texts += [
        replace_random_words(prose(n // 2, 85 + n // 2), n, n % 2 * 2)
        for n in range(60)
    ]
    texts += [
        f"{prose('boilerplate', 70)} {prose(('own', n), 5 + n % 9)}" for n in range(60)
    ]
    ids = random.Random(1).sample(range(len(texts)), len(texts))
    return list(zip(ids, texts))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb\0é \n\x0b\x1c\xa0", max_size=60), min_size=1))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = shingle_sets(Texts.of(pa.array(texts, pa.string())), 3)
    hashed_sets = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    raw_sets = [brute_force.shingles(text, 3) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1),
    st.integers(1, 10),
)
def test_dual_traversal_finds_all_similar_pairs(sets, threshold_tenths):
    pairs = {
        (a, b)
        for a, b, _ in build_signature_tree(
            sets, Fraction(threshold_tenths, 10)
        ).links()
    }
    assert pairs == set(brute_force.jaccard_pairs(sets, Fraction(threshold_tenths, 10)))


def test_signature_tree_prunes_most_full_set_comparisons():
    disjoint_sets = [range(1000 * n, 1000 * n + 100) for n in range(1, 400)]
    similar_sets = [{*range(100), 500 + n} for n in range(400)]
    with mock.patch.object(
        np, "count_nonzero", wraps=np.count_nonzero
    ) as comparison_spy:
        pairs = list(
            build_signature_tree(disjoint_sets + similar_sets).links(np.arange(799))
        )
    assert len(pairs) == comparison_spy.call_count == 399


@settings(deadline=None)
@given(
    st.integers(1, 600), st.integers(0, 130), st.integers(0, 130), st.integers(0, 10**6)
)
def test_sketch_filter_keeps_pairs_at_exact_threshold(
    n_shared, n_left_only, n_right_only, start
):
    def make_sketch_table(members, group):
        sketch = parity_sketch(splitmix64_mix(np.array(members, np.uint64)))
        return pa.table({"sketch": [sketch], "size": [len(members)], "group": [group]})

    members = range(start, start + n_left_only + n_shared + n_right_only)
    similarity = Fraction(n_shared, len(members))
    left = make_sketch_table(members[: n_left_only + n_shared], 1)
    right = make_sketch_table(members[n_left_only:], 2)
    assert (
        may_reach_threshold(left, right, similarity).all()
        and may_reach_threshold(right, left, similarity).all()
    )
    assert not may_reach_threshold(left, left, similarity).any()


def test_sketch_filter_limits_shuffled_sets_for_pages_with_shared_paragraphs(
    spark, configure
):
    def make_page(doc_id):
        paragraph_ids = random.Random(doc_id - (doc_id % 50 == 1)).sample(range(150), 8)
        return replace_random_words(
            " ".join(prose(paragraph_id, 40) for paragraph_id in paragraph_ids),
            doc_id,
            3,
        )

    def record_shuffle_count(join, residents, visits, **options):
        shuffle_counts.append(visits.count())
        return original_meet(join, residents, visits, **options)

    configure(BLOCK_BYTES_CONF_KEY, 100_000)
    original_meet = jaccard_join._SimilarityJoin._meet
    totals = []
    for n_pages in (250, 1000):
        rows, shuffle_counts = [
            (doc_id, make_page(doc_id)) for doc_id in range(n_pages)
        ], []
        with mock.patch.object(
            jaccard_join._SimilarityJoin, "_meet", record_shuffle_count
        ):
            groups = near_duplicate_groups(make_documents_df(spark, rows)).collect()
        assert row_multiset(row[:3] for row in groups) == row_multiset(
            brute_force.jaccard_components(rows)
        )
        totals.append(sum(shuffle_counts))
    # Each set has three anchors, and each anchor shuffles one set to each of its tiles.
    assert totals[0] < 3 * 250 and totals[1] < 3 * 1000


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, small_dir)
    assert_same_rows(jobs.jaccard_join(spark, small_dir), expected)


def test_handles_groups_spanning_many_tiles_and_edge_cases(spark, tiny_tasks):
    rows = make_near_duplicate_rows() + edge_case_rows()
    groups = near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert row_multiset(row[:3] for row in groups) == row_multiset(
        brute_force.jaccard_components(rows)
    )
    assert all(row.doc_id == row.component_id for row in groups if row.kept)
    assert sum(row.kept for row in groups if row.doc_id == 9007) == 1


def test_similar_pairs_returns_all_matches_between_distinct_sets(spark, tiny_tasks):
    rows = sorted(make_near_duplicate_rows())
    class_ids = {
        brute_force.shingles(text, 3): doc_id for doc_id, text in reversed(rows)
    }
    ids = list(class_ids.values())
    similarities = brute_force.jaccard_pairs(list(class_ids), Fraction(17, 20))
    members_df, pairs_df = similar_pairs(
        make_documents_df(spark, rows), n_words=3, threshold=0.85
    )
    expected_pairs = (
        (*sorted([ids[a], ids[b]]), float(similarity))
        for (a, b), similarity in similarities.items()
    )
    assert row_multiset(pairs_df, "*") == row_multiset(expected_pairs)
    expected_members = (
        (doc_id, class_ids[brute_force.shingles(text, 3)]) for doc_id, text in rows
    )
    assert row_multiset(members_df, "doc_id", "class_id") == row_multiset(
        expected_members
    )


def test_dedup_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (2, make_text("a", 100)),
        (1, make_text("A", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    docs = make_documents_df(
        spark, [*rows, (5, ""), (6, ""), (7, "two words"), (8, "TWO\twords")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4, 5, 6, 7]
    assert_columns_preserved(deduped_df, docs)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(make_documents_df(spark, []), threshold=0)
