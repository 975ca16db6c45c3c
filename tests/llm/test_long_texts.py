"""Tests that texts longer than any slice, block or Arrow batch are not truncated."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import row_multiset, make_documents_df, prose
from ticketloom.llm.bpe import round_trip
from ticketloom.llm.exact_dedup import exact_duplicates
from ticketloom.llm.fingerprints import fingerprint_texts
from ticketloom.llm.jaccard_join import near_duplicate_groups
from ticketloom.llm.jobs import PACKING_TOKENIZER
from ticketloom.llm.lexical_index import LexicalIndex
from ticketloom.llm.lexical_search import search
from ticketloom.llm.substring_dedup import repeated_spans
from ticketloom.llm.texts import SLICE_BYTES
from ticketloom.llm.tokenizing import read_tokenizer

TEXT_SUFFIX = prose("ending", 40, "br")


@pytest.fixture(scope="module")
def long():
    text = prose("very long", 700_000)
    assert len(text) > SLICE_BYTES
    return text


@pytest.fixture(scope="module")
def docs(spark, long):
    return make_documents_df(spark, [(1, TEXT_SUFFIX), (2, f"{long} {TEXT_SUFFIX}")])


def test_dedup_handles_texts_differing_only_in_last_character(spark, long):
    similar_docs = make_documents_df(
        spark, [(1, f"{long} a"), (2, f"{long} b"), (3, f"{long} A")]
    )
    assert row_multiset(
        exact_duplicates(similar_docs), "doc_id", "keep_id"
    ) == row_multiset([(1, 1), (2, 2), (3, 1)])
    assert row_multiset(near_duplicate_groups(similar_docs), "component_id") == {
        (1,): 3
    }


def test_substring_dedup_removes_repeated_suffix(docs, long):
    retained_bytes = dict(
        repeated_spans(docs).select("doc_id", F.length("kept")).collect()
    )
    assert retained_bytes == {1: len(TEXT_SUFFIX.encode()), 2: len(long) + 1}


def test_search_matches_terms_at_end_of_text(docs):
    index = LexicalIndex.build(docs, segment_bytes=1 << 20)
    queries = docs.filter("doc_id = 1").withColumnRenamed("doc_id", "query_id")
    assert row_multiset(search(index, queries), "rank", "doc_id") == row_multiset(
        [(1, 1), (2, 2)]
    )


def test_fingerprint_weights_prefix_and_suffix_equally(spark, long):
    repeated_words = " end" * 100_000
    variants = make_documents_df(
        spark, [(1, long + repeated_words), (2, f"{repeated_words} {long}"), (3, long)]
    )
    fingerprints = dict(fingerprint_texts(variants).collect())
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_tokenizer_round_trip_preserves_full_text(docs):
    decoded = round_trip(docs, read_tokenizer(PACKING_TOKENIZER))
    assert row_multiset(decoded, F.md5("decoded")) == row_multiset(docs, F.md5("text"))
