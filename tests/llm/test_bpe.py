"""Tests that the backtracking BPE encoder and offset-table decoder match the tokenizers library."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.support import row_multiset, make_documents_df, edge_case_rows
from ticketloom.llm import jobs
from ticketloom.llm.backtracking import BacktrackingEncoder
from ticketloom.llm.bpe import decode_ids, encode_texts
from ticketloom.llm.tokenizing import is_wordwise, read_tokenizer
from ticketloom.runtime import create_local_dataframe

# Fragments that exercise word boundaries: whitespace variants, marks, case and special tokens.
EDGE_CASE_FRAGMENTS = (
    *"  \n\n\t\r\x0b\x1c\x85\xa0   　​﻿\0",
    *"aeZ'..,?<|>1½éÉ×÷ЖΣİßÿ́Å中😀—",
    *("'s", "'LL", "the", "ing", "ΟΔΟΣ", "<|endoftext|>", "<|startoftext|>", "</w>"),
)


def make_fuzz_rows(n_rows=2000):
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25))))
        for n in range(n_rows)
    ]


@settings(deadline=None, max_examples=200)
@given(st.randoms(use_true_random=True), st.sampled_from(["", "</w>"]))
def test_backtracking_encoder_matches_library_for_random_merges(rng, word_suffix):
    tokens = list(dict.fromkeys([*"ab", f"a{word_suffix}", f"b{word_suffix}"]))
    merges = []
    for _ in range(25):
        left = rng.choice([t for t in tokens if "<" not in t])
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 11:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    reference = Tokenizer(BPE(vocabulary, merges, end_of_word_suffix=word_suffix))
    encoder = BacktrackingEncoder(vocabulary, merges, word_suffix)
    for length in range(1, 40):
        word = "".join(rng.choices("aab", k=length))
        assert encoder.encode(word) == reference.encode(word).ids


@pytest.mark.parametrize(
    "file, prefix_space",
    [
        (jobs.WORD_TOKENIZER, False),
        (jobs.PACKING_TOKENIZER, False),
        (jobs.PACKING_TOKENIZER, True),
    ],
)
def test_round_trip_matches_library_on_fuzzed_and_edge_case_texts(
    spark, file, prefix_space
):
    config = json.loads(read_tokenizer(file))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    rows = make_fuzz_rows() + edge_case_rows()
    assert is_wordwise(config) != prefix_space
    reference = Tokenizer.from_str(tokenizer_json)
    encoded = [
        (n, reference.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    actual = decode_ids(
        encode_texts(make_documents_df(spark, rows, 1), tokenizer_json), tokenizer_json
    ).collect()
    assert row_multiset(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == row_multiset(
        (doc_id, tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer_json = read_tokenizer(jobs.PACKING_TOKENIZER)
    partial_char_id = Tokenizer.from_str(tokenizer_json).encode("😀").ids[0]
    rows = [
        ([0, None, -1, 10**6, partial_char_id], "stale"),
        (None, "stale"),
        ([], None),
    ]
    decoded_df = decode_ids(
        create_local_dataframe(spark, rows, "ids array<int>, decoded string"),
        tokenizer_json,
    )
    assert row_multiset(decoded_df, "decoded") == {("!�",): 1, ("",): 2}


def test_job_reports_token_counts_and_digests(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "Hello, World"), (2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.bpe_round_trip(spark, str(tmp_path))
    expected_df = spark.sql(
        "VALUES (1, 3, sha2('3306 267 1002', 256), sha2('hello</w> ,</w> world</w>', 256)), "
        "(2, 0, sha2('', 256), sha2('', 256))"
    )
    assert row_multiset(report_df, "*") == row_multiset(expected_df, "*")


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    tokenizer_json = read_tokenizer(jobs.WORD_TOKENIZER)
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), tokenizer_json), tokenizer_json
        ).collect()
        == []
    )
    config = json.loads(tokenizer_json)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(make_documents_df(spark, []), json.dumps(config))
