"""Tests for scaling block size with the corpus and counting duplicate fingerprints across blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import row_multiset, make_documents_df
from ticketloom.functions.arrays import splitmix64_mix
from ticketloom.llm.blocks import (
    BLOCK_BYTES_CONF_KEY,
    MAX_BLOCK_BYTES,
    BlockStore,
    choose_block_bytes,
)
from ticketloom.llm.corpus import select_text_bytes


@pytest.mark.parametrize("n_bytes", [10**9, 10**12, 10**13, 10**14])
def test_block_size_keeps_shuffle_batch_count_well_below_word_count(n_bytes):
    n_blocks = n_bytes / choose_block_bytes(n_bytes)
    n_batches = n_blocks * n_blocks / 2
    n_words = n_bytes / 8
    assert choose_block_bytes(n_bytes) <= MAX_BLOCK_BYTES and n_batches < n_words / 10


@pytest.mark.parametrize("block_bytes", [None, 1000])
def test_duplicate_counts_are_independent_of_block_size(spark, configure, block_bytes):
    def extract_fingerprints(rows):
        return (
            splitmix64_mix(
                np.array(list(map(int, rows["text"].to_pylist())), np.uint64)
            ),
            0,
        )

    def lookup_counts(block, rows, counts):
        return pa.table(
            {"doc_id": rows["doc_id"], "n": counts.about(extract_fingerprints(rows)[0])}
        )

    if block_bytes:
        configure(BLOCK_BYTES_CONF_KEY, block_bytes)
    rows = [(n, f"{n if n % 3 else n % 40:0100}") for n in range(300)]
    blocks = BlockStore(select_text_bytes(make_documents_df(spark, rows)))
    result_df = blocks.revisit_with_census(
        extract_fingerprints, "count", lookup_counts, "doc_id long, n long"
    )
    duplicate_counts = {
        text: n for text, n in Counter(text for _, text in rows).items() if n > 1
    }
    assert blocks.n_bytes == 30_000
    assert row_multiset(result_df, "*") == row_multiset(
        (doc_id, duplicate_counts.get(text, 0)) for doc_id, text in rows
    )


def test_rejects_invalid_block_size(spark, configure):
    configure(BLOCK_BYTES_CONF_KEY, 0)
    with pytest.raises(ValueError, match="blockBytes"):
        BlockStore(select_text_bytes(make_documents_df(spark, [])))
