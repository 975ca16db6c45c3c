"""Tests that sequence packing preserves all tokens, leaves no gaps and uses few sequences."""

import math
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import row_multiset, make_documents_df, edge_case_rows
from tests.llm.test_bpe import make_fuzz_rows
from ticketloom.llm import jobs
from ticketloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from ticketloom.llm.packing import assemble_sequences, pack, pack_with_ids, token_pieces
from ticketloom.llm.tokenizing import read_tokenizer
from ticketloom.runtime import create_local_dataframe


def expected_pieces(rows, capacity, end_id):
    """Yield ``(doc_id, piece, start, packed ids)`` by slicing the reference tokenizer's output."""
    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, ids[start:end].tobytes()


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert initial_bins.max() == 2
    assert np.bincount(
        improve_by_swaps(lengths, initial_bins, 10), lengths
    ).tolist() == [10, 10]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40).map(np.array))
def test_swap_search_stops_at_lower_bound_or_local_optimum(lengths):
    bins = improve_by_swaps(lengths, np.arange(len(lengths)), 30)
    bin_contents = [lengths[bins == bin_id] for bin_id in range(bins.max() + 1)]
    assert all(0 < items.sum() <= 30 for items in bin_contents)
    if len(bin_contents) > math.ceil(lengths.sum() / 30):
        for target, source in permutations(
            [items for items in bin_contents if items.sum() < 30], 2
        ):
            swap_sizes = [
                sum(items)
                for count in range(3)
                for items in combinations(target, count)
            ]
            load_deltas = np.subtract.outer(source, swap_sizes)
            target_loads = target.sum() + load_deltas
            source_loads = source.sum() - load_deltas
            is_better = (
                target_loads**2 + source_loads**2
                > target.sum() ** 2 + source.sum() ** 2
            )
            assert not (is_better & (target_loads <= 30) & (source_loads <= 30)).any()


def test_job_fills_sequences_without_gaps(sample):
    docs = pq.read_table(f"{sample.data_dir}/documents.parquet").to_pydict()
    layout = sample[jobs.best_fit_packing].sort_values(["sequence_id", "offset"])
    expected = expected_pieces(zip(docs["doc_id"], docs["text"]), 2048, 0)
    assert row_multiset(
        layout[["doc_id", "piece", "start", "length", "ids_crc32"]].values
    ) == row_multiset(
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in expected
    )
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - layout.length == layout.offset
    ).all() and end_offsets.max() == 2048
    assert layout.sequence_id.nunique() <= math.ceil(layout.length.sum() / 2048) + 1


def test_packing_across_search_groups_preserves_edge_case_tokens(spark):
    rows = make_fuzz_rows() + edge_case_rows() + [(5, "the same row")] * 200
    tokenizer = read_tokenizer(jobs.PACKING_TOKENIZER)
    pieces = token_pieces(
        make_documents_df(spark, rows), tokenizer, end_id=50256, capacity=64
    )
    sequences = assemble_sequences(
        pack(pieces, capacity=64, pieces_per_search=2000)
    ).collect()
    piece_counts = defaultdict(int)
    for sequence in sequences:
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 64
        for offset, length, doc_id, piece in sequence.pieces:
            piece_counts[
                doc_id, piece, bytes(sequence.ids[4 * offset : 4 * (offset + length)])
            ] += 1
    assert piece_counts == row_multiset(
        (doc, piece, ids) for doc, piece, _, ids in expected_pieces(rows, 64, 50256)
    )


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "length int, search string, position string, offset string"
    packed = pack(
        create_local_dataframe(
            spark, [(3, "a", "b", "old"), (4, "c", None, "old")], schema
        )
    )
    assert row_multiset(packed, "*") == row_multiset(
        [(3, "a", "b", 0, 0), (4, "c", None, 0, 3)]
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_local_dataframe(spark, [(None,), (0,), (5,), (2049,)], "length int")
        )


def test_handles_empty_input(spark):
    pieces = jobs.checked_pieces(make_documents_df(spark, []))
    assert pack(pieces).collect() == pack_with_ids(pieces).collect() == []
