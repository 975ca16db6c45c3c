"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide index does not fit in memory, so the work is partitioned without missing any match:

1. Each window of ``min_bytes`` has a minimizer: the minimum hash of its shorter substrings. Equal
   windows have equal minimizers, so windows whose minimizer occurs only once can be skipped.
2. The remaining windows are shuffled as contiguous excerpts to their ``home`` partition, which is
   determined by the first occurrence of their minimizer.
3. Each partition builds a suffix array and its Burrows-Wheeler transform. Interval expansion up to
   ``min_bytes`` groups equal windows, and those outside the earliest document are duplicates.
4. Skewed partitions are salted and indexed in parts. Each part hashes its surviving windows into
   as many buckets (``contest``) as there are parts, where they are deduplicated across parts.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.arrays import (
    batch_from_bytes,
    batch_to_bytes,
    iter_groups,
    split_by_keys,
    splitmix64_mix,
    column_to_numpy,
)
from ticketloom.llm.blocks import BlockStore, FingerprintStats
from ticketloom.llm.bwt import MAX_TEXT_BYTES, lcp_array, suffix_array
from ticketloom.llm.corpus import (
    quoted_columns,
    checkpoint_and_clean_shuffle,
    salt_skewed_keys,
    select_text_bytes,
)
from ticketloom.llm.texts import (
    GOLDEN_RATIO,
    Texts,
    sliding_uint64_view,
    list_array,
    lengths_to_offsets,
    run_starts,
)

MIN_BYTES = 50

_SEGMENT_BYTES = 1 << 14
# Small partitions share an index up to this size, where index construction is fastest.
_SHARED_INDEX_BYTES = 1 << 16
_NO_DOCUMENT = np.iinfo(np.int64).max

_EXCERPTS_SCHEMA = "home long, block long, start long, doc_id long, text binary"
_SPANS_SCHEMA = "block long, starts array<long>, ends array<long>"
_INDEX_OUTPUT_SCHEMA = f"{_SPANS_SCHEMA}, contest long, entries binary"
_REMOVED_SPANS_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>"


def repeated_spans(docs: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs in a document
    with a smaller id. Spans are maximal, sorted, half-open ranges of UTF-8 byte offsets and may
    split a character. Null texts are treated as empty, and short texts are unchanged. Duplicates
    within a document, or across rows with the same id, are kept. Null ids sort last. A text larger
    than the block size gets its own block. Extra columns are ignored; empty input returns no rows.
    """
    deduped_df = _remove_repeated_spans(
        select_text_bytes(docs), min_bytes, whole_characters=False
    )
    return deduped_df.select("doc_id", "n_bytes", "spans", F.col("text").alias("kept"))


def drop_repeated_spans(docs: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the ``repeated_spans`` from ``text``, leaving the other columns unchanged.

    Spans are expanded to character boundaries. Rows whose text is removed entirely are dropped,
    while texts that were already null or empty are preserved.
    """
    aliases = [f"column{i}" for i in range(len(docs.columns))]
    text_flags = [name.lower() == "text" for name in docs.columns]
    passthrough_cols = [
        (column.isNotNull() if is_text else column).alias(name)
        for column, name, is_text in zip(quoted_columns(docs), aliases, text_flags)
    ]
    deduped_df = _remove_repeated_spans(
        select_text_bytes(docs, *passthrough_cols), min_bytes, whole_characters=True
    )

    def restore_column(name: str, is_text: bool) -> Column:
        return (
            F.when(F.col(name), F.col("text").cast("string"))
            if is_text
            else F.col(name)
        )

    filtered_df = deduped_df.filter("n_bytes = 0 OR length(text) > 0")
    return filtered_df.select(*map(restore_column, aliases, text_flags)).toDF(
        *docs.columns
    )


def _remove_repeated_spans(
    rows: DataFrame, width: int, whole_characters: bool
) -> DataFrame:
    if not 8 <= width <= _SEGMENT_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {_SEGMENT_BYTES}")
    block_store = BlockStore(rows)
    excerpts_df = checkpoint_and_clean_shuffle(
        block_store.revisit_with_census(
            partial(_extract_fingerprints, width=width),
            "home",
            partial(_extract_candidate_excerpts, width=width),
            _EXCERPTS_SCHEMA,
        )
    )
    max_partition_bytes = min(block_store.block_bytes, MAX_TEXT_BYTES // 4)
    salted_df = salt_skewed_keys(
        excerpts_df, "home", F.length("text"), max_partition_bytes, ["block", "start"]
    )
    partitioned_df = block_store.dealt(salted_df, "home", "part").sortWithinPartitions(
        "home", "part"
    )
    indexed_df = checkpoint_and_clean_shuffle(
        partitioned_df.mapInArrow(
            partial(_index_partitions, width=width), _INDEX_OUTPUT_SCHEMA
        )
    )

    buckets = (
        indexed_df.filter("contest IS NOT NULL")
        .select("contest", "entries")
        .groupBy("contest")
    )
    cross_partition_df = buckets.applyInArrow(
        lambda bucket: _find_cross_partition_duplicates(bucket, width), _SPANS_SCHEMA
    )
    spans_df = (
        indexed_df.filter("contest IS NULL")
        .select(cross_partition_df.columns)
        .union(cross_partition_df)
    )
    schema = StructType(
        rows.schema.fields + StructType.fromDDL(_REMOVED_SPANS_SCHEMA).fields
    )
    return block_store.revisit(
        spans_df, partial(_cut, whole_characters=whole_characters), schema
    )


def _minimizer_bytes(width: int) -> int:
    """Return a minimizer size long enough to be rare, yet shared by many consecutive windows."""
    return 8 << max((width // 12).bit_length() - 1, 0)


def _window_start_mask(texts: Texts, width: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``width`` bytes fits within its text."""
    tail_lengths = np.minimum(texts.lengths, width - 1)
    run_lengths = np.column_stack([texts.lengths - tail_lengths, tail_lengths]).ravel()
    return np.repeat(np.tile([True, False], len(texts)), run_lengths)


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimizer of each window, with the lowest bit set."""
    hashes = sliding_uint64_view(data) * GOLDEN_RATIO
    hashes ^= hashes >> 29
    covered_bytes = 8
    while covered_bytes < _minimizer_bytes(width):
        hashes = (
            hashes[:-covered_bytes] * (GOLDEN_RATIO + np.uint64(covered_bytes))
            + hashes[covered_bytes:]
        )
        covered_bytes *= 2
    n_compared = 1
    while covered_bytes < width:
        step = min(n_compared, width - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
        n_compared = n_compared + step
    return hashes | 1


def _minimizer_runs(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and fingerprint of each run of windows that share a minimizer."""
    is_window_start = _window_start_mask(texts, width)
    n_windows = max(len(texts.data) - width + 1, 0)
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for offset in range(0, n_windows, _SEGMENT_BYTES):
        min_hashes = _window_minimizers(
            texts.data[offset : offset + _SEGMENT_BYTES + width - 1], width
        )
        min_hashes *= is_window_start[offset : offset + len(min_hashes)]
        local_starts = run_starts(min_hashes)
        starts.append(offset + local_starts)
        minimizers.append(min_hashes[local_starts])
    boundaries = np.concatenate([*starts, [n_windows]])
    minimizers = np.concatenate(minimizers)
    valid_runs = np.flatnonzero(minimizers)
    return (
        boundaries[valid_runs],
        boundaries[valid_runs + 1],
        splitmix64_mix(minimizers[valid_runs]),
    )


def _extract_fingerprints(
    rows: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, _, fingerprints = _minimizer_runs(Texts.of(rows["text"]), width)
    return fingerprints, starts // _SEGMENT_BYTES % 256


def _extract_candidate_excerpts(
    block: int, rows: pa.RecordBatch, census: FingerprintStats, width: int
) -> pa.Table:
    """Return the excerpts of a block that may contain duplicates, keyed by ``home`` partition."""
    texts = Texts.of(rows["text"])
    starts, ends, fingerprints = _minimizer_runs(texts, width)
    partition_keys = census.about(fingerprints).astype(np.int64)
    starts = starts[partition_keys > 0]
    ends = ends[partition_keys > 0]
    partition_keys = partition_keys[partition_keys > 0]
    is_first = (partition_keys != np.roll(partition_keys, 1)) | (
        starts != np.roll(ends, 1)
    )
    is_first |= starts % _SEGMENT_BYTES == 0
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    return pa.table(
        {
            "home": partition_keys[is_first],
            "block": np.full(len(starts), block),
            "start": starts,
            "doc_id": rows["doc_id"].fill_null(_NO_DOCUMENT).take(texts.owners(starts)),
            "text": texts.excerpts(starts, ends + width - 1),
        }
    )


def _index_partitions(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans by block, plus the entries to deduplicate across salted partitions."""
    for excerpts in _coalesce_partitions(iter_groups(batches, ["home", "part"])):
        index = _SuffixIndex(excerpts, width)
        outputs = [index.repeated_spans(), index.contest_entries()]
        yield from pa.concat_tables(outputs, promote_options="default").to_batches()


def _coalesce_partitions(partitions: Iterator[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for partition in partitions:
        size = sum(chunk.total_values_length for chunk in partition["text"].chunks)
        if buffer and buffered_bytes + size > _SHARED_INDEX_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(partition)
        buffered_bytes += size
    if buffer:
        yield pa.concat_tables(buffer)


class _SuffixIndex:
    """Index of excerpt windows in suffix order, with an id for each distinct substring."""

    def __init__(self, excerpts: pa.Table, width: int) -> None:
        self.excerpts = excerpts
        self.width = width
        self.texts = Texts.of(excerpts["text"])
        suffixes = suffix_array(self.texts.data, width)
        lcp = lcp_array(self.texts.data[suffixes - 1], width)
        is_window = _window_start_mask(self.texts, width)[suffixes]
        self.windows = suffixes[is_window]
        self.strings = np.cumsum(lcp < width)[is_window]

        self.owners = np.repeat(
            np.arange(len(excerpts), dtype=np.int32), self.texts.lengths
        )
        doc_ids = self._of_excerpt("doc_id", self.windows)
        group_starts = run_starts(self.strings)
        group_sizes = np.diff(group_starts, append=len(doc_ids))
        self.is_repeat = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, group_starts), group_sizes
        )

    def repeated_spans(self) -> pa.Table:
        is_duplicate = np.zeros(len(self.texts.data), dtype=bool)
        is_duplicate[self.windows[self.is_repeat]] = True
        local_starts, local_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        block_ids, starts = self._origins(local_starts)
        return _spans_by_block(
            block_ids, starts, starts + local_ends - local_starts + self.width - 1
        )

    def contest_entries(self) -> pa.Table:
        """Bucket the surviving substrings of salted partitions, with their doc id and positions."""
        is_salted = self._of_excerpt("parts", self.windows) > 1
        candidates = np.flatnonzero(is_salted & ~self.is_repeat)
        offsets = np.append(run_starts(self.strings[candidates]), len(candidates))
        block_ids, starts = self._origins(self.windows[candidates])
        representatives = self.windows[candidates[offsets[:-1]]]
        substrings = self.texts.excerpts(representatives, representatives + self.width)
        hashes = np.fromiter(map(zlib.crc32, substrings.to_pylist()), np.int64)
        partition_keys, n_parts = (
            self._of_excerpt(name, representatives) for name in ("home", "parts")
        )
        entries = pa.record_batch(
            {
                "contest": partition_keys << 31 | hashes % n_parts,
                "string": substrings,
                "doc_id": self._of_excerpt("doc_id", representatives),
                "blocks": list_array(offsets, block_ids),
                "starts": list_array(offsets, starts),
            }
        )
        buckets = list(split_by_keys(entries.sort_by("contest"), ["contest"]))
        return pa.table(
            {
                "contest": pa.array(
                    [bucket["contest"][0] for bucket in buckets], pa.int64()
                ),
                "entries": pa.array(map(batch_to_bytes, buckets), pa.binary()),
            }
        )

    def _of_excerpt(self, column: str, positions: np.ndarray) -> np.ndarray:
        return column_to_numpy(self.excerpts, column)[self.owners[positions]]

    def _origins(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its source block id and its offset within that block."""
        relative_positions = positions - self.texts.offsets[self.owners[positions]]
        return (
            self._of_excerpt("block", positions),
            self._of_excerpt("start", positions) + relative_positions,
        )


def _find_cross_partition_duplicates(bucket: pa.Table, width: int) -> pa.Table:
    """Return the spans of substrings that another partition found in an earlier document."""
    entries = pa.concat_batches(list(map(batch_from_bytes, bucket["entries"])))
    substring_ids = entries["string"].dictionary_encode().indices.to_numpy()
    doc_ids = column_to_numpy(entries, "doc_id")
    min_doc_ids = np.full(len(entries), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, substring_ids, doc_ids)
    duplicates = entries.filter(doc_ids > min_doc_ids[substring_ids])
    block_ids, starts = (
        pc.list_flatten(duplicates[name]).to_numpy() for name in ("blocks", "starts")
    )
    return _spans_by_block(block_ids, starts, starts + width)


def _spans_by_block(
    block_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    order = np.argsort(block_ids, kind="stable")
    offsets = np.append(run_starts(block_ids[order]), len(order))
    spans = {
        "starts": list_array(offsets, starts[order]),
        "ends": list_array(offsets, ends[order]),
    }
    return pa.table({"block": block_ids[order[offsets[:-1]]], **spans})


def _cut(
    block: int, rows: pa.RecordBatch, spans: pa.Table, whole_characters: bool
) -> pa.Table:
    """Merge a block's overlapping or adjacent spans and remove them from its texts."""
    texts = Texts.of(rows["text"])
    starts, ends = (
        pc.list_flatten(spans[name]).to_numpy() for name in ("starts", "ends")
    )
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    text_indices = texts.owners(starts)
    if whole_characters:
        is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), dtype=bool)
    is_first[1:] = (starts[1:] > ends[:-1]) | (text_indices[1:] != text_indices[:-1])
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    text_indices = text_indices[is_first]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    deduped_texts = Texts(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    relative_bounds = [
        starts - texts.offsets[text_indices],
        ends - texts.offsets[text_indices],
    ]
    removed_spans = list_array(
        span_offsets, pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    )
    columns = dict(zip(rows.schema.names, rows.columns))
    return pa.table(
        columns
        | {
            "text": deduped_texts.to_arrow(),
            "n_bytes": texts.lengths,
            "spans": removed_spans,
        }
    )
