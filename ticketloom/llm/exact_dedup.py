"""Sort-based exact text deduplication.

Normalised texts are range-partitioned on sampled boundaries and sorted so that duplicates are
adjacent. Each text is then compared in full with the previous one, so hash collisions cannot cause
false matches.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.corpus import (
    filter_kept_rows,
    checkpoint_and_clean_shuffle,
    select_text_bytes,
    text_hash,
)
from ticketloom.llm.texts import (
    MIN_ROW_BYTES,
    LOWER_CASE,
    SLICE_BYTES,
    Texts,
    rebatch_by_bytes,
)
from ticketloom.runtime import broadcast_if_small, materialize, get_max_group_rows

KeepStrategy = Literal["smallest", "largest"]

_KEEP_SORT_ORDER = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
_SPLITTER_BYTES = 16
_RUNS_SCHEMA = (
    "doc_id long, text_hash long, keep_id long, group_size long, kept boolean, "
    "text_sha256 string, edge long, edge_text binary"
)


def exact_duplicates(
    docs: DataFrame, *, fold_case: bool = True, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are compared byte for byte, after lowercasing A-Z if ``fold_case`` is set.
    Null text is treated as empty. Exactly one row per group is kept: the one with the smallest or
    largest id, with null ids sorting last in both cases. Identical rows all count towards the group
    size, but at most one is kept. The digest is computed on the normalised text. Extra columns are
    ignored, and empty input returns no rows.
    """
    return _mark_duplicates(docs, fold_case, keep).drop("text_hash")


def drop_exact_duplicates(
    docs: DataFrame, *, fold_case: bool = True, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows kept by ``exact_duplicates``, with all columns unchanged.

    Ties on id and text are broken by the string representation of the row's columns.
    """
    return filter_kept_rows(docs, _mark_duplicates(docs, fold_case, keep))


def _mark_duplicates(docs: DataFrame, fold_case: bool, keep: KeepStrategy) -> DataFrame:
    if keep not in _KEEP_SORT_ORDER:
        raise ValueError(f"keep must be one of {list(_KEEP_SORT_ORDER)}, not {keep!r}")
    keep_order = [_KEEP_SORT_ORDER[keep]("doc_id"), "text_hash"]
    texts = select_text_bytes(docs, text_hash())
    if fold_case:
        texts = texts.mapInArrow(_fold_case, texts.schema)

    # Partition on a prefix, then a checksum, to keep range boundaries small for any text length.
    # The last two keys let a very large duplicate group span several partitions.
    keyed = texts.withColumns(
        {
            "leading": F.substring("text", 1, _SPLITTER_BYTES),
            "checksum": F.xxhash64("text"),
            "origin": F.spark_partition_id(),
        }
    )
    partitioned = keyed.repartitionByRange("leading", "checksum", "doc_id", "origin")
    ordered = partitioned.sortWithinPartitions(
        "leading", "checksum", "text", *keep_order
    )
    numbered = ordered.withColumn("position", F.monotonically_increasing_id())
    find_runs = partial(
        _find_duplicate_runs, stretch_rows=get_max_group_rows(docs.sparkSession)
    )
    runs = checkpoint_and_clean_shuffle(
        numbered.drop("leading", "origin").mapInArrow(find_runs, _RUNS_SCHEMA)
    )

    # Only runs at a chunk boundary can continue in another chunk, so few runs need merging.
    text_window = Window.partitionBy("edge_text")
    keep_window = text_window.orderBy(*keep_order, "edge")
    group_stats = F.struct(
        F.first("doc_id").over(keep_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
        (F.row_number().over(keep_window) == 1).alias("kept"),
    )
    boundary_runs = runs.filter("edge_text IS NOT NULL")
    boundary_stats = materialize(
        boundary_runs.select("edge", group_stats.alias("whole"))
    )
    boundary_rows = runs.filter("edge IS NOT NULL").join(
        broadcast_if_small(boundary_stats, boundary_stats.count()), "edge"
    )
    return boundary_rows.unionByName(
        runs.filter("edge IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "coalesce(whole.keep_id, keep_id) AS keep_id",
        "coalesce(whole.group_size, group_size) AS group_size",
        "kept AND coalesce(whole.kept, true) AS kept",
        "text_sha256",
        "text_hash",
    )


def _fold_case(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        lowercased = Texts.of(batch["text"]).translated(LOWER_CASE).to_arrow()
        yield batch.set_column(batch.schema.get_field_index("text"), "text", lowercased)


def _find_duplicate_runs(
    batches: Iterator[pa.RecordBatch], stretch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Find runs of equal texts in a sorted partition of any size, one chunk at a time."""
    slices = rebatch_by_bytes(batches, min(SLICE_BYTES, stretch_rows * MIN_ROW_BYTES))
    for first_slice in slices:
        yield _process_next_chunk(chain([first_slice], slices), stretch_rows)


def _process_next_chunk(
    slices: Iterator[pa.RecordBatch], n_rows: int
) -> pa.RecordBatch:
    """Consume slices until ``n_rows`` is reached and return their duplicate runs.

    Texts are streamed; only ids, digests and boundary texts are buffered.
    """
    id_batches, run_start_masks, digests = [], [], []
    lower_boundary, upper_boundary = {}, {}
    previous_text = first_checksum = last_checksum = None
    for batch in slices:
        texts = batch["text"]
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(texts[0].as_py() != previous_text, differs)
        start_rows = batch.filter(is_run_start)
        for text, checksum in zip(
            start_rows["text"].to_pylist(), start_rows["checksum"].to_pylist()
        ):
            if first_checksum is None:
                first_checksum = checksum
            if checksum != last_checksum:
                upper_boundary, last_checksum = {}, checksum
            (lower_boundary if checksum == first_checksum else upper_boundary)[
                len(digests)
            ] = text
            digests.append(hashlib.sha256(text).hexdigest())
        previous_text = texts[-1].as_py()
        run_start_masks.append(is_run_start)
        # take() copies the ids, so the source batch and its texts can be freed.
        id_batches.append(
            batch.drop_columns(["text", "checksum"]).take(np.arange(len(batch)))
        )
        n_rows -= len(batch)
        if n_rows <= 0:
            break
    ids = pa.concat_batches(id_batches)
    return _build_runs_batch(
        ids, np.concatenate(run_start_masks), digests, lower_boundary | upper_boundary
    )


def _build_runs_batch(
    ids: pa.RecordBatch,
    is_run_start: np.ndarray,
    digests: list[str],
    boundary_runs: dict[int, bytes],
) -> pa.RecordBatch:
    run_starts = np.flatnonzero(is_run_start)
    run_idx = np.cumsum(is_run_start) - 1
    boundary_idx = np.searchsorted(list(boundary_runs), run_idx)
    is_interior = ~np.isin(run_idx, list(boundary_runs))
    boundary_texts = pa.array(boundary_runs.values(), pa.binary())
    return pa.record_batch(
        {
            "doc_id": ids["doc_id"],
            "text_hash": ids["text_hash"],
            "keep_id": ids["doc_id"].take(run_starts[run_idx]),
            "group_size": np.diff(run_starts, append=len(run_idx))[run_idx],
            "kept": is_run_start,
            "text_sha256": pa.array(digests).take(run_idx),
            "edge": ids["position"].take(
                pa.array(run_starts[run_idx], mask=is_interior)
            ),
            "edge_text": boundary_texts.take(
                pa.array(boundary_idx, mask=is_interior | ~is_run_start)
            ),
        }
    )
