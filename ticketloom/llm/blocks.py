"""Corpus storage in evenly sized blocks, with corpus-wide detection of duplicate fingerprints.

Deduplication checks whether the context of nearly every word appears elsewhere. One row per
fingerprint would be many times larger than the corpus. Instead, each block pre-aggregates its
fingerprints and shuffles them as packed arrays, so each costs only a few bytes and even a very
frequent one is sent only once per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.arrays import batch_to_bytes, splitmix64_mix, column_to_numpy
from ticketloom.llm.corpus import arrow_schema, checkpoint_and_clean_shuffle
from ticketloom.llm.texts import SLICE_BYTES, Texts, rebatch_by_bytes, run_starts
from ticketloom.runtime import compute_task_count

BLOCK_BYTES_CONF_KEY = "spark.ticketloom.blockBytes"
MAX_BLOCK_BYTES = 64 << 20

# A block's ID is its first row's ID: partition ID, block index, then bits for the row offset.
_ROW_BITS, _PLACE_BITS = 20, 18
# Each bucket holds roughly this many blocks' worth of fingerprints. Bucket IDs have 24 bits.
_BLOCKS_PER_BUCKET, _MAX_BUCKETS = 2, 1 << 24
_BLOCKS_PER_TASK = 8

# Returns the 64-bit fingerprints in a block's rows and the site (0 to 255) where each occurs.
FingerprintExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | int]]
AggregationKind = Literal["count", "home"]


@dataclass(frozen=True)
class FingerprintStats:
    """Corpus-wide aggregates for the fingerprints in one block."""

    keys: np.ndarray
    answers: np.ndarray
    n_buckets: int

    def about(self, fingerprints: np.ndarray) -> np.ndarray:
        """Look up each fingerprint's aggregate. A value of 0 means it is definitely unique."""
        keys = _compute_bucket_keys(fingerprints, self.n_buckets)
        results = np.zeros(len(keys), dtype=np.uint32)
        # Most lookups miss, so prefilter on the low bits, which is faster than a binary search.
        low_bits_mask = (1 << (8 * len(self.keys)).bit_length()) - 1
        prefilter = np.zeros(low_bits_mask + 1, dtype=bool)
        prefilter[self.keys.view(np.int64) & low_bits_mask] = True
        candidates = np.flatnonzero(prefilter[keys.view(np.int64) & low_bits_mask])
        idx = np.minimum(
            np.searchsorted(self.keys, keys[candidates]), len(self.keys) - 1
        )
        results[candidates] = np.where(
            self.keys[idx] == keys[candidates], self.answers[idx], 0
        )
        return results


def choose_block_bytes(n_bytes: int) -> int:
    """Choose a block size that keeps the packed fingerprint arrays from becoming too small.

    Every block sends an array to every bucket, and the bucket count grows with the block count.
    Scaling blocks with the square root of the corpus size keeps about a dozen entries per array.
    """
    return min(max(8 * math.isqrt(n_bytes), SLICE_BYTES), MAX_BLOCK_BYTES)


class BlockStore:
    """Rows with a binary ``text`` column, checkpointed as compressed blocks of a few megabytes.

    Blocks follow the input order, which avoids key skew. A row's ID is its block ID plus its
    offset within the block, independent of its ``doc_id``.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.n_bytes = rows.agg(F.sum(F.length("text"))).first()[0] or 0
        configured_bytes = rows.sparkSession.conf.get(BLOCK_BYTES_CONF_KEY, None)
        self.block_bytes = int(configured_bytes or choose_block_bytes(self.n_bytes))
        if not 0 < self.block_bytes <= MAX_BLOCK_BYTES:
            raise ValueError(
                f"{BLOCK_BYTES_CONF_KEY} must be positive and at most 64 MiB"
            )
        compress = partial(_compress_blocks, limit=self.block_bytes)
        self._blocks = checkpoint_and_clean_shuffle(
            rows.mapInArrow(compress, "block long, content binary")
        )

    def dealt(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition roughly corpus-sized ``rows`` by ``keys``, at a few blocks per partition."""
        size_bounds = self.block_bytes // 4 + 1, _BLOCKS_PER_TASK * self.block_bytes
        return rows.repartition(
            compute_task_count(rows.sparkSession, self.n_bytes, *size_bounds), *keys
        )

    def revisit(
        self,
        side_input: DataFrame,
        process_block: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``process_block(block_id, rows, side_rows)`` for every block.

        ``side_input`` is cogrouped with the blocks on its ``block`` column.
        """
        output_schema = arrow_schema(schema)

        def process_cogroup(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            rows = _decompress_block(block["content"][0])
            return process_block(block["block"][0].as_py(), rows, side_rows).cast(
                output_schema
            )

        blocks, side_input = (
            self.dealt(df, "block").groupBy("block")
            for df in (self._blocks, side_input)
        )
        return blocks.cogroup(side_input).applyInArrow(process_cogroup, schema)

    def revisit_with_census(
        self,
        extractor: FingerprintExtractor,
        aggregation: AggregationKind,
        process_block: Callable[[int, pa.RecordBatch, FingerprintStats], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Aggregate fingerprints, then call ``process_block(block_id, rows, stats)`` per block.

        For each duplicate fingerprint from ``extractor``, the stats hold either its ``count``
        (capped at 255 per block) or its ``home``, a hash of the first block and site where it
        occurs. Fingerprints are truncated for the shuffle, so false positives are possible but
        false negatives are not. Equal fingerprints always get the same result.
        """
        n_buckets = min(
            self.n_bytes // (_BLOCKS_PER_BUCKET * self.block_bytes) + 1, _MAX_BUCKETS
        )

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(
                    batch["block"].to_pylist(), batch["content"]
                ):
                    yield _aggregate_block(
                        block_id, *extractor(_decompress_block(content)), n_buckets
                    )

        def merge_partials(partials: pa.Table) -> pa.Table:
            return _aggregate_bucket(partials, aggregation)

        def process_with_stats(
            block_id: int, rows: pa.RecordBatch, aggregates: pa.Table
        ) -> pa.Table:
            return process_block(
                block_id, rows, _build_fingerprint_stats(aggregates, n_buckets)
            )

        key_schema = "bucket long, block long, tags binary"
        partials = self._blocks.mapInArrow(
            pre_aggregate, f"{key_schema}, counts binary, sites binary"
        )
        buckets = self.dealt(partials, "bucket").groupBy("bucket")
        aggregates = buckets.applyInArrow(
            merge_partials, f"{key_schema}, answers binary"
        )
        return self.revisit(aggregates, process_with_stats, schema)


def _compress_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    compressor = zstandard.ZstdCompressor(level=3)
    for block_idx, rows in enumerate(rebatch_by_bytes(batches, limit)):
        yield pa.record_batch(
            {
                "block": [((partition_id << _PLACE_BITS) + block_idx) << _ROW_BITS],
                "content": [compressor.compress(batch_to_bytes(rows))],
            }
        )


def _decompress_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(content.as_py())).read_next_batch()


def _compute_bucket_keys(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack a bucket ID derived from each fingerprint's high 32 bits with its tag (low 32 bits)."""
    return (
        (fingerprints >> 32) * np.uint64(n_buckets)
    ) >> 32 << 32 | fingerprints & 0xFFFFFFFF


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def _aggregate_block(
    block_id: int, fingerprints: np.ndarray, sites: np.ndarray | int, n_buckets: int
) -> pa.RecordBatch:
    """Return a block's distinct fingerprints, counts and first sites, with one row per bucket."""
    entries = np.sort(
        _compute_bucket_keys(fingerprints, n_buckets) << 8
        | np.asarray(sites, dtype=np.uint64)
    )
    group_starts = run_starts(entries >> 8)
    counts = np.diff(group_starts, append=len(entries))
    entries = entries[group_starts]
    offsets = np.append(run_starts(entries >> 40), len(entries))
    return pa.record_batch(
        {
            "bucket": (entries[offsets[:-1]] >> 40).astype(np.int64),
            "block": np.full(len(offsets) - 1, block_id),
            "tags": _to_binary_array((entries >> 8).astype("<u4"), offsets),
            "counts": _to_binary_array(
                np.minimum(counts, 255).astype(np.uint8), offsets
            ),
            "sites": _to_binary_array(entries.astype(np.uint8), offsets),
        }
    )


def _aggregate_bucket(partials: pa.Table, aggregation: AggregationKind) -> pa.Table:
    """Merge a bucket's partial aggregates and return each block's duplicate fingerprints."""
    partials = partials.sort_by("block")
    tags = Texts.of(partials["tags"]).data.view("<u4")
    counts = Texts.of(partials["counts"])
    sorted_keys = np.sort(
        tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    )
    order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    group_starts = run_starts(sorted_keys >> 32)
    totals = np.add.reduceat(counts.data[order], group_starts, dtype=np.int64)
    if aggregation == "count":
        aggregates = np.minimum(totals, 0xFFFFFFFF)
    else:
        block_ids = np.repeat(column_to_numpy(partials, "block"), counts.lengths)
        first_locations = (block_ids + Texts.of(partials["sites"]).data)[
            order[group_starts]
        ]
        aggregates = splitmix64_mix(first_locations.view(np.uint64)) | 1
    results = np.empty(len(tags), dtype="<u4")
    aggregates = np.where(totals > 1, aggregates.astype(np.uint32), 0)
    results[order] = np.repeat(aggregates, np.diff(group_starts, append=len(tags)))
    duplicate_idx = np.flatnonzero(results)
    offsets = np.searchsorted(duplicate_idx, counts.offsets)
    columns = {"tags": tags[duplicate_idx], "answers": results[duplicate_idx]}
    packed = {
        name: _to_binary_array(values, offsets) for name, values in columns.items()
    }
    output = pa.table(
        {"bucket": partials["bucket"], "block": partials["block"], **packed}
    )
    return output.filter(np.diff(offsets) > 0)


def _build_fingerprint_stats(aggregates: pa.Table, n_buckets: int) -> FingerprintStats:
    aggregates = aggregates.sort_by("bucket")
    tags = Texts.of(aggregates["tags"])
    buckets = np.repeat(
        column_to_numpy(aggregates, "bucket"), tags.lengths // 4
    ).astype(np.uint64)
    results = Texts.of(aggregates["answers"]).data.view("<u4")
    return FingerprintStats(buckets << 32 | tags.data.view("<u4"), results, n_buckets)
