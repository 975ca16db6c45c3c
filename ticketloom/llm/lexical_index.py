"""An inverted index of a corpus, stored as a Parquet table of posting lists.

The corpus is split into *segments* in read order, each with its own posting lists. Building the
index requires no shuffle, and even the most frequent term's list is bounded by the segment size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.corpus import select_text_bytes
from ticketloom.llm.texts import (
    LOWER_CASE,
    SPACE,
    Texts,
    rebatch_by_bytes,
    lengths_to_offsets,
    run_starts,
)
from ticketloom.runtime import new_checkpoint_path

SEGMENT_BYTES = 12 << 20

# Terms consist of ASCII letters, digits and any non-ASCII characters. A-Z is lowercased.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in LOWER_CASE
)

# A posting list packs segment-local document indices (``places``) and term frequencies (``counts``)
# as 32-bit integers. Each segment also has a metadata row with a null term, which holds the
# ``doc_ids`` and document lengths, ordered by document index.
_INDEX_SCHEMA = (
    "segment long, term binary, n_docs long, n_terms long, places binary, counts binary, "
    "doc_ids array<long>"
)


@dataclass(frozen=True)
class LexicalIndex:
    """The index rows, with total counts of segments, non-empty documents and term occurrences."""

    rows: DataFrame
    n_segments: int
    n_docs: int
    n_terms: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        segment_bytes: int = SEGMENT_BYTES
    ) -> "LexicalIndex":
        """Write a full-text index to ``path``, by default a new shared checkpoint subdirectory.

        Each row is a separate document, including duplicates and rows with a null ID. Null texts
        and texts without terms are neither counted nor searchable. An oversized text gets its own
        segment. Empty input produces an empty index, and extra columns are ignored.
        """
        path = path or new_checkpoint_path(docs.sparkSession, "lexical-index")
        index_df = select_text_bytes(docs).mapInArrow(
            partial(_build_segments, limit=segment_bytes), _INDEX_SCHEMA
        )
        index_df.write.option("compression", "zstd").parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load an existing index from ``path``."""
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(path)
        totals = F.count("*"), F.sum("n_docs"), F.sum("n_terms")
        return cls(
            index_df,
            *(n or 0 for n in index_df.filter("term IS NULL").agg(*totals).first())
        )

    @property
    def segments(self) -> DataFrame:
        """One row per ``segment``, with its ``doc_ids`` and the document lengths in ``counts``."""
        return self.rows.filter("term IS NULL").select("segment", "doc_ids", "counts")

    @property
    def lists(self) -> DataFrame:
        """One posting list per ``segment`` and ``term``: ``n_docs``, ``places`` and ``counts``."""
        return self.rows.filter("term IS NOT NULL").drop("doc_ids", "n_terms")


def decode_postings(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a packed ``places`` or ``counts`` column into a flat integer array, in row order."""
    return Texts.of(column).data.view("<u4").astype(np.int64)


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus each posting's term ID, document index and term frequency."""
    normalized = Texts.of(texts).translated(_TERM_TRANSLATION_TABLE)
    padded = np.insert(normalized.data, normalized.offsets, SPACE)
    is_delimiter = padded == SPACE
    starts, ends = (np.flatnonzero(np.diff(is_delimiter)) + 1).reshape(-1, 2).T
    terms = (
        Texts(padded[~is_delimiter], lengths_to_offsets(ends - starts))
        .to_arrow()
        .dictionary_encode()
    )
    doc_lengths = np.diff(
        np.searchsorted(starts, normalized.offsets + np.arange(len(normalized) + 1))
    )
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys |= np.repeat(np.arange(len(normalized)), doc_lengths)
    term_doc_keys.sort()
    group_starts = run_starts(term_doc_keys)
    term_freqs = np.diff(group_starts, append=len(term_doc_keys))
    term_doc_keys = term_doc_keys[group_starts]
    return terms.dictionary, term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF, term_freqs


def _build_segments(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        rebatch_by_bytes(batches, limit), first_segment_id
    ):
        # Sort by doc_id so that ties within a segment can be broken by document index.
        yield from _build_segment_rows(
            segment_id, batch.take(pc.sort_indices(batch["doc_id"]))
        )


def _build_segment_rows(
    segment_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    terms, term_ids, doc_indices, term_freqs = count_terms(batch["text"])
    if len(terms) == 0:
        return
    doc_lengths = np.bincount(doc_indices, term_freqs, len(batch)).astype("<u4")
    yield pa.record_batch(
        {
            "segment": [segment_id],
            "term": pa.nulls(1, pa.binary()),
            "n_docs": [np.count_nonzero(doc_lengths)],
            "n_terms": [term_freqs.sum()],
            "places": pa.nulls(1, pa.binary()),
            "counts": [doc_lengths.tobytes()],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        }
    )
    offsets = np.append(run_starts(term_ids), len(term_ids))

    def encode_postings(values: np.ndarray) -> pa.Array:
        return Texts(values.astype("<u4").view(np.uint8), 4 * offsets).to_arrow()

    yield pa.record_batch(
        {
            "segment": np.full(len(terms), segment_id),
            "term": terms,
            "n_docs": np.diff(offsets),
            "n_terms": np.add.reduceat(term_freqs, offsets[:-1]),
            "places": encode_postings(doc_indices),
            "counts": encode_postings(term_freqs),
            "doc_ids": pa.nulls(len(terms), pa.list_(pa.int64())),
        }
    )
