"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.arrays import column_to_numpy
from ticketloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from ticketloom.llm.corpus import (
    arrow_schema,
    quoted_columns,
    checkpoint_and_clean_shuffle,
    select_text_bytes,
)
from ticketloom.llm.texts import (
    Texts,
    rebatch_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from ticketloom.llm.tokenizing import ID_TYPE, build_encoder

SEQUENCE_TOKENS = 2048


def token_pieces(
    docs: DataFrame, tokenizer: str, *, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer`` is the JSON returned by ``read_tokenizer``. ``end_id`` is appended to every
    document, so a null or empty text yields only that id. A document is split only if it exceeds
    ``capacity``, and the remainder becomes its first piece. ``ids`` are little-endian unsigned
    32-bit integers. Rows with a null or duplicate id are processed normally. Extra columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in rebatch_by_bytes(batches):
            encode = encode or build_encoder(tokenizer_broadcast.value)
            ids, offsets = encode(Texts.of(batch["text"]))
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_text_bytes(docs).mapInArrow(tokenize_and_split, schema)


def pack(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_search: int = 16_384,
) -> DataFrame:
    """Bin-pack rows contiguously into sequences, adding ``sequence_id`` and ``offset`` columns.

    A ``length`` that is null or outside 1 to ``capacity`` raises ``ValueError``. Input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Rows are
    hashed by position into search groups of about ``pieces_per_search``, so each group has a
    similar length distribution even when many rows are identical. Each group leaves about one
    sequence partially filled. The result is deterministic for the same input files.
    """
    if capacity < 1 or pieces_per_search < 1:
        raise ValueError("capacity and pieces_per_search must be positive")
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    checkpointed = checkpoint_and_clean_shuffle(
        pieces.select(F.struct(*quoted_columns(pieces)).alias("piece"), length)
    )
    n_pieces, n_valid = checkpointed.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    schema = (
        StructType([checkpointed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    output_arrow_schema = arrow_schema(schema)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        lengths = column_to_numpy(group, "length")
        bins = improve_by_swaps(
            lengths, best_fit_decreasing(lengths, capacity), capacity
        )
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        offsets = lengths_to_offsets(lengths[order])[:-1]
        return pa.table(
            {
                "piece": group["piece"].take(order),
                "sequence_id": group["search"][0].as_py() << 32 | bins,
                "offset": offsets - offsets[run_starts(bins)][bins],
            }
        ).cast(output_arrow_schema)

    # The checkpoint keeps row positions stable across task retries.
    indexed = checkpointed.withColumn("position", F.monotonically_increasing_id())
    n_searches = n_pieces // pieces_per_search + 1
    bucketed = indexed.withColumn(
        "search", F.pmod(F.xxhash64("position"), F.lit(n_searches))
    )
    grouped = bucketed.repartition(4 * n_searches, "search").groupBy("search")
    return grouped.applyInArrow(pack_group, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def pack_with_ids(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the output of ``token_pieces`` using only the lengths, then join the token ids back."""
    indexed = checkpoint_and_clean_shuffle(pieces).withColumn(
        "position", F.monotonically_increasing_id()
    )
    layout = pack(indexed.select("position", "length"), capacity=capacity).drop(
        "length"
    )
    return indexed.join(layout, "position").drop("position")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``token_pieces`` into one row per sequence, with ``ids`` and ``pieces``.

    ``pieces`` records the document boundaries needed to build attention masks.
    """
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), counts)
    piece_indices = concat_ranges(0 * counts, counts)
    ends = sizes[doc_indices] - (counts[doc_indices] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": Texts(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
            ).to_arrow(),
        }
    )
