"""Exact top-k search of a corpus for a table of queries, using integer BM25 scores.

Query terms are joined to the index, so only matching posting lists are shuffled. Each task takes
one segment's lists for one block of queries and finds each query's top documents using range
maxima. A few pilot segments are searched first; their k-th best score is a threshold that lets the
remaining segments prune most of their intervals.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.arrays import column_to_numpy
from ticketloom.llm.corpus import select_text_bytes
from ticketloom.llm.lexical_index import LexicalIndex, count_terms, decode_postings
from ticketloom.llm.range_maxima import ImpactLists
from ticketloom.llm.texts import rebatch_by_bytes, run_starts
from ticketloom.operators.skew import lookup
from ticketloom.runtime import materialize, get_max_group_rows, compute_task_count

N_RESULTS = 20

# About one in N segments is searched in the pilot pass, if the index has at least N segments.
_PILOT_SAMPLE_STRIDE = 16
_SEGMENTS_PER_TASK = 2
_HITS_SCHEMA = "query_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 (Robertson and Zaragoza, 2009) with k1 in tenths and b in percent.

    Each term contributes ``weight`` times ``impact``. Both are integers, so scores are independent
    of summation order and score bounds have no rounding error.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent be from 0 to 100"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, doc_lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, in percent."""
        b = self.b_percent
        return np.array(
            [
                100 - b + b * length * n_docs // n_terms
                for length in doc_lengths.tolist()
            ]
        )

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = N_RESULTS,
    scoring: Bm25 = Bm25(),
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` has an integer ``query_id`` and a ``text`` of any length, in which every occurrence
    of a term counts. Only positive scores are returned, so a null or empty text, empty input or an
    empty index produces no rows. Ties are broken by ascending ``doc_id``, nulls last. Rows with the
    same ``query_id``, including null, are deduplicated and combined into one query. Extra columns
    are ignored. The ``scored`` accumulator counts the documents that had to be fully scored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    terms = _weight_query_terms(index, queries, scoring)
    run_search = partial(_search_segments, index, k=k, scoring=scoring, scored=scored)
    unbounded_terms = terms.withColumn("least_score", F.lit(1).cast("long"))
    if index.n_segments < _PILOT_SAMPLE_STRIDE:
        return _rank_hits(run_search(F.lit(True), index.n_segments, unbounded_terms), k)

    is_pilot = F.pmod(F.xxhash64("segment"), F.lit(_PILOT_SAMPLE_STRIDE)) == 0
    pilot_hits_df = materialize(
        _rank_hits(
            run_search(
                is_pilot, index.n_segments // _PILOT_SAMPLE_STRIDE, unbounded_terms
            ),
            k,
        )
    )
    thresholds_df = pilot_hits_df.filter(F.col("rank") == k).selectExpr(
        "query_id", "score AS least_score"
    )
    bounded_terms = terms.join(thresholds_df, "query_id", "left").fillna(
        1, "least_score"
    )
    return _rank_hits(
        run_search(~is_pilot, index.n_segments, bounded_terms).unionByName(
            pilot_hits_df.drop("rank")
        ),
        k,
    )


def _weight_query_terms(
    index: LexicalIndex, queries: DataFrame, scoring: Bm25
) -> DataFrame:
    """Return ``query_id``, ``term`` and ``weight`` for the terms that can contribute to a score."""

    def tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            terms, term_ids, query_indices, term_freqs = count_terms(batch["text"])
            columns = [
                batch["doc_id"].take(query_indices),
                terms.take(term_ids),
                term_freqs,
            ]
            yield pa.record_batch(columns, ["query_id", "term", "repeats"])

    texts_df = select_text_bytes(
        queries.select(F.col("query_id").alias("doc_id"), "text")
    ).distinct()
    query_terms_df = materialize(
        texts_df.mapInArrow(
            tokenize_queries, "query_id long, term binary, repeats long"
        )
    )
    doc_freqs_df = index.lists.select("segment", "term", "n_docs")
    doc_freqs_df = lookup(
        doc_freqs_df,
        query_terms_df.select("term").distinct(),
        ["term"],
        ["segment"],
        "inner",
    )
    idf_df = doc_freqs_df.groupBy("term").agg(
        scoring.weight(F.sum("n_docs"), index.n_docs).alias("idf")
    )
    weighted_df = lookup(
        query_terms_df, idf_df.filter("idf > 0"), ["term"], ["query_id"], "inner"
    )
    weight = F.sum(F.col("idf") * F.col("repeats")).alias("weight")
    return materialize(weighted_df.groupBy("query_id", "term").agg(weight))


def _search_segments(
    index: LexicalIndex,
    is_searched: Column,
    n_segments: int,
    terms: DataFrame,
    k: int,
    scoring: Bm25,
    scored: Accumulator | None,
) -> DataFrame:
    """Return each query's top ``k`` documents in each of approximately ``n_segments`` segments."""
    spark = terms.sparkSession
    n_docs = index.n_docs
    n_terms = index.n_terms
    n_query_terms = terms.count()
    n_blocks = max(math.ceil(n_query_terms / get_max_group_rows(spark)), 1)
    block = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).alias("block")
    term_queries = F.collect_list(F.struct("query_id", "weight", "least_score")).alias(
        "askers"
    )
    queries_by_term_df = terms.groupBy("term", block).agg(term_queries)
    postings_df = lookup(
        index.lists.filter(is_searched),
        queries_by_term_df,
        ["term"],
        ["segment"],
        "inner",
        n_query_terms,
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    segments_df = index.segments.filter(is_searched).withColumn("block", all_blocks)

    def search_segment(group: pa.Table) -> pa.Table:
        metadata = group.filter(group["doc_ids"].is_valid())
        length_factors = scoring.length_factors(
            decode_postings(metadata["counts"]), n_docs, n_terms
        )
        hits = _top_k_documents(
            group.filter(group["doc_ids"].is_null()), length_factors, k, scoring, scored
        )
        return hits.set_column(
            1, "doc_id", metadata["doc_ids"][0].values.take(hits["place"])
        )

    n_partitions = compute_task_count(
        spark, n_segments * n_blocks, 1, _SEGMENTS_PER_TASK
    )
    combined_df = postings_df.drop("term").unionByName(
        segments_df, allowMissingColumns=True
    )
    grouped = combined_df.repartition(n_partitions, "segment", "block").groupBy(
        "segment", "block"
    )
    return grouped.applyInArrow(search_segment, _HITS_SCHEMA)


def _top_k_documents(
    posting_lists: pa.Table,
    length_factors: np.ndarray,
    k: int,
    scoring: Bm25,
    scored: Accumulator | None,
) -> pa.Table:
    """Return ``query_id``, ``place`` and ``score`` for each query's top ``k`` hits in a segment."""
    output_cols = ["query_id", "place", "score"]
    if len(posting_lists) == 0:
        return pa.table([np.empty(0, np.int64)] * 3, output_cols)
    doc_indices = decode_postings(posting_lists["places"])
    impacts = scoring.impacts(
        decode_postings(posting_lists["counts"]), length_factors[doc_indices]
    )
    impact_lists = ImpactLists(
        column_to_numpy(posting_lists, "n_docs"),
        doc_indices,
        impacts,
        len(length_factors),
    )

    term_queries = posting_lists["askers"].combine_chunks()
    query_terms = pa.Table.from_struct_array(term_queries.flatten())
    query_terms = query_terms.append_column(
        "list", term_queries.value_parent_indices()
    ).sort_by("query_id")
    query_indices = (
        query_terms["query_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    list_indices, weights, min_scores = (
        column_to_numpy(query_terms, name) for name in ("list", "weight", "least_score")
    )
    hits = []
    for start, end in pairwise([*run_starts(query_indices), len(query_indices)]):
        top_docs, scores = impact_lists.best(
            list_indices[start:end], weights[start:end], k, min_scores[start]
        )
        hits.append((np.full(len(top_docs), start), top_docs, scores))
    if scored is not None:
        scored.add(impact_lists.n_scored)
    row_indices, top_docs, scores = map(np.concatenate, zip(*hits))
    return pa.table(
        [query_terms["query_id"].take(row_indices), top_docs, scores], output_cols
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "doc_id", "score").filter(F.col("rank") <= k)
