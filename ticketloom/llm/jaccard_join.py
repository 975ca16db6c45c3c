"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Count shingle frequencies across the corpus. Filter out documents with too few shared shingles
   to reach the threshold, and deduplicate identical sets to one representative.
2. Partition the remaining sets into tiles of bounded size, co-locating most near-duplicates. Build
   a signature tree for each tile and self-join it by dual-tree traversal.
3. Apply prefix filtering: two matching sets must share one of their rarest shingles (the prefix).
   Replicate each set's sketch (1-2 bits per shingle) to every other tile that contains one of its
   prefix shingles.
4. Replicate the full set only to tiles where its sketch passes the filter, and join it there.

When only groups are needed, pairs within a known group are skipped. One central set is first
replicated to all tiles of a near-duplicate cluster to connect them, which avoids replicating the
whole cluster.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.functions.arrays import column_to_numpy
from ticketloom.llm.blocks import BlockStore, FingerprintStats
from ticketloom.llm.corpus import (
    filter_kept_rows,
    checkpoint_and_clean_shuffle,
    salt_skewed_keys,
    select_text_bytes,
    text_hash,
)
from ticketloom.llm.shingles import shingle_sets
from ticketloom.llm.signature_tree import SignatureTree
from ticketloom.llm.sketches import may_reach_threshold, parity_sketch
from ticketloom.llm.texts import Texts, lengths_to_offsets
from ticketloom.operators.components import connected_components
from ticketloom.operators.skew import lookup

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_N_ANCHORS = 3
# Approximate number of sketches that fit in the space of one full shingle set.
_SKETCHES_PER_SET = 16
_ASSIGNMENT_COLUMNS = ["node", "size", "group", "tile"]
_EDGES_SCHEMA = "a long, b long, overlap long, union_size long"
_SHINGLE_SET_TYPE = pa.struct(
    {
        "tokens": pa.binary(),
        "sketch": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "short_prefix": pa.int32(),
        "anchors": pa.list_(pa.int64()),
        "centrality": pa.float64(),
    }
)
_PROFILES_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "set": _SHINGLE_SET_TYPE,
    }
)


class SimilarPairs(NamedTuple):
    """Similarity join result, with identical shingle sets collapsed into equivalence classes.

    ``members`` has every row's ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with
    the same set). ``pairs`` has ``class_a``, ``class_b`` and ``similarity`` for each matching pair.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    *,
    n_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Each
    connected component is labelled with its smallest ``doc_id``, and exactly one row with that id
    is kept. Null, empty and blank texts never match. Duplicate rows and rows that share an id are
    treated as separate documents. Null ids sort last, and texts are never truncated. Extra columns
    are ignored, and empty input returns no rows.
    """
    return _SimilarityJoin(docs, n_words, threshold).groups().drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    n_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return the input rows that ``near_duplicate_groups`` marks as kept, unchanged.

    Among rows with the same id and text, keep the one whose columns sort first as strings.
    """
    return filter_kept_rows(docs, _SimilarityJoin(docs, n_words, threshold).groups())


def similar_pairs(
    docs: DataFrame,
    *,
    n_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> SimilarPairs:
    """Return all matching pairs of distinct sets. See ``near_duplicate_groups`` for edge cases.

    The pair count is quadratic in the size of a near-duplicate cluster, so prefer
    ``near_duplicate_groups`` unless individual pairs are needed.
    """
    return _SimilarityJoin(docs, n_words, threshold).pairs()


class _SimilarityJoin:
    """Self-join of a corpus's candidate sets, each assigned a unique ``node`` id and a ``tile``."""

    def __init__(self, docs: DataFrame, n_words: int, threshold: float) -> None:
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        blocks = BlockStore(select_text_bytes(docs, text_hash()))
        self.tile_size = blocks.block_bytes // 16 + 1
        self.profiles = checkpoint_and_clean_shuffle(
            blocks.revisit_with_census(
                partial(_extract_shingles, n_words=n_words),
                "count",
                partial(_build_profiles, n_words=n_words, threshold=self.threshold),
                from_arrow_schema(_PROFILES_SCHEMA),
            )
        )
        digest_window = Window.partitionBy("digest").orderBy("precedence")
        precedence = F.expr(
            "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, node)"
        )
        candidates = self.profiles.where("digest IS NOT NULL").withColumn(
            "precedence", precedence
        )
        deduplicated = candidates.withColumn(
            "copy", F.row_number().over(digest_window)
        ).where("copy = 1")
        self.sets = checkpoint_and_clean_shuffle(
            deduplicated.select("node", "size", "digest", "precedence", "set.*")
        )
        self.residents = checkpoint_and_clean_shuffle(
            self._tiled(self.sets.drop("tokens", "sketch"))
        )

    def groups(self) -> DataFrame:
        singletons = self.residents.withColumn("group", F.col("node"))
        edges = checkpoint_and_clean_shuffle(
            self._meet(singletons, self._central_visits(), every_tile=True)
        )
        grouped = checkpoint_and_clean_shuffle(self._grouped(edges))
        assignments = checkpoint_and_clean_shuffle(
            _find_cross_group_assignments(grouped)
        )
        if not assignments.isEmpty():
            assignments = self._worthwhile(grouped, assignments)
            new_edges = checkpoint_and_clean_shuffle(
                self._meet(grouped, assignments, every_tile=False)
            )
            if not new_edges.isEmpty():
                grouped = self._grouped(edges.unionByName(new_edges))
        rows = self.profiles.drop("set")
        matched = lookup(
            rows.where("digest IS NOT NULL"),
            grouped.select("digest", "head"),
            ["digest"],
            ["node"],
        )
        all_rows = matched.unionByName(
            rows.where("digest IS NULL"), allowMissingColumns=True
        )
        return all_rows.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(head.doc_id, doc_id) AS component_id",
            "coalesce(head.node = node, true) AS kept",
            "text_hash",
        )

    def pairs(self) -> SimilarPairs:
        singletons = self.residents.withColumns(
            {"group": F.col("node"), "group_size": F.lit(1)}
        )
        assignments = self._worthwhile(
            singletons,
            checkpoint_and_clean_shuffle(_find_cross_group_assignments(singletons)),
        )
        edges = self._meet(
            singletons, assignments, every_tile=True, every_link=True
        ).distinct()
        for end in ("a", "b"):
            ids = self.residents.selectExpr(
                f"node AS {end}", f"precedence AS row_{end}"
            )
            edges = edges.join(ids, end)
        classes = self.residents.selectExpr("digest", "precedence.doc_id AS class_id")
        members = lookup(self.profiles.drop("set"), classes, ["digest"], ["node"])
        return SimilarPairs(
            members.selectExpr(
                "doc_id", "size AS n_shingles", "coalesce(class_id, doc_id) AS class_id"
            ),
            edges.selectExpr(
                "least(row_a, row_b).doc_id AS class_a",
                "greatest(row_a, row_b).doc_id AS class_b",
                "overlap / union_size AS similarity",
            ),
        )

    def _tiled(self, sets: DataFrame) -> DataFrame:
        """Partition sets into tiles by minimum hash, giving skewed hashes dedicated tiles."""
        n_tiles = (sets.agg(F.sum("size")).first()[0] or 0) // self.tile_size + 1
        anchored = sets.withColumn("anchor", F.col("anchors")[0])
        salted = salt_skewed_keys(
            anchored, "anchor", F.col("size"), self.tile_size, ["node"]
        )
        salted_hash = F.xxhash64("anchor", "part")
        tile = F.when(F.col("parts") > 1, salted_hash).otherwise(
            F.pmod(salted_hash, F.lit(n_tiles))
        )
        return salted.select(*sets.columns, tile.alias("tile"))

    def _central_visits(self) -> DataFrame:
        """Assign each anchor's most central set to the other tiles that contain that anchor."""
        anchored = self.residents.selectExpr(
            "explode(anchors) AS anchor",
            "tile",
            "struct(centrality, node, size, tile) AS member",
        )
        per_tile = anchored.groupBy("anchor", "tile").agg(
            F.max("member").alias("member")
        )
        central_member = F.max("member").over(Window.partitionBy("anchor"))
        remote_tiles = per_tile.withColumn("centre", central_member).where(
            "centre.tile != tile"
        )
        return remote_tiles.selectExpr(
            "centre.node", "centre.size", "centre.node AS group", "tile"
        ).distinct()

    def _worthwhile(self, tiled_sets: DataFrame, assignments: DataFrame) -> DataFrame:
        """Keep assignments whose sketch may match a set from another group in the target tile."""
        threshold = self.threshold

        def filter_by_sketch(sets: pa.Table) -> pa.Table:
            replicas, local_sets = (
                sets.filter(column_to_numpy(sets, "is_guest") == x)
                for x in (True, False)
            )
            return replicas.filter(
                may_reach_threshold(replicas, local_sets, threshold)
            ).select(_ASSIGNMENT_COLUMNS)

        partitions = self._seated(
            tiled_sets, assignments, "sketch", _SKETCHES_PER_SET * self.tile_size
        )
        return checkpoint_and_clean_shuffle(
            partitions.applyInArrow(
                filter_by_sketch,
                ", ".join(f"{name} long" for name in _ASSIGNMENT_COLUMNS),
            )
        )

    def _meet(
        self,
        tiled_sets: DataFrame,
        assignments: DataFrame,
        every_tile: bool,
        every_link: bool = False,
    ) -> DataFrame:
        """Find similarity edges among each tile's local sets and the replicas assigned to it."""
        threshold = self.threshold

        def join_tile(sets: pa.Table) -> pa.Table:
            return _find_edges_with_tree(sets, threshold, every_link)

        partitions = self._seated(
            tiled_sets, assignments, "tokens", self.tile_size, every_tile
        )
        return partitions.applyInArrow(join_tile, _EDGES_SCHEMA)

    def _seated(
        self,
        tiled_sets: DataFrame,
        assignments: DataFrame,
        payload_column: str,
        capacity: int,
        every_tile: bool = False,
    ) -> GroupedData:
        """Group local sets and replicas by tile and salt, with ``payload_column`` attached.

        Tiles with many replicas are salted, and their local sets are copied to each partition.
        """
        replicas = salt_skewed_keys(
            assignments, "tile", F.col("size"), capacity, ["node"]
        )
        partition_keys = replicas.select("tile", "part").distinct()
        local_sets = tiled_sets.join(
            partition_keys, "tile", "left" if every_tile else "inner"
        )
        placement_columns = ["node", "group", "tile", "part"]
        placements = local_sets.fillna(0, "part").selectExpr(
            *placement_columns, "false AS is_guest"
        )
        placements = placements.union(replicas.selectExpr(*placement_columns, "true"))
        payloads = self.sets.select("node", "size", payload_column).hint("merge")
        return placements.join(payloads, "node").groupBy("tile", "part")

    def _grouped(self, edges: DataFrame) -> DataFrame:
        """Add each set's connected component (``group``), ``group_size`` and ``head`` row."""
        components = connected_components(edges.select("a", "b"))
        labelled = self.residents.join(components, "node", "left")
        labelled = labelled.withColumn("group", F.coalesce("component", "node"))
        groups = labelled.groupBy("group").agg(
            F.count("*").alias("group_size"), F.min("precedence").alias("head")
        )
        return lookup(labelled, groups, ["group"], ["node"])


def _find_cross_group_assignments(tiled_sets: DataFrame) -> DataFrame:
    """Return the set-to-tile assignments needed to find all edges between groups.

    Matching sets share a shingle that is in the prefix of both and in the short prefix of one. For
    each such pair, the set from the smaller group is replicated to the other set's tile.
    """
    postings = tiled_sets.selectExpr(
        "posexplode(prefix) AS (place, token)",
        "short_prefix",
        "tile",
        "struct(group_size, group) AS standing",
        "struct(node, size, group) AS member",
    ).withColumn("is_short", F.expr("place < short_prefix"))
    posting_lists = postings.groupBy("token", "tile", "standing", "is_short")
    posting_lists = checkpoint_and_clean_shuffle(
        posting_lists.agg(F.collect_list("member").alias("members"))
    )
    token_stats = posting_lists.groupBy("token").agg(
        F.max("standing").alias("highest"),
        F.expr(
            "any(is_short) AND min(tile) < max(tile) AND min(standing) < max(standing) AS open"
        ),
    )
    candidate_tokens = token_stats.where("open").drop("open")
    posting_lists = checkpoint_and_clean_shuffle(
        lookup(
            posting_lists, candidate_tokens, ["token"], ["tile", "standing"], "inner"
        )
    )

    # Find the highest group rank a replica can match, per token, tile and short-prefix flag.
    targets = posting_lists.withColumn(
        "is_short", F.expr("explode(array(true, NOT is_short))")
    )
    targets = targets.groupBy("token", "is_short", F.col("tile").alias("host"))
    targets = targets.agg(F.max("standing").alias("host_standing"))
    probes = posting_lists.where("standing < highest")
    assignments = lookup(
        probes, targets, ["token", "is_short"], ["tile", "standing"], "inner"
    )
    assignments = assignments.where("tile != host AND standing < host_standing")
    return assignments.selectExpr("inline(members)", "host AS tile").distinct()


def _extract_shingles(rows: pa.RecordBatch, n_words: int) -> tuple[np.ndarray, int]:
    return shingle_sets(Texts.of(rows["text"]), n_words)[0], 0


def _build_profiles(
    block: int,
    rows: pa.RecordBatch,
    census: FingerprintStats,
    n_words: int,
    threshold: Fraction,
) -> pa.Table:
    """Return each row's set size, plus a digest and signature if it has enough shared shingles."""
    shingles, offsets = shingle_sets(Texts.of(rows["text"]), n_words)
    counts = census.about(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(counts > 0)[offsets])
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    digests = [None] * len(rows)
    signatures = [None] * len(rows)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = hashlib.sha256(shingles[row_slice]).digest()[:16]
        signatures[row] = _build_set_signature(
            shingles[row_slice], counts[row_slice], threshold
        )
    columns = [block + np.arange(len(rows)), rows["doc_id"], rows["text_hash"], sizes]
    return pa.table([*columns, digests, signatures], schema=_PROFILES_SCHEMA)


def _build_set_signature(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> dict:
    """Compute a set's shared shingles, sketch, prefix, anchors (smallest hashes) and centrality.

    A match requires an overlap of at least ``t`` times either set's size, and ``2t / (1 + t)``
    times the smaller set's size. In rarest-first order, the first common shingle must therefore be
    in the prefix of both sets and in the short prefix of the smaller one.
    """
    size = len(shingles)
    tokens = shingles[counts > 0]
    counts = counts[counts > 0]
    rarest_first = tokens[np.argsort(counts, kind="stable")].view(np.int64)
    return {
        "tokens": tokens.tobytes(),
        "sketch": parity_sketch(shingles),
        "prefix": rarest_first[: len(tokens) - math.ceil(threshold * size) + 1],
        "short_prefix": len(tokens)
        - math.ceil(2 * threshold / (1 + threshold) * size)
        + 1,
        "anchors": tokens[:_N_ANCHORS].view(np.int64),
        "centrality": np.log(counts).sum() / size,
    }


def _find_edges_with_tree(
    sets: pa.Table, threshold: Fraction, every_link: bool
) -> pa.Table:
    """Build a signature tree over the sets and return their similarity edges."""
    packed = Texts.of(sets["tokens"])
    sizes = column_to_numpy(sets, "size")
    hashes = packed.data.copy().view(np.uint64)
    offsets = packed.offsets // 8
    # Cluster sets by anchor and sort anchors by mean set size to keep tree node bounds tight.
    _, anchors = np.unique(hashes[offsets[:-1]], return_inverse=True)
    mean_size = np.bincount(anchors, sizes) / np.bincount(anchors)
    order = np.lexsort(
        (sizes, column_to_numpy(sets, "group"), anchors, mean_size[anchors])
    )
    nodes = column_to_numpy(sets, "node")[order]
    sizes = sizes[order]

    tree = SignatureTree(
        [hashes[offsets[i] : offsets[i + 1]] for i in order], sizes, threshold
    )
    edges = list(
        tree.links(None if every_link else column_to_numpy(sets, "group")[order])
    )
    a, b, overlap = np.array(edges, dtype=np.int64).reshape(-1, 3).T
    union_size = sizes[a] + sizes[b] - overlap
    return pa.table(
        {"a": nodes[a], "b": nodes[b], "overlap": overlap, "union_size": union_size}
    )
