"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.errors import NotConvergedError
from ticketloom.functions.arrays import column_to_numpy
from ticketloom.operators.skew import lookup
from ticketloom.runtime import materialize, get_max_group_rows


def connected_components(edges: DataFrame, max_contractions: int = 100) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the minimum node ID in its ``component``.

    While the graph is too large for one task, every node is contracted into the neighbour with the
    lowest hash, which shrinks the graph geometrically (Łącki et al., 2018). The remaining graph is
    solved in a single task.
    """
    edges = materialize(_deduplicate_edges(edges))
    node_mapping = None
    contractions = 0
    while edges.count() > get_max_group_rows(edges.sparkSession):
        if contractions == max_contractions:
            raise NotConvergedError(
                f"components are unfinished after {contractions} contractions"
            )
        contractions += 1
        step_mapping = materialize(_lowest_neighbour(edges, salt=contractions))
        edges = materialize(
            _deduplicate_edges(
                relabel(relabel(edges, "a", step_mapping), "b", step_mapping)
            )
        )
        node_mapping = (
            step_mapping
            if node_mapping is None
            else materialize(relabel(node_mapping, "component", step_mapping))
        )

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _solve_components_locally, "node long, component long"
        )
    )
    if node_mapping is None:
        return components
    labelled_nodes = materialize(relabel(node_mapping, "component", components))
    min_node_ids = (
        labelled_nodes.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return materialize(relabel(labelled_nodes, "component", materialize(min_node_ids)))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their component IDs. Unmatched nodes are unchanged."""
    mapping = components.selectExpr(f"node AS {column}", "component AS _new")
    joined = lookup(df, mapping, [column], df.columns, n_keys=components.count())
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _lowest_neighbour(edges: DataFrame, salt: int) -> DataFrame:
    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    min_hash_neighbour = F.min_by("other", F.xxhash64("other", F.lit(salt)))
    return neighbourhoods.groupBy("node").agg(min_hash_neighbour.alias("component"))


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute connected components in memory with a vectorized union-find.

    Attach each root to its smallest adjacent root and compress paths until no edge spans two roots.
    """
    edge_arrays = [
        np.column_stack([column_to_numpy(batch, "a"), column_to_numpy(batch, "b")])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.vstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
