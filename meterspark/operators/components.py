"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows only logarithmically with path length, and no node's adjacency list is ever collected.
Between iterations each task also compresses the paths within its partition, which avoids most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.operators.relational import lookup_join, aggregate_by
from meterspark.workspace import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compress_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge per non-root node, pointing to the smallest node in its local component.

    The partition is buffered in memory, so its size must be bounded. The result is independent of row order,
    so a retried task produces the same edges.
    """
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        node_ids, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        root_ids = node_ids[
            find_component_roots(len(node_ids), *np.split(endpoints, 2))
        ]
        yield pa.record_batch({"node": node_ids, "parent": root_ids}).filter(
            node_ids != root_ids
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run a large-star and then a small-star step.

    These link each node's larger neighbours, then its smaller ones, to the smallest node in its neighbourhood.
    """

    def get_min_parents(df: DataFrame, join_key: str) -> DataFrame:
        return aggregate_by(df, ["node"], least="min(parent)").withColumnRenamed(
            "node", join_key
        )

    large_star = lookup_join(
        edges, get_min_parents(edges, "parent"), ["parent"], "left"
    ).selectExpr("node", "coalesce(least, parent) AS parent")
    small_star = lookup_join(large_star, get_min_parents(large_star, "node"), ["node"])
    return small_star.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, is_child)")
    return (
        aggregate_by(
            endpoints, ["member"], unsettled="max(is_child) = 1 AND count(*) > 1"
        )
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``parent``.

    That smallest node is the component's root and has no row of its own.
    """
    edges = components = materialize(edges, "edges")
    while edge_count := components.count():
        repartitioned = edges.repartition(math.ceil(edge_count / EDGES_PER_TASK))
        components = materialize(
            repartitioned.mapInArrow(
                _compress_local_edges, "node bigint, parent bigint"
            ).distinct(),
            "components",
        )
        if _is_star_forest(components):
            break
        edges = _contract_edges(components)
    return components
