"""Connected components of a graph of any size and shape, including long chains."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.arrays import rechunk
from latentrec.operators.skew import lookup_join
from latentrec.scratch import materialize
from latentrec.session import MAX_GROUP_ROWS, get_int_conf


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component ``label``.

    ``edges`` has 64-bit endpoints ``a`` and ``b``, and may contain self-loops.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is labeled with the
    minimum hash among itself and its neighbors, and nodes with the same label are merged. Each
    round removes a constant fraction of the nodes, until the remaining edges fit in one task.
    ``xxhash64`` of a single 64-bit value is a bijection, so separate components never collide.
    """
    max_edges = get_int_conf(edges.sparkSession, MAX_GROUP_ROWS)
    mappings = []
    edges = _distinct_edges(edges)
    while not mappings or edges.count() > max_edges:
        min_hash = F.least(F.xxhash64("a"), F.xxhash64("b")).alias("least")
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_hash)
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min("least").alias("label")), "merge"
        )
        mappings.append(mapping)
        relabeled = lookup_join(
            edges, {col: mapping.toDF(col, f"new_{col}") for col in "ab"}, "inner"
        )
        edges = _distinct_edges(
            relabeled.selectExpr("new_a AS a", "new_b AS b").filter("a != b")
        )

    # Rehash components that converged early once per later round to avoid label collisions.
    labels = materialize(_label_components_locally(edges, max_edges), "labels")
    fallback_label = F.col("label")
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, {"label": labels.toDF("label", "final")})
        labels = joined.select(
            "node", F.coalesce("final", fallback_label).alias("label")
        )
        labels = materialize(labels, "labels")
        fallback_label = F.xxhash64(fallback_label)
    return labels


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges ``(a, b)`` by union-find and return each node's root, its component's minimum."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _distinct_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return materialize(undirected.distinct(), "edges")


def _label_components_locally(edges: DataFrame, max_edges: int) -> DataFrame:
    """Label each node with the smallest node in its component, in a single task.

    The graph must have at most ``max_edges`` edges.
    """

    def label_nodes(batches):
        for graph in rechunk(batches, max_edges):
            nodes, endpoints = np.unique([graph["a"], graph["b"]], return_inverse=True)
            roots = union_components(np.arange(len(nodes)), *endpoints)
            yield pa.record_batch({"node": nodes, "label": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_nodes, "node bigint, label bigint")
