"""Connected components of a similarity graph, computed by star contraction.

Each task replaces its edges with star graphs, each centered on a root. If a node is assigned
different roots in different tasks, those roots are connected in the next iteration. Roots are
chosen by hash, so every iteration removes a constant fraction of the nodes, even from a long chain.
The dense clusters formed by near-duplicates converge in two iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, min_by, xxhash64

from tallybook.llm.frames import ScratchDir, salted_lookup_join

# Approximate maximum number of edges a task holds in memory at a time.
LINKS_AT_ONCE = 500_000


def label_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member.

    ``edges`` must consist of two bigint columns.
    """
    iterations = []
    while True:
        hashed_edges = edges.select("*", *map(xxhash64, edges.columns))
        star_edges = hashed_edges.mapInArrow(_contract, "node BIGINT, root BIGINT")
        min_hash_root = min_by("root", xxhash64("root")).alias("component")
        node_roots = star_edges.groupBy("node").agg(
            min_hash_root, collect_set("root").alias("roots")
        )
        iterations.append(scratch.slim_table(node_roots))
        edges = iterations[-1].selectExpr(
            "explode(array_remove(roots, component))", "component"
        )
        if not (edge_count := edges.count()):
            break
        # Use a deterministic order so that a retried task contracts the same edges together.
        edges = edges.repartition(math.ceil(edge_count / LINKS_AT_ONCE))
        edges = edges.sortWithinPartitions(*edges.columns)

    labels = iterations.pop().drop("roots")
    for earlier_labels in reversed(iterations):
        relabeled = earlier_labels.join(
            labels.toDF("component", "final"), "component", "left"
        )
        relabeled = relabeled.select(
            "node", coalesce("final", "component").alias("component")
        )
        labels = scratch.slim_table(relabeled)
    return labels


def canonicalize_components(labels: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Relabel each ``component`` with its minimum ``node`` and add its size as ``members``."""
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("least"), count("*")
    )
    joined = salted_lookup_join(
        labels, component_stats, "component", spread="node"
    ).drop("component")
    return scratch.slim_table(joined.toDF("node", "component", "members"))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += len(batch)
        if edge_count >= LINKS_AT_ONCE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to its root, the member of its component with the smallest hash.

    ``edges`` has four rows: the two endpoints, followed by their hashes.
    """
    nodes, first_index, endpoints = np.unique(
        edges[:2], return_index=True, return_inverse=True
    )
    hash_order = np.argsort(edges[2:].ravel()[first_index])
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != (next_root := root[root])).any():
            root = next_root
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
