"""Subtree sums for every node of a forest, computed by centroid decomposition.

A node is *heavy* if its subtree contains more than half of its component. The heavy nodes form a
path down from the component's root, and the deepest one is the *centroid*. Removing the centroid
splits the component into subcomponents of at most half its size. The totals of the centroid and the
subcomponents below it are added to its ancestors, and each subcomponent is processed recursively.

Each node is therefore visited O(log n) times, however deep or unbalanced its tree is. Large
components are split with joins and aggregations. Once a component is small, the same recursion
continues inside a task, vectorized over many components.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tallybook.llm.frames import ScratchDir, one_file_per_core, salted_lookup_join
from tallybook.operators.joins import join_lookup
from tallybook.operators.sizes import get_shuffle_partitions

# Maximum node count of a small component, and the approximate size of a task's batches.
SMALL_COMPONENT = 10_000


def compute_subtree_totals(
    nodes: DataFrame, paths: DataFrame, measures: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Return ``nodes`` with each bigint column in ``measures`` summed over the node's subtree.

    Args:
        nodes: one row per ``node``, with its ``parent``, ``depth``, tree root (``top``), subtree
            node count (``size``), and the id of any ``path`` through it. ``top`` and ``size``
            are dropped from the output; other columns are passed through.
        paths: the ``node`` and ``parent`` at each ``depth`` of each ``path`` from a root.
    """
    output_schema = nodes.drop("top", "size").schema
    nodes = nodes.withColumns({_gain(name): lit(0).cast("bigint") for name in measures})
    num_batches = max(
        math.ceil(nodes.count() / SMALL_COMPONENT),
        get_shuffle_partitions(nodes.sparkSession),
    )
    small_components = []
    while True:
        large_roots = nodes.filter(f"node = top AND size > {SMALL_COMPONENT}")
        large_components = scratch.table(
            one_file_per_core(large_roots.selectExpr("top", "size AS whole"))
        )
        if large_components.isEmpty():
            break
        with_sizes = join_lookup(
            nodes, large_components, ["top"], spread="node", how="left"
        )
        small_components.append(with_sizes.filter("whole IS NULL").drop("whole"))
        to_split = with_sizes.filter("whole IS NOT NULL").withColumn(
            "heavy", F.expr("2 * size > whole")
        )
        nodes = _split(to_split, paths, measures, scratch).select(*nodes.columns)

    batch_id = pmod(xxhash64("top"), lit(num_batches))
    batched = reduce(DataFrame.unionByName, small_components, nodes).withColumn(
        "batch", batch_id
    )
    return batched.groupBy("batch").applyInArrow(
        lambda forest: _decompose(forest, measures).select(output_schema.names),
        output_schema.toNullable(),
    )


def _gain(measure: str) -> str:
    """Return the name of the column that accumulates a node's totals from detached descendants."""
    return f"{measure}_gain"


def _split(
    nodes: DataFrame, paths: DataFrame, measures: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Split each component at its centroid, which becomes a single-node component."""
    deepest = F.max(struct("depth", "node", "size")).alias("centroid")
    centroids = scratch.table(nodes.filter("heavy").groupBy("top").agg(deepest))
    # A node is a descendant of the centroid if its path goes through one of the centroid's children.
    with_centroid = join_lookup(nodes, centroids, ["top"], spread="node")
    with_centroid = with_centroid.withColumn("fork", col("centroid.depth") + 1)
    branches = paths.selectExpr(
        "path", "depth AS fork", "struct(node, parent) AS branch"
    )
    new_root_expr = """CASE WHEN node = centroid.node THEN node
                    WHEN depth >= fork AND branch.parent = centroid.node THEN branch.node END"""
    labeled = salted_lookup_join(
        with_centroid, branches, "path", "fork", spread="node", how="left"
    )
    labeled = scratch.table(
        labeled.withColumn("piece", F.expr(new_root_expr)).drop("fork", "branch")
    )

    sums = struct(*(F.sum(name).alias(name) for name in measures)).alias("cut_off")
    detached_totals = scratch.table(
        labeled.filter("piece IS NOT NULL").groupBy("top").agg(sums)
    )
    updates = {
        _gain(
            name
        ): f"{_gain(name)} + IF(heavy, cut_off.{name} - nvl2(piece, {name}, 0), 0)"
        for name in measures
    }
    updates["size"] = (
        "CASE WHEN NOT heavy THEN size ELSE nvl2(piece, 1, size - centroid.size) END"
    )
    updates["top"] = "coalesce(piece, top)"
    joined = join_lookup(labeled, detached_totals, ["top"], spread="node")
    return joined.withColumns({name: F.expr(expr) for name, expr in updates.items()})


def _decompose(forest: pa.Table, measures: Sequence[str]) -> pa.Table:
    """Finish decomposing complete components in memory, one recursion level per iteration."""
    node_values = np.stack([forest[name].to_numpy() for name in measures], axis=1)
    totals = np.stack([forest[_gain(name)].to_numpy() for name in measures], axis=1)
    size = forest["size"].to_numpy().copy()
    node_index = np.arange(len(forest))
    parent = (
        pc.index_in(forest["parent"], forest["node"].combine_chunks())
        .fill_null(0)
        .to_numpy()
    )
    # A root is its own parent, and a removed node has size 0.
    parent = np.where(pc.equal(forest["node"], forest["top"]), node_index, parent)
    while size.any():
        root = _find_roots(parent)
        is_heavy = 2 * size > size[root]
        is_centroid = is_heavy.copy()
        is_centroid[parent[is_heavy & (parent != node_index)]] = False
        parent[is_centroid] = node_index[is_centroid]
        is_detached = is_centroid[_find_roots(parent)]
        detached_totals = np.zeros_like(totals)
        np.add.at(detached_totals, root[is_detached], node_values[is_detached])
        totals[is_heavy] += detached_totals[root[is_heavy]]
        size[is_heavy] -= np.bincount(root[is_detached], minlength=len(size))[
            root[is_heavy]
        ]
        parent = np.where(is_centroid[parent], node_index, parent)
    for name, values in zip(measures, totals.T, strict=True):
        forest = forest.set_column(
            forest.schema.get_field_index(name), name, pa.array(values)
        )
    return forest


def _find_roots(parent: np.ndarray) -> np.ndarray:
    while ((grandparent := parent[parent]) != parent).any():
        parent = grandparent
    return grandparent
