"""Connected and strongly connected components, implemented with joins and aggregations.

Nodes are ranked by a hash. Each node's *hubs* are the lowest-ranked node that reaches it and the
lowest-ranked node that it reaches, found by iteratively propagating the minimum from neighbours.
Every hub found also adds a shortcut edge, which roughly halves the remaining distances, so a long
chain converges in a logarithmic rather than linear number of iterations.

A node with the same hub in both directions is strongly connected to that hub. Nodes with different
hubs can't be strongly connected, so edges between them are pruned and the search runs on the rest.

Hubs are minimums, which allows partial aggregation before the shuffle, and a node's hubs change
only about log(n) times, so no iteration enumerates all node pairs within a component.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_repeat,
    concat,
    count,
    expr,
)

from tallybook.operators.joins import join_lookup
from tallybook.session import new_work_dir

# Independent hash rankings propagated together. Each one's shortcut edges speed up the others.
NUM_RANKINGS = 4

_EDGE_SCHEMA = "source BIGINT, target BIGINT"
# A node's hubs in one direction, one per ranking. ``new_hubs`` is null if an iteration changed none.
_HUB_SCHEMA = (
    "node BIGINT, upstream BOOLEAN, hubs ARRAY<BIGINT>, new_hubs ARRAY<BIGINT>"
)
_COMPONENT_SCHEMA = "node BIGINT, component BIGINT, size BIGINT"


class _IterationStore:
    """Persists the result of each iteration as Parquet in the shared work directory.

    Written tables have accurate size statistics. A checkpoint would inherit an estimate that
    squares with every iteration, which rules out cheap joins and eventually stalls planning.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = schema
        self._folders: list[str] = []

    def add(self, df: DataFrame, counted: str = "true") -> int:
        """Write the next iteration and return the number of rows matching predicate ``counted``."""
        path = new_work_dir(self._spark, "graph")
        observation = Observation()
        df.observe(observation, expr(f"count_if({counted}) AS count")).write.parquet(
            path
        )
        self._folders.append(path)
        return observation.get["count"]

    def last(self) -> DataFrame:
        """Read the rows of the latest iteration."""
        return self._spark.read.schema(self._schema).parquet(self._folders[-1])

    def every(self) -> DataFrame:
        """Read the rows of all iterations."""
        return self._spark.read.schema(self._schema).parquet(*self._folders)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` and component ``size``, ignoring edge direction.

    ``edges`` must have two bigint columns. A component is identified by its smallest node id.
    """
    hubs = _find_hubs(
        _written(edges.toDF("source", "target"), _EDGE_SCHEMA), directed=False
    )
    return _label_components(hubs.selectExpr("node", "hubs[0] AS hub"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, but return strongly connected components of 2 or more nodes."""
    edge_store = _IterationStore(edges.sparkSession, _EDGE_SCHEMA)
    members = edges.toDF("node", "hub").limit(0)
    while edge_store.add(edges.toDF("source", "target")):
        nodes = _merge_hub_directions(_find_hubs(edge_store.last(), directed=True))
        members = members.union(nodes.filter("hub IS NOT NULL").select("node", "hub"))
        edges = _filter_edges_with_same_hubs(
            edge_store.last(), nodes.filter("hub IS NULL")
        )
    return _label_components(members).filter("size > 1")


def _find_hubs(edges: DataFrame, directed: bool) -> DataFrame:
    """Propagate each node's ``hubs`` to convergence, ``upstream`` and downstream if ``directed``."""
    # Every node starts as its own hub in every ranking, so the initial messages need no join.
    messages = _build_propagation_links(edges, directed).withColumn(
        "hubs", array_repeat("node", NUM_RANKINGS)
    )
    directions = "array(true, false)" if directed else "array(true)"
    current_hubs = messages.selectExpr(
        "node", f"explode({directions}) AS upstream", "hubs"
    )
    hub_store = _IterationStore(edges.sparkSession, _HUB_SCHEMA)
    while hub_store.add(
        _select_best_hubs(current_hubs, messages), counted="new_hubs IS NOT NULL"
    ):
        current_hubs = hub_store.last().drop("new_hubs")
        links = _build_propagation_links(
            edges.union(_build_shortcut_edges(hub_store.every())), directed
        )
        messages = join_lookup(
            links, current_hubs, ["node", "upstream"], spread="receiver"
        )
    return hub_store.last()


def _build_propagation_links(edges: DataFrame, directed: bool) -> DataFrame:
    """Pair each ``node`` with every ``receiver`` of its hubs. Upstream hubs propagate forward."""
    forward = "target, source, true"
    backward = f"source, target, {not directed}"
    return edges.selectExpr(
        f"stack(2, {forward}, {backward}) AS (receiver, node, upstream)"
    )


def _build_shortcut_edges(hubs: DataFrame) -> DataFrame:
    """Build a direct edge for each path between a node and a hub discovered for it."""
    discovered_hubs = hubs.selectExpr("node", "upstream", "explode(new_hubs) AS hub")
    return discovered_hubs.selectExpr(
        "IF(upstream, hub, node) AS source", "IF(upstream, node, hub) AS target"
    )


def _select_best_hubs(current_hubs: DataFrame, messages: DataFrame) -> DataFrame:
    """Select each node's lowest-ranked hubs from its current hubs and incoming messages."""
    candidates = current_hubs.selectExpr("*", "true AS known").union(
        messages.selectExpr("receiver", "upstream", "hubs", "false")
    )
    rankings = range(NUM_RANKINGS)
    best_hubs = ", ".join(
        f"min_by(hubs[{i}], xxhash64({i}, hubs[{i}]))" for i in rankings
    )
    previous_hubs = ", ".join(f"max(hubs[{i}]) FILTER (WHERE known)" for i in rankings)
    new_hubs = "IF(hubs = earlier, NULL, array_except(hubs, earlier))"
    return (
        candidates.groupBy("node", "upstream")
        .agg(
            expr(f"array({best_hubs}) AS hubs"),
            expr(f"array({previous_hubs}) AS earlier"),
        )
        .selectExpr("node", "upstream", "hubs", f"{new_hubs} AS new_hubs")
    )


def _merge_hub_directions(hubs: DataFrame) -> DataFrame:
    """Return each node's ``hubs`` from both directions, and a ``hub`` common to both, if any."""
    upstream_hubs = expr("max(hubs) FILTER (WHERE upstream)")
    downstream_hubs = expr("max(hubs) FILTER (WHERE NOT upstream)")
    return hubs.groupBy("node").agg(
        concat(upstream_hubs, downstream_hubs).alias("hubs"),
        array_min(array_intersect(upstream_hubs, downstream_hubs)).alias("hub"),
    )


def _filter_edges_with_same_hubs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints are both in ``nodes`` and have the same hubs."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        lookup = nodes.selectExpr(f"node AS {endpoint}", f"hubs AS {endpoint}_hubs")
        edges = join_lookup(edges, lookup, [endpoint], spread=other_endpoint)
    return edges.filter("source_hubs = target_hubs").select("source", "target")


def _label_components(members: DataFrame) -> DataFrame:
    """Group nodes by ``hub`` and label each with its component id and size."""
    components = members.groupBy("hub").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return _written(
        join_lookup(members, components, ["hub"], spread="node"), _COMPONENT_SCHEMA
    )


def _written(df: DataFrame, schema: str) -> DataFrame:
    store = _IterationStore(df.sparkSession, schema)
    store.add(df)
    return store.last()
