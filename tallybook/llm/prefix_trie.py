"""Build a trie of conversation prefixes and measure how many tokens prefix sharing would save.

Each node is a distinct sequence of leading turns. Its id is a hash of running sums, to which each
turn adds a 128-bit hash of its depth, role and text. The sums can be computed in slices, so no
conversation has to fit in memory, and only hashes are shuffled rather than the text. Subtree
metrics are rolled up by `centroids`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
)

from tallybook.llm.centroids import compute_subtree_totals
from tallybook.llm.frames import (
    ScratchDir,
    salted_lookup_join,
    checkpoint_to_storage,
    with_prefix_sum,
)
from tallybook.operators.joins import join_lookup
from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.stacking import union_by_name

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROLLUP_MEASURES = ("n_leaves", "saved_tokens")
# Hashes are summed in 32-bit lanes to avoid overflow.
_LANE_COLUMNS = [f"lane_{i}" for i in range(4)]


@dataclass(frozen=True)
class PrefixTrie:
    """The nodes of a trie and the terminal node of each conversation.

    Attributes:
        nodes: one row per ``node``, with its ``parent`` and ``depth``. ``n_convs`` counts the
            conversations with this prefix, and ``conv_id`` is the smallest of their ids.
            ``n_tokens`` is the word count of the prefix's last turn, and ``parent_conv_id`` is the
            parent's ``conv_id``. ``n_children`` counts the node's children, ``n_leaves`` the leaves
            of its subtree, and ``saved_tokens`` the words in that subtree that duplicate another
            conversation's.
        endings: each ``conv_id`` with the ``node`` that represents the full conversation.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Nulls, ties and duplicates are handled as in `number_turns`. Texts are compared in full,
    regardless of length, and words are split on ASCII whitespace. If there are no conversations,
    the trie has no nodes, not even a root.

    Args:
        conversations: additional ``conv_id`` values. Those without turns end at the root.
    """
    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    with ScratchDir(turns.sparkSession, "trie") as scratch:
        visits = scratch.table(
            _build_node_visits(turns).unionByName(_build_root_visits(conv_ids))
        )
        paths = visits.withColumnRenamed("conv_id", "path")
        nodes = compute_subtree_totals(
            _build_nodes(visits, scratch), paths, _ROLLUP_MEASURES, scratch
        )
        endings = visits.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))
        nodes = nodes.withColumnRenamed("path", "conv_id")
        return PrefixTrie(
            checkpoint_to_storage(nodes, "trie-nodes"),
            checkpoint_to_storage(endings, "trie-endings"),
        )


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based position (``depth``), ``role`` and ``text``.

    A null role or text becomes an empty string. Turns are ordered by ``turn``, nulls first, with
    ties broken by role and then text. Duplicate rows count as separate turns. Rows without a
    ``conv_id`` are dropped, as are all other columns.
    """
    window, rows = _order_turns(turns)
    return window.running(rows, sums={"depth": "1"}).select(
        "conv_id", "depth", "role", "text"
    )


def _order_turns(turns: DataFrame) -> tuple[SlicedWindow, DataFrame]:
    """Return a per-conversation window and the turns with numeric sort keys.

    Only tied turns are sorted by text.
    """
    rows = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "int(turn IS NOT NULL) AS numbered",
        "zeroifnull(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    turn_keys = ["conv_id", "numbered", "turn"]
    tie_counts = checkpoint_to_storage(
        rows.groupBy(*turn_keys).count().filter("count > 1"), "tied-turns"
    )
    if tie_counts.isEmpty():
        rows = rows.withColumn("before", lit(0))
    else:
        with_counts = join_lookup(
            rows, tie_counts, turn_keys, spread="text", how="left"
        )
        tied = with_counts.filter("count > 1").withColumn(
            "copy", monotonically_increasing_id()
        )
        ranked = with_prefix_sum(
            checkpoint_to_storage(tied, "tied-turns"), ["role", "text", "copy"], "count"
        )
        rows = union_by_name(with_counts.filter("count IS NULL"), ranked).fillna(
            {"before": 0}
        )
    return SlicedWindow.measure(rows, ["conv_id"], ["numbered", "turn", "before"]), rows


def _node_id_sql(lane_sums: list[str]) -> str:
    return f"unhex(md5(concat_ws(',', {', '.join(lane_sums)})))"


def _root_id_sql() -> str:
    return _node_id_sql(["0"] * len(_LANE_COLUMNS))


def _build_node_visits(turns: DataFrame) -> DataFrame:
    """Map each turn of each conversation to its trie ``node`` and that node's ``parent``."""
    window, rows = _order_turns(turns)
    turn_digests = rows.select(
        *window.keys,
        *window.order,
        expr("unhex(md5(concat(octet_length(role), ':', role, text)))").alias("said"),
        regexp_count("text", lit(_WORD_PATTERN)).cast("bigint").alias("n_tokens"),
    )
    with_depth = window.running(turn_digests, sums={"depth": "1"})
    hashed = with_depth.withColumn(
        "bits", expr("md5(concat(said, binary(string(depth))))")
    )
    lane_exprs = (
        f"bigint(conv(substr(bits, {8 * i + 1}, 8), 16, 10))"
        for i in range(len(_LANE_COLUMNS))
    )
    with_lanes = hashed.withColumns(
        dict(zip(_LANE_COLUMNS, map(expr, lane_exprs), strict=True))
    )
    running_sums = window.running(
        with_lanes, sums={f"{lane}_sum": lane for lane in _LANE_COLUMNS}
    )
    return running_sums.selectExpr(
        "conv_id",
        "depth",
        f"{_node_id_sql([f'{lane}_sum' for lane in _LANE_COLUMNS])} AS node",
        f"{_node_id_sql([f'{lane}_sum - {lane}' for lane in _LANE_COLUMNS])} AS parent",
        "n_tokens",
    )


def _build_root_visits(conv_ids: DataFrame) -> DataFrame:
    distinct_ids = conv_ids.dropna().selectExpr("bigint(conv_id) AS conv_id").distinct()
    return distinct_ids.selectExpr(
        "conv_id",
        "0L AS depth",
        f"{_root_id_sql()} AS node",
        "binary(NULL) AS parent",
        "0L AS n_tokens",
    )


def _build_nodes(visits: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build the node table for `compute_subtree_totals`, with per-node measures before rollup."""
    nodes = visits.groupBy("node", "parent", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    nodes = scratch.table(nodes)
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    with_parents = salted_lookup_join(
        nodes, parents, "parent", spread="node", how="left"
    )

    # Nodes with the same minimum conv_id form a suffix of that conversation's path.
    suffixes = nodes.groupBy("conv_id").agg(
        count("*").alias("owned"), F.max("depth").alias("last")
    )
    partial_sizes = salted_lookup_join(
        visits, suffixes, "conv_id", spread="depth"
    ).selectExpr("node", "least(owned, last - depth + 1) AS size", "0L AS n_children")
    child_edges = nodes.filter("parent IS NOT NULL").selectExpr("parent", "0L", "1L")
    aggregations = (F.sum(name).alias(name) for name in ("size", "n_children"))
    node_stats = partial_sizes.union(child_edges).groupBy("node").agg(*aggregations)
    with_measures = with_parents.join(node_stats.hint("merge"), "node").selectExpr(
        "* EXCEPT (conv_id)",
        "conv_id AS path",
        f"{_root_id_sql()} AS top",
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_tokens AS saved_tokens",
    )
    return scratch.table(with_measures)
