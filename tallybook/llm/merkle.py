"""A Merkle manifest of a dataset that provides an inclusion proof for every row.

Each row is a leaf. The leaves of a group are sorted by key and hashed pairwise, level by level, up
to the group's *subroot*. The subroots are hashed the same way up to the *root*. An unpaired node is
hashed alone. Digests are lowercase hex SHA-256 strings, and are hashed in that form.

Only every few levels are stored. A stored level, or *tier*, is split into *tiles*, each holding the
nodes under one node of the next tier. To build a proof, each tile on the path is rehashed, the
siblings are extracted, and the recomputed nodes are discarded. A tile is a single row of bounded
size, so a group of any size is distributed across all tasks, and full proofs are never shuffled
per row.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
)

from tallybook.files import Folder
from tallybook.llm.frames import (
    ScratchDir,
    hint_merge_join,
    deduplicate_by_key,
    checkpoint_to_storage,
    with_prefix_sum,
    write_table,
)
from tallybook.operators.joins import join_lookup

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS_PER_TIER = 7
MAX_LEVELS_PER_TIER = 12

_SUMMARY_FILE = "manifest.json"
# Hash the nodes of a level pairwise to produce the next level.
_NEXT_LEVEL_SQL = """transform(
    sequence(0, int((size({level}) - 1) DIV 2)),
    pair -> sha2(array_join(slice({level}, 2 * pair + 1, 2), ''), 256))"""


@dataclass(frozen=True)
class ManifestSummary:
    """Metadata describing a manifest's contents and storage layout.

    Attributes:
        stride: the number of levels between consecutive tiers.
        group_tiers: the number of tiers in the per-group trees. The subroot tree's tiers follow.
        root: the digest of the whole dataset, or None if it is empty.
    """

    key: str
    fields: Sequence[str]
    stride: int
    group_tiers: int
    tiers: int
    root: str | None


class MerkleManifest:
    """A dataset's Merkle tree, persisted as tiers in a shared folder.

    Fields are hashed without truncation, and null hashes differently from an empty string. Null is
    a valid group and sorts first. Rows with a null key are dropped, and duplicate keys are resolved
    by keeping the greatest leaf digest. Unlisted columns are ignored. The manifest of an empty
    table has no root and yields no proofs.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.summary = ManifestSummary(**json.loads(folder.read_text(_SUMMARY_FILE)))
        self._tiers = [
            spark.read.parquet(folder / f"tier_{i}") for i in range(self.summary.tiers)
        ]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        path: str,
        key: str = "doc_id",
        group: str = "lang",
        fields: Sequence[str] = DOCUMENT_FIELDS,
        stride: int = LEVELS_PER_TIER,
    ) -> Self:
        """Hash the ``fields`` of ``df`` and write every ``stride``-th level to a new folder."""
        if not 1 <= stride <= MAX_LEVELS_PER_TIER:
            raise ValueError(
                f"tiers must be from 1 to {MAX_LEVELS_PER_TIER} levels apart"
            )
        spark, tiers = df.sparkSession, []
        folder = Folder(spark, path)

        def write_tiers(nodes: DataFrame, max_width: int) -> DataFrame:
            """Write tiers from ``nodes`` upwards and return the root of each tree."""
            while True:
                tiers.append(
                    write_table(
                        _build_tiles(nodes, stride), folder / f"tier_{len(tiers)}"
                    )
                )
                nodes = _select_tile_roots(tiers[-1], stride)
                max_width = -(-max_width >> stride)
                if max_width <= 1:
                    return nodes

        with ScratchDir(spark, "leaves") as scratch:
            leaves = _build_leaves(
                df, key, fields, scratch, struct(group).alias("group")
            )
            leaves = scratch.table(_with_row_index(leaves, "group", "key"))
            group_sizes = leaves.groupBy("group").agg(count("*"), F.min("before"))
            trees = _with_row_index(
                scratch.table(group_sizes.toDF("group", "width", "start")), "group"
            )
            trees = scratch.table(trees.withColumnRenamed("before", "tree"))
            num_trees, max_width = trees.agg(count("*"), F.max("width")).first()
            tree_leaves = join_lookup(leaves, trees, ["group"], spread="key")
            subroots = write_tiers(
                tree_leaves.selectExpr("*", "before - start AS place"), max_width or 0
            )
        group_tiers = len(tiers)
        leaf_exprs = (
            "0L AS tree",
            "tree AS place",
            f"{num_trees}L AS width",
            "key",
            "digest",
        )
        root = write_tiers(subroots.selectExpr(*leaf_exprs), num_trees).first()
        summary = ManifestSummary(
            key, fields, stride, group_tiers, len(tiers), root and root.digest
        )
        folder.create_text(_SUMMARY_FILE, json.dumps(asdict(summary)))
        return cls(spark, path)

    def proofs(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the key, ``leaf``, ``subroot``, ``root`` and ``proof`` for ``keys`` or all rows.

        A proof has one step per level from leaf to root, with the sibling in ``left`` or ``right``.
        A side with no sibling is an empty string. Only the tiles on the path are rehashed.
        """
        key, requested = self.summary.key, self._listed()
        if keys is not None:
            requested = requested.join(
                keys.select(col(key).alias("key")), "key", "left_semi"
            )
        return self._proved(requested).withColumnRenamed("key", key)

    def verify(self, df: DataFrame) -> DataFrame:
        """Return the `proofs` for ``df`` and check each row's current contents against the root.

        Adds ``folded_root``, recomputed from the row and its proof, and a ``verified`` flag.
        Rows whose key is not in the manifest get nulls and fail verification.
        """
        key = self.summary.key
        fields = self.summary.fields
        with ScratchDir(df.sparkSession, "leaves") as scratch:
            claims = _build_leaves(df, key, fields, scratch).toDF("key", "claimed")
            claims = checkpoint_to_storage(
                claims.join(hint_merge_join(self._listed()), "key", "left"), "claims"
            )
        with_proofs = self._proved(claims.filter("leaf IS NOT NULL"), "claimed")
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(col("claimed"), col("proof"))
        )
        unmatched = claims.filter("leaf IS NULL").select("key")
        return (
            with_roots.drop("claimed")
            .unionByName(unmatched, allowMissingColumns=True)
            .withColumn("verified", expr("coalesce(folded_root = root, false)"))
            .withColumnRenamed("key", key)
        )

    def _listed(self) -> DataFrame:
        """Return each ``key`` with its ``leaf`` digest, ``tree`` and leaf index (``place``)."""
        slots = self._tiers[0].selectExpr(
            "tree", "tile", "posexplode(nodes) AS (slot, node)"
        )
        position_sql = f"shiftleft(tile, {self.summary.stride}) + slot AS place"
        return slots.selectExpr("node.key", "node.digest AS leaf", "tree", position_sql)

    def _proved(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        root = lit(self.summary.root).cast("string").alias("root")
        return self._climbed(leaves, 0).select(
            "key", "leaf", "subroot", root, "proof", *extra_cols
        )

    def _climbed(self, requested: DataFrame, tier: int) -> DataFrame:
        """Add ``proof`` and ``subroot`` for this tier's nodes, keyed by ``tree`` and ``place``."""
        summary = self.summary
        tile = shiftright("place", summary.stride).alias("tile")
        by_tile = requested.groupBy("tree", tile).agg(
            collect_list(struct("*")).alias("asked")
        )
        tiles = by_tile.join(hint_merge_join(self._tiers[tier]), ["tree", "tile"])
        if tier + 1 == summary.tiers:
            tiles = tiles.selectExpr("*", "array() AS proof", "string(NULL) AS subroot")
        elif tier + 1 == summary.group_tiers:
            parent_proofs = self._climbed(
                by_tile.selectExpr("0L AS tree", "tree AS place"), tier + 1
            )
            tiles = tiles.join(
                hint_merge_join(parent_proofs.selectExpr("place AS tree", "proof")),
                "tree",
            )
            tiles = tiles.withColumn("subroot", col("top"))
        else:
            parent_proofs = self._climbed(
                by_tile.selectExpr("tree", "tile AS place"), tier + 1
            )
            parent_proofs = parent_proofs.withColumnRenamed("place", "tile")
            tiles = tiles.join(hint_merge_join(parent_proofs), ["tree", "tile"])
        return _extend_proofs(tiles, summary.stride)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding null fields as ``-`` and all others as ``<byte length>:<value>``."""
    values = (col(name).cast("string") for name in fields)
    encoded = (concat(octet_length(v).cast("string"), lit(":"), v) for v in values)
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof. Does not require a manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _build_leaves(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    scratch: ScratchDir,
    *extra_cols: Column,
) -> DataFrame:
    leaf_cols = (
        col(key).cast("bigint").alias("key"),
        leaf_digest(fields).alias("digest"),
    )
    return deduplicate_by_key(
        scratch.table(df.select(*leaf_cols, *extra_cols)), "key", "digest"
    )


def _with_row_index(df: DataFrame, *order_by: str) -> DataFrame:
    return with_prefix_sum(df.withColumn("one", lit(1)), order_by, "one").drop("one")


def _tile_levels_sql(stride: int) -> str:
    """Return SQL for the 0-based levels of a tile at which its tree still has multiple nodes."""
    return f"filter(sequence(0, {stride - 1}), height -> shiftleft(1L, height) < width)"


def _build_tiles(nodes: DataFrame, stride: int) -> DataFrame:
    """Group nodes by ``tree`` and ``tile``, and compute each tile's root as ``top``.

    ``width`` is the number of nodes the tree has at this tier.
    """
    sorted_nodes = sort_array(collect_list(struct("place", "key", "digest")))
    tiles = nodes.groupBy(
        "tree", shiftright("place", stride).alias("tile"), "width"
    ).agg(transform(sorted_nodes, lambda node: node.dropFields("place")).alias("nodes"))
    next_level_sql = _NEXT_LEVEL_SQL.format(level="level")
    root_sql = f"aggregate({_tile_levels_sql(stride)}, nodes.digest, (level, height) -> {next_level_sql})[0]"
    return tiles.withColumn("top", expr(root_sql))


def _select_tile_roots(tiles: DataFrame, stride: int) -> DataFrame:
    width_sql = f"shiftright(width - 1, {stride}) + 1 AS width"
    return tiles.selectExpr(
        "tree", "tile AS place", width_sql, "bigint(NULL) AS key", "top AS digest"
    )


def _extend_proofs(tiles: DataFrame, stride: int) -> DataFrame:
    """Recompute each tile's levels and prepend the steps within it to its root's ``proof``."""
    next_level_sql = _NEXT_LEVEL_SQL.format(level="levels[height]")
    levels_sql = f"""aggregate({_tile_levels_sql(stride)}, array(nodes.digest),
        (levels, height) -> array_append(levels, {next_level_sql}))"""
    slot_sql = f"int(shiftright(node.place & {(1 << stride) - 1}, height))"
    steps_sql = f"""transform({_tile_levels_sql(stride)}, height -> named_struct(
        'left', IF({slot_sql} % 2 = 1, levels[height][{slot_sql} - 1], ''),
        'right', IF({slot_sql} % 2 = 0, coalesce(get(levels[height], {slot_sql} + 1), ''), '')))"""
    proofs_sql = (
        f"transform(asked, node -> struct(node, concat({steps_sql}, proof) AS proof))"
    )
    # Use a generator (explode) so the levels are computed once per tile rather than once per node.
    with_levels = tiles.selectExpr("*", f"explode(array({levels_sql})) AS levels")
    return with_levels.selectExpr(
        "subroot", f"inline({proofs_sql}) AS (node, proof)"
    ).select("node.*", "proof", "subroot")
