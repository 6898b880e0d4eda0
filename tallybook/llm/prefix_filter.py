"""Prefix filtering: generate candidate pairs of similar sets from posting lists of rare n-grams.

Given the rarest n-gram two sets share, their overlap is bounded by the number of n-grams each has
from that one onward. Whether the pair can reach the threshold depends only on those two counts and
the two set sizes. Postings are therefore grouped into *profiles* by these values, profiles are
joined first, and only members of matching profiles are paired. Two large clusters of pages that
share a template cost only a few profile comparisons, however many pages they contain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, expr, least, struct, when

from tallybook.llm.frames import ScratchDir, hint_merge_join, salted_lookup_join

# Components of at least this size get their own profiles, so no pairs are generated within them.
LARGE_COMPONENT_SIZE = 16
# A profile's members are salted into tiles of about this size, each with its own join key.
TILE_SIZE = 256


def meets_jaccard_threshold(
    overlap: Column, size_sum: Column, min_percent: int
) -> Column:
    """Check whether two sets with this ``overlap`` and ``size_sum`` meet the Jaccard threshold."""
    return (100 + min_percent) * overlap >= min_percent * size_sum


def prefix_length(shared_count: str, min_percent: int) -> str:
    """Return SQL for a set's prefix length, given an expression for its number of shared n-grams.

    The n-grams after the prefix are too few to reach the threshold on their own.
    """
    return f"int(greatest({shared_count} - (size * {min_percent} + 99) DIV 100 + 1, 0))"


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component`` from the output of `components.canonicalize_components`.

    Also adds ``crowd``, which is the component id for large components and null otherwise.
    """
    joined = nodes.join(hint_merge_join(components), "node", "left")
    large_component = when(col("members") >= LARGE_COMPONENT_SIZE, col("component"))
    labels = {"crowd": large_component, "component": coalesce("component", "node")}
    return joined.withColumns(labels).drop("members")


def meetings(postings: DataFrame, min_percent: int, scratch: ScratchDir) -> DataFrame:
    """Return candidate pairs of sets from different components, as ``small`` and ``large`` structs.

    A pair can appear once for each posting list it shares.

    Args:
        postings: one row per prefix ``gram``, with the set's ``node``, ``component``, ``crowd``
            and ``size``, and ``rest``, its number of n-grams from that one onward. Any extra
            columns are carried into the output structs.
    """
    profile_cols = ("gram", "crowd", "size", "rest")
    extra_cols = (
        name for name in postings.columns if name not in (*profile_cols, "node")
    )
    member = struct("size", "node", *extra_cols).alias("member")
    profile = struct(*profile_cols).alias("profile")
    members = scratch.slim_table(postings.select(profile, "node", member))
    tile_counts = members.groupBy("profile").agg(
        ceil(count("*") / TILE_SIZE).alias("tiles")
    )
    profiles = scratch.slim_table(tile_counts)

    smaller = profiles.filter(
        meets_jaccard_threshold(
            col("profile.rest"), 2 * col("profile.size"), min_percent
        )
    )
    larger = profiles.selectExpr("profile.gram", "profile AS partner", "tiles")
    max_overlap = least("profile.rest", "partner.rest")
    matches = scratch.slim_table(
        smaller.select("profile.gram", "profile")
        .join(hint_merge_join(larger), "gram")
        .filter(
            "profile.size <= partner.size AND coalesce(profile.crowd != partner.crowd, true)"
        )
        .filter(
            meets_jaccard_threshold(
                max_overlap, expr("profile.size + partner.size"), min_percent
            )
        )
    )
    if matches.isEmpty():
        return members.selectExpr("member AS small", "member AS large").limit(0)
    replicated = salted_lookup_join(
        members, matches, "profile", spread="node"
    ).selectExpr(
        "partner AS profile",
        "explode(sequence(0, tiles - 1)) AS tile",
        "member AS small",
    )
    salted = salted_lookup_join(members, profiles, "profile", spread="node").selectExpr(
        "profile", "pmod(xxhash64(node), tiles) AS tile", "member AS large"
    )
    pairs = replicated.join(hint_merge_join(salted), ["profile", "tile"]).select(
        "small", "large"
    )
    return pairs.filter("small.component != large.component AND small < large")
