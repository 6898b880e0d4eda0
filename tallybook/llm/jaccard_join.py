"""Near-duplicate clustering by exact Jaccard similarity of word n-grams.

The join is vertically partitioned. The global n-gram order is split into fragments (see
`shingles`), each pair's overlap is counted per fragment, and the counts are summed.

Sufficiently similar sets share an n-gram in their prefixes (their rarest n-grams) and have similar
signatures, so only those candidate pairs are verified. To avoid quadratic cost on large clusters
of duplicates:

1. Documents with identical sets are collapsed into one representative.
2. While many candidate pairs remain, each document is compared with one *leader* from its posting
   lists, and the resulting edges are merged into connected components.
3. Finally, all remaining cross-component candidate pairs are verified. A pair within a component
   cannot change connectivity, so the components match those of the full similarity graph.
   Large, similar components are first compared by profile (see `prefix_filter`).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
)

from tallybook.llm.components import canonicalize_components, label_components
from tallybook.llm.frames import (
    ScratchDir,
    select_id_and_text,
    hint_merge_join,
    one_file_per_core,
    deduplicate_by_key,
    checkpoint_to_storage,
)
from tallybook.llm.prefix_filter import (
    meetings,
    prefix_length,
    meets_jaccard_threshold,
    with_components,
)
from tallybook.llm.shingles import (
    get_fragment_id,
    symmetric_difference_lower_bound,
    build_ordered_sets,
)
from tallybook.operators.hot_keys import HotKeys
from tallybook.operators.joins import join_lookup

SHINGLE_WORDS = 5
MIN_PERCENT = 75


def similarity_components(
    docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each ``doc_id``, its ``n_shingles`` and ``component_id`` (the component's minimum id).

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set contains its distinct
    n-grams of ``words`` words; a shorter text forms a single n-gram. Two documents are connected
    if their Jaccard similarity is at least ``min_percent``. N-grams are compared by 57-bit hashes.

    Null or blank text has an empty set and matches nothing; other text is never truncated. Rows
    with a null id are dropped, rows are deduplicated by id (see `deduplicate_by_key`), other
    columns are ignored, and empty input gives an empty result.
    """
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        sets, distinct_sets = _build_distinct_sets(docs, words, min_percent, scratch)
        components = _find_components(
            distinct_sets.drop("digest"), min_percent, scratch
        )
        by_digest = with_components(distinct_sets.select("digest", "node"), components)
        members = one_file_per_core(
            _label_documents(sets, by_digest.select("digest", "component"))
        )
        return checkpoint_to_storage(
            members.toDF("doc_id", "n_shingles", "component_id"), "components"
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the lowest-id document, with all columns, from each of the `similarity_components`."""
    docs = deduplicate_by_key(docs)
    duplicates = similarity_components(docs, words, min_percent).filter(
        "component_id != doc_id"
    )
    return docs.join(hint_merge_join(duplicates), "doc_id", "left_anti")


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct sets, and the member documents of each set.

    Edges have ``node``, ``other`` (the greater id) and ``similarity``. Members map each ``doc_id``
    to its representative ``node``, the minimum id with the same set. Edge cases are handled as in
    `similarity_components`, which is much cheaper on large clusters of near-duplicates.
    """
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        sets, distinct_sets = _build_distinct_sets(docs, words, min_percent, scratch)
        prefixes = scratch.table(_extract_prefixes(distinct_sets, min_percent))
        postings = _build_postings(prefixes, _empty_components(distinct_sets))
        postings = _join_posting_lists(
            postings, scratch.table(_find_multi_component_lists(postings))
        )
        pairs = _generate_cross_component_pairs(
            postings, prefixes, min_percent, scratch
        )
        edges = _verify_pairs(
            scratch.table(pairs), distinct_sets, min_percent
        ).selectExpr(
            "least(node, other) AS node",
            "greatest(node, other) AS other",
            "overlap / (sizes - overlap) AS similarity",
        )
        members = _label_documents(sets, distinct_sets.select("digest", "node")).drop(
            "size"
        )
        return checkpoint_to_storage(edges, "links"), checkpoint_to_storage(
            members, "members"
        )


def count_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the ``overlap`` and summed ``sizes`` of each distinct (``node``, ``other``) pair.

    ``sets`` holds each ``node`` with its ``size`` and ``segments``. A task processes one fragment
    of a pair at a time, and hot ``other`` keys are salted across several tasks.
    Pairs with no fragment in common are omitted.
    """
    segments = sets.select("node", "size", explode("segments").alias("grams"))
    segments = segments.withColumn("fragment", get_fragment_id(col("grams")))
    other_segments = segments.toDF("other", "other_size", "other_grams", "fragment")
    partial_overlap = size(array_intersect("grams", "other_grams"))
    num_salts = HotKeys.measure(pairs, ["other"]).pieces_of_row()
    other_segments = other_segments.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        pairs.withColumn("salt", pmod(F.hash("node"), num_salts))
        .join(segments, "node")
        .join(other_segments, ["other", "fragment", "salt"])
        .groupBy("node", "other", expr("size + other_size").alias("sizes"))
        .agg(F.sum(partial_overlap).alias("overlap"))
    )


def _build_distinct_sets(
    docs: DataFrame, words: int, min_percent: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the `build_ordered_sets` output for all documents, and the distinct matchable sets.

    Each distinct set uses its minimum ``doc_id`` as ``node``.
    """
    if words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "n-grams need at least one word, and min_percent must be from 1 to 100"
        )
    sets = scratch.table(
        build_ordered_sets(
            deduplicate_by_key(select_id_and_text(docs)), words, min_percent
        )
    )
    first_values = (
        first(name).alias(name) for name in ("size", "segments", "signature")
    )
    by_digest = sets.filter("digest IS NOT NULL").groupBy("digest")
    return sets, scratch.table(
        by_digest.agg(F.min("doc_id").alias("node"), *first_values)
    )


def _label_documents(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``doc_id``, its ``size`` and its digest's label (its own id if it has no digest)."""
    with_digest = sets.filter("digest IS NOT NULL").select("doc_id", "size", "digest")
    labelled = join_lookup(with_digest, labels, ["digest"], spread="doc_id").drop(
        "digest"
    )
    return labelled.union(
        sets.filter("digest IS NULL").select("doc_id", "size", "doc_id")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    return count_overlaps(pairs, sets).filter(
        meets_jaccard_threshold(col("overlap"), col("sizes"), min_percent)
    )


def _find_components(
    sets: DataFrame, min_percent: int, scratch: ScratchDir
) -> DataFrame:
    """Return the components of all nodes that have an edge (see `canonicalize_components`).

    Leader passes repeat until the number of remaining pairs is at most the initial number of
    posting list entries, or until a pass fails to halve it.
    """

    def find_edges(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        edges = _verify_pairs(
            scratch.table(one_file_per_core(pairs)), sets, min_percent
        )
        return scratch.slim_table(edges.select("node", "other"))

    def merge_components(edges: DataFrame, components: DataFrame) -> DataFrame:
        if edges.isEmpty():
            return components
        labels = label_components(edges.union(components.drop("members")), scratch)
        return canonicalize_components(labels, scratch)

    prefixes, components = scratch.table(
        _extract_prefixes(sets, min_percent)
    ), _empty_components(sets)
    prev_num_pairs, pair_budget = math.inf, 0
    while True:
        postings = _build_postings(prefixes, components)
        posting_lists = scratch.slim_table(_find_multi_component_lists(postings))
        num_pairs, num_entries = posting_lists.agg(
            F.sum("pairs"), F.sum("entries")
        ).first()
        if num_pairs is None:
            return components
        if pair_budget:
            # Most clusters have converged by now, so later steps only shuffle the remaining sets.
            active_nodes = (
                _join_posting_lists(postings, posting_lists.select("gram"))
                .select("node")
                .distinct()
            )
            sets = scratch.table(sets.join(active_nodes, "node", "left_semi"))
            prefixes = _extract_prefixes(sets, min_percent)
            postings = _build_postings(prefixes, components)
        postings = _join_posting_lists(postings, posting_lists)
        pair_budget = pair_budget or num_entries
        if not pair_budget < num_pairs <= prev_num_pairs / 2:
            break
        if (
            edges := find_edges(_generate_leader_pairs(postings, min_percent), sets)
        ).isEmpty():
            break
        components, prev_num_pairs = merge_components(edges, components), num_pairs
    edges = find_edges(
        _generate_cross_component_pairs(postings, prefixes, min_percent, scratch), sets
    )
    return merge_components(edges, components)


def _empty_components(sets: DataFrame) -> DataFrame:
    return sets.selectExpr("node", "node AS component", "1L AS members").limit(0)


def _extract_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Extract each set's rarest n-grams, enough that the rest alone cannot meet the threshold."""
    return sets.selectExpr("*", "flatten(segments) AS grams").selectExpr(
        "node",
        "size",
        "signature",
        "bigint(size(grams)) AS shared",
        f"slice(grams, 1, {prefix_length('size(grams)', min_percent)}) AS prefix",
    )


def _build_postings(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return one posting per prefix n-gram. ``rest`` is the suffix length, including that n-gram."""
    labelled = with_components(prefixes, components)
    return labelled.selectExpr("*", "posexplode(prefix) AS (place, gram)").selectExpr(
        "gram", "node", "component", "crowd", "size", "shared - place AS rest"
    )


def _join_posting_lists(postings: DataFrame, posting_lists: DataFrame) -> DataFrame:
    return join_lookup(postings, posting_lists, ["gram"], spread="node")


def _find_multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return the n-grams whose posting lists span more than one component.

    A list's ``leader`` is the member of its largest component with the longest suffix relative to
    set size, and so the likeliest match. ``pairs`` is an upper bound on cross-component pairs.
    """
    leader_candidate = expr(
        "struct(rest / size AS to_come, xxhash64(node) AS lot, node, component, size, rest)"
    )
    return (
        postings.groupBy("gram", "component")
        .agg(count("*").alias("members"), F.max(leader_candidate).alias("leader"))
        .groupBy("gram")
        .agg(
            F.sum("members").alias("entries"),
            F.max(struct("members", "leader")).alias("most"),
        )
        .filter("entries > most.members")
        .selectExpr(
            "gram",
            "most.leader",
            "entries",
            "double(entries - most.members) * (entries + most.members - 1) / 2 AS pairs",
        )
    )


def _generate_leader_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Pair each node with its most frequent eligible leader from another component, if any."""
    is_candidate = meets_jaccard_threshold(
        least("rest", "leader.rest"), expr("size + leader.size"), min_percent
    )
    return (
        postings.filter(is_candidate & expr("component != leader.component"))
        .groupBy("node", col("leader.node").alias("other"))
        .count()
        .groupBy("node")
        .agg(max_by("other", struct("count", "other")).alias("other"))
    )


def _generate_cross_component_pairs(
    postings: DataFrame, prefixes: DataFrame, min_percent: int, scratch: ScratchDir
) -> DataFrame:
    """Return cross-component pairs that could match if a shared n-gram were their rarest one."""
    entries = postings.select("gram", "node", "component", "crowd", "size", "rest")
    with_signatures = entries.join(
        hint_merge_join(prefixes.select("node", "shared", "signature")), "node"
    )
    min_difference = symmetric_difference_lower_bound(
        col("small.signature"), col("large.signature")
    )
    max_overlap = (expr("small.shared + large.shared") - min_difference) / 2
    return (
        meetings(with_signatures, min_percent, scratch)
        .filter(
            meets_jaccard_threshold(
                max_overlap, expr("small.size + large.size"), min_percent
            )
        )
        .selectExpr("small.node AS node", "large.node AS other")
        .distinct()
    )
