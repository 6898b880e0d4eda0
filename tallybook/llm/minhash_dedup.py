"""Near-duplicate clustering with circulant MinHash LSH and exact Jaccard verification.

Documents whose signatures match in a band share a *bucket* (see `circulant`) and become candidates.
Only the candidates' texts are read a second time, so most documents are never shuffled. Buckets are
never truncated, but the search avoids expanding them into all pairs:

1. Documents with identical shingle sets are collapsed into one representative.
2. Each representative is compared with the *leaders* of its buckets, their most central members.
   The resulting edges form connected components, which resolves a cluster of near-duplicates in
   time linear in its size.
3. If a small bucket still spans several components, its cross-component pairs are compared.
4. A large bucket, such as one caused by boilerplate, is first split by its members' rarest n-grams
   (prefix filtering). Sets that meet the threshold always share one of these, so no edge is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    first,
    least,
    size,
    sort_array,
    struct,
)

from tallybook.llm.arrays import list_array, iter_text_chunks
from tallybook.llm.circulant import BandingConfig, CirculantMinHash
from tallybook.llm.components import canonicalize_components, label_components
from tallybook.llm.frames import (
    ScratchDir,
    select_id_and_text,
    hint_merge_join,
    one_file_per_core,
    deduplicate_by_key,
    salted_lookup_join,
    checkpoint_to_storage,
)
from tallybook.llm.prefix_filter import (
    meetings,
    prefix_length,
    meets_jaccard_threshold,
    with_components,
)
from tallybook.llm.shingles import hash_shingle_sets
from tallybook.operators.id_sets import semi_join_ids

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Buckets with more members than this use prefix filtering instead of pairwise comparison.
SMALL_BUCKET_SIZE = 8

_SIGNATURE_SCHEMA = "doc_id BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>, sketch ARRAY<BIGINT>"


def minhash_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    banding: BandingConfig | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds its
    distinct n-grams of ``words`` words as 57-bit hashes; a shorter text yields a single shingle.
    Two documents match if their Jaccard similarity is at least ``min_percent`` percent. A component
    is identified by its minimum id, and that document is kept, including among exact duplicates.

    Null or blank texts have an empty set and match nothing; other texts are never truncated. Rows
    with a null id are dropped, duplicate ids count once (see `deduplicate_by_key`), other columns
    are ignored, and empty input gives an empty result.

    Args:
        banding: the LSH configuration. The default has a false negative rate of one in five million
            at the threshold, and far lower above it. There are no false positives.
    """
    if words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "n-grams need at least one word, and min_percent must be from 1 to 100"
        )
    banding = banding or BandingConfig.for_similarity(min_percent)
    texts = deduplicate_by_key(select_id_and_text(docs))
    with ScratchDir(docs.sparkSession, "minhash") as scratch:
        signatures = scratch.table(
            texts.mapInArrow(
                partial(_compute_signatures, words, banding), _SIGNATURE_SCHEMA
            )
        )
        non_empty = signatures.filter("size > 0")
        first_values = (
            first(name).alias(name) for name in ("size", "buckets", "sketch")
        )
        nodes = scratch.table(
            non_empty.groupBy("digest").agg(
                F.min("doc_id").alias("node"), *first_values
            )
        )
        postings = _find_shared_buckets(nodes, scratch)
        candidate_ids = scratch.slim_table(
            postings.selectExpr("node AS doc_id").distinct()
        )
        shingle_sets = semi_join_ids(texts, candidate_ids, spread="doc_id").mapInArrow(
            partial(_compute_shingle_sets, words), "node BIGINT, grams ARRAY<BIGINT>"
        )
        search = _LshSearch(
            nodes, scratch.table(shingle_sets), postings, banding, min_percent, scratch
        )

        labels = with_components(nodes.select("digest", "node"), search.components())
        members = signatures.select("doc_id", "size", "digest")
        members = salted_lookup_join(
            members, labels, "digest", spread="doc_id", how="left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        )
        members = members.withColumn("kept", expr("doc_id = component_id"))
        return checkpoint_to_storage(one_file_per_core(members), "components")


def drop_minhash_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the documents that `minhash_components` keeps, with all their columns."""
    docs = deduplicate_by_key(docs)
    duplicates = minhash_components(docs, words, min_percent).filter("NOT kept")
    return docs.join(hint_merge_join(duplicates), "doc_id", "left_anti")


@dataclass(frozen=True)
class _LshSearch:
    """Finds matches among ``nodes`` that share a bucket. Each node is a distinct shingle set."""

    nodes: DataFrame
    sets: DataFrame
    postings: DataFrame
    banding: BandingConfig
    percent: int
    scratch: ScratchDir

    def components(self) -> DataFrame:
        """Return the components of nodes with at least one match (see `canonicalize_components`)."""
        scratch = self.scratch
        initial = canonicalize_components(
            label_components(self._confirmed(self._with_leaders()), scratch), scratch
        )
        labelled = scratch.slim_table(with_components(self.postings, initial))
        spans_components = F.min("component") != F.max("component")
        mixed_buckets = (
            labelled.groupBy("bucket")
            .agg(spans_components.alias("mixed"))
            .filter("mixed")
        )
        unresolved = scratch.slim_table(
            salted_lookup_join(labelled, mixed_buckets, "bucket", spread="node")
        )

        pairs = _generate_cross_component_pairs(
            unresolved.filter(f"entries <= {SMALL_BUCKET_SIZE}")
        )
        if not (
            large_buckets := unresolved.filter(f"entries > {SMALL_BUCKET_SIZE}")
        ).isEmpty():
            pairs = pairs.union(self._with_a_rare_gram_in_common(large_buckets))
        edges = self._confirmed(pairs).union(initial.select("node", "component"))
        return canonicalize_components(label_components(edges, scratch), scratch)

    def _with_leaders(self) -> DataFrame:
        """Pair each node with the few other nodes that lead a significant share of its buckets."""
        centrality = self.postings.groupBy("node").agg(
            F.sum("entries").alias("centrality")
        )
        leaders = (
            self.postings.join(hint_merge_join(centrality), "node")
            .groupBy("bucket")
            .agg(F.max(struct("centrality", "node"))["node"].alias("other"))
        )
        leader_pairs = salted_lookup_join(
            self.postings, leaders, "bucket", spread="node"
        ).filter("node != other")
        expected_collisions = (
            self.banding.bands * (self.percent / 100) ** self.banding.rows
        )
        return (
            leader_pairs.groupBy("node", "other")
            .count()
            .filter(col("count") >= expected_collisions / 3)
        )

    def _with_a_rare_gram_in_common(self, large_buckets: DataFrame) -> DataFrame:
        """Generate candidate pairs among the members of ``large_buckets`` by prefix filtering.

        An n-gram's frequency is the number of components that contain it. N-grams confined to one
        component cannot contribute to a missing edge, so they are dropped.
        """
        members = large_buckets.select("node", "component", "crowd").distinct()
        shingle_sets = self.scratch.table(
            members.join(hint_merge_join(self.sets), "node")
        )
        node_grams = shingle_sets.selectExpr(
            "node", "component", "explode(grams) AS gram"
        )
        frequencies = node_grams.groupBy("gram").agg(
            count_distinct("component").alias("holders")
        )
        shared_grams = (
            salted_lookup_join(
                node_grams, frequencies.filter("holders > 1"), "gram", spread="node"
            )
            .groupBy("node")
            .agg(
                sort_array(collect_list(struct("holders", "gram")))["gram"].alias(
                    "shared"
                )
            )
        )
        sizes = shingle_sets.selectExpr(
            "node", "component", "crowd", "bigint(size(grams)) AS size"
        )
        prefix_sql = f"slice(shared, 1, {prefix_length('size(shared)', self.percent)})"
        postings = (
            shared_grams.join(hint_merge_join(sizes), "node")
            .selectExpr(
                *sizes.columns,
                "size(shared) AS all",
                f"posexplode({prefix_sql}) AS (i, gram)",
            )
            .selectExpr(*sizes.columns, "gram", "bigint(`all` - i) AS rest")
        )
        return meetings(postings, self.percent, self.scratch).select(
            "small.node", "large.node"
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs that meet the Jaccard threshold.

        Sketches filter out most non-matches before the full sets are compared.
        """
        with_sketches = self._with_both_sides(
            pairs.select("node", "other").distinct(),
            self.nodes.select("node", "size", "sketch"),
        )
        min_size = least("size", "other_size")
        total_size = expr("size + other_size")
        sketches_match = self.banding.look_alike(col("sketch"), col("other_sketch"))
        candidates = with_sketches.filter(
            meets_jaccard_threshold(min_size, total_size, self.percent) & sketches_match
        )
        with_sets = self._with_both_sides(
            candidates.select("node", "other", total_size.alias("sum")), self.sets
        )
        overlap = size(array_intersect("grams", "other_grams")).cast("bigint")
        edges = with_sets.filter(
            meets_jaccard_threshold(overlap, col("sum"), self.percent)
        )
        return self.scratch.gathered_table(edges.select("node", "other"))

    def _with_both_sides(self, pairs: DataFrame, node_attrs: DataFrame) -> DataFrame:
        """Join ``node_attrs`` to both sides of each pair, prefixing the second with ``other_``."""
        other_attrs = node_attrs.toDF(
            "other", *(f"other_{name}" for name in node_attrs.columns[1:])
        )
        with_other = salted_lookup_join(
            self.scratch.slim_table(pairs), other_attrs, "other", spread="node"
        )
        return with_other.join(hint_merge_join(node_attrs), "node")


def _find_shared_buckets(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket size (``entries``) for buckets with multiple nodes."""
    postings = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        postings.groupBy("bucket")
        .agg(count("*").alias("entries"))
        .filter("entries > 1")
    )
    shared = salted_lookup_join(
        postings, scratch.gathered_table(bucket_sizes), "bucket", spread="node"
    )
    return scratch.gathered_table(shared)


def _generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    others = postings.selectExpr(
        "bucket", "node AS other", "component AS other_component"
    )
    pairs = postings.join(hint_merge_join(others), "bucket")
    return pairs.filter("component < other_component").select("node", "other")


def _iter_shingled_chunks(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for chunk in iter_text_chunks(batches):
        yield chunk["doc_id"], *hash_shingle_sets(pa.Table.from_batches([chunk]), words)


def _compute_signatures(
    words: int, banding: BandingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    minhash = None
    for ids, grams, offsets in _iter_shingled_chunks(words, batches):
        minhash = minhash or CirculantMinHash(banding.length, banding.seed)
        signatures = minhash.signatures(grams, offsets)
        yield pa.record_batch(
            {
                "doc_id": ids,
                "size": np.diff(offsets),
                "digest": list(
                    map(xxhash.xxh3_128_digest, np.split(grams, offsets[1:-1]))
                ),
                "buckets": _matrix_to_list_array(banding.buckets(signatures)),
                "sketch": _matrix_to_list_array(banding.sketches(signatures)),
            }
        )


def _compute_shingle_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, grams, offsets in _iter_shingled_chunks(words, batches):
        yield pa.record_batch(
            {"node": ids, "grams": list_array(grams.view(np.int64), offsets)}
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
