"""Predefined queries that run the corpus operators over whole tables and return compact reports."""

import os
from collections.abc import Callable
from datetime import UTC, datetime
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallybook.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    minhash_dedup,
    mixing,
    packing,
    secret_scan,
    suffix_dedup,
    warc,
)
from tallybook.llm.content_archive import ContentArchive
from tallybook.llm.frames import ScratchDir, hint_merge_join
from tallybook.llm.id_digests import id_list_digests
from tallybook.llm.merkle import MerkleManifest
from tallybook.llm.permutation_index import PermutationIndex
from tallybook.llm.prefix_trie import PrefixTrie
from tallybook.session import new_work_dir

# Weight schedules, assigned to sources round-robin, that average 1, 2 and 3 over training. The
# lowest weight decreases, the highest increases by the same amount, and the middle one is constant.
CURRICULUM = [[1.5, 0.5], [2.0], [2.5, 3.5]]
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# The pages table has no capture timestamps, so use a fixed one.
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_languages(docs: DataFrame) -> DataFrame:
    """Fit a language identifier on a 75% training split of ``docs`` and label every document."""
    model = language_id.fit_language_model(docs.filter(~_is_held_out()))
    return language_id.identify_languages(docs, model)


def build_curriculum_plan(docs: DataFrame) -> DataFrame:
    """Plan a data mix that follows `CURRICULUM` and has the same total word count as ``docs``."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_round_robin_schedules(sizes, CURRICULUM)
    )


def build_packed_pieces(
    docs: DataFrame,
    pack_fn: Callable = packing.pack_documents,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack ``docs`` with ``pack_fn`` and add a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    leading_cols = "doc_id, start, length"
    pieces = pack_fn(docs, tokenizer_path, END_OF_DOCUMENT)
    return pieces.selectExpr(
        *leading_cols.split(", "),
        "crc32(ids) AS ids_crc32",
        f"* EXCEPT ({leading_cols})",
    )


def build_audit_report(expected_docs: DataFrame, actual_docs: DataFrame) -> DataFrame:
    """Verify ``actual_docs`` against a Merkle manifest built from ``expected_docs``."""
    path = new_work_dir(expected_docs.sparkSession, "merkle-manifest")
    results = MerkleManifest.build(expected_docs, path).verify(actual_docs)
    sibling_hashes = (
        "array_join(transform(proof, step -> concat(step.left, step.right)), '')"
    )
    return results.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({sibling_hashes}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's metrics and a digest of the ids of the conversations that end there."""
    endings = hint_merge_join(id_list_digests(trie.endings, "node", "conv_id"))
    return trie.nodes.join(endings, "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate substrings of 100+ bytes and a digest of the remaining text."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, ordered by first use."""
    plan = build_curriculum_plan(read_table(spark, data_dir, "documents"))
    first_position = get("positions", 0).alias("first_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    predictions = with_languages(read_table(spark, data_dir, "documents"))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, treating it as a repository and its source as the owner.

    ``spans`` lists the full matches of the base rules, so an assignment's span starts at the
    variable name. It also lists each owner-specific credential under the kind 'live'.
    """

    def filter_secrets(field: str, value: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def format_spans(secrets_by_kind: dict[str, Column]) -> Column:
        def build_spans(order: int, kind: str) -> Column:
            labels = (lit(order).alias("order"), lit(kind).alias("kind"))
            start_field = "start" if kind == "live" else "match_start"
            return transform(
                secrets_by_kind[kind],
                lambda s: struct(
                    s[start_field].alias("start"), *labels, s.end.alias("end")
                ),
            )

        sorted_spans = sort_array(
            concat(*starmap(build_spans, enumerate(secrets_by_kind)))
        )
        formatted = transform(
            sorted_spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(array_distinct(formatted), ",")

    base_matches = {
        rule.kind: filter_secrets("kind", rule.kind) for rule in secret_scan.BASE_RULES
    }
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(matches).cast("bigint").alias(f"n_{kind}")
            for kind, matches in base_matches.items()
        ),
        sha2(format_spans(base_matches), 256).alias("base_sha256"),
        format_spans(base_matches | {"live": filter_secrets("verdict", "live")}).alias(
            "spans"
        ),
        size(filter_secrets("verdict", "example")).cast("bigint").alias("n_examples"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece after packing into 2,048-token sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return jaccard_join.similarity_components(read_table(spark, data_dir, "documents"))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% similarity of four-word shingles and flag the ones to keep."""
    docs = read_table(spark, data_dir, "documents")
    return minhash_dedup.minhash_components(docs, words=4, min_percent=80)


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in 10+ documents, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_common_lines(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = PermutationIndex.build(embeddings, new_work_dir(spark, "permutation-index"))
    return index.search(embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, export them to WARC, and summarize the captures."""
    with ScratchDir(spark, "web-archive") as scratch:
        archive = ContentArchive(spark, scratch.path())
        warc_dir = scratch.path()
        archive.add_pages(read_table(spark, data_dir, "pages"), CAPTURED_AT)
        warc.write_warc(archive.records(), warc_dir)
        return warc.describe_captures(warc.read_warc(spark, warc_dir))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
