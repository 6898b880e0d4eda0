"""Tests for the Merkle manifest, checked against full reference trees built in plain Python."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallybook.llm import queries
from tallybook.llm.merkle import MerkleManifest, compute_root_from_proof
from tests.llm.corpus import EDGE_CASE_TEXTS, make_shuffled_df, with_edge_case_rows
from tests.support import assert_same_rows, explain_plan, tuples

DOCS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: its (left, right) siblings at every level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        pairs = list(batched(nodes, 2))
        for leaf_index, proof in enumerate(proofs):
            pair_index, offset = divmod(leaf_index >> level, 2)
            proof.append(
                (
                    "".join(pairs[pair_index][:offset]),
                    "".join(pairs[pair_index][offset + 1 :]),
                )
            )
        nodes, level = [sha256(*pair) for pair in pairs], level + 1
    return nodes[0], proofs


def brute_force(original_rows: list[tuple], audited_rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        original_rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])
    )
    groups = [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[2])]
    subtrees = [tree(list(map(leaf_of, rows))) for rows in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees])
    audited_leaves = {row[0]: leaf_of(row) for row in audited_rows}
    report = []
    for rows, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs, strict=True
    ):
        for row, proof in zip(rows, proofs, strict=True):
            computed_root = audited_leaves[row[0]]
            for left, right in proof + subroot_proof:
                computed_root = sha256(left, computed_root, right)
            proof_hash = sha256(
                *(left + right for left, right in proof + subroot_proof)
            )
            report.append(
                (
                    row[0],
                    leaf_of(row),
                    subroot,
                    root,
                    proof_hash,
                    computed_root,
                    computed_root == root,
                )
            )
    return report


def make_corpus(docs_per_lang: dict) -> list[tuple]:
    langs = [lang for lang, count in docs_per_lang.items() for _ in range(count)]
    return [
        (i * 37 % 1009 - 500, "web", lang, i, f"text {i}")
        for i, lang in enumerate(langs)
    ]


@pytest.mark.parametrize("stride", [2, 3])
def test_regenerates_all_proofs_from_a_subset_of_levels(spark, tmp_path, stride):
    rows = make_corpus(
        {None: 1, "": 2, "Z": 3, "a": 8, "é": 9, "\U0001f600": 17, "￿": 65}
    )
    MerkleManifest.build(
        make_shuffled_df(spark, DOCS_SCHEMA, rows), str(tmp_path), stride=stride
    )
    manifest = MerkleManifest(spark, str(tmp_path))
    proofs = manifest.proofs().withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    )
    actual = [
        (
            *row[:4],
            sha256(*(left + right for left, right in row.proof)),
            row.folded,
            True,
        )
        for row in proofs.collect()
    ]
    assert_same_rows(actual, brute_force(rows, rows))
    tiers = spark.read.parquet(*map(str, tmp_path.glob("tier_*")))
    assert tiers.agg(F.sum(size("nodes"))).first()[0] < 1.6 * len(rows)

    selected_proofs = manifest.proofs(
        make_shuffled_df(spark, "doc_id BIGINT", [(rows[50][0],), (10**6,)])
    )
    assert (
        selected_proofs.collect()
        == proofs.drop("folded").filter(f"doc_id = {rows[50][0]}").collect()
    )


def test_edge_case_rows_and_tampered_fields(spark):
    texts = [*EDGE_CASE_TEXTS, "-", "1:x", "long " * 500_000]
    rows = [(i, text, [None, "en"][i % 2], None, text) for i, text in enumerate(texts)]
    tampered = [(0, "", None, None, None), (1, "", "en", 0, ""), *rows[2:]]
    original_df, audited_df = (
        with_edge_case_rows(make_shuffled_df(spark, DOCS_SCHEMA, data))
        for data in (rows, tampered)
    )
    report = queries.build_audit_report(original_df, audited_df)
    assert_same_rows(report, brute_force(rows, tampered))
    assert "Python" not in explain_plan(report) and "Broadcast" not in explain_plan(
        report
    )


def test_single_leaf_is_root_and_unlisted_row_fails_verification(spark):
    rows = make_corpus({"en": 2})
    report = queries.build_audit_report(
        make_shuffled_df(spark, DOCS_SCHEMA, rows[:1]),
        make_shuffled_df(spark, DOCS_SCHEMA, rows),
    )
    leaf = leaf_of(rows[0])
    verified_row = (rows[0][0], leaf, leaf, leaf, sha256(), leaf, True)
    assert_same_rows(report, [verified_row, (rows[1][0], *[None] * 5, False)])


def test_empty_input(spark, tmp_path):
    manifest = MerkleManifest.build(
        make_shuffled_df(spark, DOCS_SCHEMA, []), str(tmp_path)
    )
    assert (manifest.summary.root, tuples(manifest.proofs())) == (None, [])
