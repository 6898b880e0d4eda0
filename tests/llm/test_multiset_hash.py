"""Tests for multiset fingerprints, using a pure Python reference implementation."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from tallybook.llm import multiset_hash as hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, make_shuffled_df, with_edge_case_rows
from tests.support import assert_same_rows, explain_plan, tuples

VERSIONS_SCHEMA = "doc_id BIGINT, text STRING, edited STRING, other STRING"


def reference_fingerprint(text: str | None) -> str:
    lanes = [0] * hashes.NUM_LANES
    for paragraph in filter(None, (text or "").split("\n")):
        for lane, digit in enumerate(hashlib.sha512(paragraph.encode()).hexdigest()):
            lanes[lane] += 2 * int(digit, 16) - 15
    return "".join(f"{lane % hashes.MODULUS:04x}" for lane in lanes)


def make_paragraphs(start: int, stop: int, step: int = 1) -> str:
    return "\n".join(f"paragraph {i}" for i in range(start, stop, step))


def test_incremental_and_full_fingerprints_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb\nc", "a\nb", "a\nx\nc\nd", "same\n" * 5000]
    rows = [(i, text, texts[i - 1], texts[i - 2]) for i, text in enumerate(texts)]
    versions = with_edge_case_rows(
        make_shuffled_df(spark, VERSIONS_SCHEMA, rows)
    ).withColumn("fingerprint", lit(1))
    result = hashes.compare_texts(versions, ["edited"], ["other"])
    assert not any(
        operator in explain_plan(result) for operator in ("Python", "Arrow", "Exchange")
    )
    actual = result.collect()
    expected = {text: reference_fingerprint(text) for text in texts}
    assert len(actual) == 3 * len(texts)
    for row in actual:
        assert (row.fingerprint, row.lanes, row.row) == (
            expected[row.text],
            "mine",
            "mine",
        )
        assert row.edited_fingerprint == expected[row.edited]
        assert row.other_fingerprint == expected[row.other]
        assert 0 <= row.near_edited <= 1
    assert (
        hashes.compare_texts(make_shuffled_df(spark, VERSIONS_SCHEMA, [])).collect()
        == []
    )


def test_similarity_estimates_paragraph_overlap(spark):
    edits = [
        make_paragraphs(99, -1, -1),
        *(make_paragraphs(i, i + 100) for i in (10, 50, 100)),
    ]
    rows = [(i, make_paragraphs(0, 100), edit, None) for i, edit in enumerate(edits)]
    rows.append((4, None, None, None))
    result = hashes.compare_texts(
        make_shuffled_df(spark, VERSIONS_SCHEMA, rows), ["edited"]
    ).orderBy("doc_id")
    similarities = [row.near_edited for row in result.collect()]
    assert similarities[0] == similarities[4] == 1
    assert similarities[1:4] == pytest.approx([0.9, 0.5, 0], abs=0.2)


def test_updates_stored_fingerprint_without_original_text(spark):
    stored = hashes.from_hex(lit(reference_fingerprint("a\nb\nb")))
    after_add = hashes.add_fingerprint(stored, hashes.fingerprint(lit("c")))
    updated = hashes.to_hex(
        hashes.subtract_fingerprint(after_add, hashes.fingerprint(lit("b")))
    )
    assert tuples(spark.range(1).select(updated)) == [
        (reference_fingerprint("c\nb\na"),)
    ]


def test_group_fingerprint_matches_concatenated_texts(spark):
    rows = [("a\nb", "x"), ("c", "x"), (None, "x"), ("c\nb\na", None)]
    result = hashes.group_fingerprints(
        make_shuffled_df(spark, "text STRING, lane STRING", rows), "lane"
    )
    assert_same_rows(
        result, [(key, reference_fingerprint("a\nb\nc")) for key in ("x", None)]
    )
