"""Tests for exact substring deduplication, using a brute-force sliding window reference."""

import hashlib
import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import queries, stretches, suffix_dedup
from tallybook.llm.arrays import flatten_bytes
from tallybook.llm.stretches import find_anchor_spans
from tallybook.llm.suffix_dedup import (
    SuffixIndex,
    remove_spans,
    remove_duplicate_substrings,
)
from tallybook.llm.suffix_order import SuffixArray, find_duplicate_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, explain_plan, sample


def brute_force(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(data[start : start + window])
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        result[doc_id] = (
            len(data),
            deduplicated,
            [(start, end - start) for start, end in spans],
        )
    return result


def collect_by_doc_id(df) -> dict:
    return {
        r.doc_id: (r.n_bytes, r.kept, list(map(tuple, r.removed))) for r in df.collect()
    }


def make_overlapping_texts(count: int) -> list[str]:
    """Generate texts that each wrap a random slice of a shared passage in random words."""
    rng = random.Random(1)
    passage = random_text(0, 60)
    excerpts = [
        passage[rng.randrange(40) : -1 - rng.randrange(200)] for _ in range(count)
    ]
    return [
        f"{random_text(i, 4, 3)}{excerpt}{random_text(-i, 4, 3)}"
        for i, excerpt in enumerate(excerpts, 1)
    ]


def find_duplicate_spans(texts: list[str], window: int) -> list[tuple]:
    """Return (row, start, length) per anchor span, using small batches so texts cross batch boundaries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stretches, "_TILE", 50)
        patch.setattr(stretches, "STRETCHES_AT_ONCE", 20)
        batches = list(
            find_anchor_spans(*flatten_bytes(pa.array(texts, pa.string())), window)
        )
    return [span for batch in batches for span in zip(*batch[:3], strict=True)]


def test_edge_case_texts_and_rows(spark):
    base = random_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base[:700] + "é" + base[700:],
        "#" + base[100:199] + "#" + base[300:400] + "#",
        "q" * 60,
        "q" * 60,
        "ab" * 3000,
        random_text(2, 30_000) + random_text(2, 50),
    ]
    result = remove_duplicate_substrings(with_edge_case_rows(documents(spark, texts)))
    assert collect_by_doc_id(result) == brute_force(dict(enumerate(texts)), 100)


def test_random_binary_alphabet_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "TIES_PER_GROUP", 200)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(150))) for _ in range(500)
    ]
    result = remove_duplicate_substrings(
        documents(spark, texts), min_bytes=24, batches=4
    )
    assert collect_by_doc_id(result) == brute_force(dict(enumerate(texts)), 24)


def test_skewed_prefix_is_split_across_groups(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "TIES_PER_GROUP", 20)
    texts = make_overlapping_texts(300)
    result = remove_duplicate_substrings(documents(spark, texts), batches=1)
    assert collect_by_doc_id(result) == brute_force(dict(enumerate(texts)), 100)


def test_reopened_index_finds_duplicates_from_earlier_batches(spark, tmp_path):
    texts = make_overlapping_texts(150)
    docs, actual = documents(spark, texts), {}
    for first_id, expected_levels in [(0, [0]), (50, [1]), (100, [1, 0])]:
        index = SuffixIndex(spark, str(tmp_path), min_bytes=40)
        batch = docs.filter(f"doc_id BETWEEN {first_id} AND {first_id + 49}")
        actual |= collect_by_doc_id(remove_spans(batch, index.add([batch], docs)))
        assert list(index.runs.levels.values()) == expected_levels
    assert actual == brute_force(dict(enumerate(texts)), 40)
    assert len(index.runs.superseded()) == 1
    with pytest.raises(ValueError, match="holds ids up to 149"):
        index.add([batch], docs)
    with index.runs as runs:
        older_run, newer_run = runs.read_all()
        plan = explain_plan(suffix_dedup._merge_scan(newer_run, [older_run]))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_failed_add_leaves_index_unchanged(spark, tmp_path):
    docs = documents(spark, [random_text(1, 50)] * 2)
    index = SuffixIndex(spark, str(tmp_path))
    with pytest.raises(ValueError, match="can't take 0"):
        index.add([docs, docs], docs)
    assert (index.runs.levels, index.runs.superseded()) == ({}, [])
    assert SuffixIndex(spark, str(tmp_path)).runs.last_id is None


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=120), max_size=5), st.integers(8, 70))
def test_every_window_is_in_exactly_one_anchor_span(texts, window):
    covered_windows = [
        (row, start + i)
        for row, start, length in find_duplicate_spans(texts, window)
        for i in range(length - window + 1)
    ]
    assert covered_windows == [
        (r, i) for r, t in enumerate(texts) for i in range(len(t) - window + 1)
    ]


@settings(deadline=None, database=None)
@given(st.text("ab\0é", min_size=1, max_size=150), st.integers(1, 30))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = text.encode()
    suffixes = [data[start:].ljust(depth, b"\0")[:depth] for start in range(len(data))]
    suffix_array = SuffixArray.of(
        np.frombuffer(data, np.uint8), np.arange(len(data)), depth
    )
    assert suffix_array.order.tolist() == sorted(
        range(len(data)), key=suffixes.__getitem__
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]
    assert suffix_array.common.tolist() == [0, *lcp_lengths]


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\0", max_size=120), max_size=5), st.integers(8, 40))
def test_find_duplicate_windows_matches_brute_force(texts, window):
    span_texts = [
        texts[row][start : start + n]
        for row, start, n in find_duplicate_spans(texts, window)
    ]
    windows = [
        text[i : i + window]
        for text in span_texts
        for i in range(len(text) - window + 1)
    ]
    duplicate_mask = find_duplicate_windows(
        *flatten_bytes(pa.array(span_texts, pa.string())), window
    )
    assert duplicate_mask.tolist() == [
        text in windows[:i] for i, text in enumerate(windows)
    ]


def test_stored_level_is_sorted_by_suffix_prefix(spark, tmp_path):
    texts = make_overlapping_texts(40)
    docs = documents(spark, texts)
    SuffixIndex(spark, str(tmp_path)).add([docs], docs)
    for file in tmp_path.glob("*/run-*/*.parquet"):
        rows = pq.read_table(file).drop_null().to_pylist()
        assert rows and rows == sorted(rows, key=lambda suffix: suffix["prefix"])
        for prefix, _, _, doc_id, start, length in map(dict.values, rows):
            assert prefix in texts[doc_id].encode()[start : start + length]


def test_long_run_of_repeated_bytes_uses_bounded_memory():
    batch = pa.record_batch({"doc_id": [1], "text": [" " * 4_000_000]})
    tracemalloc.start()
    row_count = sum(map(len, suffix_dedup._generate_suffixes(iter([batch]), 100)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count < 100 and peak_bytes < 150_000_000


def test_incremental_batch_fetches_only_candidate_documents(
    spark, tmp_path, monkeypatch
):
    texts = [random_text(i, 100) for i in range(200)] + [
        f"new {random_text(7, 60)} end"
    ]
    docs = documents(spark, texts)
    index = SuffixIndex(spark, str(tmp_path))
    index.add([docs.filter("doc_id < 200")], docs)
    fetched_ids = []
    original_compare = suffix_dedup._compare

    def compare_spy(candidates, corpus, *args):
        fetched_ids.extend(row.doc_id for row in corpus.collect())
        return original_compare(candidates, corpus, *args)

    monkeypatch.setattr(suffix_dedup, "_compare", compare_spy)
    batch = docs.filter("doc_id = 200")
    actual = collect_by_doc_id(remove_spans(batch, index.add([batch], docs)))
    assert actual[200] == brute_force(dict(enumerate(texts)), 100)[200]
    assert sorted(fetched_ids) == [7, 200]


def test_repeated_passages_query_on_sample_data(spark, data_root):
    docs = sample(data_root / "sf0.001", "documents").to_pydict()
    expected = brute_force(dict(zip(docs["doc_id"], docs["text"], strict=True)), 100)
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.001")),
        [
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(removed_spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
            for doc_id, (size, deduplicated, removed_spans) in expected.items()
        ],
    )
