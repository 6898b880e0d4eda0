"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import components, jaccard_join, queries, shingles
from tallybook.llm.frames import ScratchDir
from tallybook.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, sample


def build_shingle_sets(texts: dict, shingle_size: int = 5) -> dict:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    return shingle_sets


def brute_force(
    texts: dict, shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    sets = build_shingle_sets(texts, shingle_size)
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                d: low if c == high else c for d, c in component_ids.items()
            }
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


def edited(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("aAb \n\x0b\x1f", max_size=20), min_size=1),
    st.integers(1, 4),
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, size):
    hashes, offsets = shingles.hash_shingle_sets(
        pa.table({"text": pa.array(texts, pa.string())}), size
    )
    hashed = np.split(hashes, offsets[1:-1])
    expected = build_shingle_sets(dict(enumerate(texts)), size)
    assert list(map(len, hashed)) == list(map(len, expected.values()))
    for a, b in combinations(expected, 2):
        assert len(np.intersect1d(hashed[a], hashed[b])) == len(
            expected[a] & expected[b]
        )


def test_edge_case_texts_and_threshold_boundary(spark):
    words = [f"x{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "One two",
            " one\tTWO\n",
            "one two three",
            "É",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
        ),
        *(" ".join(words), " ".join(words[:79]), " ".join(words[26:])),
        *(random_text(3, 40_000), edited(random_text(3, 40_000), 300, 1)),
    ]
    result = similarity_components(with_edge_case_rows(documents(spark, texts)))
    assert_same_rows(result, brute_force(dict(enumerate(texts))))


@pytest.mark.parametrize(("size", "percent"), [(5, 75), (1, 50)])
def test_chains_and_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    chain_words = random_text(1, 700).split()
    texts = [" ".join(chain_words[i : i + 100]) for i in range(0, 600, 12)]
    texts += [edited(random_text(10 + i % 3, 100), 1 + i % 5, i) for i in range(150)]
    texts += [random_text(i, 12, vocabulary=2) for i in range(40)]
    random.Random(0).shuffle(texts)
    result = similarity_components(documents(spark, texts), size, percent)
    assert_same_rows(result, brute_force(dict(enumerate(texts)), size, percent))


def test_finds_all_similar_pairs_between_representatives(spark):
    texts = [edited(random_text(i % 2, 100), 1 + i % 4, i) for i in range(60)]
    sets = build_shingle_sets(dict(enumerate(texts)))
    all_pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    ]
    similar_pairs, members = find_similar_pairs(
        documents(spark, [*texts, texts[7].upper(), None])
    )
    assert_same_rows(similar_pairs, [pair for pair in all_pairs if pair[2] >= 0.75])
    assert_same_rows(members, [*((i, i) for i in sets), (60, 7), (61, 61)])


def test_large_cluster_needs_few_pair_comparisons(spark, monkeypatch):
    pair_counts = []
    original_count_overlaps = jaccard_join.count_overlaps

    def count_overlaps_spy(pairs, sets):
        pair_counts.append(pairs.count())
        return original_count_overlaps(pairs, sets)

    monkeypatch.setattr(jaccard_join, "count_overlaps", count_overlaps_spy)
    texts = [edited(random_text(1, 150), 1, i) for i in range(1000)] + [
        random_text(2, 150)
    ] * 1000
    deduplicated = drop_near_duplicates(documents(spark, texts))
    assert_same_rows(deduplicated, [(0, texts[0]), (1000, texts[1000])])
    assert sum(pair_counts) < 5000


def test_candidate_pairs_scale_linearly_for_clusters_sharing_a_template(
    spark, monkeypatch
):
    def make_pages(count: int) -> list[str]:
        templates = [
            f"{random_text(0, 304)} {random_text(1, 35)}",
            f"{random_text(0, 304)} {random_text(2, 80)}",
        ]
        return [f"{templates[i % 2]} page{i}" for i in range(count)]

    def spy_on(func_name: str, get_pairs_df) -> None:
        original = getattr(jaccard_join, func_name)

        def spy(*args):
            result = original(*args)
            pair_counts.append(get_pairs_df(args, result).count())
            return result

        monkeypatch.setattr(jaccard_join, func_name, spy)

    pair_counts = []
    spy_on("meetings", lambda _, candidates: candidates)
    spy_on("count_overlaps", lambda args, _: args[0])
    result = similarity_components(documents(spark, make_pages(2000)))
    assert sum(pair_counts) <= 2000
    assert_same_rows(
        result.filter("doc_id < 60"), brute_force(dict(enumerate(make_pages(60))))
    )
    assert_same_rows(result.groupBy("component_id").count(), [(0, 1000), (1, 1000)])


def test_labels_components_too_large_for_a_single_task(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 400)
    edges = spark.range(1000).selectExpr("id", "id + 2 AS next").repartition(5)
    with ScratchDir(spark, "chains") as scratch:
        labels = components.label_components(edges, scratch).collect()
    assert sorted(node for node, _ in labels) == list(range(1002))
    assert len({(node % 2, label) for node, label in labels}) == 2
    assert len({label for _, label in labels}) == 2


def test_empty_input(spark):
    assert similarity_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    docs = sample(data_root / "sf0.001", "documents").to_pydict()
    expected = brute_force(dict(zip(docs["doc_id"], docs["text"], strict=True)))
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(data_root / "sf0.001")), expected
    )
