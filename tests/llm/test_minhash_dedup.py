"""Tests for circulant MinHash signatures and deduplication, using brute-force references."""

import random

import numpy as np
import pytest

from tallybook.llm import minhash_dedup, queries
from tallybook.llm.circulant import BandingConfig, CirculantMinHash
from tallybook.llm.minhash_dedup import drop_minhash_duplicates, minhash_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.llm.test_jaccard_join import brute_force, edited
from tests.support import assert_same_rows, sample


def expected_groups(
    texts: dict, shingle_size: int = 4, threshold_pct: int = 80
) -> list[tuple]:
    return [
        (*row, row[0] == row[2])
        for row in brute_force(texts, shingle_size, threshold_pct)
    ]


def test_signature_is_minimum_over_each_circular_shift_of_second_permutation():
    minhash = CirculantMinHash(length=40, points=5000)
    rng = np.random.default_rng(0)
    sets = [rng.integers(2**57, size=size, dtype=np.uint64) for size in (1, 7, 3000)]
    signatures = minhash.signatures(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    )
    assert sorted(minhash.scatter) == sorted(minhash.ranks) == list(range(5000))
    for elements, signature in zip(sets, signatures, strict=True):
        points = minhash.scatter[elements % 5000]
        assert list(signature) == [
            np.roll(minhash.ranks, -k)[points].min() for k in range(40)
        ]


def test_band_collision_rate_follows_jaccard_similarity():
    banding = BandingConfig.for_similarity(80)
    rng = np.random.default_rng(1)
    elements = rng.integers(2**57, size=(500, 100), dtype=np.uint64)
    minhash = CirculantMinHash(banding.length)
    offsets = np.arange(501) * 90
    left = minhash.signatures(elements[:, :90].ravel(), offsets)
    right = minhash.signatures(elements[:, 10:].ravel(), offsets)
    collisions = banding.buckets(left) == banding.buckets(right)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.02)
        and collisions.any(axis=1).all()
    )


def test_edge_case_texts_and_threshold_boundary(spark):
    words = [f"x{i}" for i in range(103)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "One two",
            " one\tTWO\n",
            "one two three",
            "É",
            "a a a a",
            "a a a a a a",
            "a a a",
        ),
        *(" ".join(words), " ".join(words[:83]), " ".join(words[21:])),
        *(random_text(3, 40_000), edited(random_text(3, 40_000), 300, 1)),
    ]
    result = minhash_components(with_edge_case_rows(documents(spark, texts)), 4, 80)
    assert_same_rows(result, expected_groups(dict(enumerate(texts))))


def test_transitive_matches_and_skewed_buckets_near_threshold(spark):
    chain = random_text(1, 700).split()
    texts = [" ".join(chain[i : i + 100]) for i in range(0, 600, 10)]
    texts += [edited(random_text(10 + i % 2, 100), 1 + i % 5, i) for i in range(200)]
    texts += [
        f"{random_text(5, 100)} {random_text(100 + i % 60, 5 + i % 31)}"
        for i in range(120)
    ]
    texts += [random_text(i, 12, vocabulary=2) for i in range(40)]
    random.Random(0).shuffle(texts)
    result = minhash_components(documents(spark, texts), 4, 80)
    assert_same_rows(result, expected_groups(dict(enumerate(texts))))


def test_only_documents_that_share_a_band_are_linked(spark):
    texts = [random_text(1, 100), edited(random_text(1, 100), 1, 0)]
    single_band_config = BandingConfig(bands=1, rows=300, tolerance=300)
    result = minhash_components(documents(spark, texts), banding=single_band_config)
    assert [row.kept for row in result.collect()] == [True, True]


def test_large_clusters_and_boilerplate_generate_few_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = minhash_dedup._LshSearch._confirmed

    def confirmed_spy(search, pairs):
        pair_counts.append(pairs.count())
        return original_confirmed(search, pairs)

    monkeypatch.setattr(minhash_dedup._LshSearch, "_confirmed", confirmed_spy)
    template = random_text(1, 300)
    texts = [
        f"{template} {random_text(2 + i % 2, 20 + 75 * (i % 2))} own{i}"
        for i in range(1000)
    ]
    texts += [f"{template} {random_text(10 + i, 150)}" for i in range(300)] + [
        random_text(4, 150)
    ] * 500
    deduplicated = drop_minhash_duplicates(documents(spark, texts))
    assert_same_rows(deduplicated, [(i, texts[i]) for i in (0, 1, *range(1000, 1301))])
    assert sum(pair_counts) < 3 * len(texts)


def test_empty_input(spark):
    assert minhash_components(documents(spark, [])).collect() == []


def test_minhash_groups_query_on_sample_data(spark, data_root):
    docs = sample(data_root / "sf0.001", "documents").to_pydict()
    expected = expected_groups(dict(zip(docs["doc_id"], docs["text"], strict=True)))
    assert_same_rows(
        queries.minhash_groups(spark, str(data_root / "sf0.001")), expected
    )
