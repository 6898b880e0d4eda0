"""Tests for approximate nearest neighbour search, using exact search as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import permutation_index, pivot_files, queries
from tallybook.llm.permutation_index import PermutationIndex
from tests.llm.corpus import make_shuffled_df, with_edge_case_rows
from tests.support import sample, tuples

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def compute_recall(result, vectors: dict, query_ids: list[int]) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rows, hits = sorted(tuples(result)), 0
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.array(vectors[query_id], np.float64), axis=1
        )
        exact_ids = [i for i in ids[np.lexsort((ids, distances))] if i != query_id][:10]
        neighbours = [row[1:] for row in rows if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row[2], row[1]))
        assert [d for _, _, d in neighbours] == pytest.approx(
            [distances[ids == i][0] for _, i, _ in neighbours]
        )
        hits += len({vec_id for _, vec_id, _ in neighbours}.intersection(exact_ids))
    return hits / (10 * len(query_ids))


def test_clustered_vectors_with_many_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(permutation_index, "QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(0)
    points = (10 * rng.normal(size=(40, 8)))[np.arange(3000) % 40] + rng.normal(
        size=(3000, 8)
    )
    points[2000:] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_shuffled_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    PermutationIndex.build(vectors_df, str(tmp_path), shard_size=250)
    index = PermutationIndex(spark, str(tmp_path))
    query_ids = list(range(0, 3000, 21))
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 21 = 0")), vectors, query_ids
        )
        >= 0.95
    )
    assert index.settings[8].probes < 50 and index.settings[8].shortlist < 0.2 * 250
    shards = spark.read.parquet(str(tmp_path / "length_8/shards")).filter(
        "vec_id IS NOT NULL"
    )
    shard_sizes = [count for _, count in tuples(shards.groupBy("shard").count())]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 350


def test_invalid_vectors_ties_and_few_candidates(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    vectors = [
        [1, 0],
        [1, 3],
        [1, -3],
        [1, 0],
        [1, 0, 0],
        [1, 0, 2],
        [5],
        *invalid_vectors,
    ]
    vectors_df = with_edge_case_rows(
        make_shuffled_df(spark, VECTORS_SCHEMA, list(enumerate(vectors))), "vec_id"
    )
    index = PermutationIndex.build(vectors_df, str(tmp_path))
    result = index.search(vectors_df.filter("vec_id NOT IN (1, 2, 3, 4)"))
    expected_2d = [(0, 1, 3, 0.0), (0, 2, 1, 3.0), (0, 3, 2, 3.0)]
    assert sorted(tuples(result)) == [*expected_2d, (5, 1, 4, 2.0)]


@pytest.mark.parametrize("depth", [1, 40, pivot_files.MAX_DEPTH])
def test_inverted_file_footrule_distance_matches_reference(depth):
    rng = np.random.default_rng(0)
    pivots, vectors, points = (rng.normal(size=(count, 6)) for count in (300, 20, 5))
    zeros = [0] * len(vectors)
    table = pa.table(
        {"shard": zeros, "vec_id": range(20), "vector": list(vectors), "home": zeros}
    )
    shard = pivot_files.Shard(
        pivot_files.build_inverted_files(table, pivots, depth), len(pivots), depth
    )

    def rank_pivots(vector):
        return np.minimum(
            np.argsort(np.argsort(np.linalg.norm(pivots - vector, axis=1))), depth
        )

    expected = [
        [np.abs(rank_pivots(point) - rank_pivots(v)).sum() / 2 for v in vectors]
        for point in points
    ]
    assert (
        shard.footrule(pivot_files.find_nearest_pivots(points, pivots, depth)).tolist()
        == expected
    )


def test_empty_input(spark, tmp_path):
    index = PermutationIndex.build(
        make_shuffled_df(spark, VECTORS_SCHEMA, []), str(tmp_path)
    )
    assert (
        index.search(make_shuffled_df(spark, VECTORS_SCHEMA, [(1, [1.0])])).collect()
        == []
    )


def test_recall_on_sample_data(spark, data_root):
    vectors = dict(row[:2] for row in tuples(sample(data_root / "sf0.1", "embeddings")))
    result = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert compute_recall(result, vectors, [i for i in vectors if i % 100 == 0]) >= 0.9
