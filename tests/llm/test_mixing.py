"""Tests for curriculum mixing, using hand-computed targets and demand."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallybook.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_shuffled_df, with_edge_case_rows
from tests.support import assert_same_rows, make_df, tuples

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SCHEDULES_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def make_corpus(spark, source_counts: dict, words: int = 10):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return make_shuffled_df(
        spark, DOCS_SCHEMA, [(i, "word " * words, s) for i, s in enumerate(sources)]
    )


def test_document_sizes_for_edge_case_texts_and_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a\x0bb\x0cc\rd", "word " * 1_000_000]
    docs = with_edge_case_rows(
        make_shuffled_df(
            spark, DOCS_SCHEMA, [(i, text, None) for i, text in enumerate(texts)]
        )
    )
    expected = [
        (i, None, len((text or "").encode().split())) for i, text in enumerate(texts)
    ]
    assert_same_rows(mixing.compute_document_sizes(docs), expected)


def test_redistributes_excess_from_capped_sources(spark):
    # Weights follow code point order: Z=1, a=2, é=3, null=1. The excess from é pushes a to its cap.
    docs = make_corpus(spark, {"a": 12, "é": 1, None: 40, "Z": 47})
    plan = queries.build_curriculum_plan(docs).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"é": 30, "a": 360, "Z": 305, None: 305})
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.taken
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
    assert all(
        abs(sampled_words[source] - target) <= 5 for source, target in targets.items()
    )
    assert sorted(
        queries.build_curriculum_plan(docs.repartition(5)).collect()
    ) == sorted(plan)


def test_training_order_follows_schedules(spark):
    docs = with_edge_case_rows(
        make_corpus(spark, {"fading": 200, "late": 200, "unwanted": 50, "off": 50})
    )
    schedules = [("fading", [2.0, 0.0]), ("late", [0.0, 0.0, 4.0]), ("off", [0.0])]
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), make_df(spark, SCHEDULES_SCHEMA, schedules)
    )
    order = tuples(mixing.build_training_order(docs, plan).select("position", "source"))
    assert order == sorted(order, key=lambda row: row[0])
    for progress, expected_fading, expected_late in [
        (0.5, 187.5, 0),
        (0.75, 234.4, 62.5),
        (1, 250, 250),
    ]:
        counts = Counter(source for position, source in order if position <= progress)
        assert (counts["fading"], counts["late"]) == pytest.approx(
            (expected_fading, expected_late), abs=0.6
        )
    assert len(order) == 500


def test_copies_and_positions_match_sequential_reference(spark):
    schedules = {"a": [3.0, 0.0, 1.0], "b": [0.5, 2.0]}
    rows = [(i, "word " * (i * 7 % 23), "a" if i % 5 == 0 else "b") for i in range(150)]
    sizes = mixing.compute_document_sizes(make_shuffled_df(spark, DOCS_SCHEMA, rows))
    plan = mixing.plan_mix(sizes, make_df(spark, SCHEDULES_SCHEMA, schedules.items()))
    for source, weights in schedules.items():
        source_rows = (
            plan.filter(plan.source == source)
            .orderBy(xxhash64("doc_id", lit(0)))
            .collect()
        )
        progress = np.linspace(0, 1, 100_001)
        demand = np.cumsum(
            np.interp(progress, np.linspace(0, 1, len(weights)), weights)
        )
        demand = demand * source_rows[0].target / demand[-1]
        words_read = 0
        expected = defaultdict(list)
        for row in 3 * source_rows:
            if row.size and words_read + row.size / 2 < row.target:
                expected[row.doc_id].append(
                    np.interp(words_read + row.size / 2, demand, progress)
                )
            words_read += row.size
        for row in source_rows:
            assert row.positions == pytest.approx(expected[row.doc_id], abs=1e-3)
            assert row.taken == row.size * len(expected[row.doc_id])


def test_breaks_position_ties_by_doc_id(spark):
    docs = make_corpus(spark, {"b": 1, "a": 1, "c": 1})
    schedules = make_df(spark, SCHEDULES_SCHEMA, [(source, [1.0]) for source in "abc"])
    order = mixing.build_training_order(
        docs, mixing.plan_mix(mixing.compute_document_sizes(docs), schedules)
    )
    assert tuples(order.select("position", "doc_id")) == [(0.5, 0), (0.5, 1), (0.5, 2)]


def test_empty_input_and_empty_documents(spark):
    assert queries.build_curriculum_plan(make_corpus(spark, {})).collect() == []
    plan = queries.build_curriculum_plan(make_corpus(spark, {"a": 1}, words=0))
    assert tuples(plan) == [(0, "a", 0, 0, 0.0, 0, [])]


def test_curriculum_mix_query_on_sample_data(spark, data_root):
    by_source = defaultdict(list)
    for row in queries.curriculum_mix(spark, str(data_root / "sf0.01")).collect():
        by_source[row.source_size, row.target].append(row)
    sizes, targets = zip(*by_source, strict=True)
    assert sum(targets) == pytest.approx(sum(sizes))
    for (size, target), rows in by_source.items():
        assert sum(row.size for row in rows) == size
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
