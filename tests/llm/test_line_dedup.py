"""Tests for boilerplate line removal, checked against an in-memory reference implementation."""

from collections import Counter

import duckdb

from tallybook.llm import queries, queries_sql
from tallybook.llm.line_dedup import LineIndex, compute_line_hashes, remove_common_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, sample, tuples


def brute_force(texts: list, min_docs: int) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    retained_lines = [
        [line for line in lines if doc_counts[normalize(line)] < min_docs]
        for lines in doc_lines
    ]
    return [
        (
            i,
            text and "\n".join(retained_lines[i]),
            len(doc_lines[i]),
            len(doc_lines[i]) - len(retained_lines[i]),
        )
        for i, text in enumerate(texts)
    ]


def test_edge_case_texts_and_counts_across_batches(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "twice\n" * 9,
        "TWICE",
        "É",
        " Menu\r",
    ]
    texts += [
        "menu\n\nown line\n\tMENU \n",
        "\n".join(f"menu\n{i}" for i in range(20_000)),
    ]
    result = remove_common_lines(
        with_edge_case_rows(documents(spark, texts)), min_docs=3, batches=4
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    passthrough_values = ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        result,
        [(*row[:2], *passthrough_values, *row[2:]) for row in brute_force(texts, 3)],
    )


def test_index_skips_lines_already_known_to_be_common(spark, tmp_path):
    line_hashes = compute_line_hashes(
        documents(spark, [f"menu\nline {i}" for i in range(3)])
    )
    for doc_id in range(3):
        index = LineIndex(spark, str(tmp_path), min_docs=2)
        index.add(line_hashes.filter(f"doc_id = {doc_id}"))
    with index.runs as runs:
        counts = [sorted(tuples(run.select("n_docs"))) for run in runs.read_all()]
    assert list(index.runs.levels.values()) == [1, 0]
    assert counts == [[(1,), (1,), (2,)], [(1,)]]
    assert_same_rows(index.common_among(line_hashes), [(0, 0), (1, 0), (2, 0)])


def test_empty_input(spark):
    assert remove_common_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.register("documents", sample(data_root / "sf0.01", "documents"))
        expected = connection.sql(queries_sql.BOILERPLATE_LINES).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_same_rows(
        queries.boilerplate_lines(spark, str(data_root / "sf0.01")), expected
    )
