"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tallybook.llm.frames import checkpoint_to_storage
from tallybook.llm.language_id import fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_shuffled_df,
    with_edge_case_rows,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_processes_previous_stage_output(spark):
    texts = [f"{random_text(i, 60)}\nAll rights reserved" for i in range(30)]
    texts += [
        random_text(0, 59),
        random_text(1, 60),
        *EDGE_CASE_TEXTS,
        random_text(99, 200_000),
    ]
    rows = [
        (i, text, "en", "rare" if i < 3 else None, None) for i, text in enumerate(texts)
    ]
    docs = input_docs = with_edge_case_rows(make_shuffled_df(spark, DOCS_SCHEMA, rows))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, ""), name)
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        outputs[name] = docs.collect()

    ids_with_letters = {
        i for i, text in enumerate(texts) if any(map(str.isalpha, text or ""))
    }
    assert {row.doc_id for row in outputs["language_id"]} == ids_with_letters | {None}
    assert sorted((row.doc_id, row.text, row.n_chars) for row in outputs["line_dedup"])[
        :30
    ] == [(i, random_text(i, 60), len(random_text(i, 60))) for i in range(30)]
    assert sorted(row.doc_id for row in outputs["jaccard_join"]) == sorted(
        ids_with_letters - {30, 31}
    )
    copy_counts = Counter(row.doc_id for row in outputs["source_mixing"])
    assert [copy_counts[i] for i in range(3)] == [3, 3, 3] and len(copy_counts) < len(
        ids_with_letters
    ) - 2
    assert texts[-1] in {row.text for row in outputs["source_mixing"]}
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == copy_counts
    )


def test_unlabelled_corpus_requires_language_model(spark):
    docs = make_shuffled_df(
        spark,
        DOCS_SCHEMA,
        [(i, random_text(i, 30), None, "crawl", None) for i in range(20)],
    )
    with pytest.raises(ValueError, match="no text has a lang"):
        corpus_pipeline.keep_known_languages(spark, docs, "")
    model = fit_language_model(
        make_shuffled_df(
            spark, DOCS_SCHEMA, [(0, random_text(50, 30), "en", None, None)]
        )
    )
    for min_score, expected_count in [(1.0, 20), (1.1, 0)]:
        filtered_docs = corpus_pipeline.keep_known_languages(
            spark, docs, "", model, min_score
        )
        assert filtered_docs.count() == expected_count


def test_packing_preserves_curriculum_without_duplicates_in_a_sequence(spark):
    sources = ["a fading"] * 100 + ["b level"] * 800 + ["c rising"] * 300
    docs = make_shuffled_df(
        spark,
        DOCS_SCHEMA,
        [(i, random_text(i, 150), "en", s, None) for i, s in enumerate(sources)],
    )
    mix = checkpoint_to_storage(corpus_pipeline.mix_sources(spark, docs, ""), "mix")
    segments = corpus_pipeline.pack_sequences(spark, mix, "").collect()

    num_sequences = max(segment.sequence_id for segment in segments) + 1
    fading_tokens = Counter()
    for segment in segments:
        fading_tokens[4 * segment.sequence_id // num_sequences] += segment.length * (
            segment.doc_id < 100
        )
    shares = [fading_tokens[quarter] / fading_tokens.total() for quarter in range(4)]
    assert shares == pytest.approx([11 / 32, 9 / 32, 7 / 32, 5 / 32], abs=0.03)
    assert {segment.copy for segment in segments} == {0, 1}
    assert len({(segment.sequence_id, segment.doc_id) for segment in segments}) == len(
        segments
    )


def test_empty_input(spark, tmp_path):
    make_shuffled_df(spark, DOCS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
