"""Tests that sequence packing round-trips to the token IDs of each full document."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import groupby, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybook.llm import queries
from tallybook.llm.hilbert import hilbert_keys
from tallybook.llm.packing import assemble_sequences, pack_documents, pack_in_phases
from tallybook.llm.tokenizing import CorpusTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df, sample

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    " ",
    " ",
    "\x85",
    "\x1f",
    "a",
    "é",
    "日",
    "7",
    "'s",
    ".",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name: str = queries.TOKENIZER_FILE) -> tuple[Tokenizer, CorpusTokenizer]:
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, CorpusTokenizer(
        Path(get_tokenizer_path(name)).read_text()
    )


def encode_text(text: str | None) -> list[int]:
    return [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=4,
    )
)
@example(texts=["", "ends in a blank line\n\n", "next"])
def test_per_word_tokenization_matches_reference_tokenizer(name, texts):
    reference_tokenizer, corpus_tokenizer = tokenizers(name)
    encoded = corpus_tokenizer.encode(
        [pa.array(batch, pa.string()) for batch in (texts[:1], texts[1:])]
    )
    actual = [
        ids[start:end].tolist()
        for ids, offsets in encoded
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_row_is_packed_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 20_000),
        *(random_text(i, i) for i in range(40)),
    ]
    segments = pack_documents(
        with_edge_case_rows(documents(spark, texts)), get_tokenizer_path(), 1, length=64
    )
    sequences = sorted(assemble_sequences(segments).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {len(row.ids) for row in sequences[:-1]} == {4 * 64}
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    unpacked = np.split(token_stream, np.flatnonzero(token_stream == 1)[:-1] + 1)
    assert Counter(map(tuple, unpacked)) == Counter(
        tuple(encode_text(text)) for text in 3 * texts
    )


def test_same_topic_documents_are_packed_together(spark):
    topics = [
        ["apple", "pear", "plum"],
        ["ship", "sail", "mast"],
        ["law", "court", "judge"],
    ]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(topics[i % 3], 400)) for i in range(90)]
    segments = pack_documents(documents(spark, texts), get_tokenizer_path(), 1)
    topic_order = [
        row.doc_id % 3 for row in segments.orderBy("sequence_id", "offset").collect()
    ]
    assert len(list(groupby(topic_order))) <= 12


def test_orders_documents_by_curve_key_then_doc_id(spark):
    texts = [random_text(i % 9, 40) for i in range(60)]
    segments = pack_documents(documents(spark, texts), get_tokenizer_path(), 1)
    first_segments = segments.filter("start = 0").orderBy("sequence_id", "offset")
    order = [(row.curve_key, row.doc_id) for row in first_segments.collect()]
    assert order == sorted(order) and len({key for key, _ in order}) == 9


def test_phases_follow_input_order_and_separate_duplicates(spark):
    rows = [
        (None, "no id"),
        *((i, random_text(i, i)) for i in [*range(40), 39, 39, *range(20)]),
    ]
    mix = make_df(spark, "doc_id BIGINT, text STRING", rows)
    segments = pack_in_phases(
        with_conflicting_columns(mix), get_tokenizer_path(), 1, length=64, phases=4
    )
    first_segments = (
        segments.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )

    keys = {r.doc_id: r.curve_key for r in first_segments}
    sizes = [len(encode_text(text)) for _, text in rows]
    expected, copy_counts = [], Counter()
    for row_index, (doc_id, _) in enumerate(rows):
        phase = sum(sizes[:row_index]) // -(-sum(sizes) // 4)
        expected.append((phase, copy_counts[doc_id], keys[doc_id], doc_id))
        copy_counts[doc_id] += 1
    assert [(r.phase, r.copy, r.curve_key, r.doc_id) for r in first_segments] == sorted(
        expected
    )


@pytest.mark.parametrize("pack", [pack_documents, pack_in_phases])
def test_empty_input(spark, pack):
    assert pack(documents(spark, []), get_tokenizer_path(), 1).collect() == []


def test_packed_sequences_query_on_sample_data(spark, data_root):
    docs = sample(data_root / "sf0.001", "documents").to_pylist()
    token_ids = {
        doc["doc_id"]: np.array(encode_text(doc["text"]), "<u4") for doc in docs
    }
    segments = queries.packed_sequences(spark, str(data_root / "sf0.001"))
    position, packed_counts = 0, Counter()
    for segment in segments.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert segment.offset + segment.length <= 2048
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
        position += segment.length
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
