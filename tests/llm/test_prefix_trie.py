"""Tests for the conversation trie, using brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import centroids
from tallybook.llm.prefix_trie import build_trie
from tallybook.llm.queries import build_trie_report
from tests.llm.corpus import EDGE_CASE_TEXTS, make_shuffled_df, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def group_conversations(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_words = Counter()
    for node, ids in ids_by_prefix.items():
        word_count = len(node[-1][1].encode().split()) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_words[node[:depth]] += (len(ids) - 1) * word_count

    def build_row(node: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        metrics = (len(ids), child_counts[node], leaf_counts[node], saved_words[node])
        parent = ids_by_prefix[node[:-1]][0] if node else None
        return (
            ids[0],
            len(node),
            parent,
            *metrics,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return [build_row(node, ids) for node, ids in ids_by_prefix.items()]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(-9, 9)), min_size=1, max_size=60)
)
def test_local_centroid_decomposition_computes_subtree_sums(nodes):
    parents = [max(i - parent_offset, 0) for i, (parent_offset, _) in enumerate(nodes)]
    sizes = [1] * len(nodes)
    totals = [weight for _, weight in nodes]
    roots = []
    for node, parent in enumerate(parents):
        roots.append(node if node == parent else roots[parent])
    for node, parent in reversed(list(enumerate(parents))):
        if node != parent:
            sizes[parent] += sizes[node]
            totals[parent] += totals[node]
    forest = {"node": range(len(nodes)), "parent": parents, "top": roots, "size": sizes}
    forest |= {
        "weight": [weight for _, weight in nodes],
        "weight_gain": [0] * len(nodes),
    }
    assert (
        centroids._decompose(pa.table(forest), ["weight"])["weight"].to_pylist()
        == totals
    )


def test_nulls_ties_duplicates_and_empty_conversations(spark):
    rows = [
        (i, 0, "user", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ]
    rows += [
        (20, None, None, "hi"),
        (20, -5, "bot", "yo"),
        (21, 7, "", "hi"),
        (21, 9, "bot", "yo"),
    ]
    rows += [(22, 1, "b", "a"), (22, 1, "a", "z"), (22, 1, "a", "z"), (23, 1, "a", "z")]
    rows += [
        (24, 0, "az", ""),
        (None, 0, "user", "no id"),
        (-1, 0, "bot", "yo"),
        (-1, 1, "", "hi"),
    ]
    rows += [(conv_id, 0, "user", "word " * 300_000) for conv_id in (-3000, 9, 2**62)]
    conv_ids_df = make_shuffled_df(
        spark, "conv_id BIGINT", [(20,), (100,), (99,), (None,)]
    )
    trie = build_trie(
        with_conflicting_columns(make_shuffled_df(spark, TURNS_SCHEMA, rows)),
        conv_ids_df,
    )
    assert_same_rows(
        build_trie_report(trie),
        brute_force({99: (), 100: ()} | group_conversations(rows)),
    )


def test_deep_unbalanced_trie_is_split_in_logarithmic_rounds(spark, monkeypatch):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(centroids, "SMALL_COMPONENT", 60)
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    rng = random.Random(0)
    rows = [(500, turn, "user", "go on") for turn in range(400)]
    for conv_id in range(0, 6000, 40):
        messages = ["go on"] * rng.choice([0, 0, 0, 0, 1, 1, 2, 30])
        messages += rng.choices("abc", k=conv_id % 3)
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(messages)]
    report = build_trie_report(build_trie(make_shuffled_df(spark, TURNS_SCHEMA, rows)))
    expected = brute_force(group_conversations(rows))
    assert_same_rows(report, expected)
    assert 2 <= len(split_calls) <= math.ceil(math.log2(len(expected) / 60))


def test_empty_input(spark):
    assert (
        build_trie_report(
            build_trie(make_shuffled_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
