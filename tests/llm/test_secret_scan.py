"""Tests for secret span detection and classification. All credentials here are fake."""

import hashlib
import random
import re

from tallybook.llm import queries
from tallybook.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_shuffled_df, with_edge_case_rows
from tests.support import assert_same_rows, sample

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING, repo STRING"
HEX = "0123456789abcdef"
ACCESS = "AKIAQWERTY12345678"
OPAQUE = "zQ3vK8mWp1Lr7TyUx5NbG2"


def collect_secrets(spark, rows, **options) -> list[list]:
    docs = make_shuffled_df(
        spark, DOCS_SCHEMA, [(i, *row) for i, row in enumerate(rows)]
    )
    return [row.secrets for row in sorted(scan_secrets(docs, **options).collect())]


def test_spans_use_code_point_offsets_and_respect_min_lengths(spark):
    cases = {
        f"😀é Api_Key\" : '{HEX}'": [("assign", 15, 31), ("hex", 15, 31)],
        f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]}": [("access", 0, 18)],
        "token=elevenchars token=twelve_chars": [("assign", 24, 36)],
        "token=secret=x yes": [],
        "token=secret: hidden_by_the_first_match": [],
        "toKen=not_an_ascii_keyword": [],
        f"{OPAQUE} {'Aa1' * 9} {'plainword' * 3}": [("opaque", 0, 22)],
        "word " * 200_000 + HEX: [("hex", 1_000_000, 1_000_016)],
    }
    actual = collect_secrets(spark, [(text, "owner", "repo") for text in cases])
    assert [[(s.kind, s.start, s.end) for s in secrets] for secrets in actual] == [
        *cases.values()
    ]


def test_classifies_secrets_by_distinct_owner_and_repository_counts(spark):
    rows = [
        (f"{ACCESS} {OPAQUE}", owner, f"{owner}/manual") for owner in ("a", "b", None)
    ]
    rows += [(HEX, "a", f"a/{i % 20}") for i in range(40)]
    rows += [(HEX[::-1], "ab"[i % 2], f"fork/{i}") for i in range(11)]
    rows += [("password=your_password_1", "a", None)]
    actual = collect_secrets(spark, rows, repository="repo")
    assert {
        (s.kind, s.n_owners, s.n_repositories, s.verdict) for row in actual for s in row
    } == {
        ("access", 3, 3, "example"),
        ("hex", 1, 20, "live"),
        ("hex", 2, 11, "example"),
        ("assign", 1, 1, "placeholder"),
    }


def test_ownership_counts_match_set_based_reference(spark):
    rng = random.Random(1)
    keys = [hashlib.sha256(bytes([i])).hexdigest() for i in range(40)]
    rows = [
        (
            keys[i],
            rng.choice([None, "a", "b"][: 1 + i % 3]),
            rng.choice([None, *keys[: i // 2]]),
        )
        for i in rng.choices(range(40), k=1000)
    ]
    verdicts = set()
    for (key, _, _), (secret,) in zip(
        rows, collect_secrets(spark, rows, repository="repo"), strict=True
    ):
        num_owners, num_repos = (
            len({row[i] for row in rows if row[0] == key}) for i in (1, 2)
        )
        verdict = (
            "example"
            if num_owners > 2 or (num_owners == 2 and num_repos > 10)
            else "live"
        )
        assert secret[-3:] == (num_repos, num_owners, verdict)
        verdicts.add((num_owners, verdict))
    assert len(verdicts) == 4


def test_edge_case_texts_and_rows(spark):
    docs = make_shuffled_df(
        spark,
        DOCS_SCHEMA,
        [(i, t, None, None) for i, t in enumerate([HEX, *EDGE_CASE_TEXTS])],
    )
    actual = scan_secrets(with_edge_case_rows(docs)).collect()
    assert (
        sorted(len(row.secrets) for row in actual)
        == [0] * 3 * len(EDGE_CASE_TEXTS) + [1] * 3
    )
    assert collect_secrets(spark, []) == []


def test_document_secrets_query_on_sample_data(spark, data_root):
    assign_pattern = (
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
    )
    rules = [
        ("assign", assign_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    expected = []
    for doc in sample(data_root / "sf0.01", "documents").to_pylist():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"] or "", re.ASCII)
            if len(match[1]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        expected.append((doc["doc_id"], *counts, digest))
    rows = queries.document_secrets(spark, str(data_root / "sf0.01")).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert any("live:" in row.spans for row in rows)
    for row in rows:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("live:")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These credentials are fake.
    cases = {
        f"😀é Api_Key\" : '{HEX}'": (1, 0, 1, "assign:3:31,hex:15:31"),
        f"token={ACCESS} passwd=elevenchars": (1, 1, 0, "assign:0:24,access:6:24"),
        None: (0, 0, 0, ""),
    }
    docs = make_shuffled_df(
        spark, DOCS_SCHEMA, [(i, text, "owner", "repo") for i, text in enumerate(cases)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in rows] == [
        (*counts, hashlib.sha256(base_spans.encode()).hexdigest())
        for *counts, base_spans in cases.values()
    ]
    assert rows[0].spans == "assign:3:31,hex:15:31,live:15:31"
