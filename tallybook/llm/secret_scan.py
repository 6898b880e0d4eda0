"""Finding credentials, and telling copied examples from those that somebody owns.

A key from a manual turns up under many owners, while a leaked one stays with a single owner, in
however many repositories. Candidates are therefore hashed, and the distinct repositories and
owners of each hash are counted over the whole corpus. No candidate's text leaves its task.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallybook.llm.frames import stored
from tallybook.operators.joins import join_lookup


class Rule(NamedTuple):
    """A kind of secret: the last group of a pattern's matches, where that is long enough."""

    kind: str
    pattern: str
    min_chars: int


# What counts as a secret wherever it occurs: assigned values, access key ids and hex strings.
_SECRET_NAME = "(?i:(password|passwd|secret|token|api_?key))"
BASE_RULES = (
    Rule(
        "assign", _SECRET_NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 18),
    Rule("hex", r"([0-9a-f]{16,})", 16),
)
# Any other long token is a candidate. It counts only if it looks random and few owners have it.
OPAQUE = Rule("opaque", r"([A-Za-z0-9+_-]{20,})", 20)

MAX_OWNERS = 2
MAX_SHARED_REPOSITORIES = 10

_RULES = (*BASE_RULES, OPAQUE)
_MIN_BITS_PER_CHAR = 3.0
# Words by which the author of a text marks a credential as not real.
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx"
)
# Every text with a candidate matches this, which Arrow checks far faster than Python scans.
_WORTH_SCANNING = "|".join(
    [
        *(rule.pattern for rule in BASE_RULES),
        "[0-9][A-Za-z0-9+_-]{10}|[A-Za-z0-9+_-]{10}[0-9]",
    ]
)
_CANDIDATE = pa.struct(
    {
        "start": pa.int32(),
        "rule": pa.int32(),
        "end": pa.int32(),
        "match_start": pa.int32(),
        "hash": pa.binary(),
        "looks_random": pa.bool_(),
    }
)
_CANDIDATES = """ARRAY<STRUCT<
    start: INT, rule: INT, end: INT, match_start: INT, hash: BINARY, looks_random: BOOLEAN
>>"""


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    max_owners: int = MAX_OWNERS,
    max_shared_repositories: int = MAX_SHARED_REPOSITORIES,
) -> DataFrame:
    """Each row's ``doc_id`` and its ``secrets``, by start and then in the order of the rules.

    A secret has its ``kind``, its ``start`` and exclusive ``end`` in code points, its SHA-256
    ``hash``, the ``n_repositories`` and ``n_owners`` that have it, and a ``verdict``:

    - ``example``: more than ``max_owners`` owners have it, or several do, in more than
      ``max_shared_repositories`` repositories.
    - ``live``: it is specific to its owners and looks random. Rotate it.
    - ``placeholder``: it is specific to its owners but too regular to be generated.

    Matches of the `BASE_RULES` are listed whatever their verdict, `OPAQUE` ones only if live.
    The whole match runs from ``match_start`` to ``end``, and includes the name in an assignment.

    Every row is scanned whole and gets its own result, whatever its id and however often it
    occurs; a null text has no secrets. A null ``repository`` or ``owner`` counts as one of its
    own. Other columns are ignored, and an empty table gives an empty result.
    """
    scanned = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        struct(col(repository).alias("name")).alias("repository"),
        struct(col(owner).alias("name")).alias("owner"),
        arrow_udf(_scan, _CANDIDATES)(col("text").cast("string")).alias("candidates"),
    )
    scanned = stored(scanned, "secret-candidates")
    candidates = scanned.select("row", "repository", "owner", inline("candidates"))
    holders = candidates.groupBy("hash").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    is_copied = expr(
        f"n_owners > {max_owners} OR n_owners > 1 AND n_repositories > {max_shared_repositories}"
    )
    verdict = when(is_copied, "example").when(col("looks_random"), "live")
    kind = lit([rule.kind for rule in _RULES])[col("rule")]
    secret = struct(
        "kind",
        "start",
        "end",
        "hash",
        "match_start",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    per_row = (
        join_lookup(
            candidates, stored(holders, "secret-owners"), ["hash"], spread="row"
        )
        .withColumns({"kind": kind, "verdict": verdict.otherwise("placeholder")})
        .filter(f"kind != '{OPAQUE.kind}' OR verdict = 'live'")
        .groupBy("row")
        .agg(
            collect_list(struct("start", "rule", secret.alias("secret"))).alias("found")
        )
    )
    secrets = coalesce(sort_array("found")["secret"], array())
    return scanned.join(per_row, "row", "left").select(
        "doc_id", secrets.alias("secrets")
    )


def _scan(texts: pa.Array) -> pa.Array:
    found = [()] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _WORTH_SCANNING).fill_null(False)
    ):
        found[row] = list(_candidates(texts[row].as_py()))
    return pa.array(found, pa.list_(_CANDIDATE))


def _candidates(text: str) -> Iterator[tuple[int, int, int, int, bytes, bool]]:
    covered = np.zeros(len(text), bool)
    for number, rule in enumerate(_RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            (start, end), value = match.span(match.lastindex), match[match.lastindex]
            if len(value) < rule.min_chars:
                continue
            if rule == OPAQUE and (not _is_mixed(value) or covered[start:end].any()):
                continue
            covered[start:end] = True
            digest = hashlib.sha256(value.encode()).digest()
            yield start, number, end, match.start(), digest, _looks_random(value)


def _is_mixed(value: str) -> bool:
    return all(re.search(chars, value) for chars in ("[0-9]", "[A-Z]", "[a-z]"))


def _looks_random(value: str) -> bool:
    shares = [count / len(value) for count in Counter(value).values()]
    bits = -sum(share * math.log2(share) for share in shares)
    return bits >= _MIN_BITS_PER_CHAR and not _PLACEHOLDER.search(value)
