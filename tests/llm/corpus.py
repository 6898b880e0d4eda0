"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Edge-case inputs that text operators must handle.
EDGE_CASE_TEXTS = [None, "", " \t\n", "\n", "x", "é", "a b c\x1fd", "1 2 3", "😀 " * 80]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "range",
        "before",
        "size",
        "key",
        "lot",
        "hash",
        "line",
        "lines",
        "dropped",
        "count",
    ),
    *(
        "block",
        "digest",
        "node",
        "component_id",
        "spans",
        "start",
        "length",
        "guess",
        "score",
    ),
    *(
        "positions",
        "position",
        "ids",
        "payload",
        "vector",
        "times",
        "chosen",
        "lanes",
        "a.b",
    ),
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with ids starting at 0."""
    return make_shuffled_df(spark, "doc_id BIGINT, text STRING", list(enumerate(texts)))


def make_shuffled_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``rows`` in random order."""
    return make_df(
        spark, schema, random.Random(0).sample(list(rows), len(rows))
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_edge_case_rows(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-id copy of every row, then add the conflicting columns."""
    null_id_df = df.withColumn(id_column, lit(None).cast("bigint"))
    return with_conflicting_columns(df.union(df).union(null_id_df))
