"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve the input columns, regardless of their names. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct

from tallybook.llm import jaccard_join, line_dedup, mixing, packing, queries
from tallybook.llm.frames import ScratchDir, checkpoint_to_storage
from tallybook.llm.language_id import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tallybook.session import build_session

# Below this score, both the language family and the language are close to a 50/50 guess.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Drop documents whose language can't be identified, including null or letterless texts.

    Rows are classified by text only, so nulls in other columns and duplicate rows have no effect.
    The ``min_score`` threshold is inclusive.

    Args:
        model: defaults to a model fitted on the rows that have a ``lang`` label.

    Raises:
        ValueError: if there are texts to classify but the model has no languages, which would
            drop every row.
    """
    model = model or fit_language_model(docs)
    if not model.languages and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "no text has a lang to learn from; give a model fitted on labelled texts"
        )
    predictions = identify_languages(_wrap_rows(docs, "text"), model)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_known).select("row.*")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    Null and empty texts are unchanged, and a text with every line removed becomes an empty string.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
    """
    cleaned = line_dedup.remove_common_lines(_wrap_rows(docs, "doc_id", "text"))
    overrides = {"text": col("text"), "n_chars": char_length("text").cast("bigint")}
    return cleaned.select(
        *(overrides.get(n, col("row")[n]).alias(n) for n in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and blank texts are never treated as duplicates. Null and duplicate ids are handled as in
    `drop_boilerplate_lines`.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents according to the curriculum, in training order.

    A null source counts as a separate source, texts without words are never sampled, and position
    ties are broken by id. Null and duplicate ids are handled as in `drop_boilerplate_lines`.
    """
    plan = queries.build_curriculum_plan(docs)
    return mixing.build_training_order(_wrap_rows(docs, "doc_id", "text"), plan).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every sampled copy and pack similar documents next to each other.

    Across training phases, sequences follow the order in which the mix was written, and copies of
    a document are kept apart. Every row is packed regardless of its id, and key ties are broken by
    id. A null or empty text produces only the end-of-document token.
    """
    return queries.build_packed_pieces(docs, packing.pack_in_phases)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    model: LanguageModel | None = None,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet.

    ``model`` and ``min_score`` are passed to `keep_known_languages`.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    language_stage = partial(keep_known_languages, model=model, min_score=min_score)
    *cleaning_stages, (name, final_stage) = (
        dict(STAGES) | {"language_id": language_stage}
    ).items()
    with ScratchDir(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return checkpoint_to_storage(final_stage(spark, docs, sf_dir), name)


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a ``row`` struct, to avoid name collisions."""
    return docs.select(*input_cols, struct("*").alias("row"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--labelled", help="Parquet table of text and lang to learn languages from"
    )
    parser.add_argument(
        "--min-score", type=float, default=MIN_LANGUAGE_SCORE, help="of a language"
    )
    args, spark = parser.parse_args(), build_session()
    model = (
        fit_language_model(spark.read.parquet(args.labelled)) if args.labelled else None
    )
    run(spark, args.source, model, args.min_score).write.parquet(args.output)


if __name__ == "__main__":
    main()
