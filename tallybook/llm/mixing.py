"""Curriculum-based data mixing, in which each source's weight changes over training.

A source's schedule gives its weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. The area under the schedule is the source's overall weight,
which determines its target word count. The normalized cumulative area (the CDF) is the fraction of
that target due by a given point in training. A source's documents are cycled through in a fixed
shuffled order, and each copy is positioned where the CDF reaches its middle word. Sorting by that
*position* interleaves the sources according to their schedules.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallybook.llm.arrays import flatten_bytes, iter_text_chunks
from tallybook.llm.frames import (
    unique_column_name,
    hint_merge_join,
    deduplicate_by_key,
    checkpoint_to_storage,
    with_prefix_sum,
)
from tallybook.operators.joins import join_lookup

MAX_EPOCHS = 3


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``source`` and ``size`` in words, split on ASCII whitespace.

    Null texts have size 0; other texts are never truncated. Rows with a null id are dropped,
    duplicate ids count once (see `deduplicate_by_key`), and other columns are ignored.
    """
    size = arrow_udf(_count_words, "BIGINT")(col("text").cast("string")).alias("size")
    return checkpoint_to_storage(
        deduplicate_by_key(docs).select("doc_id", "source", size), "sizes"
    )


def assign_round_robin_schedules(
    sizes: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign ``weights`` to each ``source`` round-robin, in code point order with nulls last."""
    sources = sizes.select("source").distinct()
    sources = sources.selectExpr("source IS NULL AS unnamed", "source", "1 AS one")
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = (col("before") % len(schedules)).cast("int")
    ranked = with_prefix_sum(sources, ["unnamed", "source"], "one")
    return ranked.select("source", schedule_array[schedule_index].alias("weights"))


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document from `compute_document_sizes` appears in training.

    Args:
        schedules: one row per ``source``, with one or more non-negative ``weights``. Null is a
            valid source. Sources without a schedule are not sampled.
        budget: the number of words to train on, as a multiple of the total word count.
        max_epochs: caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight until no target exceeds its cap.

    Returns:
        One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
        ``target``, the number of words ``taken``, and the ``positions`` of its copies, from 0 to 1.
        Documents are never split, so a source misses its target by at most half a document.
        Documents of size 0 are never sampled. The result is deterministic for a given input and
        ``seed``, and is empty for empty input.
    """
    shuffled = sizes.select(
        "doc_id", "size", _source_key(), xxhash64("doc_id", lit(seed))
    )
    shuffled = shuffled.toDF("doc_id", "size", "key", "lot")
    with_offsets = with_prefix_sum(shuffled, ["key", "lot", "doc_id"], "size")
    sources = (
        with_offsets.groupBy("key")
        .agg(F.sum("size").alias("source_size"), F.min("before").alias("source_start"))
        .join(_integrate_schedules(schedules), "key", "left")
        .fillna({"weight": 0.0})
    )
    sources = _with_targets(
        checkpoint_to_storage(sources, "sources"), budget, max_epochs
    )
    midpoints = expr(
        f"filter(transform(sequence(0, {max_epochs - 1}),"
        " epoch -> epoch * source_size + before - source_start + size / 2),"
        " middle -> size > 0 AND middle < target)"
    )
    positions = transform(
        midpoints, lambda midpoint: _invert_schedule_cdf(midpoint / col("target"))
    )
    return (
        join_lookup(with_offsets, sources, ["key"], spread="doc_id")
        .withColumn("positions", positions)
        .withColumn("taken", expr("size * size(positions)"))
        .select(
            "doc_id",
            "key.source",
            "size",
            "source_size",
            "target",
            "taken",
            "positions",
        )
    )


def build_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per planned copy, range-sorted by ``position``.

    Adds ``epoch`` and ``position``, replacing any existing columns with those names. Ties on
    position are broken by ``doc_id``.
    """
    docs = deduplicate_by_key(docs).drop("epoch", "position")
    positions_col = unique_column_name(docs, "positions")
    sampled = plan.filter("taken > 0").select(
        "doc_id", col("positions").alias(positions_col)
    )
    copies = docs.join(hint_merge_join(sampled), "doc_id").select(
        "*", posexplode(positions_col).alias("epoch", "position")
    )
    return copies.drop(positions_col).orderBy("position", "doc_id", "epoch")


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's cumulative ``areas`` by point, and its total area as ``weight``."""
    is_valid = expr(
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    weights = expr("IF(size(weights) = 1, concat(weights, weights), weights)")
    validated_weights = when(is_valid, weights.cast("array<double>")).otherwise(
        raise_error(lit("a schedule needs finite weights of 0 or more"))
    )
    areas = expr(
        "aggregate(sequence(1, size(weights) - 1), array(0D), (areas, i) -> array_append(areas,"
        " areas[i - 1] + (weights[i - 1] + weights[i]) / 2 / (size(weights) - 1)))"
    )
    return (
        schedules.select(_source_key(), validated_weights.alias("weights"))
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Raises the words per unit of weight until the budget is allocated or every source is capped.
    """
    cap = col("source_size").cast("double") * max_epochs
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate or math.isclose(next_rate, rate, rel_tol=1e-14):
            return sources.withColumn("target", least(cap, weight * rate))
        rate = next_rate


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return the position at which the area under a schedule reaches ``fraction`` of its total."""
    weights = col("weights")
    areas = col("areas")
    target_area = fraction * col("weight")
    num_segments = F.size(weights) - 1
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    remaining_area = (target_area - areas[segment]) * num_segments
    # This form of the quadratic formula stays valid when the slope is zero.
    sqrt_discriminant = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        segment + 2 * remaining_area / (start_weight + sqrt_discriminant)
    ) / num_segments


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [np.empty(0, np.int64)]
    for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
        data, offsets = flatten_bytes(chunk["text"])
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        follows_boundary = np.concatenate([[True], is_whitespace])
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
        counts.append(np.diff(np.searchsorted(word_starts, offsets)))
    return pa.array(np.concatenate(counts))
