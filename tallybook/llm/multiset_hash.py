"""Document fingerprints that can be updated paragraph by paragraph, in built-in functions only.

A paragraph is a line that isn't empty. Its SHA-512 is read as a vector of 128 small odd numbers,
and a fingerprint is the sum of these vectors modulo 2^16. Hence:

- Texts with the same paragraphs, as often each and in any order, have the same fingerprint.
- Inserting or deleting paragraphs adds or subtracts their fingerprint.
- The vectors of different paragraphs are nearly orthogonal, so the inner product of two
  fingerprints estimates how many paragraphs the texts share.

Unrelated texts practically never collide. A fingerprint is no defence against forgery, though,
and it counts the copies of one paragraph modulo 65,536.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    zip_with,
)

NUM_LANES = 128
MODULUS = 2**16


def fingerprint(text: Column) -> Column:
    """The lanes of a whole text, as an array of numbers. All are 0 for a null or empty text."""
    return _sum_paragraph_hashes(_split_paragraphs(text))


def add_fingerprint(lanes: Column, other: Column) -> Column:
    """The fingerprint after inserting the paragraphs whose fingerprint is ``other``."""
    return zip_with(lanes, other, lambda lane, change: _centered_mod(lane + change))


def subtract_fingerprint(lanes: Column, other: Column) -> Column:
    """The fingerprint after deleting the paragraphs whose fingerprint is ``other``."""
    return zip_with(lanes, other, lambda lane, change: _centered_mod(lane - change))


def estimate_similarity(lanes: Column, other: Column) -> Column:
    """An estimate, from 0 to 1, of the share of their paragraphs that two texts have in common.

    It is 1 only for equal fingerprints. Its standard error is about 0.09 for unrelated texts.
    """
    apart = _array_sum(zip_with(lanes, other, lambda a, b: (a - b) * (a - b)))
    in_all = _array_sum(zip_with(lanes, other, lambda a, b: a * a + b * b))
    return greatest(1 - apart / greatest(in_all, lit(1)), lit(0.0))


def to_hex(lanes: Column) -> Column:
    """A fingerprint as text, with four lower-case hex digits per lane."""
    digits = transform(lanes, lambda lane: substring(F.hex(lane + 2 * MODULUS), -4, 4))
    return lower(array_join(digits, ""))


def from_hex(text: Column) -> Column:
    """The lanes of a fingerprint that `to_hex` wrote."""
    return transform(_parse_hex_numbers(text, 4), _centered_mod)


def compare_texts(
    rows: DataFrame, revisions: Sequence[str] = (), others: Sequence[str] = ()
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` in hex, and compare it with the texts in other columns.

    Each named column ``x`` gets ``x_fingerprint`` and its `likeness` as ``near_x``. The new
    columns replace any of the same names, and all others are passed on. Every row is treated by
    itself, whatever its id and however long its texts; null texts count as empty.

    Args:
        revisions: edited versions of ``text``. Their fingerprints are updated from its own, by
            hashing only the paragraphs from the first change on.
        others: unrelated texts, which are fingerprinted afresh.
    """
    # The input rides along in one struct, so that its names can't clash with the working columns.
    work = rows.select(
        struct("*").alias("row"), _split_paragraphs(col("text")).alias("old")
    )
    work = work.withColumn("lanes", _sum_paragraph_hashes(col("old")))
    results = {"fingerprint": to_hex(col("lanes"))}
    for number, name in enumerate([*revisions, *others]):
        text = col("row")[name]
        lanes = f"lanes_{number}"
        if name in revisions:
            work = _with_updated_fingerprint(work, text, lanes)
        else:
            work = work.withColumn(lanes, fingerprint(text))
        results[f"{name}_fingerprint"] = to_hex(col(lanes))
        results[f"near_{name}"] = estimate_similarity(col("lanes"), col(lanes))
    replaced = {name.lower() for name in results}
    passed_on = {
        name: col("row")[name] for name in rows.columns if name.lower() not in replaced
    }
    return work.select(
        *(value.alias(name) for name, value in (passed_on | results).items())
    )


def group_fingerprints(docs: DataFrame, *keys: str) -> DataFrame:
    """One ``fingerprint`` in hex for all texts with the same ``keys``, as if they were one text.

    It tells whether two copies of a corpus are equal, however their rows are ordered or split.
    Each task adds up its own rows first, so a group may be of any size.
    """
    group = struct(*keys).alias("group")
    each = docs.select(
        group, posexplode(fingerprint(col("text"))).alias("lane", "value")
    )
    sums = each.groupBy("group", "lane").agg(
        _centered_mod(F.sum("value")).alias("value")
    )
    lanes = sort_array(collect_list(struct("lane", "value")))["value"]
    summed = sums.groupBy("group").agg(to_hex(lanes).alias("fingerprint"))
    return summed.select("group.*", "fingerprint")


def _with_updated_fingerprint(
    work: DataFrame, revision: Column, name: str
) -> DataFrame:
    """Add the ``lanes`` of the paragraphs ``old``, updated to those of a ``revision``."""
    alike = zip_with("old", "new", lambda old, new: old.eqNullSafe(new))
    first_change = array_position(array_append(alike, False), False).cast("int")
    gone, added = (
        _sum_paragraph_hashes(F.slice(side, "change", size(side)))
        for side in ("old", "new")
    )
    return (
        work.withColumn("new", _split_paragraphs(revision))
        .withColumn("change", first_change)
        .withColumn(
            name, add_fingerprint(subtract_fingerprint(col("lanes"), gone), added)
        )
    )


def _split_paragraphs(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), "\n"), "")


def _sum_paragraph_hashes(paragraphs: Column) -> Column:
    """Add up the hex digits of the paragraphs' hashes. A digit d stands for 2d - 15."""

    def add(sums: Column, words: Column) -> Column:
        def digit(lane: Column) -> Column:
            word = words[shiftright(lane, 3)]
            place = 28 - shiftleft(lane.bitwiseAND(7), 2)
            return call_function("shiftright", word, place).bitwiseAND(15)

        return transform(sums, lambda total, lane: total + digit(lane))

    hashes = transform(
        paragraphs, lambda paragraph: _parse_hex_numbers(sha2(paragraph, 512), 8)
    )
    zeros = array_repeat(lit(0).cast("bigint"), NUM_LANES)
    centres = array_repeat(size(paragraphs).cast("bigint") * 15, NUM_LANES)
    sums = aggregate(hashes, zeros, add)
    return zip_with(
        sums, centres, lambda total, centre: _centered_mod(2 * total - centre)
    )


def _parse_hex_numbers(hex_text: Column, digits: int) -> Column:
    pieces = regexp_extract_all(hex_text, lit(f".{{{digits}}}"), 0)
    return transform(pieces, lambda piece: conv(piece, 16, 10).cast("bigint"))


def _centered_mod(value: Column) -> Column:
    """``value`` modulo `MODULUS`, as the remainder that is nearest to 0."""
    return (value + MODULUS // 2).bitwiseAND(MODULUS - 1) - MODULUS // 2


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)
