"""Sets of integer ids encoded as bitmaps, with 64 ids per *word*.

Sequential ids are dense and arrive roughly in order. Packing them before the shuffle leaves up to
64 times fewer rows to shuffle, sort or broadcast. Sparse ids see no benefit, but also no penalty.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, shiftright

from tallybook.operators.joins import join_lookup
from tallybook.operators.sizes import can_broadcast, is_small
from tallybook.session import materialize_with_metrics

_BYTES_PER_COLUMN = 8


def pack_ids(
    df: DataFrame, key: str, *aggs: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Pack the ids in column ``key`` into one row per ``word``, with ``bits`` and any ``aggs``.

    Args:
        per: additional integer columns to group by, so that each group gets its own bitmap.
    """
    bits = expr(f"bit_or(shiftleft(1L, int({key} & 63)))")
    return df.groupBy(_word_index(key), *per).agg(bits.alias("bits"), *aggs)


def unpack_ids(words: DataFrame) -> DataFrame:
    """Explode each word into one row per ``id``, with its 0-based rank in the word as ``place``."""
    set_bits = words.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "bit_get(bits, bit) = 1"
    )
    return set_bits.selectExpr(
        "* EXCEPT (bit)",
        "shiftleft(word, 6) + bit AS id",
        "bit_count(bits & ~shiftleft(-1L, bit)) AS place",
    )


@dataclass(frozen=True)
class IdSet:
    """A materialized id bitmap of known size, reusable for filtering tables by a ``key`` column."""

    key: str
    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, per: Sequence[str] = ()) -> Self:
        """Build a set from the ids in ``df``. See `pack_ids` for the arguments."""
        return cls.of_words(pack_ids(df, key, per=per), key)

    @classmethod
    def of_words(cls, words: DataFrame, key: str) -> Self:
        """Build a set from already packed ``words``, which must have one row per word."""
        materialized, metrics = materialize_with_metrics(words, count=count("*"))
        return cls(key, materialized, metrics["count"])

    def matches(
        self, facts: DataFrame, *, spread: str, measure_on: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``facts`` whose key is in the set. See `join_lookup` for other arguments."""
        joined = self._joined(facts, "inner", spread, measure_on)
        return joined.filter(self._is_listed()).drop("bits")

    def others(self, facts: DataFrame, *, spread: str) -> DataFrame:
        """Return the ``facts`` whose key is not in the set, the complement of `matches`."""
        if not self.word_count:
            return facts
        joined = self._joined(facts, "left", spread, None)
        return joined.filter(~self._is_listed()).drop("bits")

    def is_small(self) -> bool:
        """Return whether the set is small enough to broadcast."""
        size_bytes = _BYTES_PER_COLUMN * len(self.words.columns) * self.word_count
        return can_broadcast(self.words.sparkSession, size_bytes)

    def pick(self, lookup: DataFrame, key: str) -> DataFrame:
        """Semi-join ``lookup`` to the set on column ``key``. The set must satisfy `is_small`.

        Unlike `matches`, this preserves Spark's size estimate for the rows, which determines the
        strategy of downstream joins.
        """
        is_member = (_word_index(key) == col("word")) & replace(
            self, key=key
        )._is_listed()
        return lookup.join(broadcast(self.words), is_member, "left_semi")

    def _joined(
        self, facts: DataFrame, how: str, spread: str, measure_on: DataFrame | None
    ) -> DataFrame:
        return join_lookup(
            facts.select("*", _word_index(self.key)),
            self.words,
            [name for name in self.words.columns if name != "bits"],
            spread=spread,
            how=how,
            lookup_bytes=_BYTES_PER_COLUMN * len(self.words.columns) * self.word_count,
            measure_on=(
                None
                if measure_on is None
                else measure_on.select("*", _word_index(self.key))
            ),
        ).select(*(f"`{name}`" for name in facts.columns), "bits")

    def _is_listed(self) -> Column:
        return expr(f"bit_get(bits, int({self.key} & 63)) <=> 1")


def semi_join_ids(
    facts: DataFrame,
    ids: DataFrame,
    *,
    spread: str,
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Return the ``facts`` whose key is in ``ids``, whose only column is the join key.

    If ``ids`` is too large to broadcast, it is packed into a bitmap, measured and joined like any
    other lookup table. See `join_lookup` for the other arguments.
    """
    return _filter_by_ids(facts, ids, True, spread, measure_on)


def anti_join_ids(facts: DataFrame, ids: DataFrame, *, spread: str) -> DataFrame:
    """Return the ``facts`` whose key is not in ``ids``, the complement of `semi_join_ids`."""
    return _filter_by_ids(facts, ids, False, spread, None)


def _filter_by_ids(
    facts: DataFrame,
    ids: DataFrame,
    keep_matches: bool,
    spread: str,
    measure_on: DataFrame | None,
) -> DataFrame:
    (key,) = ids.columns
    if is_small(ids):
        return facts.join(
            broadcast(ids), key, "left_semi" if keep_matches else "left_anti"
        )
    id_set = IdSet.of(ids, key)
    if keep_matches:
        return id_set.matches(facts, spread=spread, measure_on=measure_on)
    return id_set.others(facts, spread=spread)


def _word_index(key: str) -> Column:
    return shiftright(key, 6).alias("word")
