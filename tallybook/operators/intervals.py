"""Sets of ids as disjoint intervals, one row each, from ``first_id`` to ``last_id`` inclusive.

There may be as many intervals as ids, so no operation requires them on a single node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
)

from tallybook.operators.id_sets import IdSet, pack_ids
from tallybook.operators.joins import join_lookup
from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.stacking import union_by_name
from tallybook.session import materialize, materialize_with_metrics

MIN_ID = -(2**63)

# Cell width in bits for each grid level. Each level is up to 64 times coarser than the previous.
_GRID_SHIFTS = [*range(6, 63, 6), 63]
_BYTES_PER_CELL = 40


def filter_in_intervals(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is in an interval. The range join uses only the packed ids."""
    masked_words = _mask_words_by_intervals(materialize(pack_ids(df, "id")), intervals)
    words = masked_words.groupBy("word").agg(bit_or("bits").alias("bits"))
    return IdSet.of_words(words, "id").matches(df, spread="id")


def count_per_interval(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the ``first_id`` and row ``count`` of each interval that contains rows of ``df``."""
    words, metrics = materialize_with_metrics(
        pack_ids(df.dropna(subset=["id"]), "id", count("*").alias("row_count")),
        repeats=bool_or(col("row_count") > bit_count("bits")),
    )
    if metrics["repeats"]:
        # A bitmap would count duplicate ids only once, so fall back to one word per row.
        words = df.selectExpr(
            "shiftright(id, 6) AS word", "shiftleft(1L, int(id & 63)) AS bits"
        )
    masked_words = _mask_words_by_intervals(words.select("word", "bits"), intervals)
    return masked_words.groupBy("first_id").agg(F.sum(bit_count("bits")).alias("count"))


def _mask_words_by_intervals(words: DataFrame, intervals: DataFrame) -> DataFrame:
    """Mask each ``word``'s ``bits`` to each overlapping interval, identified by its ``first_id``.

    Every interval is indexed in the finest grid in which it spans at most two cells. A cell then
    contains at most 64 intervals, so an equi-join on the cell leaves few candidates to check.
    """
    fits_two_cells = "shiftright(last_id, bits) - shiftright(first_id, bits) <= 1"
    grid = expr(
        f"filter(array({', '.join(map(str, _GRID_SHIFTS))}), bits -> {fits_two_cells})[0]"
    )
    spanned_cells = "sequence(shiftright(first_id, _grid), shiftright(last_id, _grid))"
    cells, metrics = materialize_with_metrics(
        intervals.withColumn("_grid", grid).selectExpr(
            "first_id", "last_id", "_grid", f"explode({spanned_cells}) AS _cell"
        ),
        grids=collect_set("_grid"),
        count=count("*"),
    )
    word_grids = words.withColumn(
        "_grid", explode(lit(metrics["grids"]).cast("array<int>"))
    )
    word_cells = word_grids.withColumn("_cell", expr("shiftright(word, _grid - 6)"))
    size_bytes = _BYTES_PER_CELL * metrics["count"]
    candidates = join_lookup(
        word_cells, cells, ["_grid", "_cell"], spread="word", lookup_bytes=size_bytes
    )
    overlapping = candidates.filter(
        "word BETWEEN shiftright(first_id, 6) AND shiftright(last_id, 6)"
    )
    start_mask = (
        "shiftleft(-1L, IF(word = shiftright(first_id, 6), int(first_id & 63), 0))"
    )
    end_mask = "shiftrightunsigned(-1L, IF(word = shiftright(last_id, 6), 63 - int(last_id & 63), 0))"
    masked = overlapping.selectExpr(
        "word", f"bits & {start_mask} & {end_mask} AS bits", "first_id"
    )
    return masked.filter("bits != 0")


def find_id_runs(df: DataFrame) -> DataFrame:
    """Return runs of consecutive ids as intervals of up to 64 ids. Uses bitmaps to avoid a sort."""
    set_bits = "filter(sequence(0, 63), bit -> bit_get({}, bit) = 1)"
    starts = set_bits.format("bits & ~shiftleft(bits, 1)")
    ends = set_bits.format("bits & ~shiftrightunsigned(bits, 1)")
    runs = (
        f"IF(bits = -1, arrays_zip(array(0), array(63)), arrays_zip({starts}, {ends}))"
    )
    word_runs = pack_ids(df, "id").selectExpr("word", f"inline({runs}) AS (low, high)")
    return word_runs.selectExpr(
        "shiftleft(word, 6) + low AS first_id", "shiftleft(word, 6) + high AS last_id"
    )


def subtract(intervals: DataFrame, excluded: DataFrame) -> DataFrame:
    """Subtract ``excluded`` from ``intervals``, which must contain them and not be adjacent.

    Each remainder keeps the other columns of its interval. This is a sweep line: an interval emits
    +1 at its start and -1 after its end, and an excluded interval emits the opposite. Most events
    cancel out, and only the rest are sorted.
    """

    def to_events(df: DataFrame, sign: int, label: str) -> DataFrame:
        start = "CAST(first_id AS DECIMAL(20))"
        end = "CAST(last_id + 1BD AS DECIMAL(20))"
        events_expr = f"stack(2, {start}, {sign}, {end}, {-sign}) AS (position, step)"
        return df.selectExpr(events_expr, f"{label} AS label")

    net_events = materialize(
        union_by_name(
            to_events(intervals, 1, "struct(*)"), to_events(excluded, -1, "NULL")
        )
        .groupBy("position")
        .agg(F.sum("step").alias("step"), F.max("label").alias("label"))
        .filter("step != 0 OR label IS NOT NULL")
    )
    with_neighbours = SlicedWindow.measure(net_events, [], ["position"]).running(
        net_events,
        previous={"earlier": "label"},
        following={"end": "IF(step < 0, position, NULL)"},
    )
    extra_columns = [
        name for name in intervals.columns if name not in ("first_id", "last_id")
    ]
    return with_neighbours.filter("step > 0").selectExpr(
        "bigint(position) AS first_id",
        "bigint(end - 1) AS last_id",
        *(f"coalesce(label, earlier).{name} AS {name}" for name in extra_columns),
    )
