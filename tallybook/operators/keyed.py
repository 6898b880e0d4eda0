"""Build tables with one row per key, and compute the changes that incoming rows make to them.

A *revision* is the change record for one key: an ``old`` struct that is null for an insert, and a
``new`` struct that is null for a delete.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class KeyedMetric:
    """A metric defined by its key columns and measures. Measures map a name to a SQL expression.

    Attributes:
        index: the key columns that identify one row of the metric.
        accumulated: measures that are summed over the input rows, treating null as 0.
        overwritten: measures that take the value of the latest input row, even if it is null.
        sequence: the ordering column that determines which input row is the latest.
    """

    index: Sequence[str]
    accumulated: Mapping[str, str] = field(default_factory=dict)
    overwritten: Mapping[str, str] = field(default_factory=dict)
    sequence: str = "id"


def compute_keyed_metric(df: DataFrame, metric: KeyedMetric) -> DataFrame:
    """Compute a metric over a batch or streaming DataFrame in a single aggregation."""
    measures = [
        *(
            f"coalesce(sum({expr}), 0) AS `{name}`"
            for name, expr in metric.accumulated.items()
        ),
        *(
            f"max_by({expr}, {metric.sequence}) AS `{name}`"
            for name, expr in metric.overwritten.items()
        ),
    ]
    if not measures:
        raise ValueError("a metric needs at least one measure")
    return df.groupBy(*metric.index).agg(*map(F.expr, measures))


def latest_value_aggs(columns: Sequence[str], sequence: str) -> dict[str, Column]:
    """Build aggregates that take ``columns`` from the row with the highest ``sequence``."""
    return {name: F.expr(f"max_by(`{name}`, {sequence})") for name in columns}


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate to one row per key. ``aggs`` maps each non-key column to its aggregate."""
    return df.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``sequence``.

    ``sequence`` is a SQL expression that may tie only for exact duplicates. This aggregates
    instead of ranking over a window, so each task shuffles only one row of a hot key.
    """
    aggs = latest_value_aggs(
        [name for name in df.columns if name not in keys], sequence
    )
    return aggregate_by_key(df, keys, aggs).select(*df.columns)


def merge_revisions(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``incoming`` rows with each key's existing row and return the revisions.

    ``aggs`` maps each non-key column to its aggregate. Keys whose values are unchanged produce no
    revision.
    """
    dtypes = dict(existing.dtypes)
    cast_exprs = (
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in dtypes.items()
    )
    combined = existing.selectExpr("*", "true AS _stored").union(
        incoming.selectExpr(*cast_exprs, "false AS _stored")
    )
    old_fields = ", ".join(
        [f"`{name}`" for name in keys]
        + [f"first(`{name}`) FILTER (WHERE _stored) AS `{name}`" for name in aggs]
    )
    new_fields = [agg.cast(dtypes[name]).alias(name) for name, agg in aggs.items()]
    revisions = combined.groupBy(*keys).agg(
        F.expr(f"IF(max(_stored), struct({old_fields}), NULL) AS old"),
        struct(*keys, *new_fields).alias("new"),
    )
    return revisions.filter("NOT old <=> new").select("old", "new")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the revisions that turn ``old_df`` into ``new_df``. Both must have unique keys."""
    key = struct(*keys).alias("key")
    row = struct(*old_df.columns)
    old = old_df.select(key, row.alias("old"))
    new = new_df.select(key, row.alias("new"))
    return old.join(new, "key", "full").filter("NOT old <=> new").select("old", "new")


def as_upserts(revisions: DataFrame) -> DataFrame:
    """Convert revisions to upsert rows, with deletes flagged in ``DELETED_COLUMN``."""
    upserts = revisions.selectExpr(
        "coalesce(new, old) AS row", f"new IS NULL AS {DELETED_COLUMN}"
    )
    return upserts.select("row.*", DELETED_COLUMN)


def as_weighted(revisions: DataFrame) -> DataFrame:
    """Convert revisions to additive deltas: new rows get ``weight`` 1 and old rows get -1."""
    deltas = revisions.selectExpr("stack(2, new, 1, old, -1) AS (row, weight)")
    return deltas.filter("row IS NOT NULL").select("row.*", "weight")
