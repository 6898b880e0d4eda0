"""Conversion between metric rows and the key-value cells of a counter store."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    substring_index,
    when,
)

from tallybook.functions import metric_keys
from tallybook.functions.metric_keys import MetricFamily, metric_id
from tallybook.functions.money import coalesce_zero
from tallybook.rules import LEDGER_RULES, LedgerRules


def cells_to_rows(writes: DataFrame, family: MetricFamily) -> DataFrame:
    """Pivot a log of cell writes into one row per metric of ``family``.

    Each measure takes its cell's latest write by ``seq``, or 0 if it was never written.
    ``updated_at`` is the maximum timestamp among those latest writes.
    """
    cells = writes.filter(family.is_cell("cell_key")).selectExpr(
        "*",
        f"substring_index(cell_key, '/', {1 + len(family.dimensions)}) AS metric_key",
        "substring_index(cell_key, '/', -1) AS measure",
    )

    def latest_value(column: str, measure: str) -> Column:
        return expr(f"max_by({column}, seq) FILTER (WHERE measure = '{measure}')")

    update_times = array(
        *(latest_value("updated_at", measure) for measure in family.measures)
    )
    pivoted = cells.groupBy("metric_key").agg(
        *(
            coalesce_zero(latest_value("cell_value", measure)).alias(measure)
            for measure in family.measures
        ),
        array_max(update_times).alias("updated_at"),
    )
    return pivoted.withColumns(family.parse("metric_key")).select(
        "metric_key", *family.dimensions, *family.measures, "updated_at"
    )


def rows_to_cells(df: DataFrame, family: MetricFamily) -> DataFrame:
    """Unpivot rows into one cell per measure. Rows with a null dimension have no key and are dropped."""
    keyed = df.dropna(subset=list(family.dimensions)).withColumn(
        "metric_key", family.key()
    )
    cells = keyed.unpivot("metric_key", list(family.measures), "measure", "cell_value")
    return cells.selectExpr(
        "concat(metric_key, '/', measure) AS cell_key", "cell_value"
    )


def malformed_cells(writes: DataFrame, families: Sequence[MetricFamily]) -> DataFrame:
    """Return the writes whose key has the prefix of one of ``families`` but an invalid format."""
    has_family_prefix = substring_index("cell_key", "/", 1).isin(
        *(family.name for family in families)
    )
    return writes.filter(
        has_family_prefix
        & ~reduce(or_, (family.is_cell("cell_key") for family in families))
    )


def metric_row_ids(postings: DataFrame, rules: LedgerRules = LEDGER_RULES) -> DataFrame:
    """Return the key, family and stable id of every metric row that the postings contribute to."""
    selling_shop_id = when(col("account").isin(*rules.selling_accounts), col("shop_id"))
    # Deduplicate the dimensions first, so that key strings are built for fewer rows.
    dimensions = postings.select(
        "day",
        "team_id",
        "account",
        "coa",
        "to_team_id",
        selling_shop_id.alias("shop_id"),
    ).distinct()
    families = (
        metric_keys.TEAM_ACCOUNT,
        MetricFamily(metric_keys.TEAM_ACCOUNT.name, ("team_id", "coa")),
        metric_keys.DAY_TEAM_ACCOUNT,
        metric_keys.DAY_TEAM_TO_TEAM,
        metric_keys.DAY_SHOP_ACCOUNT,
        metric_keys.SHOP_ACCOUNT,
    )
    keys = explode(array(*(family.key() for family in families))).alias("metric_key")
    return (
        dimensions.select(keys)
        .dropna()
        .distinct()
        .withColumns(
            {
                "family": substring_index("metric_key", "/", 1),
                "id": metric_id("metric_key"),
            }
        )
    )
