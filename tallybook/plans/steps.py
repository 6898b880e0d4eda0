"""Apply chains of transformation and validation steps to the journal and the change feed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.functions.money import AMOUNT_TYPE, coalesce_zero
from tallybook.functions.source_text import parse_text
from tallybook.operators.changes.events import changes_for, distinct_events
from tallybook.operators.changes.replica import ORDERS
from tallybook.operators.stacking import union_by_name
from tallybook.operators.steps import Chain, Check, Step, apply_steps
from tallybook.plans.inputs import read_table

# Maps each source to its table name and key column.
_SOURCES = {
    "journal": ("journal_entries", "id"),
    "change_feed": ("change_events", "lsn"),
}


def apply_user_steps(
    spark: SparkSession,
    data_dir: str,
    chains: Mapping[str, Chain] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply step chains to the journal, the change feed or both, stopping at the first error.

    Args:
        chains: step chains keyed by source ('journal', 'change_feed' or both). Only those sources
            are read, and an empty chain passes all records through. Defaults to two example
            chains that extract each record's team and amount.
        strict: if True, a failed check fails the whole run instead of only that record.
    """
    chains = _build_example_chains() if chains is None else chains
    if not chains or chains.keys() - _SOURCES.keys():
        raise ValueError(f"give a chain for one or more of {list(_SOURCES)}")
    results = []
    for source, chain in chains.items():
        table, key = _SOURCES[source]
        result_df = apply_steps(read_table(spark, data_dir, table), chain, key, strict)
        id_exprs = (f"'{source}' AS source", f"{key} AS record_id")
        results.append(result_df.selectExpr(*id_exprs, f"* EXCEPT ({key})"))
    return union_by_name(*results)


def _build_example_chains() -> dict[str, Chain]:
    return {
        "journal": (
            Check("has_team", "team_id IS NOT NULL"),
            Check("has_amount", "coalesce(debit, credit) IS NOT NULL"),
            Step("net_amount", _select_net_amount),
        ),
        "change_feed": (
            Step("keep_orders", partial(changes_for, table=ORDERS.table)),
            Step("read_values", _select_order_values),
            Step("drop_redeliveries", distinct_events),
            Check("has_team", "team_id IS NOT NULL"),
            Check("has_amount", "amount IS NOT NULL"),
        ),
    }


def _select_net_amount(entries: DataFrame) -> DataFrame:
    return entries.select(
        "id",
        "team_id",
        (coalesce_zero("debit") - coalesce_zero("credit")).alias("amount"),
    )


def _select_order_values(events_df: DataFrame) -> DataFrame:
    data = col("data")
    return events_df.select(
        "lsn",
        parse_text(data["team_id"], "bigint").alias("team_id"),
        parse_text(data["order_mp_total"], AMOUNT_TYPE).alias("amount"),
    )
