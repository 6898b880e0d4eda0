"""Published ledger tables and their incremental updates from changed metric rows.

Every row is written as an absolute value, never as an increment. Writes are therefore idempotent:
repeating a batch or rebuilding over existing tables gives the same result. Each row also has a
stable ``id``, derived from its path key in `metric_keys`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, expr, lit, when

from tallybook.functions import metric_keys
from tallybook.functions.metric_keys import MetricFamily
from tallybook.jobs.journal_archive import JournalArchive
from tallybook.operators.joins import filter_by_keys, upsert_rows
from tallybook.operators.keyed import DELETED_COLUMN, as_upserts, diff_snapshots
from tallybook.operators.ledger import closing, totals
from tallybook.operators.ledger.interteam import mirror_differences, on_debt_accounts
from tallybook.operators.ledger.journal import standing, weighted_postings
from tallybook.operators.ledger.metrics import SHOP_GRAINS
from tallybook.operators.steps import Chain, run_chain
from tallybook.rules import PAYABLE, RECEIVABLE
from tallybook.session import (
    Stage,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    staging,
)
from tallybook.sinks.partitions import partition_by_days, partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.segments import Offset

_MOVEMENT_SCHEMA = "debit DECIMAL(28,2), credit DECIMAL(28,2), balance DECIMAL(28,2)"


def _define_daily_table(
    name: str, schema: str, family: MetricFamily | tuple[str, ...]
) -> KeyedTable:
    """Define a date-partitioned table keyed by a metric family's dimensions or the given columns."""
    if isinstance(family, tuple):
        family = MetricFamily(name, family)
    return KeyedTable(
        name, family.dimensions, schema, partition_by_days(), family.row_id()
    )


TEAM_ACCOUNT = KeyedTable(
    "team_account",
    ("team_id", "kind", "account"),
    f"team_id BIGINT, kind STRING, account STRING, {_MOVEMENT_SCHEMA}, entry_count BIGINT",
    partition_by_id_range("team_id"),
    # A numeric account key would collide with the path key of the same chart-of-accounts code.
    metric_keys.TEAM_ACCOUNT.row_id(
        "kind", ambiguous="kind = 'key' AND account = string(try_cast(account AS INT))"
    ),
)
SHOP_LAST_UPDATED = KeyedTable(
    "shop_last_updated",
    ("shop_id", "account"),
    "shop_id BIGINT, account STRING, last_entry_id BIGINT, last_updated BIGINT",
    partition_by_id_range("shop_id"),
    metric_keys.SHOP_ACCOUNT.row_id(),
)
DAILY_TEAM_ACCOUNT = _define_daily_table(
    "daily_team_account",
    f"day DATE, team_id BIGINT, account STRING, {_MOVEMENT_SCHEMA}, last_entry_id BIGINT",
    metric_keys.DAY_TEAM_ACCOUNT,
)
DAILY_TEAM_TO_TEAM = _define_daily_table(
    "daily_team_to_team_account",
    f"day DATE, team_id BIGINT, account STRING, to_team_id BIGINT, {_MOVEMENT_SCHEMA}",
    metric_keys.DAY_TEAM_TO_TEAM,
)
DAILY_CASH_FLOW = _define_daily_table(
    "daily_cash_flow",
    f"day DATE, team_id BIGINT, account STRING, {_MOVEMENT_SCHEMA}",
    metric_keys.DAY_TEAM_ACCOUNT,
)
DAILY_CASH_AND_STOCK = _define_daily_table(
    "daily_cash_and_stock",
    f"day DATE, team_id BIGINT, account_group STRING, {_MOVEMENT_SCHEMA}",
    ("day", "team_id", "account_group"),
)
DAILY_SHOP_ACCOUNT = _define_daily_table(
    "daily_shop_account",
    f"day DATE, shop_id BIGINT, account STRING, {_MOVEMENT_SCHEMA}",
    metric_keys.DAY_SHOP_ACCOUNT,
)
DAILY_TEAM_SHOP_ACCOUNT = _define_daily_table(
    "daily_team_shop_account",
    """day DATE, team_id BIGINT, shop_id BIGINT, account STRING, debit DECIMAL(28,2),
       credit DECIMAL(28,2), entry_count BIGINT, last_entry_id BIGINT""",
    ("day", "team_id", "shop_id", "account"),
)
SHOP_CLOSING_BALANCE = _define_daily_table(
    "shop_closing_balance",
    f"shop_id BIGINT, account STRING, day DATE, {_MOVEMENT_SCHEMA}, last_balance DECIMAL(28,2)",
    metric_keys.DAY_SHOP_ACCOUNT,
)
DIFF_TABLES = {
    account: _define_daily_table(
        f"{account}_diff",
        "day DATE, team_id BIGINT, to_team_id BIGINT, amount DECIMAL(28,2), mismatch DECIMAL(28,2)",
        ("day", "team_id", "to_team_id"),
    )
    for account in (PAYABLE, RECEIVABLE)
}
MISMATCHES = _define_daily_table(
    "interteam_mismatches",
    """day DATE, debtor_id BIGINT, creditor_id BIGINT,
       payable DECIMAL(28,2), receivable DECIMAL(28,2), mismatch DECIMAL(28,2)""",
    ("day", "debtor_id", "creditor_id"),
)
REPLAYED_TOTALS = KeyedTable(
    "replayed_totals", totals.GROUP, totals.SCHEMA, partition_by_days(), internal=True
)

# Aggregation grains for the default tables, plus the optional one for `DAILY_TEAM_SHOP_ACCOUNT`.
TEAM_GRAINS = (
    "team_account",
    "team_coa",
    "day_team_account",
    "day_team_account_toteam",
)
GRAINS = (*TEAM_GRAINS, "day_team_group", "day_shop_account", "shop_account")
TEAM_SHOP_GRAIN = "day_team_shop_account"

# Cursors: the highest entry id aggregated, the last day with closing balances, and the archive
# offset and aggregation spec of the last replay.
LAST_ENTRY_CURSOR = "last_entry_id"
CLOSED_THROUGH_CURSOR = "closed_through"
REPLAY_CURSOR = "replay"


@dataclass(frozen=True)
class AggregationSpec:
    """Specifies how to aggregate an archive: apply custom ``steps``, then sum at each grain."""

    archive: JournalArchive
    steps: Chain = ()
    grains: Sequence[str] = GRAINS

    def postings(self, records: DataFrame) -> DataFrame:
        """Apply the steps to ``records`` and return the weighted postings of the output."""
        transformed_df = run_chain(records.filter("has_account"), self.steps, key="id")
        return weighted_postings(transformed_df, self.archive.rules)

    def singly(self, records: DataFrame) -> DataFrame:
        """Convert records to partial aggregates for `totals.merged`."""
        return totals.of_postings(
            self.postings(records), self.grains, self.archive.rules
        )

    def settled(self, changed_df: DataFrame, stage: Stage = materialize) -> "Changes":
        """Finalize a batch's changed totals, recomputing values invalidated by retractions."""
        if not self.steps:
            # Only a counted entry's shop can change, so retractions cancel out at non-shop grains.
            retracted_id = when(col("metric").isin(*SHOP_GRAINS), col("retracted_id"))
            changed_df = changed_df.withColumn("retracted_id", retracted_id)
        return finalize_changes(changed_df, self._search, stage)

    def description(self) -> dict[str, list[str]]:
        """Return the settings that must match for one spec to resume from another's totals."""
        return {
            "grains": sorted(self.grains),
            "steps": [step.name for step in self.steps],
        }

    def _search(
        self, id_ranges: Sequence[tuple[int, int]], grains: Sequence[str]
    ) -> DataFrame:
        postings = self.postings(self.archive.entries.between(id_ranges))
        return totals.of_single_postings(postings, grains, self.archive.rules)


@dataclass(frozen=True)
class Changes:
    """Changed totals with their ``balance``; `DELETED_COLUMN` flags groups with no entries left."""

    rows: DataFrame
    last_entry_id: int | None
    any_deleted: bool
    is_empty: bool


def finalize_changes(
    changed_df: DataFrame, search: totals.Search, stage: Stage = materialize
) -> Changes:
    """Prepare changed totals for publishing. See `totals.with_last_entries` for ``search``."""
    totals_df, stats = materialize_with_metrics(
        changed_df,
        stage,
        count=count("*"),
        last=F.max("last_entry_id"),
        emptied=bool_or(col("entry_count") == 0),
        doubtful=collect_set(when(expr(totals.LOST_ITS_LAST), col("metric"))),
    )
    if stats["doubtful"]:
        totals_df = totals.with_last_entries(
            totals_df, search, sorted(stats["doubtful"]), stage
        )
    totals_df = totals_df.withColumns(
        {"balance": totals.balance(), DELETED_COLUMN: col("entry_count") == 0}
    )
    return Changes(totals_df, stats["last"], bool(stats["emptied"]), not stats["count"])


def publish_metrics(
    target: TableSet, changed_df: DataFrame, as_of: date, spec: AggregationSpec
) -> None:
    """Upsert changed totals and all rows derived from them in a single commit."""
    close_through(target, as_of)
    with staging(target.spark, by="metric", parts=len(spec.grains)) as stage:
        if (changes := spec.settled(changed_df, stage)).is_empty:
            return
        tables = _split_by_table(changes.rows, spec)
        debts_df, balances_df = run_concurrently(
            target.spark,
            partial(_read_debt_pairs, target, tables[DAILY_TEAM_TO_TEAM]),
            partial(_restate_closing_balances, target, changes, as_of),
        )
        upserts = (
            tables | _build_diff_tables(debts_df) | {SHOP_CLOSING_BALANCE: balances_df}
        )
        entry_ids = {changes.last_entry_id, target.cursors.get(LAST_ENTRY_CURSOR)} - {
            None
        }
        cursors = {
            LAST_ENTRY_CURSOR: max(entry_ids, default=None),
            CLOSED_THROUGH_CURSOR: as_of.isoformat(),
        }
        target.commit(upsert=upserts, cursors=cursors, staged=tables)


def publish_daily_shop_totals(
    target: TableSet, changed_df: DataFrame, as_of: date, spec: AggregationSpec
) -> None:
    """Upsert changed daily shop totals and the closing balances affected by them or ``as_of``."""
    close_through(target, as_of)
    if (changes := spec.settled(changed_df)).is_empty:
        return
    balances_df = _restate_closing_balances(target, changes, as_of)
    target.commit(
        upsert={DAILY_SHOP_ACCOUNT: changes.rows, SHOP_CLOSING_BALANCE: balances_df},
        cursors={CLOSED_THROUGH_CURSOR: as_of.isoformat()},
    )


def close_through(target: TableSet, as_of: date) -> None:
    """Extend or truncate stored closing balances to end on ``as_of``, even with no new entries."""
    closed_through = date.fromisoformat(
        target.cursors.get(CLOSED_THROUGH_CURSOR, as_of.isoformat())
    )
    if closed_through == as_of:
        return
    existing_df = target.read_since(SHOP_CLOSING_BALANCE, min(closed_through, as_of))
    if closed_through < as_of:
        daily_df = target.read_since(DAILY_SHOP_ACCOUNT, closed_through)
        changes_df = closing.carried_forward(
            existing_df, daily_df, closed_through, as_of
        )
    else:
        changes_df = existing_df.filter(col("day") > as_of).withColumn(
            DELETED_COLUMN, lit(True)
        )
    target.commit(
        upsert={SHOP_CLOSING_BALANCE: changes_df},
        cursors={CLOSED_THROUGH_CURSOR: as_of.isoformat()},
    )


def replay_archive(
    archive: JournalArchive,
    target: TableSet,
    as_of: date | None = None,
    steps: Chain = (),
    grains: Sequence[str] = GRAINS,
) -> dict[str, int]:
    """Rebuild all ledger tables and cursors from the archive alone, and return the row counts.

    Closing balances run through ``as_of``, by default today. The totals are also published with
    their archive offset, so that `stream_totals` can resume from there.
    """
    as_of = as_of or archive.rules.today()
    spec = AggregationSpec(archive, steps, grains)
    records, offset = archive.entries.snapshot()
    replayed = spec.settled(totals.merged(spec.singly(standing(records))))
    tables = _split_by_table(replayed.rows, spec)
    tables |= _build_diff_tables(tables[DAILY_TEAM_TO_TEAM])
    tables[SHOP_CLOSING_BALANCE] = closing.closing_balances(
        tables[DAILY_SHOP_ACCOUNT], as_of
    )
    tables[REPLAYED_TOTALS] = replayed.rows.withColumn(
        "replayed_count", col("entry_count")
    )
    cursors = {
        LAST_ENTRY_CURSOR: replayed.last_entry_id,
        CLOSED_THROUGH_CURSOR: as_of.isoformat(),
        REPLAY_CURSOR: {"offset": list(offset), "tally": spec.description()},
    }
    return target.commit(replace=tables, cursors=cursors)


def stream_totals(spec: AggregationSpec, target: TableSet) -> DataFrame:
    """Stream the totals changed by new records, resuming from the last replay if there is one."""
    replay = target.cursors.get(REPLAY_CURSOR)
    if replay is None:
        return totals.merged(spec.singly(spec.archive.entries.stream()))
    if replay["tally"] != spec.description():
        raise ValueError(
            f"the archive was replayed with {replay['tally']}; replay it again"
        )
    partial_totals_df = spec.singly(
        spec.archive.entries.stream(Offset(*replay["offset"]))
    )
    if pattern := target.path_pattern(REPLAYED_TOTALS.name):
        partial_totals_df = partial_totals_df.union(
            target.spark.readStream.schema(totals.SCHEMA).parquet(pattern)
        )
    # Skip unchanged rows, which the replay has already published.
    changed_since_replay = "entry_count != replayed_count OR retracted_id IS NOT NULL"
    return totals.merged(partial_totals_df).filter(changed_since_replay)


def build_team_tables(totals_df: DataFrame) -> dict[KeyedTable, DataFrame]:
    """Split totals, which must include ``balance``, into the three team account tables."""
    kind = expr("IF(metric = 'team_coa', 'coa', 'key')")
    return {
        TEAM_ACCOUNT: _at(totals_df, "team_account", "team_coa").withColumn(
            "kind", kind
        ),
        DAILY_TEAM_ACCOUNT: _at(totals_df, "day_team_account"),
        DAILY_TEAM_TO_TEAM: _at(totals_df, "day_team_account_toteam"),
    }


def _at(totals_df: DataFrame, *grains: str) -> DataFrame:
    return totals_df.filter(col("metric").isin(*grains))


def _split_by_table(
    totals_df: DataFrame, spec: AggregationSpec
) -> dict[KeyedTable, DataFrame]:
    is_cash = col("account").isin(*spec.archive.rules.cash_accounts)
    account_groups_df = _at(totals_df, "day_team_group").withColumnRenamed(
        "account", "account_group"
    )
    tables = build_team_tables(totals_df) | {
        DAILY_CASH_FLOW: _at(totals_df, "day_team_account").filter(is_cash),
        DAILY_CASH_AND_STOCK: account_groups_df,
        DAILY_SHOP_ACCOUNT: _at(totals_df, "day_shop_account"),
        SHOP_LAST_UPDATED: _at(totals_df, "shop_account"),
    }
    if TEAM_SHOP_GRAIN in spec.grains:
        tables[DAILY_TEAM_SHOP_ACCOUNT] = _at(totals_df, TEAM_SHOP_GRAIN)
    return tables


def _build_diff_tables(team_to_team_df: DataFrame) -> dict[KeyedTable, DataFrame]:
    return {
        table: mirror_differences(team_to_team_df, account)
        for account, table in DIFF_TABLES.items()
    }


def _read_debt_pairs(target: TableSet, changed_df: DataFrame) -> DataFrame:
    """Return the current debt rows, in both directions, for each changed day and team pair."""
    debts_df = on_debt_accounts(changed_df)
    team_pairs_df = debts_df.selectExpr(
        "day",
        "stack(2, team_id, to_team_id, to_team_id, team_id) AS (team_id, to_team_id)",
    )
    existing_df = target.matching(DAILY_TEAM_TO_TEAM, team_pairs_df)
    return upsert_rows(
        existing_df, debts_df.select(*existing_df.columns), DAILY_TEAM_TO_TEAM.keys
    )


def _restate_closing_balances(
    target: TableSet, changes: Changes, as_of: date
) -> DataFrame:
    """Return the changed closing balances, from each shop account's first changed day onward.

    An account with a deleted day may now start later or have no rows, so it is fully recomputed.
    """
    daily_df = _at(changes.rows, "day_shop_account")
    if not changes.any_deleted:
        return _recompute_affected_balances(target, daily_df, as_of)
    rebuild_keys_df = (
        daily_df.filter(DELETED_COLUMN).select(*closing.SHOP_ACCOUNT).distinct()
    )
    rebuild_df = filter_by_keys(
        daily_df, rebuild_keys_df, closing.SHOP_ACCOUNT, "left_semi"
    )
    incremental_df = filter_by_keys(
        daily_df, rebuild_keys_df, closing.SHOP_ACCOUNT, "left_anti"
    )
    existing_df = target.matching(DAILY_SHOP_ACCOUNT, rebuild_keys_df).withColumn(
        DELETED_COLUMN, lit(False)
    )
    remaining_df = upsert_rows(
        existing_df, rebuild_df.select(*existing_df.columns), closing.SHOP_DAY
    ).filter(f"NOT {DELETED_COLUMN}")
    old_balances_df = target.matching(SHOP_CLOSING_BALANCE, rebuild_keys_df)
    rebuild_diff_df = diff_snapshots(
        old_balances_df, closing.closing_balances(remaining_df, as_of), closing.SHOP_DAY
    )
    restated_df = _recompute_affected_balances(
        target, incremental_df, as_of
    ).withColumn(DELETED_COLUMN, lit(False))
    return as_upserts(rebuild_diff_df).unionByName(restated_df)


def _recompute_affected_balances(
    target: TableSet, changed_days_df: DataFrame, as_of: date
) -> DataFrame:
    affected_df = closing.every_day(changed_days_df, as_of)
    existing_df = target.matching(
        SHOP_CLOSING_BALANCE, affected_df.select(*SHOP_CLOSING_BALANCE.keys)
    )
    return closing.restated(existing_df, affected_df)
