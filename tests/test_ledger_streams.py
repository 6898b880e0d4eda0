"""Test that ledger streams match batch results regardless of batching, restarts and crashes."""

import pytest

from tallybook.jobs import ledger_tables
from tallybook.jobs.journal_archive import LOOKUP_TABLES, JournalArchive
from tallybook.plans import interteam_sql, ledger_sql
from tallybook.plans.metric_cells import metric_row_ids
from tallybook.streaming import matching
from tallybook.streaming.runner import CATCH_UP
from tests.books import make_entry
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_at_commit,
    day,
    pieces,
    reopened,
    running,
    sample,
    tuples,
)

TABLE_SQL = {
    "team_account": ledger_sql.TEAM_ACCOUNT_TOTALS,
    "daily_team_account": ledger_sql.STREAM_DAILY_TEAM_ACCOUNT,
    "daily_team_to_team_account": ledger_sql.DAILY_TEAM_TO_TEAM_ACCOUNT,
    "daily_cash_flow": ledger_sql.DAILY_CASH_FLOW,
    "daily_cash_and_stock": ledger_sql.DAILY_CASH_AND_STOCK,
    "daily_shop_account": ledger_sql.DAILY_SHOP_ACCOUNT,
    "shop_last_updated": ledger_sql.SHOP_LAST_UPDATED,
    "shop_closing_balance": ledger_sql.SHOP_CLOSING_BALANCE,
    "payable_diff": interteam_sql.PAYABLE_DIFF,
    "receivable_diff": interteam_sql.RECEIVABLE_DIFF,
}


@pytest.fixture
def archive(spark, tmp_path):
    return JournalArchive(spark, str(tmp_path / "archive"))


def assert_tables_match_sql(tables, data_dir):
    assert [name for name in tables.names() if not tables.is_internal(name)] == sorted(
        TABLE_SQL
    )
    all_ids = set()
    for name, sql in TABLE_SQL.items():
        arrow_table = tables.read(name).drop("entry_count").toArrow()
        assert_matches_sql(arrow_table.drop_columns("id"), data_dir, sql)
        row_ids = set(arrow_table["id"].drop_null().to_pylist())
        assert len(row_ids) == len(arrow_table)
        all_ids |= row_ids
    team_keys = metric_row_ids(tables.spark, str(data_dir)).filter(
        "family LIKE '%team%'"
    )
    assert {row.id for row in team_keys.collect()} <= all_ids


def test_replay_requires_only_archive_and_is_repeatable(
    landing, archive, target, data_root
):
    data_dir = data_root / "sf0.001"
    landing.copy(data_dir, "journal_entries", *LOOKUP_TABLES)
    assert archive.ingest(landing.source, through=2500) > 0
    ledger_tables.replay_archive(archive, target, day("2026-02-01"))
    assert target.cursors[ledger_tables.LAST_ENTRY_CURSOR] == archive.entries.cursor()

    assert archive.ingest(landing.source) > 0
    segments = sorted(archive.entries.segments())
    assert archive.ingest(landing.source) == 0
    ledger_tables.replay_archive(archive, target, day("2026-04-30"))

    assert sorted(archive.entries.segments()) == segments
    assert_tables_match_sql(reopened(target), data_dir)


def test_invalid_entries_are_archived_and_quarantined(books, archive):
    books.post(
        make_entry("cash", debit=1),
        make_entry("sales_revenue", credit=7, side="", shop=1),
    )
    books.landing.add("journal_entries", [(3, 1, 1, 999, "2026-01-10", 1, 0)])
    assert archive.ingest(books.source) == 3
    assert_same_rows(
        archive.quarantine.read().select("id", "problem"),
        [(2, "unsided_shop_entry"), (3, "no_account")],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_late_arriving_entry_joins_to_earlier_transaction_and_shop(books, archive):
    books.post(*(make_entry("cash", debit=1, shop=shop) for shop in range(1, 201)))
    archive.ingest(books.source)
    books.post(make_entry("cash", debit=1, shop=201))
    late_entries = [(300, 2, 1, 100, None, 0, 1), (301, None, 1, 100, None, 0, 1)]
    books.landing.add("journal_entries", late_entries)
    assert archive.ingest(books.source) == 2
    new_entries = archive.entries.read().filter("id > 200").select("id", "shop_id")
    assert_same_rows(new_entries, [(201, 201), (300, 2)])


def test_entries_transactions_and_shops_match_in_any_order(landing, target):
    def run_stream():
        sources = [landing.source] * 3
        tables = reopened(target)
        matching.stream_entry_matching(
            *sources, tables, every=CATCH_UP
        ).awaitTermination()
        return tuples(
            matching.read_entry_states(tables).orderBy("id").select("state", "shop_id")
        )

    landing.add("journal_entries", [(i, i or None, 1, 1, None, 1, 0) for i in range(4)])
    landing.add("transaction_shops", [(1, 5), (2, 5)])
    assert run_stream() == [("rejected", None), *[("pending", None)] * 3]
    landing.add("ledger_transactions", [(1, "2026-01-02"), (2, "2026-01-01")])
    with crash_at_commit("after"):
        run_stream()
    landing.add("transaction_shops", [(1, 9), (1, 2), (1, None)])
    assert run_stream() == [
        ("rejected", None),
        ("booked", 9),
        ("skipped", None),
        ("pending", None),
    ]
