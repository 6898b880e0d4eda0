"""Tests for resumable, incremental loads of backlogs and statistics tables."""

from dataclasses import replace

from tallybook.jobs import stat_tables
from tallybook.jobs.journal_archive import LOOKUP_TABLES
from tallybook.plans import ledger, ledger_sql
from tallybook.plans.metric_cells import metric_row_ids
from tests.books import make_entry
from tests.support import assert_matches_sql, assert_same_rows, run_sql, tuples


def test_backlog_catch_up_matches_keyset_pagination(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = ledger.backlog_catch_up(spark, data_dir).toArrow()
    aggregations = [
        ("id", "min"),
        ("id", "max"),
        ("id", "count"),
        ("load_cursor", "count_distinct"),
    ]
    columns = "source, page_no, first_id, last_id, row_count, 1"
    expected_pages = run_sql(
        data_dir, f"SELECT {columns} FROM ({ledger_sql.KEYSET_PAGES})"
    )
    assert_same_rows(
        result.group_by(["source", "page_no"]).aggregate(aggregations), expected_pages
    )
    loads = tuples(
        result.group_by(["source", "load_cursor"]).aggregate([("id", "max")])
    )
    assert len(loads) == 3 and all(cursor == last_id for _, cursor, last_id in loads)


def test_stat_tables_match_sql_after_incremental_loads(
    spark, landing, target, data_root
):
    data_dir = data_root / "sf0.001"
    landing.copy(data_dir, stat_tables.JOURNAL, stat_tables.READINGS, *LOOKUP_TABLES)
    for upper_bounds in ({stat_tables.JOURNAL: 1500, stat_tables.READINGS: 50}, None):
        stat_tables.refresh_stat_tables(landing.source, target, through=upper_bounds)
    assert not any(stat_tables.refresh_stat_tables(landing.source, target).values())

    ids = []
    for name, sql in {
        "team_account": ledger_sql.TEAM_ACCOUNT_TOTALS,
        "team_last_balance": f"SELECT team_id, ts, balance FROM ({ledger_sql.TEAM_LAST_BALANCE})",
        "daily_team_account": ledger_sql.STREAM_DAILY_TEAM_ACCOUNT,
        "daily_team_to_team_account": ledger_sql.DAILY_TEAM_TO_TEAM_ACCOUNT,
        "daily_shop_account": ledger_sql.DAILY_SHOP_ACCOUNT,
    }.items():
        table = target.read(name).drop("entry_count").toArrow()
        assert_matches_sql(table.drop_columns("id"), data_dir, sql)
        ids += table["id"].to_pylist()
    team_rows = (
        metric_row_ids(spark, str(data_dir)).filter("family LIKE '%team%'").collect()
    )
    assert len(set(ids) - {None}) == len(ids) and {row.id for row in team_rows} <= set(
        ids
    )


def test_entry_with_late_arriving_transaction_is_counted_once(books, target):
    books.landing.add("journal_entries", [(1, 77, 1, 100, "2026-01-10", 20, 0)])
    for transactions, expected in [
        ([], []),
        ([(77, "2026-01-15")], [(20,)]),
        ([], [(20,)]),
    ]:
        books.landing.add("ledger_transactions", transactions)
        stat_tables.refresh_stat_tables(books.source, target)
        assert tuples(target.read("daily_team_account").select("balance")) == expected


def test_team_balance_is_removed_when_last_account_is_unassigned(landing, target):
    for reading_id, team_id in enumerate([1, None]):
        landing.add(
            stat_tables.READINGS,
            [(reading_id, team_id, 7, 50, "1970-01-01T00:00:02", None)],
        )
        stat_tables.refresh_stat_tables(landing.source, target)
        assert_same_rows(
            target.read(stat_tables.TEAM_LAST_BALANCE), [(team_id, 2000, 50)]
        )
