"""The batch statistics tables converge regardless of the ledger tables' arrival order."""

import pytest

from tallybook.jobs import ledger_tables
from tallybook.jobs.journal_archive import LOOKUP_TABLES, PENDING_ENTRIES
from tallybook.jobs.stat_tables import JOURNAL, refresh_stat_tables
from tallybook.plans import ledger_sql
from tallybook.sinks.manifests import ManifestLog
from tests.books import make_entry
from tests.support import assert_matches_sql, pieces, reopened, sample, tuples


@pytest.fixture
def shop_balances(landing, target):
    """Return a function that starts a new job run and returns each shop's daily balances."""

    def run_job(**options):
        refresh_stat_tables(landing.source, reopened(target), **options)
        daily_df = reopened(target).read(ledger_tables.DAILY_SHOP_ACCOUNT)
        return sorted(tuples(daily_df.select("shop_id", "balance")))

    return run_job


def test_late_shop_mapping_reassigns_entry_once_despite_crash(
    books, target, shop_balances
):
    def simulate_crash(*args):
        raise InterruptedError("simulated crash")

    books.post(make_entry("selling_receivable", 100))
    assert shop_balances() == []
    books.landing.add("transaction_shops", [(1, 7)])
    books.post(make_entry("selling_receivable", 5, shop=7))
    assert shop_balances() == [(7, 105)]
    books.landing.add("transaction_shops", [(1, 8), (1, 3), (2, 9), (2, 9), (2, None)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ManifestLog, "append", simulate_crash)
        shop_balances()
    assert shop_balances() == [(8, 100), (9, 5)]
    assert not any(refresh_stat_tables(books.source, reopened(target)).values())
    teams_df = reopened(target).read(ledger_tables.TEAM_ACCOUNT)
    assert tuples(teams_df.select("balance", "entry_count")) == [(105, 2)] * 2


def test_entry_is_pending_until_account_arrives_and_can_still_change_shop(
    books, target, shop_balances
):
    books.post(*[make_entry("cash")] * 9)
    books.landing.add(JOURNAL, [(0, 1, 1, 900, "2026-01-10", None, 40)])
    assert shop_balances(rechecked_ids=2) == [] and reopened(target).has_rows(
        PENDING_ENTRIES
    )
    books.landing.add("accounts", [(900, 1, "sales_revenue", 40, "credit")])
    assert shop_balances(rechecked_ids=2) == [] and not reopened(target).has_rows(
        PENDING_ENTRIES
    )
    books.landing.add("transaction_shops", [(1, 7)])
    assert shop_balances(rechecked_ids=2) == [(7, 40)]


@pytest.mark.usefixtures("no_broadcast")
def test_out_of_order_source_tables_match_reference_sql(landing, target, data_root):
    data_dir = data_root / "sf0.001"
    table_names = (JOURNAL, *LOOKUP_TABLES)
    batches = {
        name: pieces(sample(data_dir, name), 2, shuffled=True) for name in table_names
    }
    for batch_index in range(2):
        for name in table_names:
            landing.add(name, batches[name][batch_index])
        refresh_stat_tables(landing.source, target)

    for table, sql in {
        ledger_tables.TEAM_ACCOUNT: ledger_sql.TEAM_ACCOUNT_TOTALS,
        ledger_tables.DAILY_TEAM_ACCOUNT: ledger_sql.STREAM_DAILY_TEAM_ACCOUNT,
        ledger_tables.DAILY_TEAM_TO_TEAM: ledger_sql.DAILY_TEAM_TO_TEAM_ACCOUNT,
        ledger_tables.DAILY_SHOP_ACCOUNT: ledger_sql.DAILY_SHOP_ACCOUNT,
    }.items():
        assert_matches_sql(target.read(table).drop("entry_count"), data_dir, sql)
