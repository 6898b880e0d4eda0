"""A small synthetic ledger and helpers for posting entries to it in tests."""

from tests.support import Landing

# Each team's accounts: key, chart-of-accounts code and normal side.
CHART_OF_ACCOUNTS = [
    ("cash", 10, "debit"),
    ("shopeepay", 10, "debit"),
    ("stock_ready", 10, "debit"),
    ("receivable", 10, "debit"),
    ("selling_receivable", 10, "debit"),
    ("payable", 20, "credit"),
    ("sales_revenue", 40, "credit"),
    ("cash", 10, "credit"),
    ("cash", 10, ""),
    ("sales_revenue", 40, ""),
]
TEAMS = (1, 2, 3)


class LedgerBuilder:
    """Writes entries to the landing zone, each in its own transaction created on 2026-01-15."""

    def __init__(self, landing: Landing):
        self.landing = landing
        self.path = landing.path
        self.source = landing.source
        self._last_id = 0
        accounts = [
            (100 * team + i, team, *row)
            for team in TEAMS
            for i, row in enumerate(CHART_OF_ACCOUNTS)
        ]
        landing.add("accounts", accounts)

    def post(self, *entries: dict) -> None:
        """Write entries built by `make_entry`, as one file per table."""
        entries_with_ids = list(enumerate(entries, start=self._last_id + 1))
        self._last_id += len(entries)
        self.landing.add(
            "ledger_transactions", [(i, "2026-01-15") for i, _ in entries_with_ids]
        )
        self.landing.add(
            "transaction_shops", [(i, e["shop"]) for i, e in entries_with_ids]
        )
        self.landing.add(
            "journal_entries", [(i, i, *e["line"]) for i, e in entries_with_ids]
        )


def make_entry(
    account_key,
    debit=0,
    credit=0,
    *,
    on="2026-01-10",
    team=1,
    owner=None,
    side=None,
    shop=None
):
    """Build an entry for ``team`` on the ``owner`` account matching the key and optional side."""
    index = next(
        i
        for i, row in enumerate(CHART_OF_ACCOUNTS)
        if row[0] == account_key and side in (None, row[2])
    )
    return {
        "line": (team, 100 * (owner or team) + index, on, debit, credit),
        "shop": shop,
    }
