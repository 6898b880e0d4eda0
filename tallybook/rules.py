"""Business rules for filtering and classifying orders and journal entries."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

# Account keys referenced by individual metrics.
SELLING_RECEIVABLE = "selling_receivable"
SALES_REVENUE = "sales_revenue"
PAYABLE = "payable"
RECEIVABLE = "receivable"


@dataclass(frozen=True)
class OrderRules:
    """Rules for which orders are tracked and which statuses end their hold.

    Attributes:
        cutoff: only orders created strictly after this timestamp are tracked.
        terminal_statuses: an order is settled when it first reaches one of these statuses.
        problem_status: removes an order from the open orders without settling it.
        created_status: marks order creation in the event-based holds.
        completion_statuses: mark order completion in the event-based holds.
        paid_status: the only terminal status that results in payment.
        zone: the time zone used to convert timestamps to dates.
    """

    cutoff: datetime = datetime(2025, 9, 9, tzinfo=UTC)
    terminal_statuses: tuple[str, ...] = (
        "completed",
        "return_problem",
        "return",
        "return_completed",
        "cancel",
    )
    problem_status: str = "problem"
    created_status: str = "created"
    completion_statuses: tuple[str, ...] = (
        "completed",
        "return_problem",
        "return_completed",
        "cancel",
    )
    paid_status: str = "completed"
    zone: str = "UTC"


@dataclass(frozen=True)
class LedgerRules:
    """Rules for which journal entries are tracked and how accounts are grouped.

    Attributes:
        cutoff: only entries of transactions booked strictly after this timestamp are tracked.
        cash_accounts: keys of the cash accounts.
        stock_accounts: keys of the inventory accounts.
        selling_accounts: keys of the accounts that are also tracked per shop.
        zone: the time zone used to convert timestamps to dates.
    """

    cutoff: datetime = datetime(2026, 1, 1, tzinfo=UTC)
    cash_accounts: tuple[str, ...] = ("cash", "shopeepay")
    stock_accounts: tuple[str, ...] = (
        "stock_pending",
        "stock_ready",
        "stock_lost",
        "stock_broken",
    )
    selling_accounts: tuple[str, ...] = (SELLING_RECEIVABLE, SALES_REVENUE)
    zone: str = "UTC"

    def today(self) -> date:
        """Return the current date in the ledger's time zone."""
        return datetime.now(ZoneInfo(self.zone)).date()


ORDER_RULES = OrderRules()
LEDGER_RULES = LedgerRules()
