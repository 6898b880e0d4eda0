"""DuckDB SQL expressions and CTEs shared by the other ``*_sql`` modules."""

TERMINAL_STATUSES = (
    "('completed', 'return_problem', 'return', 'return_completed', 'cancel')"
)
PERIOD_END = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"
AFTER_ORDER_CUTOFF = "created_at > TIMESTAMPTZ '2025-09-09 00:00:00+00'"
LEDGER_CUTOFF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
AFTER_LEDGER_CUTOFF = f"created > {LEDGER_CUTOFF}"
CASH_ACCOUNTS = "('cash', 'shopeepay')"
STOCK_ACCOUNTS = "('stock_pending', 'stock_ready', 'stock_lost', 'stock_broken')"
SELLING_ACCOUNTS = "('selling_receivable', 'sales_revenue')"


def day(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def cast_money(amount: str) -> str:
    """Build SQL that casts an amount to the decimal type used for totals."""
    return f"({amount})::DECIMAL(28,2)"


def total(amount: str, condition: str = "true") -> str:
    """Build SQL that sums ``amount`` over rows matching ``condition``, defaulting to 0."""
    return cast_money(f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)")


def date_series(start: str, end: str, step: str = "DAY") -> str:
    """Build SQL that generates one row per date from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 {step}))::DATE"


def order_facts_cte(
    orders: str = "shop_orders", status_log: str = "order_timestamps"
) -> str:
    """Build the ``facts`` CTE: non-fake, non-partial orders after the cutoff, with settlements."""
    return f"""
facts AS (
    SELECT o.id AS order_id, team_id, order_mp_id AS shop_id, created_by_id AS user_id, created_at,
           order_mp_total AS revenue, status,
           coalesce(status NOT IN {TERMINAL_STATUSES} AND status <> 'problem', false) AS is_open,
           min(s."timestamp") AS settled_at, count(s.id) AS change_count
    FROM {orders} o
    LEFT JOIN {status_log} s ON s.order_id = o.id AND s.order_status IN {TERMINAL_STATUSES}
    WHERE is_partial = false AND is_order_fake = false AND {AFTER_ORDER_CUTOFF}
    GROUP BY ALL
)"""


FACTS_CTE = order_facts_cte()

POSTINGS_CTE = f"""
shops AS (SELECT transaction_id, max(shop_id) AS shop_id FROM transaction_shops GROUP BY ALL),
postings AS (
    SELECT e.id, e.transaction_id, e.team_id, e.entry_time, {day("e.entry_time")} AS day,
           coalesce(e.debit, 0) AS debit, coalesce(e.credit, 0) AS credit, t.created,
           a.account_key AS account, a.coa, a.balance_type, a.team_id AS to_team_id, s.shop_id
    FROM journal_entries e
    JOIN ledger_transactions t ON t.id = e.transaction_id
    JOIN accounts a ON a.id = e.account_id
    LEFT JOIN shops s ON s.transaction_id = e.transaction_id
    WHERE {AFTER_LEDGER_CUTOFF}
)"""

DEBIT_CREDIT_SUMS = f"{total('debit')} AS debit, {total('credit')} AS credit"
NET_MOVEMENT = f"{DEBIT_CREDIT_SUMS}, {total('debit - credit')} AS balance"
SIGNED_MOVEMENT = f"""{DEBIT_CREDIT_SUMS},
    (CASE arg_max(balance_type, id) FILTER (WHERE balance_type IN ('debit', 'credit'))
         WHEN 'debit' THEN sum(debit - credit) WHEN 'credit' THEN sum(credit - debit) ELSE 0
     END)::DECIMAL(28,2) AS balance"""
