"""DuckDB SQL equivalents of the ledger reconciliation queries."""

from collections.abc import Callable

from tallybook.plans.inputs_sql import (
    CASH_ACCOUNTS,
    FACTS_CTE,
    LEDGER_CUTOFF,
    PERIOD_END,
    POSTINGS_CTE,
    STOCK_ACCOUNTS,
    date_series,
    day,
    cast_money,
    total,
)
from tallybook.plans.inventory_sql import lot_values_as_of


def _ledger_reconciliation_sql(
    holdings_as_of: Callable[[str], str], accounts: str
) -> str:
    return f"""
WITH {POSTINGS_CTE},
earlier AS (SELECT team_id, sum(amount) AS opening FROM ({holdings_as_of(LEDGER_CUTOFF)}) GROUP BY ALL),
later AS (SELECT team_id, sum(amount) AS closing FROM ({holdings_as_of(PERIOD_END)}) GROUP BY ALL),
books AS (
    SELECT team_id, sum(debit - credit) AS moved FROM postings
    WHERE account IN {accounts} AND entry_time >= {LEDGER_CUTOFF} AND entry_time < {PERIOD_END}
    GROUP BY ALL
)
SELECT team_id, {cast_money("opening")} AS opening, {cast_money("closing")} AS closing,
       {cast_money("coalesce(moved, 0)")} AS booked_change,
       {cast_money("closing - opening - booked_change")} AS difference
FROM earlier FULL JOIN later USING (team_id) FULL JOIN books USING (team_id)
WHERE team_id IS NOT NULL"""


def _balances_as_of(as_of: str) -> str:
    return f"""
SELECT team_id, amount FROM bank_readings
WHERE account_id IS NOT NULL AND amount IS NOT NULL AND "at" < {as_of}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY "at" DESC, id DESC) = 1"""


TEAM_CASH_VS_BANK = _ledger_reconciliation_sql(_balances_as_of, CASH_ACCOUNTS)

TEAM_STOCK_VS_LEDGER = _ledger_reconciliation_sql(lot_values_as_of, STOCK_ACCOUNTS)

SHOP_REVENUE_RECONCILIATION = f"""
WITH {FACTS_CTE}, {POSTINGS_CTE},
ordered AS (
    SELECT shop_id, {day("created_at")} AS day, sum(revenue) AS revenue FROM facts GROUP BY ALL
),
booked AS (
    SELECT shop_id, day, sum(credit) AS credit, sum(debit) AS debit
    FROM postings WHERE account = 'sales_revenue' GROUP BY ALL
)
SELECT shop_id, day, {cast_money("coalesce(revenue, 0)")} AS order_revenue,
       {cast_money("coalesce(credit, 0)")} AS booked_revenue,
       {cast_money("coalesce(debit, 0)")} AS reversed_revenue,
       {cast_money("order_revenue - booked_revenue")} AS difference
FROM ordered FULL JOIN booked USING (shop_id, day)
WHERE shop_id IS NOT NULL AND day >= DATE '2026-01-01'"""

SHOP_HOLD_VS_RECEIVABLE = f"""
WITH {FACTS_CTE}, {POSTINGS_CTE},
held AS (
    SELECT shop_id, count(*) AS orders, sum(revenue) AS revenue
    FROM facts WHERE settled_at IS NULL GROUP BY ALL
),
booked AS (
    SELECT shop_id, sum(debit - credit) AS owed
    FROM postings WHERE account = 'selling_receivable' GROUP BY ALL
)
SELECT shop_id, coalesce(orders, 0) AS hold_count, {cast_money("coalesce(revenue, 0)")} AS hold_amount,
       {cast_money("coalesce(owed, 0)")} AS receivable, {cast_money("hold_amount - receivable")} AS difference
FROM held FULL JOIN booked USING (shop_id) WHERE shop_id IS NOT NULL"""

TEAM_DAILY_OVERVIEW = f"""
WITH {FACTS_CTE}, {POSTINGS_CTE},
moves AS (
    SELECT team_id, {day("created_at")} AS moved_on, 'hold' AS kind, revenue AS amount FROM facts
    UNION ALL SELECT team_id, {day("settled_at")}, 'hold', -revenue FROM facts
    UNION ALL SELECT team_id, day, CASE WHEN account IN {CASH_ACCOUNTS} THEN 'cash'
                                        WHEN account IN {STOCK_ACCOUNTS} THEN 'stock' END, debit - credit
    FROM postings
),
every_day AS (SELECT *, {date_series("DATE '2026-01-01'", "DATE '2026-04-30'")} AS day FROM moves)
SELECT team_id, day, {total("amount", "kind = 'hold' AND moved_on <= day")} AS hold_amount,
       {total("amount", "kind = 'cash' AND moved_on <= day")} AS cash,
       {total("amount", "kind = 'stock' AND moved_on <= day")} AS stock
FROM every_day WHERE team_id IS NOT NULL GROUP BY ALL"""
