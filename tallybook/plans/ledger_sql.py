"""DuckDB SQL equivalents of the ledger queries."""

from tallybook.plans.inputs_sql import (
    AFTER_LEDGER_CUTOFF,
    CASH_ACCOUNTS,
    NET_MOVEMENT,
    POSTINGS_CTE,
    SELLING_ACCOUNTS,
    SIGNED_MOVEMENT,
    STOCK_ACCOUNTS,
    DEBIT_CREDIT_SUMS,
    date_series,
    day,
    cast_money,
    total,
)
from tallybook.plans.interteam_sql import DEBT_TOTALS, DEBTS_CTE

_SHOP_POSTINGS_FILTER = f"shop_id IS NOT NULL AND account IN {SELLING_ACCOUNTS} AND balance_type IN ('debit', 'credit')"
_VALID_BALANCE_READINGS = """
SELECT * FROM balance_account_histories
WHERE account_id IS NOT NULL AND "at" IS NOT NULL AND amount IS NOT NULL"""


def _aggregate_postings_sql(columns: str, condition: str = "true") -> str:
    return f"WITH {POSTINGS_CTE} SELECT {columns} FROM postings WHERE {condition} GROUP BY ALL"


def _keyset_pages_sql(source_name: str, from_clause: str, page_size: int) -> str:
    return f"""
SELECT '{source_name}' AS source, page_no, lag(max(id)) OVER (ORDER BY page_no) AS after_id,
       min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // {page_size} + 1 AS page_no FROM {from_clause})
GROUP BY page_no"""


DAILY_TEAM_ACCOUNT = _aggregate_postings_sql(
    f"day, team_id, account, {SIGNED_MOVEMENT}"
)
DAILY_TEAM_TO_TEAM_ACCOUNT = _aggregate_postings_sql(
    f"day, team_id, account, to_team_id, {SIGNED_MOVEMENT}"
)
DAILY_CASH_FLOW = _aggregate_postings_sql(
    f"day, team_id, account, {SIGNED_MOVEMENT}", f"account IN {CASH_ACCOUNTS}"
)
DAILY_SHOP_ACCOUNT = _aggregate_postings_sql(
    f"day, shop_id, account, {SIGNED_MOVEMENT}", _SHOP_POSTINGS_FILTER
)

STREAM_DAILY_TEAM_ACCOUNT = _aggregate_postings_sql(
    f"day, team_id, account, {SIGNED_MOVEMENT}, max(id) AS last_entry_id"
)

DAILY_CASH_AND_STOCK = _aggregate_postings_sql(
    f"""day, team_id, IF(account IN {CASH_ACCOUNTS}, 'all_cash_account', 'all_stock') AS account_group,
        {NET_MOVEMENT}""",
    f"account IN {CASH_ACCOUNTS} OR account IN {STOCK_ACCOUNTS}",
)

SHOP_LAST_UPDATED = _aggregate_postings_sql(
    """shop_id, account, max(id) AS last_entry_id,
       epoch_us(arg_max_null(entry_time, id)) // 1000 AS last_updated""",
    _SHOP_POSTINGS_FILTER,
)

CUSTOM_KEYED_METRIC = _aggregate_postings_sql(
    f"""team_id, shop_id, coa, {DEBIT_CREDIT_SUMS}, count(*) AS entry_count,
        arg_max_null(entry_time, id) AS last_entry_time,
        arg_max_null(transaction_id, id) AS last_transaction_id"""
)

TEAM_ACCOUNT_TOTALS = f"""
({_aggregate_postings_sql(f"team_id, 'key' AS kind, account, {SIGNED_MOVEMENT}")})
UNION ALL ({_aggregate_postings_sql(f"team_id, 'coa' AS kind, coa::TEXT, {NET_MOVEMENT}")})"""

LEDGER_METRICS_STREAM = f"""
SELECT metric, day, team_id, to_team_id, shop_id, account, debit, credit, balance FROM (
    SELECT IF(kind = 'key', 'team_account', 'team_coa') AS metric, * FROM ({TEAM_ACCOUNT_TOTALS})
    UNION ALL BY NAME SELECT 'day_team_account' AS metric, * FROM ({DAILY_TEAM_ACCOUNT})
    UNION ALL BY NAME
    SELECT 'day_team_account_toteam' AS metric, * FROM ({DAILY_TEAM_TO_TEAM_ACCOUNT})
    UNION ALL BY NAME SELECT 'day_shop_account' AS metric, * FROM ({DAILY_SHOP_ACCOUNT})
)"""

LEDGER_ARCHIVE_REPLAY = f"""
WITH {POSTINGS_CTE}
SELECT team_id, account, {SIGNED_MOVEMENT}, count(*) AS entry_count,
       max(max(id)) OVER () AS cursor_id
FROM postings GROUP BY team_id, account"""

JOURNAL_INCREMENTAL_INGEST = f"""
SELECT e.*, t.created AS transaction_created, a.account_key, a.coa, a.balance_type,
       a.team_id AS account_team_id,
       (SELECT max(shop_id) FROM transaction_shops s WHERE s.transaction_id = t.id) AS shop_id
FROM journal_entries e
JOIN ledger_transactions t ON t.id = e.transaction_id
LEFT JOIN accounts a ON a.id = e.account_id
WHERE {AFTER_LEDGER_CUTOFF}"""

SHOP_CLOSING_BALANCE = f"""
WITH daily AS ({DAILY_SHOP_ACCOUNT}),
spine AS (
    SELECT shop_id, account, {date_series("min(day)", "DATE '2026-04-30'")} AS day
    FROM daily GROUP BY shop_id, account
),
filled AS (
    SELECT shop_id, account, day, {DEBIT_CREDIT_SUMS}, {total("balance")} AS balance
    FROM spine LEFT JOIN daily USING (shop_id, account, day) GROUP BY ALL
)
SELECT *, {cast_money("sum(balance) OVER (PARTITION BY shop_id, account ORDER BY day)")} AS last_balance
FROM filled"""

STREAM_SHOP_CLOSING_BALANCE = SHOP_CLOSING_BALANCE

STREAM_INTERTEAM_MISMATCHES = f"""
WITH {DEBTS_CTE}
SELECT day, debtor_id, creditor_id, {DEBT_TOTALS}, {total("receivable - payable")} AS mismatch
FROM debts WHERE day IS NOT NULL GROUP BY ALL HAVING mismatch <> 0"""

MONTHLY_TRIAL_BALANCE = f"""
WITH {POSTINGS_CTE},
carried AS (
    SELECT *, {date_series("date_trunc('month', day)", "DATE '2026-04-01'", "MONTH")} AS month
    FROM postings
)
SELECT team_id, account, month, {total("debit - credit", "day < month")} AS opening,
       {total("debit", "day >= month")} AS debit, {total("credit", "day >= month")} AS credit,
       {total("debit - credit")} AS closing
FROM carried GROUP BY ALL"""

ACCOUNT_STATEMENT = f"""
WITH {POSTINGS_CTE}
SELECT id AS entry_id, team_id, account, entry_time, debit, credit,
       row_number() OVER lines AS line_no,
       {cast_money("sum(debit - credit) OVER lines")} AS running_balance
FROM postings WINDOW lines AS (PARTITION BY team_id, account ORDER BY entry_time NULLS LAST, id)"""

BACKDATED_RESTATEMENTS = f"""
WITH {POSTINGS_CTE}, timed AS (SELECT *, {day("created")} - day AS days_late FROM postings)
SELECT day, team_id, account, count(*) FILTER (days_late > 0) AS late_count,
       max(days_late)::INTEGER AS max_days_late,
       {total("debit - credit", "days_late <= 0")} AS first_net,
       {total("debit - credit")} AS final_net
FROM timed GROUP BY ALL HAVING late_count > 0"""

JOURNAL_VALIDATION = f"""
WITH shops AS (
    SELECT transaction_id, count(DISTINCT shop_id) AS shop_count FROM transaction_shops GROUP BY ALL
),
checked AS (
    SELECT e.id AS entry_id, unnest([
               IF(t.id IS NULL, 'no_transaction', NULL),
               IF(t.id IS NOT NULL AND t.created IS NULL, 'undated_transaction', NULL),
               IF(a.id IS NULL, 'no_account', NULL),
               IF(a.id IS NOT NULL AND coalesce(balance_type, '') NOT IN ('debit', 'credit'),
                  'unknown_balance_type', NULL),
               IF(e.team_id IS NULL, 'no_team', NULL),
               IF(entry_time IS NULL, 'no_entry_time', NULL),
               IF(coalesce(debit, credit) IS NULL, 'no_amount', NULL),
               IF(account_key IN {SELLING_ACCOUNTS} AND coalesce(shop_count, 0) = 0, 'no_shop', NULL),
               IF(account_key IN {SELLING_ACCOUNTS} AND shop_count > 1, 'several_shops', NULL)
           ]) AS problem, e.team_id, e.transaction_id
    FROM journal_entries e
    LEFT JOIN ledger_transactions t ON t.id = e.transaction_id
    LEFT JOIN accounts a ON a.id = e.account_id
    LEFT JOIN shops s ON s.transaction_id = e.transaction_id
)
SELECT * FROM checked WHERE problem IS NOT NULL"""

UNBALANCED_TRANSACTIONS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id, team_id, account_id, entry_time, debit, credit ORDER BY id
    ) AS copy_no FROM journal_entries
)
SELECT transaction_id, created, count(*) AS entry_count,
       count(*) FILTER (copy_no > 1) AS repeated_entries, {DEBIT_CREDIT_SUMS},
       {total("coalesce(debit, 0) - coalesce(credit, 0)")} AS difference
FROM numbered JOIN ledger_transactions t ON t.id = transaction_id
WHERE {AFTER_LEDGER_CUTOFF} GROUP BY ALL HAVING difference <> 0"""

ACCOUNT_BALANCE_HISTORY = f"""
SELECT account_id, {day('"at"')} AS day, id AS reading_id, team_id, amount, "at"
FROM ({_VALID_BALANCE_READINGS})
QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY "at" DESC, id DESC) = 1"""

TEAM_LAST_BALANCE = f"""
SELECT team_id, epoch_us(max("at")) // 1000 AS ts, {total("amount")} AS balance,
       count(*) AS account_count
FROM ({_VALID_BALANCE_READINGS}
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY "at" DESC, id DESC) = 1)
GROUP BY ALL"""

_BOOKED_ENTRIES = f"""journal_entries
    WHERE transaction_id IN (SELECT id FROM ledger_transactions WHERE {AFTER_LEDGER_CUTOFF})"""

KEYSET_PAGES = f"""
{_keyset_pages_sql("journal", _BOOKED_ENTRIES, 5000)} UNION ALL {_keyset_pages_sql("inventory", "inventory_log", 4000)}"""

STREAM_USER_STEPS = f"""
WITH {POSTINGS_CTE},
lowered AS (
    SELECT * REPLACE (
        translate(account, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account)
    FROM postings WHERE team_id IS NOT NULL AND day IS NOT NULL AND account IS NOT NULL
),
renamed AS (SELECT * REPLACE (IF(account = 'shopeepay', 'cash', account) AS account) FROM lowered)
SELECT day, team_id, account, {SIGNED_MOVEMENT} FROM renamed GROUP BY ALL"""

STREAM_JOURNAL_MATCHING = f"""
WITH shops AS (SELECT transaction_id, max(shop_id) AS shop FROM transaction_shops GROUP BY ALL)
SELECT e.*,
       CASE WHEN e.transaction_id IS NULL THEN 'rejected' WHEN t.id IS NULL THEN 'pending'
            WHEN {AFTER_LEDGER_CUTOFF} THEN 'booked' ELSE 'skipped' END AS state,
       created AS transaction_created, IF(state = 'booked', shop, NULL) AS shop_id
FROM journal_entries e
LEFT JOIN ledger_transactions t ON t.id = e.transaction_id
LEFT JOIN shops s ON s.transaction_id = e.transaction_id"""


def _recently_changed_sql(
    metric: str, dimensions: str, measures: str = SIGNED_MOVEMENT
) -> str:
    return f"""
SELECT '{metric}' AS metric, {dimensions}, {measures} FROM postings
GROUP BY ALL HAVING max(created) >= TIMESTAMPTZ '2026-04-24 06:00:00+00'"""


LIVE_METRIC_EXPORT = f"""
WITH {POSTINGS_CTE}
SELECT metric, day, team_id, to_team_id, account, debit, credit, balance FROM (
    {_recently_changed_sql("team_account", "team_id, account")}
    UNION ALL BY NAME {_recently_changed_sql("team_coa", "team_id, coa::TEXT AS account", NET_MOVEMENT)}
    UNION ALL BY NAME {_recently_changed_sql("day_team_account", "day, team_id, account")}
    UNION ALL BY NAME
    {_recently_changed_sql("day_team_account_toteam", "day, team_id, to_team_id, account")}
)"""
