"""DuckDB SQL versions of the inter-team debt queries."""

from tallybook.plans.inputs_sql import POSTINGS_CTE, SIGNED_MOVEMENT, cast_money, total

DEBTS_CTE = f"""{POSTINGS_CTE},
debts AS (
    SELECT transaction_id, day, account, team_id AS debtor_id, to_team_id AS creditor_id,
           credit - debit AS payable, 0 AS receivable
    FROM postings WHERE account = 'payable' AND team_id <> to_team_id
    UNION ALL
    SELECT transaction_id, day, account, to_team_id, team_id, 0, debit - credit
    FROM postings WHERE account = 'receivable' AND team_id <> to_team_id
)"""
DEBT_TOTALS = f"{total('payable')} AS payable, {total('receivable')} AS receivable"

_OWED_CTE = f"""{DEBTS_CTE},
owed AS (
    SELECT debtor_id, creditor_id, {total("payable")} AS amount
    FROM debts GROUP BY ALL HAVING amount > 0
)"""


def _balance_diff_sql(account: str, counterparty_account: str) -> str:
    return f"""
WITH {POSTINGS_CTE},
daily AS (SELECT day, team_id, account, to_team_id, {SIGNED_MOVEMENT} FROM postings GROUP BY ALL)
SELECT o.day, o.team_id, o.to_team_id, {cast_money("o.balance + coalesce(m.balance, 0)")} AS amount,
       {cast_money("o.debit - o.credit + coalesce(m.debit - m.credit, 0)")} AS mismatch
FROM daily o
LEFT JOIN daily m ON m.account = '{counterparty_account}' AND m.day = o.day
                 AND m.team_id = o.to_team_id AND m.to_team_id = o.team_id
WHERE o.account = '{account}'"""


PAYABLE_DIFF = _balance_diff_sql("payable", "receivable")
RECEIVABLE_DIFF = _balance_diff_sql("receivable", "payable")

INTERTEAM_POSITIONS = f"""
WITH {DEBTS_CTE}, pairs AS (SELECT debtor_id, creditor_id, {DEBT_TOTALS} FROM debts GROUP BY ALL)
SELECT p.*, {cast_money("p.receivable - p.payable")} AS mismatch,
       {cast_money("p.payable - coalesce(back.payable, 0)")} AS net_payable
FROM pairs p
LEFT JOIN pairs back ON back.debtor_id = p.creditor_id AND back.creditor_id = p.debtor_id"""

INTERTEAM_UNMATCHED_TRANSACTIONS = f"""
WITH {DEBTS_CTE}
SELECT transaction_id, debtor_id, creditor_id, {DEBT_TOTALS},
       CASE WHEN count(*) FILTER (account = 'payable') = 0 THEN 'no_payable'
            WHEN count(*) FILTER (account = 'receivable') = 0 THEN 'no_receivable'
            WHEN sum(payable - receivable) <> 0 THEN 'amount'
            WHEN count(DISTINCT coalesce(day::TEXT, 'undated')) > 1 THEN 'day' END AS reason
FROM debts GROUP BY ALL HAVING reason IS NOT NULL"""

INTERTEAM_NETTING_GROUPS = f"""
WITH RECURSIVE {_OWED_CTE},
links AS (
    SELECT debtor_id AS team_id, creditor_id AS other, -amount AS position FROM owed
    UNION ALL SELECT creditor_id, debtor_id, amount FROM owed
),
reached(team_id, other) AS (
    SELECT team_id, team_id FROM links
    UNION SELECT r.team_id, l.other FROM reached r JOIN links l ON l.team_id = r.other
)
SELECT * FROM
    (SELECT team_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL)
    JOIN (SELECT team_id, {total("position")} AS net_position FROM links GROUP BY ALL)
    USING (team_id)"""

INTERTEAM_DEBT_CYCLES = f"""
WITH RECURSIVE {_OWED_CTE},
reached(team_id, other) AS (
    SELECT debtor_id, creditor_id FROM owed
    UNION SELECT r.team_id, o.creditor_id FROM reached r JOIN owed o ON o.debtor_id = r.other
),
mutual AS (SELECT * FROM reached INTERSECT SELECT other, team_id FROM reached),
circles AS (
    SELECT team_id, min(other) AS circle_id, count(*) AS circle_size FROM mutual GROUP BY ALL
)
SELECT owed.*, circle_id, circle_size
FROM owed
JOIN mutual ON mutual.team_id = debtor_id AND mutual.other = creditor_id
JOIN circles ON circles.team_id = debtor_id"""
