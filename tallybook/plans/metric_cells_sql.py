"""DuckDB SQL equivalents of the counter store cell queries."""

from tallybook.plans.inputs_sql import POSTINGS_CTE, SELLING_ACCOUNTS
from tallybook.plans.ledger_sql import DAILY_TEAM_ACCOUNT

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ID = "[0-9]{1,18}"
_ACCOUNT = "[^/]*"


def _measure_columns_sql(*measures: str) -> str:
    template = (
        "coalesce(max(cell_value) FILTER (parts[-1] = '{0}'), 0)::DECIMAL(18,2) AS {0}"
    )
    return ", ".join(template.format(measure) for measure in measures)


METRIC_UPSERT = """
SELECT cell_key, seq, cell_value, updated_at FROM metric_cells
QUALIFY row_number() OVER (PARTITION BY cell_key ORDER BY seq DESC) = 1"""

_CELLS_CTE = f"""cells AS (
    SELECT *, string_split(cell_key, '/') AS parts,
           regexp_replace(cell_key, '/[^/]*$', '') AS metric_key
    FROM ({METRIC_UPSERT})
)"""

METRIC_CELLS_TO_ROWS = f"""
WITH {_CELLS_CTE}
SELECT metric_key, TRY_CAST(parts[2] AS DATE) AS day, TRY_CAST(parts[3] AS BIGINT) AS shop_id,
       parts[4] AS account, {_measure_columns_sql("debit", "credit", "balance", "last_balance")},
       max(updated_at) AS updated_at
FROM cells
WHERE day IS NOT NULL AND regexp_full_match(
    cell_key, 'day_shop_account/{_DAY}/{_ID}/{_ACCOUNT}/(debit|credit|balance|last_balance)')
GROUP BY ALL"""

METRIC_SNAPSHOT_EXPORT = f"""
WITH {_CELLS_CTE},
parsed AS (
    SELECT *, parts[1] AS family, IF(family = 'team_account', 2, 3) AS team_at,
           IF(family = 'team_account', NULL, TRY_CAST(parts[2] AS DATE)) AS day
    FROM cells
    WHERE parts[-1] IN ('debit', 'credit', 'balance') AND (
        regexp_full_match(metric_key, 'team_account/{_ID}/{_ACCOUNT}')
        OR regexp_full_match(metric_key, 'day_team_account/{_DAY}/{_ID}/{_ACCOUNT}')
        OR regexp_full_match(metric_key, 'day_team_account_toteam/{_DAY}/{_ID}/{_ACCOUNT}/{_ID}'))
)
SELECT metric_key, family, day, TRY_CAST(parts[team_at] AS BIGINT) AS team_id,
       parts[team_at + 1] AS account, TRY_CAST(parts[5] AS BIGINT) AS to_team_id,
       {_measure_columns_sql("debit", "credit", "balance")}
FROM parsed WHERE family = 'team_account' OR day IS NOT NULL
GROUP BY ALL HAVING max(updated_at) >= TIMESTAMPTZ '2025-05-01 00:00:00+00'"""

METRIC_ROWS_TO_CELLS = f"""
SELECT 'day_team_account/' || day || '/' || team_id || '/' || account || '/'
           || unnest(['debit', 'credit', 'balance']) AS cell_key,
       unnest([debit, credit, balance]) AS cell_value
FROM ({DAILY_TEAM_ACCOUNT})
WHERE day IS NOT NULL AND team_id IS NOT NULL AND account IS NOT NULL"""

METRIC_ROW_IDS = f"""
WITH {POSTINGS_CTE},
keys AS (
    SELECT DISTINCT unnest([
        'team_account/' || team_id || '/' || account,
        'team_account/' || team_id || '/' || coa,
        'day_team_account/' || day || '/' || team_id || '/' || account,
        'day_team_account_toteam/' || day || '/' || team_id || '/' || account || '/' || to_team_id,
        IF(account IN {SELLING_ACCOUNTS},
           'day_shop_account/' || day || '/' || shop_id || '/' || account, NULL),
        IF(account IN {SELLING_ACCOUNTS}, 'shop_account/' || shop_id || '/' || account, NULL)
    ]) AS metric_key FROM postings
),
hashed AS (SELECT *, ('0x' || md5(metric_key)[:16])::UBIGINT::HUGEINT AS bits FROM keys)
SELECT metric_key, split_part(metric_key, '/', 1) AS family,
       (bits - (bits >> 63 << 64))::BIGINT AS id
FROM hashed WHERE metric_key IS NOT NULL"""

_BEFORE_OPEN_FILTER = "FILTER (updated_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')"
METRIC_TABLE_RETENTION = f"""
SELECT cell_key, max(seq) AS seq, arg_max(cell_value, seq) AS cell_value,
       max(seq) {_BEFORE_OPEN_FILTER} AS reader_seq, arg_max(cell_value, seq) {_BEFORE_OPEN_FILTER} AS reader_value
FROM metric_cells GROUP BY ALL"""
