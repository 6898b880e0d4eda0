"""DuckDB SQL equivalents of the order queries."""

from collections.abc import Callable

from tallybook.plans.inputs_sql import (
    AFTER_ORDER_CUTOFF,
    FACTS_CTE,
    PERIOD_END,
    date_series,
    day,
    cast_money,
    total,
)

_LEVELS_CTE = """levels AS (
    SELECT 'team' AS level, team_id AS key_id, * FROM facts
    UNION ALL SELECT 'shop', shop_id, * FROM facts
)"""
_IS_HELD = "settled_at IS NULL"
_HOLD_TOTALS = f"count(*) FILTER ({_IS_HELD}) AS hold_count, {total('revenue', _IS_HELD)} AS hold_amount"
_ORDER_TOTALS = f"count(*) AS tx_count, {cast_money('sum(revenue)')} AS revenue_amount"
_NET_COUNT = "sum(created_count - completed_count)"
_NET_AMOUNT = "sum(created_revenue_amount - completed_revenue_amount)"


def _daily_holds_sql(key: str) -> str:
    return f"""
WITH {FACTS_CTE},
created AS (
    SELECT {key}, {day("created_at")} AS day, count(*) AS n, sum(revenue) AS amount
    FROM facts GROUP BY ALL
),
completed AS (
    SELECT {key}, {day("settled_at")} AS day, count(*) AS n, sum(revenue) AS amount
    FROM facts WHERE change_count > 0 GROUP BY ALL
),
aligned AS (
    SELECT {key}, day,
           coalesce(created.n, 0) AS created_count,
           {cast_money("coalesce(created.amount, 0)")} AS created_revenue_amount,
           coalesce(completed.n, 0) AS completed_count,
           {cast_money("coalesce(completed.amount, 0)")} AS completed_revenue_amount
    FROM created FULL JOIN completed USING ({key}, day)
)
SELECT *, ({_NET_COUNT} OVER so_far)::BIGINT AS hold_count,
       {cast_money(f"{_NET_AMOUNT} OVER so_far")} AS hold_amount
FROM aligned WINDOW so_far AS (PARTITION BY {key} ORDER BY day NULLS LAST)"""


def _event_totals_sql(group_keys: str) -> str:
    return f"""
SELECT {group_keys},
       count(*) FILTER (created) AS created_count,
       {cast_money("sum(order_mp_total) FILTER (created)")} AS created_revenue_amount,
       count(*) FILTER (NOT created) AS completed_count,
       {cast_money("sum(order_mp_total) FILTER (NOT created)")} AS completed_revenue_amount
FROM (
    SELECT o.*, order_mp_id AS shop_id, {day('s."timestamp"')} AS day,
           order_status = 'created' AS created
    FROM order_timestamps s JOIN shop_orders o ON o.id = s.order_id
    WHERE {AFTER_ORDER_CUTOFF}
      AND order_status IN ('created', 'completed', 'return_problem', 'return_completed', 'cancel')
) GROUP BY ALL"""


def _reverse_holds_sql(key: str) -> str:
    return f"""
SELECT *, ({_NET_COUNT} OVER back)::BIGINT AS hold_count,
       {cast_money(f"{_NET_AMOUNT} OVER back")} AS hold_amount
FROM ({_event_totals_sql(f"{key}, day")})
WINDOW back AS (PARTITION BY {key} ORDER BY day DESC NULLS FIRST)"""


def _union_team_and_shop_sql(build_query: Callable[[str], str]) -> str:
    """Union the per-team and per-shop versions of a query. The key must be its first column."""
    return " UNION ALL ".join(
        f"SELECT '{level}' AS level, * FROM ({build_query(f'{level}_id')}) by_key (key_id)"
        for level in ("team", "shop")
    )


def _format_rupiah_sql(column: str) -> str:
    integer_part = f"replace(format('{{:,}}', trunc(abs({column}))::BIGINT), ',', '.')"
    return f"IF({column} < 0, '-', '') || {integer_part} || ',' || right({column}::TEXT, 2) AS {column}"


ORDER_CREATED_LOG = f"""
WITH {FACTS_CTE}
SELECT order_id, team_id, shop_id, user_id, created_at AS "at", revenue AS revenue_amount
FROM facts"""

ORDER_COMPLETED_LOG = f"""
WITH {FACTS_CTE}
SELECT order_id, team_id, shop_id, user_id, settled_at AS "at", change_count,
       revenue AS revenue_amount
FROM facts WHERE change_count > 0"""

CREATED_LOG = f"""
WITH {FACTS_CTE}, {_LEVELS_CTE}
SELECT level, key_id, {day("created_at")} AS day, {_ORDER_TOTALS} FROM levels GROUP BY ALL"""

COMPLETED_LOG = f"""
WITH {FACTS_CTE}, {_LEVELS_CTE}
SELECT level, key_id, {day("settled_at")} AS day, {_ORDER_TOTALS}
FROM levels WHERE change_count > 0 GROUP BY ALL"""

ORDER_HOLDS_LOG = f"SELECT * EXCLUDE (hold_count, hold_amount) FROM ({_union_team_and_shop_sql(_daily_holds_sql)})"

DAILY_TEAM_HOLDS = (
    f"SELECT *, {PERIOD_END} AS sync_at FROM ({_daily_holds_sql('team_id')})"
)
DAILY_SHOP_HOLDS = (
    f"SELECT *, {PERIOD_END} AS sync_at FROM ({_daily_holds_sql('shop_id')})"
)

STREAM_TEAM_HOLDS = f"""
SELECT * FROM ({_daily_holds_sql("team_id")}) WHERE team_id IS NOT NULL AND day IS NOT NULL"""

SHOP_HOLDS_INCREMENTAL = f"""
SELECT * FROM ({_daily_holds_sql("shop_id")}) WHERE shop_id IS NOT NULL AND day IS NOT NULL"""

LAST_DAILY_HOLDS = f"""
WITH {FACTS_CTE}, {_LEVELS_CTE},
dated AS (
    SELECT *, {day("created_at")} AS created_on, {day("settled_at")} AS settled_on,
           max(greatest(created_on, settled_on)) OVER (PARTITION BY level, key_id) AS day
    FROM levels WHERE key_id IS NOT NULL
)
SELECT level, key_id, day,
       count(*) FILTER (created_on = day) AS created_count,
       {total("revenue", "created_on = day")} AS created_revenue_amount,
       count(*) FILTER (settled_on = day) AS completed_count,
       {total("revenue", "settled_on = day")} AS completed_revenue_amount,
       {_HOLD_TOTALS}, {PERIOD_END} AS sync_at
FROM dated GROUP BY level, key_id, day"""

OPEN_ORDERS_DAILY = f"""
WITH {FACTS_CTE}
SELECT {day("created_at")} AS day, team_id, shop_id, user_id, {_ORDER_TOTALS}
FROM facts WHERE is_open GROUP BY ALL"""

OPEN_TEAM_DAILY = f"""
WITH {FACTS_CTE}
SELECT team_id, {day("created_at")} AS day, {_ORDER_TOTALS} FROM facts WHERE is_open GROUP BY ALL"""

OPEN_ORDER_TOTALS = f"""
WITH {FACTS_CTE}, {_LEVELS_CTE}
SELECT level, key_id, {_ORDER_TOTALS} FROM levels WHERE is_open GROUP BY ALL"""

ORDER_HOLDS_REFRESH = f"""
WITH {FACTS_CTE}, {_LEVELS_CTE}
SELECT level, key_id,
       count(*) FILTER ({_IS_HELD}) - nullif(count(*) FILTER (is_open), 0) AS hold_count_err,
       {cast_money(total("revenue", _IS_HELD) + " - sum(revenue) FILTER (is_open)")} AS hold_amount_err,
       {PERIOD_END} AS sync_at
FROM levels WHERE key_id IS NOT NULL GROUP BY level, key_id"""

TEAM_HOLDS_REFRESH = f"""
WITH {FACTS_CTE},
held AS (SELECT team_id, {_HOLD_TOTALS} FROM facts GROUP BY ALL)
SELECT * FROM ({OPEN_TEAM_DAILY}) LEFT JOIN held USING (team_id)"""

DERIVED_TABLES_PUBLISH = f"""
WITH {FACTS_CTE}
SELECT team_id, user_id, count(*) AS order_count, {_HOLD_TOTALS} FROM facts GROUP BY ALL"""

PREPARED_DAILY = _event_totals_sql("day, team_id, shop_id, created_by_id")
PREPARED_ROLLUP = _union_team_and_shop_sql(lambda key: _event_totals_sql(f"{key}, day"))
REVERSE_TEAM_HOLDS = _reverse_holds_sql("team_id")
REVERSE_SHOP_HOLDS = (
    f"SELECT * EXCLUDE (hold_count) FROM ({_reverse_holds_sql('shop_id')})"
)

TEAM_HOLD_REPORT = f"""
SELECT row_number() OVER (ORDER BY day NULLS LAST) AS line_no, day,
       created_count, {_format_rupiah_sql("created_revenue_amount")},
       completed_count, {_format_rupiah_sql("completed_revenue_amount")},
       hold_count, {_format_rupiah_sql("hold_amount")}
FROM ({_daily_holds_sql("team_id")}) WHERE team_id = 31"""

TEAM_OPEN_ORDERS_REPORT = f"""
SELECT row_number() OVER (ORDER BY day) AS line_no, day, tx_count, {_format_rupiah_sql("revenue_amount")}
FROM ({OPEN_TEAM_DAILY}) WHERE team_id = 31"""

HOLD_ERROR_ORDERS = f"""
WITH {FACTS_CTE}
SELECT order_id, team_id, shop_id, status,
       CASE WHEN is_open THEN 'reopened' WHEN status = 'problem' THEN 'problem'
            WHEN status IS NULL THEN 'no_status' ELSE 'no_terminal_event' END AS reason,
       IF(is_open, -1, 1) AS count_err,
       coalesce(IF(is_open, -revenue, revenue), 0)::DECIMAL(18,2) AS amount_err
FROM facts WHERE ({_IS_HELD}) <> is_open"""

HELD_ORDER_AGING = f"""
WITH {FACTS_CTE}
SELECT team_id, shop_id,
       ((epoch_us({PERIOD_END}) - epoch_us(created_at)) // 604800000000)::INTEGER AS age_weeks,
       count(*) AS hold_count, {total("revenue")} AS hold_amount,
       min(created_at) AS oldest_created_at
FROM facts WHERE created_at < {PERIOD_END} AND ({_IS_HELD} OR settled_at >= {PERIOD_END})
GROUP BY ALL"""

LARGEST_SHOP_HOLDS_BY_MONTH = f"""
WITH {FACTS_CTE},
by_month AS (
    SELECT *, {date_series("DATE '2025-09-01'", "DATE '2026-04-01'", "MONTH")} AS month FROM facts
),
held AS (
    SELECT month, shop_id, count(*) AS hold_count, {total("revenue")} AS hold_amount
    FROM by_month
    WHERE shop_id IS NOT NULL AND {day("created_at")} <= last_day(month)
      AND ({_IS_HELD} OR {day("settled_at")} > last_day(month))
    GROUP BY ALL
)
SELECT month, (row_number() OVER ranking)::INTEGER AS place, shop_id, hold_count, hold_amount
FROM held WINDOW ranking AS (PARTITION BY month ORDER BY hold_amount DESC, shop_id)
QUALIFY place <= 10"""

ORDER_STATUS_TRANSITIONS = f"""
WITH {FACTS_CTE},
steps AS (
    SELECT team_id, order_id, lag(order_status) OVER log AS from_status, order_status AS to_status,
           (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER log)) / 3600e6 AS hours
    FROM order_timestamps JOIN facts USING (order_id)
    WHERE order_status IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW log AS (PARTITION BY order_id ORDER BY "timestamp", id)
)
SELECT team_id, from_status, to_status, count(*) AS transition_count,
       count(DISTINCT order_id) AS order_count, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL"""

STATS_CATALOG_PUBLISH = f"""
WITH {FACTS_CTE}, {_LEVELS_CTE},
refreshes (refresh_no, cutoff, sync_at) AS (
    VALUES (1, TIMESTAMPTZ '2026-01-01 00:00:00+00', {PERIOD_END}),
           (2, TIMESTAMPTZ '2025-09-09 00:00:00+00', TIMESTAMPTZ '2026-05-02 00:00:00+00')
),
movements AS (
    SELECT refresh_no, sync_at, level, key_id, unnest([revenue, -revenue]) AS amount,
           unnest([{day("created_at")}, {day("settled_at")}]) AS day
    FROM levels JOIN refreshes ON created_at > cutoff
),
held AS (
    SELECT *, coalesce(sum(amount) OVER (PARTITION BY refresh_no, level, key_id ORDER BY day), 0)
        AS hold
    FROM movements WHERE key_id IS NOT NULL AND day IS NOT NULL
)
SELECT refresh_no, level, key_id, count(DISTINCT day) AS day_count,
       {cast_money("max(hold)")} AS peak_hold_amount, {cast_money("arg_max(hold, day)")} AS last_hold_amount,
       sync_at
FROM held GROUP BY ALL"""
