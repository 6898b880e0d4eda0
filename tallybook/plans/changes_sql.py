"""DuckDB SQL versions of the queries on the decoded change feed."""

from collections.abc import Mapping

from tallybook.plans.inputs_sql import cast_money, order_facts_cte, total

_ORDER_COLUMNS = {
    "team_id": "BIGINT",
    "order_mp_id": "BIGINT",
    "created_by_id": "BIGINT",
    "created_at": "TIMESTAMPTZ",
    "order_mp_total": "DECIMAL(18,2)",
    "status": "TEXT",
    "is_partial": "BOOLEAN",
    "is_order_fake": "BOOLEAN",
}
_STATUS_COLUMNS = {
    "order_id": "BIGINT",
    "order_status": "TEXT",
    "timestamp": "TIMESTAMPTZ",
}

_FEED_CTE = """feed AS (
    SELECT DISTINCT ON (lsn) *, source_metadata."schema" AS schema_name,
           source_metadata."table" AS table_name
    FROM change_events
)"""


def _typed_value_sql(column: str, data_type: str, image: str = "data") -> str:
    value = f"TRY_CAST({image}['{column}'] AS {data_type})"
    return (
        f"IF(isfinite({value}), {value}, NULL)" if data_type == "TIMESTAMPTZ" else value
    )


def _row_versions_sql(snapshot: str, table: str, columns: Mapping[str, str]) -> str:
    """Build SQL for each row's state as of the snapshot and after each of its change events."""
    snapshot_exprs = ", ".join(f'["{name}"] AS "{name}"' for name in columns)
    event_exprs = ", ".join(
        f"""CASE WHEN mod_type = 'delete' THEN [NULL]
                 WHEN map_contains(data, '{name}') THEN [{_typed_value_sql(name, data_type)}] END"""
        for name, data_type in columns.items()
    )
    forward_fill_exprs = ", ".join(
        f'(last_value("{name}" IGNORE NULLS) OVER steps)[1] AS "{name}"'
        for name in columns
    )
    return f"""
SELECT id, {forward_fill_exprs}, lsn, mod_type, lead(lsn) OVER steps IS NULL AS is_last
FROM (
    SELECT id, NULL::BIGINT AS lsn, 'backfill' AS mod_type, {snapshot_exprs} FROM {snapshot}
    UNION ALL
    SELECT {_typed_value_sql("id", "BIGINT")}, lsn, mod_type, {event_exprs}
    FROM feed WHERE schema_name = 'public' AND table_name = '{table}'
)
WHERE id IS NOT NULL WINDOW steps AS (PARTITION BY id ORDER BY lsn NULLS FIRST)"""


def _latest_state_sql(steps: str) -> str:
    return f"(SELECT * EXCLUDE (is_last) FROM ({steps}) WHERE is_last AND mod_type <> 'delete')"


_ORDER_VERSIONS = _row_versions_sql(
    "(SELECT *, NULL::TEXT AS note FROM shop_orders)",
    "orders",
    {**_ORDER_COLUMNS, "note": "TEXT"},
)
_CURRENT_ORDERS = _latest_state_sql(_ORDER_VERSIONS)
_CURRENT_STATUS_LOG = _latest_state_sql(
    _row_versions_sql("order_timestamps", "order_timestamps", _STATUS_COLUMNS)
)
_RECORD_COLUMNS = {"id": "BIGINT", **_ORDER_COLUMNS}

DEDUPE_CHANGES = f"""
WITH {_FEED_CTE}
SELECT lsn, schema_name, table_name, mod_type, data['id'] AS row_id,
       cardinality(data)::INTEGER AS field_count,
       timezone('UTC', make_timestamp("timestamp")) AS received_at
FROM feed"""

FIELD_CHANGES = f"""
WITH {_FEED_CTE}, fields AS (SELECT *, unnest(map_keys(old_data)) AS field FROM feed)
SELECT lsn, field, schema_name, table_name, data['id'] AS row_id,
       old_data[field] AS old_value, data[field] AS new_value
FROM fields
WHERE mod_type = 'update' AND map_contains(data, field) AND old_value IS DISTINCT FROM new_value"""

TYPED_ORDER_CHANGES = f"""
WITH {_FEED_CTE}
SELECT lsn, mod_type,
       {", ".join(f"{_typed_value_sql(name, data_type)} AS {name}" for name, data_type in _RECORD_COLUMNS.items())}
FROM feed
WHERE table_name = 'orders'
  AND {" AND ".join(f"(data['{name}'] IS NULL) = ({name} IS NULL)" for name in _RECORD_COLUMNS)}"""

CHANGE_FEED_BACKFILL = f"""
WITH {_FEED_CTE} SELECT * RENAME (lsn AS last_lsn, mod_type AS last_mod_type) FROM {_CURRENT_ORDERS}"""

ORDER_VERSION_HISTORY = f"""
WITH {_FEED_CTE},
states AS (
    SELECT *,
           IF(mod_type = 'delete', NULL, json_array(team_id, status, order_mp_total::TEXT)) AS state
    FROM ({_ORDER_VERSIONS})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY lsn NULLS FIRST)
)
SELECT id AS order_id, (count(state) OVER steps)::INTEGER AS version_no, team_id, status,
       order_mp_total, lsn AS valid_from_lsn, lead(lsn) OVER steps AS valid_to_lsn
FROM states WINDOW steps AS (PARTITION BY id ORDER BY lsn NULLS FIRST)
QUALIFY state IS NOT NULL"""

HOLDS_FROM_CHANGE_FEED = f"""
WITH {_FEED_CTE}, {order_facts_cte(_CURRENT_ORDERS, _CURRENT_STATUS_LOG)}
SELECT team_id, shop_id, count(*) AS hold_count, {total("revenue")} AS hold_amount
FROM facts WHERE settled_at IS NULL GROUP BY ALL"""

STREAM_OPEN_ORDERS = f"""
WITH {_FEED_CTE}, {order_facts_cte(_CURRENT_ORDERS)}
SELECT team_id, shop_id, count(*) AS tx_count, {cast_money("sum(revenue)")} AS revenue_amount
FROM facts WHERE is_open GROUP BY ALL"""

_MISMATCH_COUNT = " + ".join(
    f"""coalesce(map_contains(old_data, '{name}')
                 AND {_typed_value_sql(name, data_type, "old_data")} IS DISTINCT FROM was.{name}, false)::INT"""
    for name, data_type in _RECORD_COLUMNS.items()
)

CHANGE_FEED_VALIDATION = f"""
WITH {_FEED_CTE},
earlier AS (
    SELECT lsn, lag(step) OVER (PARTITION BY id ORDER BY lsn NULLS FIRST) AS was
    FROM ({_ORDER_VERSIONS}) step
),
judged AS (
    SELECT lsn, {_typed_value_sql("id", "BIGINT")} AS order_id, mod_type,
           coalesce(was.mod_type <> 'delete', false) AS existed,
           IF(existed AND mod_type = 'update', {_MISMATCH_COUNT}, 0) AS mismatch_count
    FROM feed LEFT JOIN earlier USING (lsn) WHERE schema_name = 'public' AND table_name = 'orders'
)
SELECT lsn, order_id, mod_type,
       CASE WHEN order_id IS NULL THEN 'no_id'
            WHEN mod_type = 'insert' THEN IF(existed, 'double_insert', NULL)
            WHEN NOT existed THEN 'missing_row'
            WHEN mismatch_count > 0 THEN 'old_mismatch' END AS problem,
       mismatch_count
FROM judged WHERE problem IS NOT NULL"""
