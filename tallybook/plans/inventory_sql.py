"""DuckDB SQL versions of the inventory audit log queries."""

from tallybook.plans.inputs_sql import day, total

_INTEGER = ("BIGINT", "'BIGINT', 'UBIGINT'")
_TEXT = ("TEXT", "'VARCHAR'")
# Maps each row image field to its column name, SQL type and compatible JSON types.
_FIELDS = {
    "id": ("lot_id", *_INTEGER),
    "sku_id": ("sku_id", *_TEXT),
    "warehouse_id": ("warehouse_id", *_INTEGER),
    "team_id": ("team_id", *_INTEGER),
    "count": ("count", *_INTEGER),
    "price": ("price", "DECIMAL(18,2)", "'BIGINT', 'UBIGINT', 'DOUBLE'"),
    "note": ("note", *_TEXT),
}
_COMPARED_FIELDS = [field for field in _FIELDS if field != "id"]


def _image_columns_sql(side: str) -> str:
    return ", ".join(
        f"""IF(json_type({side}_json, '$.{field}') IN ({json_types}),
               TRY_CAST({side}_json ->> '$.{field}' AS {data_type}), NULL) AS {side}_{column}"""
        for field, (column, data_type, json_types) in _FIELDS.items()
    )


def _json_type_sql(side: str) -> str:
    return (
        f"IF({side}_data IS NULL, 'NULL', coalesce(json_type({side}_json), 'BROKEN'))"
    )


def _parsed_log_cte(table: str) -> str:
    return f"""
parsed AS (
    SELECT id, action, change_at, {_image_columns_sql("old")}, {_image_columns_sql("new")},
           {_json_type_sql("old")} AS old_kind, {_json_type_sql("new")} AS new_kind
    FROM (SELECT *, TRY_CAST(old_data AS JSON) AS old_json, TRY_CAST(new_data AS JSON) AS new_json
          FROM {table})
),
lot_rows AS (
    SELECT *, CASE WHEN action IN ('INSERT', 'UPDATE') THEN new_lot_id
                   WHEN action = 'DELETE' THEN old_lot_id END AS lot_id
    FROM parsed WHERE lot_id IS NOT NULL
)"""


_PARSED_LOG_CTE = _parsed_log_cte("inventory_log")
_IS_CURRENT_LOT = "id = max(id) OVER (PARTITION BY lot_id) AND action <> 'DELETE'"


def lot_values_as_of(timestamp: str) -> str:
    """Build SQL for each lot's team and value at ``timestamp`` (0 if the lot did not exist)."""
    return f"""
WITH {_parsed_log_cte("stock_lot_log")}
SELECT IF(action = 'DELETE', old_team_id, new_team_id) AS team_id,
       coalesce(IF(change_at < {timestamp} AND action <> 'DELETE', new_count * new_price, 0), 0)
           AS amount
FROM lot_rows
QUALIFY row_number() OVER (
    PARTITION BY lot_id ORDER BY coalesce(change_at < {timestamp}, false) DESC, id DESC) = 1"""


def lots_as_of(timestamp: str) -> str:
    """Build SQL for a point-in-time snapshot of the stock lots at ``timestamp``."""
    return f"""
WITH {_PARSED_LOG_CTE}
SELECT lot_id, new_sku_id AS sku_id, new_warehouse_id AS warehouse_id, new_team_id AS team_id,
       new_count AS quantity, new_price AS price, id AS log_id, change_at
FROM lot_rows WHERE change_at < {timestamp} QUALIFY {_IS_CURRENT_LOT}"""


INVENTORY_CHANGES = f"""
WITH {_PARSED_LOG_CTE}
SELECT * EXCLUDE (old_kind, new_kind),
       old_kind NOT IN ('NULL', 'OBJECT') OR new_kind NOT IN ('NULL', 'OBJECT') AS broken
FROM parsed"""

INVENTORY_AS_OF = lots_as_of("TIMESTAMPTZ '2026-04-01 00:00:00+00'")

STREAM_INVENTORY_STOCK = f"""
WITH {_PARSED_LOG_CTE}
SELECT new_team_id AS team_id, new_warehouse_id AS warehouse_id, count(*) AS lot_count,
       coalesce(sum(new_count), 0)::BIGINT AS units, {total("new_count * new_price")} AS stock_value
FROM (SELECT * FROM lot_rows QUALIFY {_IS_CURRENT_LOT}) GROUP BY ALL"""

INVENTORY_FIELD_CHANGES = f"""
WITH {_PARSED_LOG_CTE},
fields AS (
    SELECT id AS log_id, unnest({_COMPARED_FIELDS}) AS field, new_lot_id AS lot_id,
           unnest([{", ".join(f"old_{name}::TEXT" for name in _COMPARED_FIELDS)}]) AS old_value,
           unnest([{", ".join(f"new_{name}::TEXT" for name in _COMPARED_FIELDS)}]) AS new_value
    FROM parsed WHERE action = 'UPDATE' AND old_kind = 'OBJECT' AND new_kind = 'OBJECT'
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value"""

INVENTORY_DAILY_MOVEMENT = f"""
WITH {_PARSED_LOG_CTE},
sides AS (
    SELECT id, change_at, new_sku_id AS sku_id, new_warehouse_id AS warehouse_id, new_count AS units
    FROM parsed WHERE action IN ('INSERT', 'UPDATE')
    UNION ALL
    SELECT id, change_at, old_sku_id, old_warehouse_id, -old_count
    FROM parsed WHERE action IN ('DELETE', 'UPDATE')
),
nets AS (
    SELECT id, sku_id, warehouse_id, {day("change_at")} AS day, sum(units) AS units
    FROM sides
    WHERE change_at IS NOT NULL AND id NOT IN (
        SELECT id FROM sides WHERE sku_id IS NULL OR warehouse_id IS NULL OR units IS NULL)
    GROUP BY ALL
)
SELECT sku_id, warehouse_id, day, sum(greatest(units, 0))::BIGINT AS units_in,
       -sum(least(units, 0))::BIGINT AS units_out,
       (sum(sum(units)) OVER so_far)::BIGINT AS running_net
FROM nets GROUP BY sku_id, warehouse_id, day
WINDOW so_far AS (PARTITION BY sku_id, warehouse_id ORDER BY day)"""

INVENTORY_LOG_GAPS = f"""
WITH {_PARSED_LOG_CTE},
chained AS (
    SELECT *, lag(id) OVER lot AS previous_log_id, lag(new_count) OVER lot AS expected_count,
           lag(action, 1, 'DELETE') OVER lot <> 'DELETE' AS existed
    FROM lot_rows WINDOW lot AS (PARTITION BY lot_id ORDER BY id)
)
SELECT id AS log_id, lot_id,
       CASE WHEN action <> 'INSERT' AND NOT existed THEN 'no_insert'
            WHEN action = 'INSERT' AND existed THEN 'double_insert'
            WHEN action <> 'INSERT' AND expected_count <> old_count THEN 'count_jump'
       END AS problem,
       previous_log_id, expected_count, old_count AS found_count
FROM chained WHERE problem IS NOT NULL"""

INVENTORY_LOG_ARCHIVE = "SELECT *, max(id) OVER () AS cursor_id FROM inventory_log"

DAILY_SKU_SALES = """
SELECT l_partkey AS sku_id, o_orderdate::DATE AS day, p_name AS sku_name,
       count(DISTINCT l_orderkey) AS order_count, sum(coalesce(l_quantity, 0)) AS item_quantity
FROM lineitem JOIN orders ON o_orderkey = l_orderkey LEFT JOIN part ON p_partkey = l_partkey
WHERE o_orderdate::DATE >= DATE '1995-08-01' GROUP BY ALL"""

STREAM_STOCK_FROM_ARCHIVE = STREAM_INVENTORY_STOCK

INVENTORY_SCHEMA_DISCOVERY = """
WITH RECURSIVE members AS (
    SELECT id, unnest(['old', 'new']) AS side, []::TEXT[] AS keys,
           TRY_CAST(unnest([old_data, new_data]) AS JSON) AS value
    FROM inventory_log
    UNION ALL
    SELECT id, side, list_append(keys, unnest(json_keys(value))), unnest(value -> '$.*')
    FROM members WHERE json_type(value) = 'OBJECT'
),
measured AS (
    SELECT *, coalesce(json_type(value), 'NULL') AS type,
           IF(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), value::TEXT, NULL) AS number
    FROM members WHERE keys <> []
)
SELECT side, array_to_string(keys, '.') AS path,
       CASE WHEN number::DOUBLE % 1 = 0 THEN 'integer' WHEN number IS NOT NULL THEN 'decimal'
            WHEN type = 'VARCHAR' THEN 'text' ELSE lower(type) END AS kind,
       count(*) AS value_count, min(id) AS first_log_id, max(id) AS last_log_id,
       sum(number::DECIMAL(38,9)) AS number_sum
FROM measured GROUP BY 1, 2, 3"""
