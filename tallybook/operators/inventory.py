"""Transformations of the stock lot audit log, whose rows hold JSON before and after images."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, struct, when, zeroifnull

from tallybook.functions.days import to_local_date
from tallybook.functions.json_values import (
    is_json_null,
    parse_object_fields,
    cast_json_scalar,
)
from tallybook.functions.money import AMOUNT_TYPE, TOTAL_TYPE, coalesce_zero
from tallybook.operators.keyed import latest_per_key
from tallybook.operators.ordered import SlicedWindow
from tallybook.session import materialize

# Field names and types of a lot's row image.
LOT_FIELDS = {
    "id": "bigint",
    "sku_id": "string",
    "warehouse_id": "bigint",
    "team_id": "bigint",
    "count": "bigint",
    "price": AMOUNT_TYPE,
    "note": "string",
}
ACTIONS = ("INSERT", "UPDATE", "DELETE")


def with_parsed_image(
    log: DataFrame, name: str, raw_json: Column, fields: Mapping[str, str] = LOT_FIELDS
) -> DataFrame:
    """Parse ``raw_json`` into struct column ``name``, null unless it is a complete JSON object.

    A missing or mistyped field becomes null without affecting the other fields.
    """
    typed_fields = [
        cast_json_scalar(f"{name}.`{field}`", dtype).alias(field)
        for field, dtype in fields.items()
    ]
    parsed = log.withColumn(name, parse_object_fields(raw_json, fields))
    return parsed.withColumn(name, when(col(name).isNotNull(), struct(*typed_fields)))


def _with_parsed_images(log: DataFrame, *field_names: str) -> DataFrame:
    fields = {name: LOT_FIELDS[name] for name in field_names or LOT_FIELDS}
    with_old = with_parsed_image(log, "old", col("old_data"), fields)
    return with_parsed_image(with_old, "new", col("new_data"), fields)


def typed_changes(log: DataFrame) -> DataFrame:
    """Flatten both images of each log row into typed columns; ``broken`` flags malformed images."""
    columns = [
        f"{side}.`{field}` AS {side}_{'lot_id' if field == 'id' else field}"
        for side in ("old", "new")
        for field in LOT_FIELDS
    ]
    old_malformed, new_malformed = (
        col(side).isNull() & ~is_json_null(col(f"{side}_data"))
        for side in ("old", "new")
    )
    flagged = _with_parsed_images(log).withColumn(
        "broken", old_malformed | new_malformed
    )
    return flagged.selectExpr("id", "action", "change_at", *columns, "broken")


def field_changes(log: DataFrame) -> DataFrame:
    """Return one row per changed field of each update, with the old and new values as strings."""
    compared_fields = [field for field in LOT_FIELDS if field != "id"]
    stack_args = ", ".join(
        f"'{name}', string(old.`{name}`), string(new.`{name}`)"
        for name in compared_fields
    )
    return (
        _with_parsed_images(log.filter("action = 'UPDATE'"))
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .selectExpr(
            "id AS log_id",
            "new.id AS lot_id",
            f"stack({len(compared_fields)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .select("log_id", "field", "lot_id", "old_value", "new_value")
    )


def get_lot_states(log: DataFrame) -> DataFrame:
    """Return the state of the lot after each log row, with ``gone`` set for deletes."""
    state_image = expr("IF(action = 'DELETE', old_data, new_data)")
    fields = {name: dtype for name, dtype in LOT_FIELDS.items() if name != "note"}
    parsed = with_parsed_image(
        log.filter(col("action").isin(*ACTIONS)), "lot", state_image, fields
    )
    return parsed.filter("lot.id IS NOT NULL").selectExpr(
        "lot.id AS lot_id",
        "lot.sku_id",
        "lot.warehouse_id",
        "lot.team_id",
        "lot.count AS quantity",
        "lot.price",
        "id AS log_id",
        "change_at",
        "action = 'DELETE' AS gone",
    )


def stock_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the lots at ``as_of``, using each lot's latest log row before then."""
    states = get_lot_states(log.filter(col("change_at") < as_of))
    return latest_per_key(states, ["lot_id"], "log_id").filter("NOT gone").drop("gone")


def lot_values_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each lot's ``team_id`` and value at ``as_of`` as ``amount``, 0 if it didn't exist.

    A lot with no log rows before ``as_of`` is attributed to the team in its latest row.
    """
    states = get_lot_states(log).withColumn(
        "by_then", (col("change_at") < as_of).eqNullSafe(True)
    )
    lots = latest_per_key(states, ["lot_id"], "struct(by_then, log_id)")
    value = when(expr("by_then AND NOT gone"), lot_value())
    return lots.select("team_id", coalesce_zero(value, TOTAL_TYPE).alias("amount"))


def lot_value() -> Column:
    """Return a lot's quantity times its price, or 0 if either is null."""
    return coalesce_zero(expr("quantity * price"), TOTAL_TYPE)


def stock_contributions(states: DataFrame) -> DataFrame:
    """Return each non-deleted lot's contribution to the stock totals."""
    return states.filter("NOT gone").withColumns(
        {
            "lot_count": lit(1),
            "units": zeroifnull("quantity"),
            "stock_value": lot_value(),
        }
    )


def compute_daily_movement(log: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute daily inbound and outbound units per SKU and warehouse, with a running net total."""
    dated_log = log.filter(col("action").isin(*ACTIONS)).filter("change_at IS NOT NULL")
    is_complete = "({0}.sku_id IS NOT NULL AND {0}.warehouse_id IS NOT NULL AND {0}.count IS NOT NULL)"
    changes = (
        _with_parsed_images(dated_log, "sku_id", "warehouse_id", "count")
        .filter(f"action = 'INSERT' OR {is_complete.format('old')}")
        .filter(f"action = 'DELETE' OR {is_complete.format('new')}")
        .withColumn("day", to_local_date("change_at", timezone))
    )
    # An update within one SKU and warehouse is a single net movement. Otherwise emit one per image.
    same_key = "old.sku_id = new.sku_id AND old.warehouse_id = new.warehouse_id"
    is_in_place = f"action = 'UPDATE' AND {same_key}"
    movements = changes.selectExpr(
        "day",
        f"""stack(2,
                new.sku_id, new.warehouse_id,
                IF(action = 'DELETE', NULL, new.count - IF({is_in_place}, old.count, 0)),
                old.sku_id, old.warehouse_id,
                IF(action = 'INSERT' OR {is_in_place}, NULL, -old.count)
            ) AS (sku_id, warehouse_id, units)""",
    )
    daily = (
        movements.filter("units IS NOT NULL")
        .groupBy("sku_id", "warehouse_id", "day")
        .agg(
            expr("sum(greatest(units, 0)) AS units_in"),
            expr("sum(greatest(-units, 0)) AS units_out"),
        )
    )
    running_window = Window.partitionBy("sku_id", "warehouse_id").orderBy("day")
    return daily.withColumn(
        "running_net", expr("sum(units_in - units_out)").over(running_window)
    )


def find_log_gaps(log: DataFrame) -> DataFrame:
    """Find rows inconsistent with their lot's previous row, which suggests a missing log entry."""
    changes = materialize(
        _with_parsed_images(log.filter(col("action").isin(*ACTIONS)), "id", "count")
        .selectExpr(
            "id AS log_id",
            "IF(action = 'DELETE', old.id, new.id) AS lot_id",
            "action",
            "old.count AS found_count",
            "new.count AS new_count",
        )
        .filter("lot_id IS NOT NULL")
    )
    with_previous = SlicedWindow.measure(changes, ["lot_id"], ["log_id"]).running(
        changes,
        previous={"before": "struct(log_id, action != 'DELETE' AS present, new_count)"},
    )
    problem_expr = """
        CASE WHEN action = 'INSERT' THEN IF(before.present, 'double_insert', NULL)
             WHEN before.present IS NOT TRUE THEN 'no_insert'
             WHEN before.new_count != found_count THEN 'count_jump' END
    """
    return with_previous.selectExpr(
        "log_id",
        "lot_id",
        f"{problem_expr} AS problem",
        "before.log_id AS previous_log_id",
        "before.new_count AS expected_count",
        "found_count",
    ).filter("problem IS NOT NULL")
