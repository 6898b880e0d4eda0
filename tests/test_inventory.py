"""Tests for the inventory audit log: row image parsing, movements, gaps and both streams."""

import json
from decimal import Decimal

from tallybook.plans import inventory, inventory_sql
from tallybook.streaming import inventory as streams
from tallybook.streaming.runner import CATCH_UP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_at_commit,
    pieces,
    reopened,
    sample,
    tuples,
)


def lot(lot_id=1, count=1, warehouse_id=1, **overrides):
    fields = {
        "id": lot_id,
        "sku_id": "A",
        "warehouse_id": warehouse_id,
        "team_id": 1,
        "price": 2,
    }
    return json.dumps({**fields, "count": count, **overrides})


def log(*changes, first_id=1):
    return [
        (i, *change, "2026-01-01") for i, change in enumerate(changes, start=first_id)
    ]


def test_row_image_parsing_requires_json_object_and_nulls_invalid_fields(
    spark, landing
):
    # Synthetic row images, most of them deliberately corrupted.
    empty_row = (None, None, None, None, False)
    corrupt_row = (None, None, None, None, True)
    expected = {
        ' {"price":1.005 , "\\u0069d":9007199254740993,"note":"\\u00e9\\n","rack":{"id":2}} ': (
            9007199254740993,
            None,
            Decimal("1.01"),
            "é\n",
            False,
        ),
        '{"id": 1, "count": "n/a", "price": 2e3, "note": 5}': (
            1,
            None,
            2000,
            None,
            False,
        ),
        '{"id": "1", "count": 1.5, "price": "2", "note": ""}': (
            None,
            None,
            None,
            "",
            False,
        ),
        '{"id": 99999999999999999999, "count": -3, "price": 1e30}': (
            None,
            -3,
            None,
            None,
            False,
        ),
        "{}": empty_row,
        " null ": empty_row,
        None: empty_row,
    }
    truncated = ['{"id": 1, "note": "cut', '{"id": 1, "rack": {"x": 1}', '{"id": 1']
    trailing_data = ['{"id": 1} x', '{"id": 1}}', '{"id": 1},{"id": 2}', '{"id": 1}]}']
    not_json = ["{'id': 1}", '{"id": NaN}', '{"id": 1, "x": "\\q"}', "", "NULL"]
    not_objects = ['[{"id": 1}]', "7", '""', '"null"']
    expected |= dict.fromkeys(
        [*truncated, *trailing_data, *not_json, *not_objects], corrupt_row
    )
    landing.add("inventory_log", log(*(("INSERT", None, text) for text in expected)))
    parsed = inventory.inventory_changes(spark, landing.path).orderBy("id")
    actual = tuples(
        parsed.select("new_lot_id", "new_count", "new_price", "new_note", "broken")
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_fields_are_compared_by_value(spark, landing):
    old = lot(price=2.001, count="n/a")
    new = lot(price=2, note="é")
    landing.add("inventory_log", log(("UPDATE", old, new)))
    changes = inventory.inventory_field_changes(spark, landing.path)
    assert_same_rows(changes, [(1, "count", 1, None, "1"), (1, "note", 1, None, "é")])


def test_update_is_netted_within_warehouse_and_split_for_transfer(spark, landing):
    landing.add(
        "inventory_log",
        log(
            ("INSERT", lot(count=99), lot(count=10)),
            ("UPDATE", lot(count=10), lot(count=7)),
            ("UPDATE", lot(count=7), lot(count=7, warehouse_id=2)),
            ("UPDATE", lot(count="n/a"), lot(count=500)),
            ("update", lot(count=1), lot(count=500)),
        ),
    )
    movements = inventory.inventory_daily_movement(spark, landing.path).drop(
        "sku_id", "day"
    )
    assert_same_rows(movements, [(1, 10, 10, 0), (2, 7, 0, 7)])


def test_detects_log_gaps(spark, landing):
    landing.add(
        "inventory_log",
        log(
            ("UPDATE", lot(count=4), lot(count=5)),
            ("INSERT", None, lot(count=6)),
            ("DELETE", lot(count=7), None),
            ("DELETE", lot(count=7), None),
            ("INSERT", None, lot(count=8)),
            ("UPDATE", lot(count=None), lot(count=9)),
        ),
    )
    assert_same_rows(
        inventory.inventory_log_gaps(spark, landing.path).drop("lot_id"),
        [
            (1, "no_insert", None, None, 4),
            (2, "double_insert", 1, 5, None),
            (3, "count_jump", 2, 6, 7),
            (4, "no_insert", 3, None, 7),
        ],
    )


def test_archive_matches_source_log(spark, data_root):
    data_dir = data_root / "sf0.001"
    archived = inventory.inventory_log_archive(spark, str(data_dir), runs=3)
    assert_same_rows(archived.drop("cursor_id"), sample(data_dir, "inventory_log"))


def test_late_arriving_row_is_archived_after_restart(spark, landing, tmp_path):
    archive = streams.inventory_archive(spark, str(tmp_path / "archive"))
    for ids in ([1, 3], [2, 3]):
        landing.add("inventory_log", [(i, "INSERT", None, None, None) for i in ids])
        streams.stream_inventory_log(
            landing.source, archive, every=CATCH_UP
        ).awaitTermination()
    assert_same_rows(archive.read().select("id"), [(1,), (2,), (3,)])


def test_warehouse_without_lots_is_removed_from_totals(landing, target):
    def refresh_totals():
        streams.stream_stock_totals(landing.source, target, CATCH_UP).awaitTermination()
        return target.read(streams.STOCK_TOTALS)

    landing.add(
        "inventory_log",
        log(("INSERT", None, lot(1, 10)), ("INSERT", None, lot(2, None, 2))),
    )
    assert_same_rows(refresh_totals(), [(1, 1, 1, 10, 20), (1, 2, 1, 0, 0)])
    next_batch = log(
        ("UPDATE", None, lot(1, -3, None)), ("DELETE", lot(2), None), first_id=3
    )
    landing.add("inventory_log", next_batch)
    assert_same_rows(refresh_totals(), [(1, None, 1, -3, -6)])


def test_stock_totals_match_sql_after_out_of_order_log_and_crash(
    landing, target, data_root
):
    def run_stream():
        streams.stream_stock_totals(
            landing.source, reopened(target), CATCH_UP
        ).awaitTermination()

    data_dir = data_root / "sf0.01"
    first_batch, second_batch = pieces(
        sample(data_dir, "inventory_log"), 2, shuffled=True
    )
    landing.add("inventory_log", first_batch)
    with crash_at_commit("after"):
        run_stream()
    landing.add("inventory_log", second_batch)
    run_stream()
    totals = reopened(target).read(streams.STOCK_TOTALS)
    assert_matches_sql(totals, data_dir, inventory_sql.STREAM_INVENTORY_STOCK)
