"""Tests for replicas, version histories, typed records and streams built from decoded CDC events."""

import os
import random
from decimal import Decimal
from pathlib import Path

import pytest

from tallybook.jobs.quarantine import validate_change_records
from tallybook.jobs.replica_sync import RANGE_BITS, StoredReplica
from tallybook.operators.changes.events import RecordField
from tallybook.operators.changes.replica import ORDERS, Replica
from tallybook.plans import changes, changes_sql
from tallybook.streaming.changes import open_event_archive, stream_deduplicated_events
from tallybook.streaming.orders import stream_open_order_totals, open_order_totals
from tallybook.streaming.runner import CATCH_UP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_at_commit,
    make_change_event,
    pieces,
    reopened,
    sample,
    tuples,
)

TRACKED_ORDERS = ORDERS.only("status", "order_mp_total")
SNAPSHOT = [(i, 1, 10, 7, "2026-01-01", 5, "created", False, False) for i in (1, 2, 30)]


def random_events(end_lsn):
    """Yield events skewed toward one order, with missing, null or invalid values and bad IDs."""
    rng = random.Random(end_lsn)
    field_values = {
        "status": ["created", "shipped", "", None],
        "order_mp_total": ["5.00", "7.5", "NaN", None],
    }
    for lsn in range(-5, end_lsn):
        data = {
            name: rng.choice(values)
            for name, values in field_values.items()
            if rng.random() < 0.4
        }
        data["id"] = rng.choice(["1", "1", "1", "1", "2", "3", "4", "x", None])
        mod_type = rng.choice(["insert", "update", "update", "update", "delete"])
        yield make_change_event(
            lsn, mod_type, data, schema=rng.choice(["public"] * 9 + ["archive"])
        )


def reference_versions(events):
    """Return each order's expected SCD Type 2 versions as [status, total, start LSN, end LSN]."""
    versions = {row[0]: [["created", Decimal(5), None, None]] for row in SNAPSHOT}
    for lsn, source, mod_type, data, _, _ in events:
        if source["schema"] != "public" or not (data["id"] or "").isdigit():
            continue
        history = versions.setdefault(int(data["id"]), [])
        before = history[-1][:2] if history and history[-1][3] is None else None
        status, total = before or (None, None)
        if "order_mp_total" in data:
            raw_total = data["order_mp_total"]
            total = None if raw_total in ("NaN", None) else Decimal(raw_total)
        after = None if mod_type == "delete" else [data.get("status", status), total]
        if after != before and before:
            history[-1][3] = lsn
        if after != before and after:
            history.append([*after, lsn, None])
    return versions


def reference_current_rows(events):
    versions = reference_versions(events).items()
    return [
        (order_id, *history[-1][:2])
        for order_id, history in versions
        if history and history[-1][3] is None
    ]


@pytest.fixture
def events(landing):
    """Write the snapshot and a shuffled feed with duplicates; return the unique events in LSN order."""
    ordered = list(random_events(400))
    landing.add("shop_orders", SNAPSHOT)
    landing.add(
        "change_events", random.Random(0).sample(ordered, len(ordered)) + ordered[::3]
    )
    return ordered


def test_current_rows_and_history_match_sequential_replay(landing, events):
    snapshot_df, events_df = landing.source.snapshot("shop_orders", "change_events")
    current_df = TRACKED_ORDERS.apply(snapshot_df, events_df).select(
        "id", *TRACKED_ORDERS.columns
    )
    assert_same_rows(current_df, reference_current_rows(events))
    assert_same_rows(
        TRACKED_ORDERS.history(snapshot_df, events_df),
        [
            (order_id, version_number, *version)
            for order_id, history in reference_versions(events).items()
            for version_number, version in enumerate(history, start=1)
        ],
    )


def test_sync_merges_late_arriving_event(landing, target):
    replica = StoredReplica(target, ORDERS.only("team_id", "status"))
    for lsn, data in [(9, {"status": "new"}), (5, {"status": "old", "team_id": "2"})]:
        landing.add(
            "change_events", [make_change_event(lsn, "update", {"id": "1", **data})]
        )
        replica.sync(landing.source.table("change_events"))
    assert_same_rows(replica.rows(), [(1, 2, "new", 9, "update")])
    assert target.cursors == {replica.table.name: 9}


def test_sync_folder_skips_processed_files_and_lsn_ranges(landing, target, monkeypatch):
    def run_sync() -> list[int]:
        applied_lsns.clear()
        StoredReplica(reopened(target), replica).sync_folder(landing.source)
        return sorted(applied_lsns)

    def spy_event_states(self, events):
        applied_lsns.extend(row.lsn for row in events.select("lsn").collect())
        return event_states(self, events)

    replica = ORDERS.only("team_id", "status")
    applied_lsns = []
    event_states = Replica.event_states
    monkeypatch.setattr(Replica, "event_states", spy_event_states)
    high_lsn = 5 << RANGE_BITS
    first_batch = [
        make_change_event(9, "update", {"id": "1", "status": "a"}),
        make_change_event(high_lsn, "insert", {"id": "2"}),
    ]
    landing.add("change_events", first_batch)
    assert run_sync() == [9, high_lsn]

    # Corrupt the first file so that rereading it would fail, but preserve its size and mtime.
    (file,) = Path(landing.path, "change_events.parquet").iterdir()
    file_stat = file.stat()
    file.write_bytes(bytes(file_stat.st_size))
    os.utime(file, (file_stat.st_atime, file_stat.st_mtime))
    assert run_sync() == []
    landing.add(
        "change_events",
        [first_batch[1], make_change_event(5, "update", {"id": "1", "team_id": "2"})],
    )
    assert run_sync() == [5]
    current_df = (
        StoredReplica(reopened(target), replica)
        .rows()
        .select("id", "team_id", "status")
    )
    assert_same_rows(current_df, [(1, 2, "a"), (2, None, None)])


def test_stored_replica_resumes_and_accepts_late_backfill(landing, target, events):
    snapshot_df, events_df = landing.source.snapshot("shop_orders", "change_events")
    StoredReplica(target, TRACKED_ORDERS).sync(events_df, through=395)
    replica = StoredReplica(reopened(target), TRACKED_ORDERS)
    replica.backfill(snapshot_df)
    replica.sync(events_df)
    revision = replica.target.revision(replica.table.name)

    replica.sync(events_df)
    replica.backfill(snapshot_df)

    assert replica.target.revision(replica.table.name) == revision
    assert replica.target.cursors == {replica.table.name: 399}
    assert_same_rows(
        replica.rows().select("id", *TRACKED_ORDERS.columns),
        reference_current_rows(events),
    )


def test_open_totals_reflect_reassigned_closed_and_deleted_orders(landing, target):
    def apply_and_get_totals(*new_events):
        landing.add("change_events", new_events)
        stream_open_order_totals(
            landing.source, target, every=CATCH_UP
        ).awaitTermination()
        return open_order_totals(target)

    landing.add("shop_orders", SNAPSHOT)
    reassignment = make_change_event(
        5, "update", {"id": "1", "order_mp_id": None, "order_mp_total": "NaN"}
    )
    assert_same_rows(
        apply_and_get_totals(reassignment), [(1, 10, 2, 10), (1, None, 1, None)]
    )
    assert_same_rows(
        apply_and_get_totals(
            make_change_event(
                4, "update", {"id": "1", "team_id": "2", "order_mp_id": "11"}
            ),
            make_change_event(6, "update", {"id": "2", "status": "problem"}),
            make_change_event(7, "delete", {"id": "30"}),
            reassignment,
        ),
        [(2, None, 1, None)],
    )


def test_open_totals_are_correct_after_out_of_order_events_and_crash(
    landing, target, data_root
):
    def run_stream():
        stream_open_order_totals(
            landing.source, reopened(target), every=CATCH_UP
        ).awaitTermination()

    data_dir = data_root / "sf0.001"
    first_batch, second_batch = pieces(
        sample(data_dir, "change_events"), 2, shuffled=True
    )
    landing.copy(data_dir, "shop_orders")
    landing.add("change_events", first_batch)
    run_stream()
    landing.add("change_events", second_batch)
    with crash_at_commit("after"):
        run_stream()
    run_stream()
    totals_df = open_order_totals(reopened(target))
    assert_matches_sql(totals_df, data_dir, changes_sql.STREAM_OPEN_ORDERS)


def test_stream_deduplicates_across_restarts_and_keeps_late_events(
    spark, landing, tmp_path
):
    payload = {"id": "1", "note": None}
    batches = [(5, 9, 5), (1, 7, 9), (5,)]
    for lsns in batches:
        landing.add(
            "change_events",
            [make_change_event(lsn, "update", payload, {"id": "1"}) for lsn in lsns],
        )
        archive = open_event_archive(spark, str(tmp_path / "events"))
        stream_deduplicated_events(landing.source, archive, CATCH_UP).awaitTermination()
    assert tuples(archive.read().orderBy("lsn")) == [
        make_change_event(lsn, "update", list(payload.items()), [("id", "1")])
        for lsn in (1, 5, 7, 9)
    ]


def test_cast_failures_are_quarantined_per_field(landing, target):
    landing.add(
        "change_events",
        [
            make_change_event(
                1,
                "insert",
                {"id": "1", "http_code": "200", "cost": "1.5"},
                table="calls",
            ),
            make_change_event(
                2,
                "delete",
                {"id": "2", "http_code": None},
                table="calls",
                schema="archive",
            ),
            make_change_event(
                3,
                "update",
                {"id": "3", "http_code": "ok", "cost": "NaN"},
                table="calls",
            ),
            make_change_event(4, "insert", {"id": "x"}),
        ],
    )
    fields = [
        RecordField("HTTPCode", "int"),
        RecordField("Price", "decimal(5,2)", column="cost"),
    ]
    valid_df = validate_change_records(landing.source, target, "calls", fields)
    assert valid_df.columns == ["lsn", "mod_type", "http_code", "cost"]
    assert_same_rows(
        valid_df, [(1, "insert", 200, Decimal("1.5")), (2, "delete", None, None)]
    )
    quarantined_df = target.read("unconverted_changes")
    assert_same_rows(quarantined_df, [(3, "HTTPCode", "ok"), (3, "Price", "NaN")])


def test_field_changes_distinguishes_null_from_empty_and_ignores_missing_fields(
    spark, landing
):
    new_data = {"a": None, "b": None, "c": "x", "only_new": "x"}
    old_data = {"a": "", "b": None, "c": "x", "only_old": "x"}
    update = make_change_event(1, "update", new_data, old_data)
    landing.add(
        "change_events",
        [update, update, make_change_event(2, "insert", new_data, old_data)],
    )
    assert_same_rows(
        changes.field_changes(spark, landing.path),
        [(1, "a", "public", "orders", None, "", None)],
    )
