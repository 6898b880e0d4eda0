"""Decoding the replication log in parallel gives what reading it front to back gives."""

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from tallybook.operators import slices
from tallybook.operators.changes.wal import ReplicationLog
from tallybook.plans import wal
from tallybook.plans.registry import QUERIES
from tallybook.streaming import changes as streams
from tallybook.streaming.runner import CATCH_UP
from tests.support import (
    Landing,
    assert_same_rows,
    crash_at_commit,
    explain_plan,
    reopened,
    sample,
    tuples,
)
from tests.wal_log import (
    UNCHANGED_TOAST,
    ReadLog,
    stream_abort,
    begin,
    commit,
    delete,
    insert,
    relation,
    segment,
    stream_commit,
    update,
)

ORDERS_COLUMNS = {"id": 20, "status": 25, "note": 25}
TYPED_COLUMNS = {
    "id": 23,
    "ok": 16,
    "ratio": 701,
    "total": 1700,
    "at": 1184,
    "doc": 3802,
    "tags": 1009,
}
MAX_UINT32 = 2**32 - 1


def numbered(payloads):
    return [(2**40 + 8 * i, payload) for i, payload in enumerate(payloads)]


def truncated_payloads(payload):
    return [payload[:size] for size in range(1, len(payload))]


def interleaved_transactions():
    return [
        insert(7, "0", "before any definition", None),
        relation(7, "orders", ORDERS_COLUMNS),
        begin(1),
        insert(7, "1", "created", "ünïcödé t\x01n ☃" * 40),
        insert(7, "2", "", None),
        update(
            7, "1", "shipped", UNCHANGED_TOAST, old=("1", "created", UNCHANGED_TOAST)
        ),
        commit(),
        *segment(
            50,
            update(7, "2", "late", "x", xid=50),
            insert(7, "3", "undone", None, xid=51),
        ),
        *segment(60, insert(7, "4", "rolled back", None, xid=61)),
        stream_abort(50, 51),
        begin(2),
        delete(7, "2", None, None),
        update(7, "9", "moved", UNCHANGED_TOAST, old=("8", None, None), marker=b"K"),
        commit(),
        *segment(
            50,
            relation(7, "orders", {"id": 20, "channel": 25}, xid=50),
            update(7, "1", "web", xid=52),
        ),
        stream_abort(60, 60),
        insert(7, "5", "old", "layout"),
        insert(7, None, "no id"),
        stream_commit(50),
        *segment(MAX_UINT32, insert(7, "6", "never ends", xid=MAX_UINT32)),
    ]


def malformed_messages():
    """A made-up log, with messages that are deliberately cut short or garbled."""
    change = update(7, "1", "app", old=("1", None))
    return numbered(
        [
            *interleaved_transactions(),
            relation(MAX_UINT32, "mété", TYPED_COLUMNS, schema=""),
            relation(MAX_UINT32, "mété", TYPED_COLUMNS, schema=""),
            insert(
                MAX_UINT32,
                "1",
                "t",
                "NaN",
                "0.0000000005",
                "2026-05-02 09:30:00+05:30",
                "[]",
                "{a}",
            ),
            insert(
                MAX_UINT32, "x", "yes", "1e-05", "NaN", "infinity", '{"a": 1} x', ""
            ),
            relation(8, "no_columns", {}),
            insert(8),
            *truncated_payloads(relation(7, "other", {"a": 25})),
            *truncated_payloads(segment(70)[0]),
            *truncated_payloads(begin(3)),
            *truncated_payloads(stream_commit(MAX_UINT32)),
            *truncated_payloads(stream_abort(50, 50)),
            *truncated_payloads(change),
            change + b"trailing bytes",
            update(99, "1", "no such relation", old=("1", "x")),
            update(7, "1", "one column", "too many", old=("1", "x")),
            change.replace(b"N", b"K"),
            change.replace(b"n", b"b"),
            change.replace(b"U", b"I", 1),
            insert(7, "1", "x").replace(b"I", b"D", 1),
            insert(7, "1", "x").replace(b"\0\0\0\x01x", b"\xff\xff\xff\xffx"),
            insert(7, "1", "x").replace(b"N\0\x02", b"N\xff\xff"),
            *(b"", b"i", b"Z1", b"\xc3\xa9", b"T" + bytes(5), b"E"),
            *segment(80, *truncated_payloads(insert(7, "7", "x", xid=80)))[:-1],
        ]
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def log(request, spark, data_root, tmp_path_factory):
    """A folder with a log in it, and what a sequential reader finds there."""
    if request.param == "sample":
        data_dir = str(data_root / "sf0.01")
        return data_dir, ReadLog.of(tuples(sample(data_dir, "wal_messages")))
    messages = malformed_messages() + malformed_messages()[3:30]
    random.Random(0).shuffle(messages)
    landing = Landing(spark, tmp_path_factory.mktemp("odd_log"))
    landing.add("wal_messages", messages)
    return landing.path, ReadLog.of(messages)


@pytest.fixture(scope="module")
def found(spark, log):
    """Gives the rows of a log query by name. They all run side by side, which saves time."""
    data_dir, _ = log

    def run(query):
        return tuples(query(spark, data_dir))

    queries = [query for query in QUERIES.values() if query.__module__ == wal.__name__]
    with ThreadPoolExecutor() as pool:
        results = {query.__name__: pool.submit(run, query) for query in queries}
    return lambda name: results[name].result()


@pytest.fixture
def expected(log):
    return log[1]


def nine_places(text):
    if text == "NaN":
        raise ValueError(text)
    return Decimal(text).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def expected_typed_value(type_id, text):
    """The place of a text among the six value columns and its value; None if it doesn't fit."""
    place, convert = {
        16: (0, {"t": True, "f": False}.__getitem__),
        20: (1, int),
        23: (1, int),
        701: (2, float),
        1700: (3, nine_places),
        1184: (4, datetime.fromisoformat),
        3802: (5, lambda t: [json.loads(t), t][1]),
    }.get(type_id, (5, str))
    try:
        return place, convert(text)
    except (ValueError, KeyError, ArithmeticError):
        return place, None


def test_changes(found, expected):
    assert_same_rows(
        found("wal_decode_changes"), [cell[:-1] for cell in expected.cells()]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_changes_when_commits_and_aborts_are_too_many_to_broadcast(spark, log):
    data_dir, read = log
    assert_same_rows(
        wal.wal_decode_changes(spark, data_dir), [cell[:-1] for cell in read.cells()]
    )


def test_typed_values(found, expected):
    rows = []
    for lsn, column_no, *_, text, type_id in expected.cells():
        if text is not None:
            place, value = expected_typed_value(type_id, text)
            values = [value if i == place else None for i in range(6)]
            rows.append((lsn, column_no, type_id, *values, value is None))
    assert_same_rows(found("wal_typed_values"), rows)


def test_field_changes(found, expected):
    assert_same_rows(found("wal_field_changes"), expected.field_changes())


def test_relation_versions(found, expected):
    assert_same_rows(found("wal_relation_versions"), expected.relation_versions())


def test_transactions(found, expected):
    assert_same_rows(found("wal_transactions"), expected.transactions())


def test_rejected_messages(found, expected):
    assert_same_rows(found("wal_rejected_messages"), expected.rejected)


def test_replica(found, expected):
    assert_same_rows(found("stream_wal_replica"), expected.replica())


def test_status_rows_make_the_trip_through_json(found, expected):
    rows = {}
    for lsn, _, schema, table, mod_type, name, text, type_id in expected.cells():
        if table == "order_timestamps":
            value = None if text is None else expected_typed_value(type_id, text)[1]
            rows.setdefault((lsn, schema, mod_type), {})[name] = value
    columns = ("id", "order_id", "order_status", "timestamp")
    events = [(*key, *map(row.get, columns)) for key, row in rows.items()]
    assert_same_rows(found("change_feed_to_json"), events)


def test_the_replica_carries_segments_definitions_and_aborts_over_restarts(
    landing, target
):
    def catch_up():
        tables = reopened(target)
        streams.stream_wal_to_replica(
            landing.source, tables, CATCH_UP
        ).awaitTermination()
        return tables

    messages = numbered(interleaved_transactions())
    landing.add("wal_messages", messages[:9])
    assert catch_up().cursors["open_segment"] == 50
    landing.add("wal_messages", messages[5:21])
    with crash_at_commit("after"):
        catch_up()
    landing.add("wal_messages", messages[21:])
    tables = catch_up()

    expected = ReadLog.of(messages)
    assert_same_rows(streams.replica_cells(tables), expected.replica())
    rejected = tables.read(streams.REJECTED_MESSAGES).select("lsn", "reason")
    assert_same_rows(rejected, [row[:2] for row in expected.rejected])
    assert_same_rows(
        tables.read(streams.PENDING_CHANGES).select("segment_xid"), [(MAX_UINT32,)]
    )
    assert tables.read(streams.PENDING_ABORTS).isEmpty()


@pytest.fixture
def write_json(spark, landing, tmp_path):
    """Catches up on the orders' changes, and returns all JSON lines written so far."""

    def catch_up():
        output = streams.open_json_event_archive(spark, str(tmp_path / "events"))
        streams.stream_wal_to_json(
            landing.source, "orders", output, CATCH_UP
        ).awaitTermination()
        files = Path(tmp_path, "events").glob("volume_*/segment_*/*.json")
        events = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        return sorted(events, key=lambda event: event["lsn"])

    return catch_up


def test_json_events_stay_typed_when_a_late_commit_falls_among_earlier_ones(
    landing, write_json
):
    messages = numbered(
        [
            relation(7, "orders", {"id": 20, "paid": 16, "total": 1700, "note": 25}),
            *segment(50, insert(7, "1", "t", "2.50", "7", xid=50)),
            insert(7, "2", "f", None, None),
            stream_commit(50),
            insert(7, "3", None, "NaN", "null"),
        ]
    )
    landing.add("wal_messages", messages[:-2])
    write_json()
    landing.add("wal_messages", messages[-2:])
    assert [event["data"] for event in write_json()] == [
        {"id": 1, "paid": True, "total": 2.5, "note": "7"},
        {"id": 2, "paid": False, "total": None, "note": None},
        {"id": 3, "paid": None, "total": "NaN", "note": "null"},
    ]


def test_json_events_are_typed_and_written_once_despite_a_crash(landing, write_json):
    messages = numbered(interleaved_transactions())
    landing.add("wal_messages", messages[:12])
    with crash_at_commit("before"):
        write_json()
    landing.add("wal_messages", messages[12:])
    events = write_json()

    assert [event["lsn"] for event in events] == [
        c.lsn for c in ReadLog.of(messages).committed()
    ]
    assert isinstance(events[2].pop("timestamp"), int)
    assert events[2] == {
        "source_metadata": {"table": "orders", "schema": "public", "database": ""},
        "mod_type": "update",
        "data": {"id": 1, "status": "shipped"},
        "old_data": {"id": 1, "status": "created"},
        "lsn": messages[5][0],
    }
    assert events[1]["data"] == {"id": 2, "status": "", "note": None}
    assert events[1]["old_data"] is None
    assert events[5]["old_data"] == {"id": 8}


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_shuffled_files_give_the_same_events_in_any_batches(
    landing, write_json, files_per_batch
):
    messages = numbered(interleaved_transactions())
    for first in (2, 0, 1):
        landing.add("wal_messages", messages[first::3])
    landing.source = replace(landing.source, files_per_batch=files_per_batch)
    committed = ReadLog.of(messages).committed()
    assert [event["lsn"] for event in write_json()] == [
        change.lsn for change in committed
    ]


def test_a_late_message_is_quarantined_but_a_repeated_one_is_not(
    landing, target, caplog
):
    messages = numbered(
        [relation(7, "orders", {"id": 20}), *(insert(7, row) for row in "123")]
    )
    for landed in (messages[:2] + messages[3:], messages[1:]):
        landing.add("wal_messages", landed)
        streams.stream_wal_to_replica(
            landing.source, target, CATCH_UP
        ).awaitTermination()
    assert_same_rows(
        target.read(streams.REJECTED_MESSAGES),
        [(messages[2][0], "late", messages[2][1])],
    )
    assert "quarantined 1 messages" in caplog.text


def test_payloads_are_shuffled_once_unless_a_position_is_crowded(landing):
    def decoded():
        changes = ReplicationLog(landing.source.table("wal_messages")).changes()
        shuffles = re.findall(r"\) Exchange\nInput .*payload", explain_plan(changes))
        return len(shuffles), dict(tuples(changes.groupBy("deliveries").count()))

    messages = numbered([relation(7, "orders", {"id": 20}), *[insert(7, "1")] * 2000])
    landing.add("wal_messages", messages + messages[-3:])
    assert decoded() == (1, {1: 1997, 2: 3})
    landing.add("wal_messages", [messages[500]] * 999)
    assert decoded() == (2, {1: 1996, 2: 3, 1000: 1})


def test_slices_grow_with_the_log_and_are_even_when_cut_from_a_sample(
    spark, no_broadcast, monkeypatch
):
    assert slices.get_slice_count(spark.range(2**42)) == 2 * slices.get_slice_count(
        spark.range(2**41)
    )
    monkeypatch.setattr(slices, "MAX_POSITIONS", 5_000)
    positions = spark.range(100_000)
    sliced = slices.Slices.measure(positions, ["id"], 10).assign(positions)
    sizes = [size for _, size in tuples(sliced.groupBy(slices.SLICE).count())]
    assert sum(sizes) == 100_000 and max(sizes) < 17_000
