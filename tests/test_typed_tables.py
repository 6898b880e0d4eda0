"""Tests for typed tables with schemas derived from the WAL or from audit log row images."""

import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallybook.jobs import typed_replica
from tallybook.jobs.typed_audit_log import (
    BROKEN,
    FIELDS,
    MISFITS,
    TYPED_LOG,
    publish_typed_log,
)
from tallybook.operators import json_shapes
from tallybook.plans import wal
from tallybook.streaming.changes import REJECTED_MESSAGES, stream_wal_to_tables
from tallybook.streaming.runner import CATCH_UP
from tests.support import assert_same_rows, at, make_df, reopened, sample, tuples
from tests.wal_log import (
    UNCHANGED_TOAST,
    ReadLog,
    delete,
    insert,
    relation,
    segment,
    stream_commit,
    update,
)

CHANGE_LOG_SCHEMA = "id BIGINT, old_data STRING, new_data STRING"


@pytest.fixture
def sync(landing, target):
    """Return a function that appends WAL messages, restarts the job and returns its tables."""
    positions = iter(range(1000))

    def run_job(*messages):
        landing.add(
            "wal_messages", [(next(positions), message) for message in messages]
        )
        stream_wal_to_tables(
            landing.source, reopened(target), CATCH_UP
        ).awaitTermination()
        return reopened(target)

    return run_job


def test_schema_evolution_preserves_existing_rows(sync):
    tables = sync(
        relation(1, "shops", {"id": 20, "tags": 1009, "visits": 23, "price": 1700}),
        insert(1, "1", "{a}", "7", "1.50"),
        insert(1, "2", None, "3000000000", "NaN"),
        insert(1, "3", None, None, None),
        *segment(50, update(1, "1", UNCHANGED_TOAST, "8", "9.00", xid=50)),
        b"?",
    )
    shops_df = tables.read("public__shops").drop(typed_replica.ROW_ID)
    assert [dtype for _, dtype in shops_df.dtypes] == [
        "bigint",
        "string",
        "int",
        "decimal(38,9)",
    ]
    assert_same_rows(
        shops_df, [(1, "{a}", 7, Decimal("1.5")), *((i, *[None] * 3) for i in (2, 3))]
    )
    mismatches_df = tables.read(typed_replica.TYPE_MISMATCHES).select(
        "row_id", "cell_text", "column_type"
    )
    assert_same_rows(
        mismatches_df, [("2", "3000000000", "int"), ("2", "NaN", "decimal(38,9)")]
    )
    assert tables.read(REJECTED_MESSAGES).count() == 1

    tables = sync(
        relation(1, "shops", {"id": 20, "price": 1700, "visits": 20, "seen": 1184}),
        update(1, "1", "2.00", UNCHANGED_TOAST, "2026-05-02 09:30:00+07"),
    )
    assert tables.read("public__shops").dtypes[3:] == [
        ("visits", "bigint"),
        ("seen", "timestamp"),
    ]
    tables = sync(stream_commit(50), delete(1, "3", None, None, None))
    assert_same_rows(
        tables.read("public__shops"),
        [("1", 1, 2, 8, at("2026-05-02T02:30")), ("2", 2, None, 3_000_000_000, None)],
    )
    assert sync().revision("public__shops") == tables.revision("public__shops")


def test_handles_unusual_identifiers_and_empty_tables(sync):
    tables = sync(
        relation(1, "Order Lines", {"id": 25, "ID": 16, "a.b`c": 3802, "part_no": 701}),
        relation(2, "order_lines", {"id": 20}, schema="archive"),
        insert(1, "x", "t", '{"k": 1}', "NaN"),
        insert(1, None, "t", None, None),
    )
    assert_same_rows(
        typed_replica.profile_columns(tables).drop("latest_time"),
        [
            ("public", "Order Lines", "id", "string", 1, 1, None),
            ("public", "Order Lines", "ID", "boolean", 1, 1, 1),
            ("public", "Order Lines", "a.b`c", "variant", 1, 1, None),
            ("public", "Order Lines", "part_no", "double", 1, 1, None),
            ("archive", "order_lines", "id", "bigint", 0, 0, None),
        ],
    )


def test_sample_wal_tables_match_reference_parser(spark, data_root):
    data_dir = data_root / "sf0.01"
    log = ReadLog.of(tuples(sample(data_dir, "wal_messages")))
    row_ids = {}
    raw_values = defaultdict(list)
    for schema, table, row_id, column, text, _ in log.replica():
        row_ids.setdefault((schema, table), set()).add(row_id)
        if text not in (None, "infinity", "-infinity"):
            raw_values[schema, table, column].append(text)
    column_profiles = wal.wal_typed_tables(spark, str(data_dir)).collect()
    assert {row[:2] for row in column_profiles} == row_ids.keys()
    for row in column_profiles:
        values = [
            text
            for text in raw_values[row[:3]]
            if text != "NaN" or row.column_type == "double"
        ]
        assert (row.row_count, row.value_count) == (len(row_ids[row[:2]]), len(values))
        if row.column_type in ("int", "bigint", "decimal(38,9)"):
            assert row.number_sum == sum(map(Decimal, values))
        if row.column_type == "timestamp":
            assert row.latest_time.astimezone() == max(map(at, values))


def test_handles_nested_added_and_mismatched_image_fields(spark, target):
    images = [
        (1, None, '{"count": 3, "price": 1.5, "Count": true}'),
        (
            2,
            '{"count": 4.0, "price": 2}',
            '{"count": "n/a", "price": 0.25, "tags": [1]}',
        ),
        (3, "null", '{"rack": {"row": "H", "level": 2, "a.b": {}}, "count": 1e2}'),
        (4, '{"rack": {"level": 3}, "note": null}', '{"rack": "floor"}'),
        (5, '{"count": 1', "[1]"),
        (6, '{"count": 1} {}', " {} "),
    ]
    publish_typed_log(make_df(spark, CHANGE_LOG_SCHEMA, images), target)
    typed_df = target.read(TYPED_LOG)
    assert dict(typed_df.dtypes)["new"] == (
        "struct<Count:boolean,count_:bigint,note:string,price:decimal(38,2),"
        "rack:struct<a.b:variant,level:bigint,row:string>,tags:variant>"
    )
    assert_same_rows(
        typed_df.select(
            "id", "old.count_", "new.count_", "new.price", "new.rack.level"
        ),
        [(1, None, 3, Decimal("1.5"), None), (2, 4, None, Decimal("0.25"), None)]
        + [(3, None, 100, None, 2), *((i, *[None] * 4) for i in (4, 5, 6))],
    )
    mismatches_df = target.read(MISFITS).drop("expected")
    assert_same_rows(
        mismatches_df, [(2, "new", "count", '"n/a"'), (4, "new", "rack", '"floor"')]
    )
    assert_same_rows(
        target.read(BROKEN).drop("text"), [(5, "old"), (5, "new"), (6, "old")]
    )


def test_handles_explicit_schema_and_empty_log(spark, target):
    log_df = make_df(
        spark,
        CHANGE_LOG_SCHEMA,
        [(1, None, '{"id": 1.5, "rack": {"level": 2}, "at": "2026-01-02"}')],
    )
    publish_typed_log(
        log_df, target, StructType.fromDDL("id INT, rack STRUCT<level: INT>, at DATE")
    )
    typed_df = target.read(TYPED_LOG).selectExpr(
        "new.id", "new.rack.level", "day(new.at)"
    )
    assert (tuples(typed_df), FIELDS in target.names()) == ([(None, 2, 2)], False)
    assert tuples(target.read(MISFITS)) == [(1, "new", "id", "1.5", "int")]
    assert not any(publish_typed_log(log_df.limit(0), target).values())


def test_field_profiles_of_random_images_match_reference(spark, target):
    def make_random_object(depth):
        leaf_values = [None, True, "7", 7, -2.5, 3.0, 1e-10, 1e22, [{"hidden": 1}]]
        keys = rng.sample(["a", "A", "a.a", 'é"', ""], rng.randrange(1, 3))
        return {
            k: (
                make_random_object(depth - 1)
                if rng.randrange(depth)
                else rng.choice(leaf_values)
            )
            for k in keys
        }

    def collect_fields(row_id, obj, parent_path):
        for key, value in obj.items():
            type_name = {
                dict: "object",
                list: "array",
                str: "text",
                bool: "boolean",
            }.get(type(value))
            json_type = type_name or (
                "null" if value is None else "decimal" if value % 1 else "integer"
            )
            fields[".".join([*parent_path, key]), json_type].append((row_id, value))
            if json_type == "object":
                collect_fields(row_id, value, [*parent_path, key])

    rng = random.Random(4)
    fields = defaultdict(list)
    expected = []
    images = [
        (i, None, json.dumps(make_random_object(json_shapes.LEVELS_PER_PASS + 2)))
        for i in range(4)
    ]
    for row_id, _, text in images:
        collect_fields(row_id, json.loads(text), [])
    for (path, json_type), occurrences in fields.items():
        ids, values = zip(*occurrences, strict=True)
        total = (
            sum(Decimal(f"{v:.9f}") for v in values)
            if json_type in ("integer", "decimal")
            else None
        )
        expected.append(("new", path, json_type, len(ids), min(ids), max(ids), total))
    publish_typed_log(make_df(spark, CHANGE_LOG_SCHEMA, images), target)
    assert_same_rows(target.read(FIELDS), expected)


def test_schema_inference_rejects_high_cardinality_keys(spark):
    image_expr = "parse_json(concat('{\"', id, '\": 1}')) AS image"
    field_counts = json_shapes.profile_members(
        spark.range(9).selectExpr("id", "'new' AS side", image_expr)
    )
    with pytest.raises(ValueError, match="more than 8 fields"):
        json_shapes.infer_schema(field_counts, max_fields=8)
