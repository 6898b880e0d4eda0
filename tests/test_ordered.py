"""SlicedWindow running values match a Python reference implementation, and slices stay small."""

import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.paging import (
    get_keyset_page,
    compute_page_bounds,
    compute_load_bounds,
    get_next_load,
)
from tallybook.session import session_settings
from tests.support import assert_same_rows, make_df, tuples

SCHEMA = "key BIGINT, time BIGINT, id BIGINT, value BIGINT"


def make_skewed_rows(count):
    """Generate rows with about half on one hot key and many tied or null times."""
    rng = random.Random(count)
    return [
        (
            7 if rng.random() < 0.5 else rng.choice([None, *range(40)]),
            rng.choice([None, 500, rng.randrange(-1000, 1000)]),
            row_id,
            rng.choice([None, None, None, rng.randrange(-9, 9)]),
        )
        for row_id in rng.sample(range(-(2**40), 2**40), count)
    ]


def reference_running_values(rows, grouped):
    def group_key(row):
        return (row[0] is None, row[0] or 0) if grouped else ()

    sorted_rows = sorted(
        rows, key=lambda row: (group_key(row), row[1] is None, row[1] or 0, row[2])
    )
    for _, group_rows in groupby(sorted_rows, group_key):
        group_rows = list(group_rows)
        values = [row[3] for row in group_rows]
        for i, row in enumerate(group_rows):
            preceding, through_current, following = (
                [value for value in frame if value is not None]
                for frame in (values[:i], values[: i + 1], values[i + 1 :])
            )
            total = sum(through_current) if through_current else None
            yield (*row, total, [None, *preceding][-1], [*following, None][0])


def compute_running_values(window, df):
    return window.running(
        df,
        sums={"total": "value"},
        previous={"earlier": "value"},
        following={"later": "value"},
    )


@pytest.mark.parametrize("count", [0, 3, 1500])
@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole"])
def test_running_values_match_reference(spark, keys, count):
    rows = make_skewed_rows(count)
    df = make_df(spark, SCHEMA, rows)
    result_df = compute_running_values(
        SlicedWindow.measure(df, keys, ["time", "id"]), df
    )
    assert_same_rows(result_df, reference_running_values(rows, grouped=bool(keys)))


def test_slice_boundaries_from_other_data_give_same_result(spark):
    rows = make_skewed_rows(400)
    window = SlicedWindow.measure(
        make_df(spark, SCHEMA, make_skewed_rows(50)), [], ["time", "id"]
    )
    result_df = compute_running_values(
        replace(window, keys=("key",)), make_df(spark, SCHEMA, rows)
    )
    assert_same_rows(result_df, reference_running_values(rows, grouped=True))


def test_hot_key_with_tied_times_is_spread_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "5L AS time", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = SlicedWindow.measure(df, ["key"], ["time", "id"]).running(
            df, sums={"n": "1"}
        )
        partition_stats = tuples(
            numbered_df.groupBy(spark_partition_id()).agg(F.count("n"), F.max("n"))
        )
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 20_000
    assert max(row_count for _, row_count, _ in partition_stats) < 10_000


@pytest.mark.parametrize(
    ("greatest", "count"), [(10**6, 103), (90, 125)], ids=["sparse", "dense"]
)
def test_page_bounds_match_keyset_pagination(spark, greatest, count):
    sampled_ids = random.Random(1).sample(range(-50, greatest), count)
    df = make_df(spark, "id BIGINT", [(row_id,) for row_id in sampled_ids])
    expected, cursor = [], None
    while ids := [row_id for (row_id,) in tuples(get_keyset_page(df, cursor, 25))]:
        expected.append((len(expected) + 1, cursor, ids[0], ids[-1], len(ids)))
        cursor = ids[-1]
    assert len(expected) == 5
    assert_same_rows(compute_page_bounds(df, 25), expected)


@pytest.mark.parametrize("ids", [[], [5], [-(2**63), 0, 1, 2, 2**63 - 1]])
def test_loads_cover_every_row_once(spark, ids):
    df = make_df(spark, "id BIGINT", [(i,) for i in ids])
    cursor = None
    loaded_ids = []
    for upper_bound in compute_load_bounds(df, 3):
        load_df, cursor = get_next_load(df, cursor, upper_bound)
        loaded_ids += [row_id for (row_id,) in tuples(load_df)]
    assert (sorted(loaded_ids), cursor) == (ids, max(ids, default=None))
