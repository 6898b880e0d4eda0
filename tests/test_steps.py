"""Chains of steps run in order and stop at the first error."""

from decimal import Decimal

import pytest
from tallybook.plans.steps import apply_user_steps
from tests.books import make_entry
from tests.support import assert_same_rows, make_change_event, make_df

ROWS = [(1, 0), (2, None), (3, 1), (4, 6)]
EXPECTED_ROWS = [
    (1, None, "not_zero"),
    (2, None, "not_zero"),
    (3, None, "small"),
    (4, 3, None),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "id BIGINT, x BIGINT", ROWS)


def test_example_chains_transform_rows_and_report_failed_steps(spark, books):
    books.post(
        make_entry("payable", None, 4),
        make_entry("cash", None, None),
        make_entry("cash", 1, team=None, owner=1),
    )
    order = {"team_id": "1", "order_mp_total": "2.50"}
    books.landing.add(
        "change_events",
        [
            *[make_change_event(1, "insert", order)] * 2,
            make_change_event(2, "update", order | {"order_mp_total": "NaN"}),
            make_change_event(3, "insert", order, table="shops"),
        ],
    )
    assert_same_rows(
        apply_user_steps(spark, books.path),
        [
            ("journal", 1, 1, -4, None),
            ("journal", 2, None, None, "has_amount"),
            ("journal", 3, None, None, "has_team"),
            ("change_feed", 1, 1, Decimal("2.5"), None),
            ("change_feed", 2, None, None, "has_amount"),
        ],
    )


def test_empty_chain_on_single_source_passes_rows_through(spark, books):
    books.post(make_entry("cash", 1, team=None, owner=1))
    books.landing.add("change_events", [make_change_event(1, "insert", {})])
    result_df = apply_user_steps(spark, books.path, {"journal": []})
    assert_same_rows(
        result_df.select("source", "debit", "failed_step"), [("journal", 1, None)]
    )
