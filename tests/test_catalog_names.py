"""Tests that other Spark sessions can query published tables by catalog name with plain SQL."""

import uuid
from datetime import timedelta

import pytest

from tallybook.jobs.hold_refresh import refresh_order_holds
from tallybook.jobs.stat_tables import refresh_stat_tables
from tallybook.sinks import catalog_names
from tallybook.sinks.catalog_names import CatalogPublisher
from tallybook.sinks.retention import RetentionPolicy
from tallybook.sinks.tables import TableSet
from tests.books import make_entry
from tests.support import assert_same_rows, at


@pytest.fixture
def schema():
    return f"stats_{uuid.uuid4().hex}"


@pytest.fixture
def named(spark, tmp_path, schema):
    """Return a TableSet factory that simulates a new job with catalog publishing and zero retention."""
    return lambda: TableSet(
        spark,
        str(tmp_path),
        schema,
        after_commit=[CatalogPublisher(), RetentionPolicy(timedelta(0))],
    )


def test_existing_session_sees_refreshed_holds(spark, landing, named, schema):
    other_session = spark.newSession()
    for order_id, expected_amount in [(1, 1500), (2, 3000)]:
        landing.add(
            "shop_orders",
            [(order_id, 1, 10, 7, "2025-10-01", 1500, "created", False, False)],
        )
        refresh_order_holds(landing.source, named(), at("2026-05-01"))
        holds_df = other_session.sql(
            f"SELECT hold_amount FROM {schema}.daily_team_holds"
        )
        assert_same_rows(holds_df, [(expected_amount,)])
    catalog_tables = spark.newSession().sql(f"SHOW TABLES IN {schema}").collect()
    assert [
        row.tableName for row in catalog_tables if not row.isTemporary
    ] == named().names()
    assert len(catalog_tables) == 17


def test_upserted_tables_are_registered_in_catalog(spark, books, named, schema):
    other_session, balances = spark.newSession(), []
    for debit, entry_date in [(5, "2026-01-10"), (7, "2026-03-10")]:
        books.post(make_entry("cash", debit, on=entry_date))
        refresh_stat_tables(books.source, named())
        balances.append((debit,))
        assert_same_rows(
            other_session.sql(f"SELECT balance FROM {schema}.daily_team_account"),
            balances,
        )
    empty_df = other_session.table(f"{schema}.team_last_balance")
    assert (empty_df.dtypes, empty_df.count()) == (
        named().read("team_last_balance").dtypes,
        0,
    )
    assert not other_session.catalog.tableExists(f"{schema}.metric_sums")


def test_partial_catalog_update_leaves_both_tables_readable(
    spark, named, schema, monkeypatch
):
    def get_row_counts():
        return [spark.table(f"{schema}.{name}").count() for name in "ab"]

    def fail_on_table_b(target, name):
        if name == "b":
            raise InterruptedError
        return original_present_rows(target, name)

    named().commit(replace=dict.fromkeys("ab", spark.range(1)))
    original_present_rows = catalog_names._present_rows
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog_names, "_present_rows", fail_on_table_b)
        named().commit(replace=dict.fromkeys("ab", spark.range(2)))
    assert get_row_counts() == [2, 1]
    named().commit()
    assert get_row_counts() == [2, 2]
