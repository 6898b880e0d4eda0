"""Tests that user-defined SQL tables are built in dependency order and published together."""

from graphlib import CycleError

import pytest

from tallybook.jobs.derived_tables import (
    TableDefinition,
    publish_definitions,
    read_definitions,
)
from tests.support import assert_same_rows

BASE = TableDefinition(
    "base", "SELECT id FROM {accounts} WHERE id > :least", temporary=True
)
DOUBLED = TableDefinition("doubled", "SELECT 2 * id AS id FROM {base}")
BOTH = TableDefinition(
    "both", "SELECT id FROM {base} UNION ALL SELECT id FROM {doubled}"
)


@pytest.mark.parametrize("definitions", [(BASE, DOUBLED, BOTH), (BOTH, DOUBLED, BASE)])
def test_publish_is_order_independent_and_overwrites_existing_tables(
    landing, target, definitions
):
    landing.add("accounts", [(i, 1, "cash", 10, "debit") for i in (1, 2, 3)])
    publish_definitions(landing.source, target, definitions, {"least": 0})
    row_counts = publish_definitions(landing.source, target, definitions, {"least": 2})
    assert (row_counts, target.names()) == (
        {"doubled": 1, "both": 2},
        ["both", "doubled"],
    )
    assert_same_rows(target.read("both"), [(3,), (6,)])


@pytest.mark.parametrize(
    ("definitions", "error", "message"),
    [
        ([DOUBLED], ValueError, "unknown tables: base"),
        ([BASE, BASE], ValueError, "needs a name"),
        ([TableDefinition("accounts", "SELECT 1")], ValueError, "needs a name"),
        (
            [TableDefinition("base", "SELECT * FROM {doubled}"), DOUBLED],
            CycleError,
            "cycle",
        ),
    ],
)
def test_invalid_definitions_publish_nothing(
    landing, target, definitions, error, message
):
    with pytest.raises(error, match=message):
        publish_definitions(landing.source, target, definitions)
    assert target.names() == []


def test_reads_definitions_from_sql_files(tmp_path):
    (tmp_path / "base.temp.sql").write_text(BASE.sql)
    (tmp_path / "doubled.sql").write_text(DOUBLED.sql)
    assert read_definitions(tmp_path) == [BASE, DOUBLED]
