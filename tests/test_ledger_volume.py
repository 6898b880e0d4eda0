"""Test that ledger jobs avoid unnecessary shuffling and materialization."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import udf

from tallybook.jobs import ledger_tables
from tallybook.jobs.journal_archive import LOOKUP_TABLES, JournalArchive
from tallybook.jobs.stat_tables import refresh_stat_tables
from tallybook.operators import paging
from tallybook.operators.ledger import journal
from tallybook.session import session_settings, get_shared_dir, staging
from tallybook.sources.schemas import SCHEMAS
from tests.books import make_entry
from tests.support import assert_same_rows, day, make_df, explain_plan


def make_sale_record(id, shop, revision=0, weight=1):
    """Build a synthetic archive record for a sale of 10 by team 1."""
    entry = (id, id, 1, 106, "2026-01-10", 0, 10, "2026-01-15")
    return (*entry, "sales_revenue", 40, "credit", 1, shop, True, revision, weight)


def make_corrected_archive(spark, path):
    """Build an archive with two sales for shop 7, the second reassigned to shop 8."""
    archive = JournalArchive(spark, str(path / "archive"))
    records = [
        make_sale_record(1, 7),
        make_sale_record(2, 7),
        make_sale_record(2, 7, weight=-1),
        make_sale_record(2, 8, revision=1),
    ]
    archive.entries.extend(make_df(spark, journal.RECORD_SCHEMA, records))
    return archive


def entries(spark, *entry_keys):
    """Build synthetic entries for team 1 from (id, transaction id, account id) tuples."""
    rows = [(id, tx, 1, account, "2026-01-10", 1, 0) for id, tx, account in entry_keys]
    return make_df(spark, SCHEMAS["journal_entries"], rows)


def with_read_counter(rows):
    """Return an instrumented ``rows`` and an accumulator that counts each row evaluation."""
    reads = rows.sparkSession.sparkContext.accumulator(0)
    count_read = udf(lambda: reads.add(1) or True, "boolean").asNondeterministic()
    return rows.filter(count_read()), reads


def count_scanned_rows(rows):
    """Count the rows read from files to compute ``rows``, whose plan must have a single scan."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def copied(spark, monkeypatch):
    """Record the column names of every checkpointed DataFrame."""
    df_class, columns = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: columns.extend(df.columns) or checkpoint(df)
    )
    return columns


def test_postings_are_preaggregated_before_expanding_to_grains(spark, tmp_path):
    archive = make_corrected_archive(spark, tmp_path)
    preaggregate = ledger_tables.AggregationSpec(
        archive, grains=ledger_tables.TEAM_GRAINS
    ).singly
    assert preaggregate(archive.entries.read()).count() == len(
        ledger_tables.TEAM_GRAINS
    )
    stream = spark.readStream.schema(journal.RECORD_SCHEMA).parquet(str(tmp_path))
    assert "hashpartitioning(day" in explain_plan(preaggregate(stream))


def test_load_stages_totals_without_checkpointing_them(spark, books, target, copied):
    for amount in (3, 4):
        books.post(make_entry("cash", amount))
        refresh_stat_tables(books.source, target)
    assert_same_rows(
        target.read(ledger_tables.DAILY_TEAM_ACCOUNT).select("balance"), [(7,)]
    )
    assert "entry_count" not in copied
    assert not list(Path(get_shared_dir(spark)).glob("staging-*"))


def test_in_ranges_limits_comparisons_per_id(monkeypatch):
    class CountingId(int):
        tests = 0

        def __ge__(self, lower_bound):
            self.tests += 1
            return int(self) >= lower_bound

    ranges = [(i, i + 3) for i in range(2550, -20, -10)] + [(95, 400)]
    monkeypatch.setattr(paging.F, "expr", str.lower)
    condition = compile(
        paging.in_ranges("id", ranges).replace("l", ""), "ranges", "eval"
    )
    for number in range(-30, 2570):
        counting_id = CountingId(number)
        assert eval(condition, {"id": counting_id}) == any(
            a <= number <= b for a, b in ranges
        )
        assert counting_id.tests <= 40


def test_partitioned_staging_preserves_rows_and_session_config(spark):
    df = make_df(
        spark, "id INT, part STRING", [(1, "a"), (1, "a"), (None, "007"), (2, None)]
    )
    with staging(spark, by="part", parts=2) as stage:
        settings = spark.conf.getAll
        assert_same_rows(stage(df.coalesce(1)), df)
        assert_same_rows(stage(df.limit(0)), [])
        assert spark.conf.getAll == settings


def test_incremental_batch_is_computed_once(spark, books, tmp_path, either_join):
    books.landing.add(
        "ledger_transactions", [(1, "2026-01-15"), (2, "2026-01-15"), (3, None)]
    )
    archive = JournalArchive(spark, str(tmp_path / "archive"))
    archive.store(entries(spark, (5, 1, 100)), books.source)

    archived = (5, 1, 100)
    late = (4, 1, 100)
    duplicate = (6, 2, 100)
    invalid = [(7, None, 100), (8, 2, None), (9, 3, 100), (10, 99, 100), (11, 2, 999)]
    batch, reads = with_read_counter(
        entries(spark, archived, late, duplicate, duplicate, *invalid)
    )
    assert archive.store(batch, books.source) == 5
    assert archive.store(entries(spark), books.source) == 0
    assert_same_rows(
        archive.current().select("id"), [(4,), (5,), (6,), (6,), (8,), (11,)]
    )
    assert_same_rows(archive.waiting().select("id"), [(10,), (11,)])
    assert reads.value == 9


def test_incremental_batch_reads_transactions_once(spark, books, tmp_path):
    books.landing.add(
        "ledger_transactions", [(i, "2026-01-15") for i in range(-70, 3000)]
    )
    archive = JournalArchive(spark, str(tmp_path / "archive"))
    archive.store(
        entries(spark, (1, 1, 100), (2, 3000, 100), (3, 4000, 100)), books.source
    )
    books.landing.add("ledger_transactions", [(3000, "2026-01-15"), (64, "2026-01-16")])
    books.landing.add(
        "transaction_shops", [(64, 7), (64, 8), (65, 9), (3000, 5), (None, 6)]
    )

    tables = {name: books.source.table(name) for name in LOOKUP_TABLES}
    tables["ledger_transactions"], reads = with_read_counter(
        tables["ledger_transactions"]
    )
    batch = entries(spark, (4, -70, 100), (5, 64, 100), (6, None, 100), (7, 3001, 100))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        archive.store(batch, SimpleNamespace(table=tables.get))
    archived = archive.current().select("id", "shop_id")
    assert_same_rows(archived, [(1, None), (2, 5), (4, None), (5, 8)])
    assert_same_rows(archive.waiting().select("id"), [(3,), (7,)])
    assert reads.value == 3072
