"""Helpers that build small source tables and compare results."""

import io
import math
import os
import random
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any, Literal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallybook.sinks.manifests import ManifestLog
from tallybook.sinks.tables import TableSet
from tallybook.sources.folder import FolderSource
from tallybook.sources.schemas import SCHEMAS

# Disable automatic broadcast joins and runtime Bloom filters to simulate large tables.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def day(text: str) -> date:
    """Parse an ISO 8601 date."""
    return date.fromisoformat(text)


def make_change_event(
    lsn, mod_type, data, old_data=None, table="orders", schema="public"
) -> tuple:
    """Build a ``change_events`` row."""
    return (
        lsn,
        {"table": table, "schema": schema, "database": ""},
        mod_type,
        data,
        old_data,
        lsn,
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table. Temporal columns accept ISO strings, and decimal columns any number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert(value: Any, data_type: pa.DataType) -> Any:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return day(value) if pa.types.is_date(data_type) else at(value)
        return value

    records = [
        {
            field.name: convert(value, field.type)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build a DataFrame from tuples, converting values with `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


class Landing:
    """A source directory whose tables start empty and are populated by appending Parquet files."""

    def __init__(self, spark: SparkSession, path: Path):
        self.path = str(path)
        self.source = FolderSource(spark, self.path)
        self._files = 0
        for table_name in SCHEMAS:
            (path / f"{table_name}.parquet").mkdir(parents=True)

    def add(self, table_name: str, rows: pa.Table | Iterable[Sequence[Any]]) -> None:
        """Append a Parquet file to a table. Streams read files in the order they were added."""
        self._files += 1
        table_dir = Path(self.path, f"{table_name}.parquet")
        table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(SCHEMAS[table_name], rows)
        )
        pq.write_table(table, table_dir / "_landing")
        os.utime(table_dir / "_landing", (1_800_000_000 + self._files,) * 2)
        (table_dir / "_landing").rename(table_dir / f"part-{self._files:04d}.parquet")

    def copy(self, data_dir: Path, *table_names: str) -> None:
        """Copy entire sample tables into the landing zone."""
        for table_name in table_names:
            self.add(table_name, sample(data_dir, table_name))


def sample(data_dir: Path | str, table_name: str) -> pa.Table:
    """Read a table from the sample dataset."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def pieces(table: pa.Table, num_chunks: int, shuffled: bool = False) -> list[pa.Table]:
    """Split ``table`` into roughly equal chunks, optionally shuffling the rows first."""
    if shuffled:
        table = table.take(
            random.Random(num_chunks).sample(range(table.num_rows), table.num_rows)
        )
    chunk_size = math.ceil(table.num_rows / num_chunks)
    return [table.slice(i * chunk_size, chunk_size) for i in range(num_chunks)]


@contextmanager
def crash_at_commit(when: Literal["before", "after"]) -> Iterator[None]:
    """Inject a crash just before or after a batch's manifest commit and expect the stream to fail."""
    original_append = ManifestLog.append

    def failing_append(*args: Any) -> None:
        if when == "after":
            original_append(*args)
        raise InterruptedError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ManifestLog, "append", failing_append)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


@contextmanager
def running(
    *streams: StreamingQuery,
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that polls until a condition holds, and stop ``streams`` on exit."""

    def wait_until(condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and all(
                stream.isActive for stream in streams
            )
            time.sleep(0.2)

    try:
        yield wait_until
    finally:
        for stream in streams:
            stream.stop()


def reopened(target: TableSet) -> TableSet:
    """Return a new handle to the same tables, simulating a job restart."""
    warehouse, _, schema = target.folder.path.rpartition("/")
    return TableSet(target.spark, warehouse, schema, target.job)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name, schema in SCHEMAS.items():
            path = Path(data_dir, f"{table_name}.parquet")
            files = (
                sorted(map(str, path.glob("*.parquet")))
                if path.is_dir()
                else [str(path)]
            )
            if files:
                connection.read_parquet(files).create_view(table_name)
            else:
                connection.register(table_name, make_arrow_table(schema, []))
        return connection.sql(sql).to_arrow_table()


def explain_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def tuples(rows: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to tuples, preserving row order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that two results have the same rows and duplicate counts, ignoring order."""

    def normalize(value: Any) -> Any:
        return f"{value:.9g}" if isinstance(value, float) else value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row)) for row in tuples(rows))
        for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} unexpected, such as {list(extra)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: Path | str, sql: str
) -> None:
    """Assert that a result has the same columns, types and rows as a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
