"""Mirror published tables to a database over JDBC for use by dashboards."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, md5, struct, to_json
from pyspark.sql.types import AtomicType

from tallybook.operators.keyed import DELETED_COLUMN
from tallybook.session import materialize_with_metrics
from tallybook.sinks.tables import TableSet, validate_target_schema
from tallybook.sources.database import Database, quoted

MAX_STAGING_ATTEMPTS = 3
# Tracks the last mirrored revision of each published table.
REVISIONS_TABLE = "mirrored_revisions"
# Surrogate primary key for keyed tables without an id: a hash of the key, which may be null.
ROW_KEY = "row_key"

_KEY_COLUMN_TYPES = {ROW_KEY: "VARCHAR(32)", "mirrored_table": "VARCHAR(128)"}


class DatabaseTarget:
    """A JDBC sink that writes to one database schema.

    Tables and their primary keys are created when first mirrored and are never dropped. If a table
    gains a column, mirroring fails until that column is also added in the database.
    """

    def __init__(self, database: Database, schema: str, connections: int = 8):
        self._database = database
        self._schema = validate_target_schema(schema)
        self._connections = connections

    def mirror(self, table_set: TableSet, names: Sequence[str] | None = None) -> None:
        """Sync the named tables to the database, by default all non-internal flat-schema tables.

        Only changes since the last sync are sent. They are loaded into staging tables in parallel
        and then applied in a single transaction, so readers never see a partial update.
        """
        revisions_table = quoted(self._schema, REVISIONS_TABLE)
        empty_revisions_df = table_set.spark.range(0).selectExpr(
            "'' AS mirrored_table", "id AS revision"
        )
        self._append(empty_revisions_df, revisions_table)
        if names is None:
            output_names = (
                name for name in table_set.names() if not table_set.is_internal(name)
            )
            names = [
                name for name in output_names if _has_flat_schema(table_set.read(name))
            ]
        statements = []
        with ExitStack() as exit_stack:
            for name in names:
                from_clause = f"FROM {revisions_table} WHERE {quoted('mirrored_table')} = '{name}'"
                db_revision = int(
                    self._run(f"SELECT {quoted('revision')} {from_clause}") or 0
                )
                if db_revision != table_set.revision(name):
                    statements += [
                        *self._prepare(table_set, name, db_revision, exit_stack),
                        f"DELETE {from_clause}",
                        f"INSERT INTO {revisions_table} VALUES ('{name}', {table_set.revision(name)})",
                    ]
            with self._database.transaction() as execute:
                for statement in statements:
                    execute(statement)

    def _prepare(
        self, table_set: TableSet, name: str, db_revision: int, exit_stack: ExitStack
    ) -> list[str]:
        """Stage one table's changes or full snapshot, and return the SQL statements to apply it."""
        changes_df = (
            table_set.changes_since(name, db_revision)
            if db_revision < table_set.revision(name)
            else None
        )
        snapshot_df = table_set.read(name).withColumn(DELETED_COLUMN, lit(False))
        df = snapshot_df if changes_df is None else changes_df
        keys = table_set.keys(name)
        has_id = table_set.has_id(name)
        if keys and not has_id:
            df = df.withColumn(ROW_KEY, md5(to_json(struct(*keys))))
        table = quoted(self._schema, name)
        target_df = df.drop(DELETED_COLUMN)
        self._append(target_df.limit(0), table)
        staging_table = exit_stack.enter_context(self._staged(df))

        primary_key = quoted("id" if has_id else ROW_KEY)
        columns = ", ".join(map(quoted, target_df.columns))
        delete_filter = (
            ""
            if changes_df is None
            else f"WHERE {primary_key} IN (SELECT {primary_key} FROM {staging_table})"
        )
        select_sql = (
            f"SELECT {columns} FROM {staging_table} WHERE NOT {quoted(DELETED_COLUMN)}"
        )
        statements = [
            f"DELETE FROM {table} {delete_filter}",
            f"INSERT INTO {table} ({columns}) {select_sql}",
        ]
        if keys and not db_revision:
            statements.append(
                f"ALTER TABLE {table} ALTER COLUMN {primary_key} SET NOT NULL"
            )
            statements.append(f"ALTER TABLE {table} ADD PRIMARY KEY ({primary_key})")
        return statements

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table, yield its name, and drop the table on exit.

        The row count is verified because a task retried after committing inserts duplicates.
        """
        df, metrics = materialize_with_metrics(df, count=count("*"))
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = quoted(self._schema, f"stage_{uuid.uuid4().hex}")
            self._append(df.limit(0), staging_table)
            try:
                self._append(df.coalesce(self._connections), staging_table)
                if (
                    int(self._run(f"SELECT count(*) FROM {staging_table}"))
                    == metrics["count"]
                ):
                    yield staging_table
                    return
            finally:
                self._run(f"DROP TABLE {staging_table}")
        raise RuntimeError(f"could not stage exactly {metrics['count']} rows")

    def _append(self, df: DataFrame, table: str) -> None:
        column_types = [
            f"{name} {sql_type}"
            for name, sql_type in _KEY_COLUMN_TYPES.items()
            if name in df.columns
        ]
        options = dict(self._database.properties)
        if column_types:
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.jdbc(self._database.url, table, "append", options)

    def _run(self, sql: str) -> str | None:
        with self._database.transaction() as execute:
            return execute(sql)


def _has_flat_schema(df: DataFrame) -> bool:
    return all(isinstance(field.dataType, AtomicType) for field in df.schema)
