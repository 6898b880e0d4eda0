"""Register published tables under stable names that any session on the same catalog can query.

Each name is a view over the table's current directories. Views are used because sessions cache a
table's file listing and would keep reading stale files, whereas a view is resolved on every query.
Updating a view is a single catalog operation, so the name is never missing.
"""

from pyspark.sql.types import StructField

from tallybook.sinks.tables import TableSet


class CatalogPublisher:
    """A `TableSet` ``after_commit`` hook that points ``<schema>.<table>`` at the latest data.

    Views are updated one at a time after all data is written. If the job stops partway through,
    the remaining views show the previous version until its next commit. Internal state tables are
    not registered.
    """

    def __init__(self) -> None:
        self._pointing_at: dict[str, str] = {}

    def __call__(self, target: TableSet) -> None:
        spark = target.spark
        schema = _quote_identifier(target.schema)
        if not self._pointing_at:
            location = (
                (target.folder / "_catalog").replace("\\", "\\\\").replace("'", "\\'")
            )
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
        for name in target.own_names():
            view = f"{schema}.{_quote_identifier(name)}"
            query = _present_rows(target, name)
            if target.is_internal(name) or self._pointing_at.get(view) == query:
                continue
            ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
            spark.sql(f"{ddl_command} VIEW {view} AS {query}")
            self._pointing_at[view] = query


def _present_rows(target: TableSet, name: str) -> str:
    columns = target.columns(name)
    if pattern := target.path_pattern(name):
        return f"SELECT {', '.join(map(_quote_identifier, columns.names))} FROM parquet.{_quote_identifier(pattern)}"
    return f"SELECT {', '.join(map(_typed_null_sql, columns))} WHERE false"


def _typed_null_sql(column: StructField) -> str:
    return f"CAST(NULL AS {column.dataType.simpleString()}) AS {_quote_identifier(column.name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
