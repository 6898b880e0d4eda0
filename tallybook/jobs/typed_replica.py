"""A typed replica of every table in the replication log, using the schemas recorded in the log.

The replica's cells remain the source of truth: each holds the raw text and the LSN that wrote it. A
typed table presents those cells under the table's latest schema. A batch rewrites the rows it
affects, and a schema change rebuilds the table from its cells. The result is therefore independent
of batch boundaries, and widening a column recovers values that previously failed to parse.
"""

import re
import zlib
from dataclasses import astuple, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    try_sum,
    when,
)

from tallybook.functions.names import column_names
from tallybook.functions.source_text import SPARK_TYPES_BY_OID, parse_text
from tallybook.operators.changes import wal_views
from tallybook.operators.joins import upsert_rows
from tallybook.operators.keyed import (
    DELETED_COLUMN,
    as_upserts,
    diff_snapshots,
    latest_per_key,
)
from tallybook.operators.stacking import union_by_name
from tallybook.session import materialize, materialize_with_metrics
from tallybook.sinks.partitions import partition_by_hash, partition_by_id_range
from tallybook.sinks.pieces import PART_COLUMN
from tallybook.sinks.tables import KeyedTable, TableSet

# Key column of a typed table. It holds the row's ``id`` as raw text from the source.
ROW_ID = "_row_id"

_TABLE_KEY = ("schema_name", "table_name")
_PROFILE_SCHEMA = """schema_name STRING, table_name STRING, column_name STRING, column_type STRING,
    row_count BIGINT, value_count BIGINT, number_sum DECIMAL(38,9), latest_time TIMESTAMP"""
_SNAKE_CASE_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")

REPLICA_CELLS = KeyedTable(
    "replica_cells",
    (*wal_views.ROW_KEY, "column_name"),
    """row_id STRING, schema_name STRING, table_name STRING, column_name STRING, cell_text STRING,
       lsn BIGINT""",
    partition_by_id_range("row_id"),
)
LAYOUTS = KeyedTable(
    "replica_layouts",
    _TABLE_KEY,
    """schema_name STRING, table_name STRING, column_names ARRAY<STRING>,
       column_types ARRAY<STRING>, stored_as STRING""",
    partition_by_hash("table_name", partitions=1),
)
TYPE_MISMATCHES = KeyedTable(
    "replica_misfits",
    (*REPLICA_CELLS.keys, "lsn"),
    f"{REPLICA_CELLS.schema}, column_type STRING",
    partition_by_id_range("row_id"),
)

TableFrames = dict[KeyedTable, DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """A source table's name, column names and Spark column types."""

    schema_name: str
    table_name: str
    column_names: tuple[str, ...]
    column_types: tuple[str, ...]

    @classmethod
    def defined_by(cls, definition: Row) -> Self:
        """Build a layout from a relation message."""
        types = tuple(
            SPARK_TYPES_BY_OID.get(type_id, "string") for type_id in definition.type_ids
        )
        names = tuple(definition.column_names)
        return cls(definition.schema_name, definition.table_name, names, types)

    @property
    def source(self) -> tuple[str, str]:
        """The schema name and table name in the source database."""
        return self.schema_name, self.table_name

    @property
    def stored_columns(self) -> list[str]:
        """The column names used in `table`."""
        return column_names(
            self.column_names, taken=(ROW_ID, DELETED_COLUMN, PART_COLUMN)
        )

    @property
    def table(self) -> KeyedTable:
        """The typed table, ``<schema>__<table>``.

        Names that aren't snake_case are sanitized and get a checksum suffix.
        """
        name = "__".join(self.source)
        if not all(map(_SNAKE_CASE_PATTERN.fullmatch, self.source)):
            checksum = zlib.crc32("\0".join(self.source).encode())
            name = f"t__{re.sub(r'[^A-Za-z0-9]', '_', name)}_{checksum:08x}"
        fields = zip(self.stored_columns, self.column_types, strict=True)
        schema = ", ".join(
            [f"{ROW_ID} STRING", *(f"`{name}` {dtype}" for name, dtype in fields)]
        )
        return KeyedTable(name, (ROW_ID,), schema, partition_by_id_range(ROW_ID))

    def own(self, cells: DataFrame) -> DataFrame:
        """Filter ``cells`` to those that belong to this table."""
        schema_name, table_name = map(col, _TABLE_KEY)
        return cells.filter(
            (schema_name == self.schema_name) & (table_name == self.table_name)
        )

    def rows(self, cells: DataFrame) -> DataFrame:
        """Pivot ``cells`` into typed rows, marking rows without column cells as deleted.

        The input may cover a subset of the table's rows, but must include all cells of each.
        """
        map_entry = when(isnotnull("column_name"), struct("column_name", "cell_text"))
        text_by_column = map_from_entries(collect_list(map_entry)).alias("texts")
        fields = zip(
            self.column_names, self.column_types, self.stored_columns, strict=True
        )
        return (
            cells.groupBy(col("row_id").alias(ROW_ID))
            .agg(text_by_column)
            .select(
                ROW_ID,
                *(
                    parse_text(col("texts")[name], dtype).alias(stored_name)
                    for name, dtype, stored_name in fields
                ),
                (size("texts") == 0).alias(DELETED_COLUMN),
            )
        )

    def misfits(self, cells: DataFrame) -> DataFrame:
        """Return the cells whose text can't be parsed as their ``column_type``."""
        expected_type = when(isnull("cell_text"), None)
        for name, dtype in zip(self.column_names, self.column_types, strict=True):
            parse_failed = parse_text(col("cell_text"), dtype).isNull()
            expected_type = expected_type.when(
                (col("column_name") == name) & parse_failed, dtype
            )
        return cells.withColumn("column_type", expected_type).dropna()


def read_table_layouts(target: TableSet) -> list[TableLayout]:
    """Read the layouts of the typed tables in ``target``."""
    rows = target.read(LAYOUTS).collect() if target.has_rows(LAYOUTS) else []
    return [
        TableLayout(*row[:2], tuple(row.column_names), tuple(row.column_types))
        for row in rows
    ]


def merge_cells(
    target: TableSet, committed_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and merged `REPLICA_CELLS` of the rows affected by decoded changes."""
    writes = wal_views.to_cell_writes(committed_changes)
    if not target.has_rows(REPLICA_CELLS):
        return target.read(REPLICA_CELLS), wal_views.compact_cell_writes(writes)
    writes = materialize(writes)
    stored_cells = target.matching(REPLICA_CELLS, writes.select(*wal_views.ROW_KEY))
    return stored_cells, wal_views.compact_cell_writes(stored_cells.unionByName(writes))


def build_cell_upserts(stored_cells: DataFrame, merged_cells: DataFrame) -> TableFrames:
    """Build the `REPLICA_CELLS` upserts from the result of `merge_cells`."""
    return {
        REPLICA_CELLS: as_upserts(
            diff_snapshots(stored_cells, merged_cells, REPLICA_CELLS.keys)
        )
    }


def merge_typed_tables(
    target: TableSet, committed_changes: DataFrame, definitions: DataFrame
) -> tuple[TableFrames, TableFrames]:
    """Return the table replacements and upserts for a batch of changes and relation definitions."""
    old_layouts = {layout.source: layout for layout in read_table_layouts(target)}
    latest_definitions = latest_per_key(
        definitions.select("lsn", "definition.*"), _TABLE_KEY, "lsn"
    )
    layouts = old_layouts | {
        layout.source: layout
        for layout in map(TableLayout.defined_by, latest_definitions.collect())
    }
    changed_layouts = [
        layout
        for source, layout in layouts.items()
        if layout != old_layouts.get(source)
    ]

    stored_cells, merged_cells = merge_cells(target, committed_changes)
    affected_cells, metrics = materialize_with_metrics(
        merged_cells, tables=collect_set(struct(*_TABLE_KEY))
    )
    replacements = {}
    upserts = build_cell_upserts(stored_cells, affected_cells)
    mismatches = []
    for layout in {
        *changed_layouts,
        *(layouts[tuple(source)] for source in metrics["tables"]),
    }:
        cells = layout.own(affected_cells)
        if layout in changed_layouts and layout.source in old_layouts:
            cells = upsert_rows(
                layout.own(target.read(REPLICA_CELLS)), cells, wal_views.ROW_KEY
            )
        (replacements if layout in changed_layouts else upserts)[layout.table] = (
            layout.rows(cells)
        )
        mismatches.append(layout.misfits(cells))
    if mismatches:
        upserts[TYPE_MISMATCHES] = union_by_name(*mismatches)
    if changed_layouts:
        layout_rows = [
            (*astuple(layout), layout.table.name) for layout in changed_layouts
        ]
        upserts[LAYOUTS] = target.spark.createDataFrame(layout_rows, LAYOUTS.schema)
    return replacements, upserts


def profile_columns(target: TableSet) -> DataFrame:
    """Profile each stored column (type, counts, sum, max timestamp) to reconcile with the source."""
    profiles = [target.spark.createDataFrame([], _PROFILE_SCHEMA)]
    for layout in read_table_layouts(target):
        df = target.read(layout.table.name)
        name_pairs = zip(layout.column_names, layout.stored_columns, strict=True)
        if column_profiles := [
            _build_column_profile(name, stored_name, dict(df.dtypes)[stored_name])
            for name, stored_name in name_pairs
        ]:
            aggregated = df.agg(array(*column_profiles).alias("columns"))
            profiles.append(
                aggregated.select(*map(lit, layout.source), inline("columns"))
            )
    return reduce(DataFrame.union, profiles)


def _build_column_profile(name: str, stored_name: str, dtype: str) -> Column:
    value = col(f"`{stored_name}`")
    null_value = lit(None)
    numeric_value = (
        value if dtype in ("boolean", "int", "bigint", "decimal(38,9)") else null_value
    )
    stats = (
        lit(name),
        lit(dtype),
        count("*"),
        count(value),
        try_sum(numeric_value.cast("decimal(38,9)")),
        F.max(value if dtype == "timestamp" else null_value.cast("timestamp")),
    )
    return struct(*(stat.alias(f"figure_{i}") for i, stat in enumerate(stats)))
