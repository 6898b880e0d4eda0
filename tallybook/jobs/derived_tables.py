"""Publish user-defined tables, written as SQL over source tables and other derived tables."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter
from pathlib import Path
from string import Formatter
from typing import Any

from tallybook.session import materialize
from tallybook.sinks.tables import TableSet
from tallybook.sources.folder import Source
from tallybook.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class TableDefinition:
    """A named Spark SQL query. ``{name}`` references a source table or another definition.

    Literal braces must be escaped by doubling. A ``temporary`` definition can be referenced by
    others but isn't published.
    """

    name: str
    sql: str
    temporary: bool = False

    def inputs(self) -> set[str]:
        """Return the names of the tables that the query references."""
        return {name for _, name, _, _ in Formatter().parse(self.sql) if name}


def read_definitions(folder: Path) -> list[TableDefinition]:
    """Load one definition per ``NAME.sql`` file in ``folder``; ``NAME.temp.sql`` is temporary."""
    files = sorted(folder.glob("*.sql"))
    if not files:
        raise FileNotFoundError(f"no .sql files in {folder}")
    return [
        TableDefinition(
            file.name.partition(".")[0], file.read_text(), ".temp" in file.suffixes
        )
        for file in files
    ]


def publish_definitions(
    source: Source,
    target: TableSet,
    definitions: Sequence[TableDefinition],
    parameters: Mapping[str, Any] | None = None,
) -> dict[str, int]:
    """Build ``definitions`` in dependency order, publish them in one commit, and return row counts.

    Args:
        parameters: values for the ``:name`` parameter markers in the queries.
    """
    by_name = {definition.name: definition for definition in definitions}
    if len(by_name) < len(definitions) or by_name.keys() & SCHEMAS.keys():
        raise ValueError(
            "each definition needs a name that no other definition or source has"
        )
    dependencies = {name: definition.inputs() for name, definition in by_name.items()}
    ref_counts = Counter(name for names in dependencies.values() for name in names)
    if unknown := ref_counts.keys() - by_name.keys() - SCHEMAS.keys():
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    topological_order = TopologicalSorter(dependencies).static_order()
    build_order = [by_name[name] for name in topological_order if name in by_name]

    source_names = sorted(ref_counts.keys() & SCHEMAS.keys())
    tables = dict(zip(source_names, source.snapshot(*source_names), strict=True))
    for definition in build_order:
        input_dfs = {name: tables[name] for name in dependencies[definition.name]}
        df = target.spark.sql(definition.sql, args=dict(parameters or {}), **input_dfs)
        use_count = ref_counts[definition.name] + (not definition.temporary)
        tables[definition.name] = materialize(df) if use_count > 1 else df
    return target.commit(
        replace={d.name: tables[d.name] for d in build_order if not d.temporary}
    )
