"""Export team metrics from the counter store to tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.functions import metric_keys
from tallybook.functions.metric_keys import MetricFamily
from tallybook.jobs.merging import filter_new_or_changed
from tallybook.jobs.quarantine import quarantine
from tallybook.operators.ledger.cells import cells_to_rows, malformed_cells
from tallybook.sinks.partitions import partition_by_days, partition_by_hash
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import Source

EXPORTED_FAMILIES = (
    metric_keys.TEAM_ACCOUNT,
    metric_keys.DAY_TEAM_ACCOUNT,
    metric_keys.DAY_TEAM_TO_TEAM,
)


def get_export_table(family: MetricFamily) -> KeyedTable:
    """Return the export table definition for a metric family."""
    measures_ddl = ", ".join(f"{name} DECIMAL(18,2)" for name in family.measures)
    schema = f"metric_key STRING, id BIGINT, {family.schema()}, {measures_ddl}"
    name = f"exported_{family.name}"
    if "day" in family.dimensions:
        return KeyedTable(name, ("day", "metric_key"), schema, partition_by_days())
    return KeyedTable(name, ("metric_key",), schema, partition_by_hash("metric_key"))


def get_changed_metrics(
    cell_writes_df: DataFrame, run_time: datetime
) -> dict[KeyedTable, DataFrame]:
    """Return, by table, the metrics with a cell updated since one year before ``run_time``."""
    day = 28 if (run_time.month, run_time.day) == (2, 29) else run_time.day
    cutoff = run_time.replace(year=run_time.year - 1, day=day)
    return {
        get_export_table(family): cells_to_rows(cell_writes_df, family)
        .filter(col("updated_at") >= cutoff)
        .withColumn("id", metric_keys.metric_id("metric_key"))
        .drop("updated_at")
        for family in EXPORTED_FAMILIES
    }


def export_metrics(
    source: Source, target: TableSet, run_time: datetime
) -> dict[str, int]:
    """Upsert `get_changed_metrics` rows, quarantine malformed keys and return changed row counts."""
    (cell_writes_df,) = source.snapshot("metric_cells")
    quarantine(
        target,
        "malformed_cells",
        malformed_cells(cell_writes_df, EXPORTED_FAMILIES).distinct(),
    )
    upserts = {
        table: filter_new_or_changed(target, table, df)
        for table, df in get_changed_metrics(cell_writes_df, run_time).items()
    }
    return target.commit(upsert=upserts)
