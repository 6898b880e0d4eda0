"""Human-readable CSV reports with line numbers and amounts formatted as rupiah."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number
from pyspark.sql.types import FractionalType

from tallybook.functions.money import format_rupiah


def format_money(df: DataFrame) -> DataFrame:
    """Format every decimal or floating-point column as a rupiah string."""
    money_columns = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns({name: format_rupiah(col(name)) for name in money_columns})


def build_team_report(daily_df: DataFrame, team_id: int) -> DataFrame:
    """Build one team's report from a daily table, numbering rows by day with nulls last."""
    day_window = Window.partitionBy("team_id").orderBy(asc_nulls_last("day"))
    line_no = row_number().over(day_window).cast("bigint").alias("line_no")
    report_df = (
        daily_df.filter(col("team_id") == team_id).select(line_no, "*").drop("team_id")
    )
    return format_money(report_df)


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV to a new directory, ordered by line number, and read it back."""
    report_df.orderBy("line_no").write.csv(path, header=True)
    return report_df.sparkSession.read.csv(
        path, schema=report_df.schema, header=True
    ).orderBy("line_no")
