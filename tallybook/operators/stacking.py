"""Unions of DataFrames with different schemas."""

from pyspark.sql import DataFrame


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union yields the rows of a full outer join. Unlike the join, it partially
    aggregates a hot key's rows before the shuffle.
    """
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
