"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once and add each of its fields as a column."""
    temp_column = get_unique_column_name(df, "result")
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
