"""Helpers for selecting columns by type and reshaping them, used by multi-column operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from wreckon.runtime import create_local_df
from wreckon.schema import ROW_ID


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, brackets and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, treating special characters literally."""
    return F.col(quoted(name))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def get_data_columns(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return all column names except ``row_id``, optionally filtered by data type."""
    return [
        field.name
        for field in df.schema
        if field.name != ROW_ID and isinstance(field.dataType, data_types or DataType)
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since operators expect all missing values to be null."""
    float_columns = get_data_columns(df, DoubleType, FloatType)
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], dtype: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``value`` cast to ``dtype``, dropping nulls."""
    cast_df = df.selectExpr(
        *id_columns,
        *[f"CAST({name} AS {dtype}) AS {name}" for name in map(quoted, columns)],
    )
    return cast_df.unpivot(list(id_columns), None, "column_name", "value").filter(
        F.col("value").isNotNull()
    )


def add_missing_column_stats(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with ``n`` = 0 and null statistics for each of ``columns`` missing from ``stats``."""
    all_columns = create_local_df(
        stats.sparkSession, zip(columns), "column_name string"
    )
    return all_columns.join(stats, "column_name", "left").fillna({"n": 0})


def aggregate_per_column(
    df: DataFrame, aggs_by_column: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute per-column aggregates in a single pass, returning one row per ``column_name``.

    ``aggs_by_column`` maps each column name to the same set of named aggregate expressions. Spark disables
    whole-stage codegen above 100 aggregate buffers; for more, group the output of ``unpivot_values`` instead.
    """
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[expr.alias(metric) for metric, expr in aggregates.items()],
        )
        for name, aggregates in aggs_by_column.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
