"""Helpers for comparing Spark results with DuckDB SQL results over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "accidents",
    "accident_files",
    "accident_feed",
    "dashboard_filters",
    "model_trees",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views.

    The tables are read through Arrow because DuckDB's native reader relies on Parquet statistics,
    which exclude NaN, and so evaluates ``isnan`` to false for NaN values.
    """
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
