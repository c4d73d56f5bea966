"""Ranks, row numbers and running totals that avoid moving a whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.runtime import materialize

SortOrder = Sequence[Column | str]


def get_top_n_per_group(
    df: DataFrame,
    order_by: SortOrder,
    limit: int,
    rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a constant limit on a row number both before and after the shuffle, so each
    task shuffles at most ``limit`` rows even for a very large group.
    """
    if not within:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``."""
    newest_first = [F.desc(name) for name in version_columns]
    return get_top_n_per_group(df, newest_first, 1, "_age", keys).drop("_age")


def with_running_total(
    df: DataFrame,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the group's preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned, and each partition is summed independently and offset by the totals of the
    preceding ones. The partitioned data is materialized first because Spark samples range boundaries randomly.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_keys = [*within, "_range"]
    partition_offset = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_size")
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        F.sum(value).alias("_size")
    )
    offsets = partition_totals.select(*partition_keys, partition_offset.alias("_shift"))
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_total = F.col("_shift") + F.sum(value).over(window) - value
    return (
        partitioned.join(offsets, partition_keys)
        .withColumn(output_col, preceding_total)
        .drop("_range", "_shift")
    )


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    start: int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from ``start``, sorted by ``order_by``. Scales to groups of any size."""
    numbered = with_running_total(df, order_by, F.lit(1), output_col, within)
    return numbered.withColumn(output_col, F.col(output_col) + start)
