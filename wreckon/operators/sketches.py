"""Single-pass, fixed-memory sketches for when exact aggregates are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wreckon.functions.reports import place_label
from wreckon.operators.columns import get_data_columns, named, add_missing_column_stats
from wreckon.operators.quantiles import QUARTILES
from wreckon.operators.selections import (
    CUBE_DIMENSIONS,
    join_selections,
    filter_selectable,
)

NAME_COLUMNS = ("city", "street", "weather_condition")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%, in at most 16 KB per sketch.
_REGISTER_BITS = 14

_TASKS_PER_MERGE = 512


def _merge_group() -> Column:
    """Return a grouping key for merging per-task sketches in two stages, so no single task receives them all."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("_merge_group")


def _build_column_sketches(df: DataFrame, sketches: dict[str, Column]) -> DataFrame:
    """Build partial sketches to be merged, as rows of ``column_name``, ``sketch`` and its value count ``n``."""
    aggs = [
        F.struct(F.count(named(c)).alias("n"), sketch.alias("sketch")).alias(c)
        for c, sketch in sketches.items()
    ]
    unpivoted = (
        df.groupBy(_merge_group())
        .agg(*aggs)
        .unpivot("_merge_group", None, "column_name", "cell")
    )
    return unpivoted.select("column_name", "cell.*")


def approximate_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles of each numeric column with a rank error of at most ``rank_error * n``.

    A KLL sketch of size ``k`` has a relative rank error of about ``1 / k``, so the chosen ``k`` leaves a wide margin.
    """
    k = math.ceil(8 / rank_error)
    sketches = {
        c: F.kll_sketch_agg_double(named(c).cast("double"), k)
        for c in get_data_columns(df, NumericType)
    }
    merged = (
        _build_column_sketches(df, sketches)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", k).alias("sketch"))
    )
    quartiles = [
        F.when(
            F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        ).alias(name)
        for name, p in QUARTILES.items()
    ]
    return add_missing_column_stats(
        merged.select("column_name", "n", *quartiles), list(sketches)
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, support: float = 0.002
) -> DataFrame:
    """Return every value with a relative frequency of at least ``support`` in its column, and none below half that.

    A frequent-items sketch with ``k`` counters has a count error below ``3.5 / k`` of the total count.
    It is sized to keep that error under ``support / 4``, the margin on each side of the cutoff.
    """
    n_counters = F.lit(math.ceil(16 / support))
    top_k = F.lit(math.ceil(2 / support) + 1)
    sketches = {
        name: F.call_function("approx_top_k_accumulate", named(name), n_counters)
        for name in columns
    }
    merged = F.call_function("approx_top_k_combine", "sketch", n_counters)
    estimates = (
        _build_column_sketches(df, sketches)
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_estimate", merged, top_k).alias("leaders"),
            F.sum("n").alias("n_values"),
        )
    )
    items = estimates.select(
        "column_name",
        F.inline("leaders").alias("frequent_value", "approx_n"),
        "n_values",
    )
    return items.filter(
        F.col("frequent_value").isNotNull()
        & (F.col("approx_n") >= 0.75 * support * F.col("n_values"))
    )


def coverage_summaries(reports: DataFrame) -> DataFrame:
    """Compute report counts and mergeable HLL sketches of cities and places by year, state and severity."""

    def build_sketch(value: Column) -> Column:
        # Hash first because the sketch would skip empty strings, which count as a value here.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
        )

    partial_sketches = (
        filter_selectable(reports)
        .groupBy(*CUBE_DIMENSIONS, _merge_group())
        .agg(
            F.count("*").alias("n"),
            build_sketch(F.col("city")).alias("cities"),
            build_sketch(place_label()).alias("places"),
        )
    )
    return partial_sketches.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("n").alias("n"),
        F.hll_union_agg("cities").alias("cities"),
        F.hll_union_agg("places").alias("places"),
    )


def estimate_coverage(summaries: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute each selection's exact report count and approximate distinct cities and places from ``summaries``."""
    estimates = (
        join_selections(summaries, selections)
        .groupBy("filter_id")
        .agg(
            F.sum("n").alias("total_accidents"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("approx_cities"),
            F.hll_sketch_estimate(F.hll_union_agg("places")).alias("approx_places"),
        )
    )
    return selections.select("filter_id").join(estimates, "filter_id", "left").fillna(0)
