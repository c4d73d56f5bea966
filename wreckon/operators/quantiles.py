"""Exact order statistics and quantiles for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task. This module uses
histograms instead: the first pass counts values in ordered buckets and finds the bucket containing
each target rank. Later passes subdivide only those buckets until each rank resolves to one value.
Measurements and coordinates take one or two passes, and arbitrary doubles rarely more than three.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.operators.skew import broadcast_if_small
from wreckon.runtime import materialize_small

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_LEADING_BITS = 10
_SUBDIVISIONS = 1 << 18
_OVERFLOW_THRESHOLD = 1e290
_SEARCH_KEYS = ("_coarse", "n", "rank")

RankFunction = Callable[[Column], Column]


def coarse_bucket(value: Column) -> Column:
    """Round a value to its leading bits (Veltkamp splitting), giving ordered buckets at any scale."""
    clamped = F.greatest(
        F.least(value.cast("double"), F.lit(_OVERFLOW_THRESHOLD)),
        F.lit(-_OVERFLOW_THRESHOLD),
    )
    scaled = clamped * float(2 ** (53 - _LEADING_BITS) + 1)
    return scaled - (scaled - clamped)


def _count_buckets(values: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Compute each bucket's size, min and max, and the number of values in its group's preceding buckets."""
    buckets = values.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.count("*").alias("_size"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bucket"))
    return buckets.withColumn("_before", cumulative_count - F.col("_size"))


def _in_bucket(position: Column) -> Column:
    return (position >= F.col("_before")) & (
        position < F.col("_before") + F.col("_size")
    )


def _narrow_search(
    buckets: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame:
    """Narrow each search to the bucket containing ``position``, setting ``value`` if its bounds determine it."""
    offset = position - F.col("_before")
    low = F.col("_low")
    high = F.col("_high")
    value = F.when((offset == 0) | (low == high), low).when(
        offset == F.col("_size") - 1, high
    )
    target_buckets = buckets.filter(_in_bucket(position))
    return materialize_small(
        target_buckets.select(
            *keys, offset.alias("_offset"), low, high, value.alias("value")
        )
    )


def locate_ranks(
    values: DataFrame, keys: Sequence[str], rank_fn: RankFunction
) -> DataFrame:
    """Find each rank's ``_coarse`` bucket and its ``_offset`` in it (the first pass of ``order_statistics``)."""
    value = F.col("value")
    ranks_in_bucket = F.filter(F.array_distinct(rank_fn(F.col("n"))), _in_bucket)
    buckets = (
        _count_buckets(values.filter(value.isNotNull()), keys, coarse_bucket(value))
        .withColumn("n", F.sum("_size").over(Window.partitionBy(*keys)))
        .withColumn("rank", F.explode(ranks_in_bucket))
        .withColumnRenamed("_bucket", "_coarse")
    )
    return _narrow_search(buckets, [*keys, *_SEARCH_KEYS], F.col("rank"))


def order_statistics(
    values: DataFrame, keys: Sequence[str], rank_fn: RankFunction
) -> DataFrame:
    """Return the values at the given ranks of each group's sorted, non-null ``value`` column.

    ``rank_fn`` maps a group's size to an array of zero-based ranks and may reference the key
    columns. The result contains the keys, the group size ``n``, ``rank`` and ``value``.
    """
    value = F.col("value")
    search_keys = [*keys, *_SEARCH_KEYS]
    passes = [locate_ranks(values, keys, rank_fn)]
    bucketed = values.select(*keys, value).withColumn("_coarse", coarse_bucket(value))
    normalized_value = (value - F.col("_low")) / (F.col("_high") - F.col("_low"))
    while not (unresolved := passes[-1].filter(value.isNull()).drop("value")).isEmpty():
        candidates = bucketed.join(broadcast_if_small(unresolved), [*keys, "_coarse"])
        candidates = candidates.filter(value.between(F.col("_low"), F.col("_high")))
        buckets = _count_buckets(
            candidates,
            [*search_keys, "_offset"],
            F.floor(normalized_value * _SUBDIVISIONS),
        )
        passes.append(_narrow_search(buckets, search_keys, F.col("_offset")))
    resolved = reduce(DataFrame.unionByName, passes).filter(value.isNotNull())
    return resolved.select(*keys, "n", "rank", "value")


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact quantiles of ``value``, one column per quantile, for each group with non-null values.

    Quantile ``p`` lies at position ``p * (n - 1)`` of the sorted values, interpolated linearly.
    """

    def get_adjacent_ranks(n: Column) -> Column:
        return F.array(
            *[
                round_fn(p * (n - 1))
                for p in quantiles.values()
                for round_fn in (F.floor, F.ceil)
            ]
        )

    def interpolate(p: float) -> Column:
        position = p * (F.col("n") - 1)
        lower = F.max(F.when(F.col("rank") == F.floor(position), F.col("value")))
        upper = F.max(F.when(F.col("rank") == F.ceil(position), F.col("value")))
        weight = position - F.floor(position)
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    grouped = order_statistics(values, keys, get_adjacent_ranks).groupBy(*keys, "n")
    return grouped.agg(
        *[interpolate(p).alias(name) for name, p in quantiles.items()]
    ).drop("n")
