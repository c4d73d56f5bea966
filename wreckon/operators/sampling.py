"""First-N subsets and deterministic samples of an exact size.

Both find a cutoff by counting and then filter on it. Sorting with a limit would instead send N
rows from every partition to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.operators.quantiles import (
    RankFunction,
    coarse_bucket,
    locate_ranks,
    order_statistics,
)
from wreckon.operators.ranking import with_row_number
from wreckon.operators.skew import broadcast_if_small
from wreckon.schema import DEFAULT_SEED, ROW_ID

WORKING_SET_ROWS = 500_000
PREVIEW_ROWS = 5


def sampling_hash(namespace: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudo-random number per row that depends only on ``row_id``, ``seed`` and ``namespace``.

    XXH64 is invertible for a single 64-bit input, so distinct row IDs never collide.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), F.col(ROW_ID).cast("bigint"))


def _cutoff_rank(size: Column) -> RankFunction:
    return lambda n: F.array(F.least(size.cast("bigint"), n) - 1)


def take_first_reports(
    reports: DataFrame, size: int | None = WORKING_SET_ROWS
) -> DataFrame:
    """Return the first ``size`` reports in load order, or all reports if ``size`` is ``None``.

    The result is a range filter on ``row_id``, so predicate pushdown skips all other Parquet row groups.
    """
    if size is None:
        return reports
    cutoff = order_statistics(
        reports.select(F.col(ROW_ID).alias("value")), [], _cutoff_rank(F.lit(size))
    ).first()
    return reports.filter(F.col(ROW_ID) <= cutoff.value if cutoff else F.lit(False))


def take_first_numbered(
    reports: DataFrame, size: int | None = WORKING_SET_ROWS
) -> DataFrame:
    """Return the first ``size`` reports with a consecutive ``row_no`` starting at 1."""
    return with_row_number(take_first_reports(reports, size), [ROW_ID], "row_no")


def preview(reports: DataFrame, size: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first few reports in load order for display."""
    return reports.orderBy(ROW_ID).limit(size)


def sample_exact(
    df: DataFrame,
    size: Column | int,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sample ``size`` rows per group uniformly without replacement, keeping all rows of smaller groups.

    The sample is independent of input order and partitioning. ``size`` may reference the ``within``
    columns. The rows with the lowest hashes are selected: one scan finds the hash bucket containing
    the cutoff, and a second keeps all preceding buckets plus that bucket's rows up to the cutoff.
    """
    row_hash = F.shiftrightunsigned(sampling_hash("sample", seed), 1)
    cutoffs = locate_ranks(
        df.select(*within, row_hash.alias("value")), within, _cutoff_rank(F.lit(size))
    )
    cutoffs = cutoffs.select(*within, F.struct("_coarse", "_offset").alias("_end"))
    joined = (
        df.join(broadcast_if_small(cutoffs), list(within))
        if within
        else df.withColumn("_end", cutoffs.scalar())
    )
    bucket = F.col("_bucket")
    cutoff_bucket = F.col("_end._coarse")
    offset = (
        F.row_number().over(
            Window.partitionBy(*within, bucket).orderBy(row_hash, ROW_ID)
        )
        - 1
    )
    return (
        joined.withColumn("_bucket", coarse_bucket(row_hash))
        .filter(bucket <= cutoff_bucket)
        .withColumn(
            "_drawn", (bucket < cutoff_bucket) | (offset <= F.col("_end._offset"))
        )
        .filter("_drawn")
        .select(*df.columns)
    )
