"""Numeric column expressions for ratios, labels and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Return the ratio of two integers, rounded half to even; null if ``denominator`` is 0.

    Dividing only once avoids intermediate error that would shift an exact tie before rounding.
    """
    return F.bround(F.try_divide(numerator, denominator), decimals)


def percent(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of ``total_count``, rounded to two decimals."""
    return rounded_ratio(count * 100, total_count)


def total(counts: Column | str) -> Column:
    """Sum the counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))


def format_number_label(number: Column) -> Column:
    """Format a number as a string, omitting the decimals of integer values: ``2`` and ``2.5``."""
    integer_part = number.try_cast("bigint")
    return F.when(number == integer_part, integer_part.cast("string")).otherwise(
        number.cast("string")
    )


def find_bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index of ``value`` for ascending ``edges``; the last bin includes its upper edge.

    Uses a binary search on the edges, because dividing by the bin width can assign a
    value that lies exactly on an edge to the wrong bin.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high + 1) // 2
        lower_branch = F.when(value < edges[mid], binary_search(low, mid - 1))
        return lower_branch.otherwise(binary_search(mid, high))

    return F.when(value.isNotNull(), binary_search(0, len(edges) - 2))
