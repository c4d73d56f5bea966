"""Tests for the result that the driver collects when vectors are summed."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD

from wreckon.operators.vector_sum import sum_vectors


@pytest.mark.parametrize("partitions", [3, 12])
def test_driver_collects_one_sum_of_long_vectors_for_any_partition_count(
    spark, monkeypatch, partitions
):
    original_collect = RDD.collect
    collected = []
    length = 50_000

    def recording_collect(rdd):
        collected.extend(results := original_collect(rdd))
        return results

    monkeypatch.setattr(RDD, "collect", recording_collect)
    numbers = spark.sparkContext.parallelize(range(24), partitions)
    total = sum_vectors(
        numbers,
        lambda partition: (np.arange(length) * number for number in partition),
        length,
    )
    assert np.array_equal(total, np.arange(length) * sum(range(24)))
    assert len(collected) == 1 and len(collected[0]) < total.nbytes
