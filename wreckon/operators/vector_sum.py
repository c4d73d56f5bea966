"""Sum fixed-length vectors of statistics over all rows of a table using tree aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from wreckon.arrays import Batches

FAN_IN = 32

# Partial sums whose combined uncompressed size is within this limit are not worth a shuffle.
MAX_COLLECTED_BYTES = 1 << 20


def sum_vectors(
    data: DataFrame | RDD,
    map_fn: Callable[[Iterable], Iterable[np.ndarray]],
    length: int,
) -> np.ndarray:
    """Sum all the vectors that ``map_fn`` yields for the partitions of ``data``.

    ``map_fn`` receives a DataFrame partition as Arrow batches, or an RDD partition as its elements. Each
    task sums its own vectors. The partial sums are then combined ``FAN_IN`` at a time, so no task receives
    more than a few of them. The driver collects either one sum or up to ``MAX_COLLECTED_BYTES`` of partial
    sums, regardless of the number of partitions.
    """
    vector_bytes = int(length) * np.dtype(np.float64).itemsize

    def sum_locally(vectors: Iterable[np.ndarray]) -> np.ndarray:
        total = np.zeros(length)
        for vector in vectors:
            total += vector
        return total

    def sum_and_compress(vectors: Iterable[np.ndarray]) -> list[bytes]:
        return [pa.compress(sum_locally(vectors), "zstd", asbytes=True)]

    def decompress(compressed: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(compressed, vector_bytes, "zstd"))

    def sum_arrow_partition(batches: Batches) -> Batches:
        yield pa.RecordBatch.from_pydict({"total": sum_and_compress(map_fn(batches))})

    if isinstance(data, DataFrame):
        partial_sums = data.mapInArrow(sum_arrow_partition, "total binary").rdd.map(
            lambda row: row.total
        )
    else:
        partial_sums = data.mapPartitions(
            lambda elements: sum_and_compress(map_fn(elements))
        )

    def combine(compressed_sums: Iterable[bytes]) -> list[bytes]:
        return sum_and_compress(map(decompress, compressed_sums))

    n_partitions = partial_sums.getNumPartitions()
    while n_partitions > FAN_IN or (
        n_partitions > 1 and n_partitions * vector_bytes > MAX_COLLECTED_BYTES
    ):
        n_partitions = -(-n_partitions // FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapPartitions(combine)
    return sum_locally(map(decompress, partial_sums.collect()))
