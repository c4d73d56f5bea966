"""An inverted file (IVF) index that stores each vector in its nearest centroid's list, in bounded-size blocks."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.arrays import to_binary_row, from_binary, register_pickle_by_value
from wreckon.llm.clustering import k_means, nearest_centers, squared_distances
from wreckon.llm.dimension_scan import VectorBlock, split_column_blocks
from wreckon.llm.samples import bounded_sample
from wreckon.llm.tasks import broadcast_model
from wreckon.operators.columns import named
from wreckon.runtime import checkpoint, materialize

BLOCK_VALUES = 1 << 18
SAMPLE_ROWS_PER_LIST = 32
MAX_SAMPLE_VALUES = 1 << 24
VALIDATION_QUERIES = 256
VALIDATION_NEIGHBORS = 10

_BLOCK_SCHEMA = "list_id int, shard int, ids binary, originals binary, rotated binary"


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, nonzero vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = named(vector_column)
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        named(id_column).isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    vectors_df = valid_df.select(named(id_column).cast("bigint"), vector).toDF(
        "id", "vector"
    )
    return vectors_df.groupBy("id").agg(F.min("vector").alias("vector"))


def shard_counts(
    list_sizes: Mapping[int, int], num_lists: int, rows_per_shard: int
) -> Column:
    """Return the number of shards for each ``list_id``, targeting about ``rows_per_shard`` rows each."""
    counts = ",".join(
        str(-(-list_sizes.get(list_id, 1) // rows_per_shard))
        for list_id in range(num_lists)
    )
    return F.expr(f"array({counts})[list_id]")


@dataclass(frozen=True)
class IndexLayout:
    """The list centroids, rotation matrix and column block width of an index."""

    centroids: np.ndarray
    rotation: np.ndarray
    block_width: int

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    def block(self, ids: np.ndarray, vectors: np.ndarray) -> VectorBlock:
        """Build a block of rotated vectors, centering them on the mean centroid to limit rounding error."""
        rotated = (vectors - self.centroids.mean(axis=0)) @ self.rotation
        return VectorBlock(ids, vectors, split_column_blocks(rotated, self.block_width))

    def stored_block(
        self, ids: pa.Scalar, originals: pa.Scalar, rotated: pa.Scalar
    ) -> VectorBlock:
        """Return a ``VectorBlock`` view of one row of ``VectorIndex.blocks``."""
        vector_ids = from_binary(ids, np.int64)
        values = from_binary(rotated, np.float64)
        step = len(vector_ids) * self.block_width
        columns = [
            values[start : start + step].reshape(len(vector_ids), -1)
            for start in range(0, len(values), step)
        ]
        return VectorBlock(
            vector_ids,
            from_binary(originals, np.float64).reshape(len(vector_ids), -1),
            columns,
        )


@dataclass(frozen=True)
class VectorIndex:
    """A checkpointed block table, the size of each list, and the number of lists to probe for the target recall."""

    blocks: DataFrame
    layout: IndexLayout
    list_sizes: Mapping[int, int]
    block_rows: int
    probes: int


def _estimate_num_probes(
    queries: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many lists to probe to reach ``recall``, using brute-force neighbors as ground truth."""
    list_ids = nearest_centers(vectors, centroids)
    probe_depths = []
    for query_batch in np.split(queries, range(16, len(queries), 16)):
        distances = squared_distances(query_batch, vectors)
        neighbors = np.argpartition(
            distances, min(VALIDATION_NEIGHBORS, len(vectors) - 1)
        )[:, :VALIDATION_NEIGHBORS]
        list_ranks = squared_distances(query_batch, centroids).argsort().argsort()
        probe_depths.append(np.take_along_axis(list_ranks, list_ids[neighbors], axis=1))
    return 1 + int(np.quantile(np.concatenate(probe_depths), recall, method="higher"))


def _fit_centroids_and_probes(
    sample: np.ndarray, num_lists: int, recall: float, seed: int
) -> tuple[np.ndarray, int]:
    """Fit the centroids and estimate the number of probes on held-out queries."""
    num_lists = min(num_lists, len(sample) // SAMPLE_ROWS_PER_LIST)
    if num_lists < 2:
        return sample.sum(axis=0, keepdims=True) / max(len(sample), 1), 1
    shuffled = np.random.default_rng(seed).permutation(sample)
    validation_queries, train_vectors = np.split(
        shuffled, [min(VALIDATION_QUERIES, len(sample) // 4)]
    )
    centroids = k_means(train_vectors, num_lists, seed)
    return centroids, _estimate_num_probes(
        validation_queries, train_vectors, centroids, recall
    )


def build_index(
    df: DataFrame,
    num_lists: int | None = None,
    sample_rows: int = 32_768,
    target_recall: float = 0.98,
    block_width: int = 16,
    block_values: int = BLOCK_VALUES,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index the vectors from ``select_valid_vectors`` that have the most common length.

    Centroids are fitted on a sample of at most ``sample_rows`` vectors and ``MAX_SAMPLE_VALUES``
    values. ``num_lists`` defaults to half the square root of the row count. The sample also determines
    how many lists to probe for ``target_recall``: few for clustered data, most for unclustered data.
    Lists are sharded into blocks of about ``block_values`` values, which spreads skewed lists across
    tasks. The index is empty if there are no valid vectors.
    """
    spark = df.sparkSession
    vectors_df = materialize(select_valid_vectors(df, id_column, vector_column))
    length_counts_df = vectors_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors_df = vectors_df.filter(F.size("vector") == dimensions)

    sample = bounded_sample(
        vectors_df,
        min(sample_rows, MAX_SAMPLE_VALUES // dimensions),
        F.lit(num_vectors),
        seed,
    )
    sample = as_matrix(sample.toArrow().sort_by("id")["vector"], dimensions)
    centroids, num_probes = _fit_centroids_and_probes(
        sample, num_lists or math.isqrt(num_vectors) // 2, target_recall, seed
    )
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    ).Q
    layout = IndexLayout(centroids, rotation, block_width)
    broadcast_layout = broadcast_model(spark, layout)

    @F.arrow_udf("int")
    def assign_list_id(vector: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centers(
                as_matrix(vector, dimensions), broadcast_layout.value.centroids
            ),
            pa.int32(),
        )

    def serialize_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        block = broadcast_layout.value.block(
            np.asarray(shard["id"]), as_matrix(shard["vector"], dimensions)
        )
        arrays = {
            "ids": block.ids,
            "originals": block.originals,
            "rotated": np.concatenate(block.columns, axis=None),
        }
        return pa.table(
            {key: shard[key][:1] for key in ("list_id", "shard")}
            | to_binary_row(arrays).to_pydict()
        )

    assigned_df = materialize(
        vectors_df.withColumn("list_id", assign_list_id("vector"))
    )
    list_sizes = dict(assigned_df.groupBy("list_id").count().collect())
    block_rows = max(block_values // dimensions, 1)
    sharded_df = assigned_df.withColumn(
        "shard",
        F.pmod(F.hash("id"), shard_counts(list_sizes, len(centroids), block_rows)),
    )
    blocks_df = checkpoint(
        sharded_df.groupBy("list_id", "shard").applyInArrow(
            serialize_shard, _BLOCK_SCHEMA
        )
    )
    return VectorIndex(blocks_df, layout, list_sizes, block_rows, num_probes)


register_pickle_by_value(__name__)
