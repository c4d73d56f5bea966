"""Approximate nearest neighbors of many queries at once, by an adaptive dimension scan.

Each query first scans its nearest list, which gives it a distance to beat. It then takes that bound
to the other lists that it probes, where most candidates are abandoned early. Neither side is
broadcast: blocks of queries meet the blocks of their lists, a bounded pair at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.clustering import CHUNK_ROWS, squared_distances
from wreckon.llm.dimension_scan import nearest_in_block
from wreckon.llm.tasks import broadcast_model
from wreckon.llm.vector_index import (
    VectorIndex,
    as_matrix,
    shard_counts,
    select_valid_vectors,
)
from wreckon.operators.ranking import get_top_n_per_group
from wreckon.runtime import materialize

PRUNING_MARGIN = 2.1
QUERY_BATCH_SIZE = 128

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


def _route_queries(
    queries: DataFrame, index: VectorIndex, neighbors: int, probes: int
) -> DataFrame:
    """Add ``route``: the ``first`` lists, which hold enough rows for a full answer, and the ``later`` ones."""
    sizes = np.array(
        [index.list_sizes.get(at, 0) for at in range(len(index.layout.centroids))]
    )
    shared = broadcast_model(queries.sparkSession, index.layout)

    @F.arrow_udf("struct<first: array<int>, later: array<int>>")
    def route(vector: pa.Array) -> pa.Array:
        points = as_matrix(vector, shared.value.dimensions)
        routes = ([], [])
        for start in range(0, len(points), CHUNK_ROWS):
            for lists in squared_distances(
                points[start : start + CHUNK_ROWS], shared.value.centroids
            ).argsort():
                enough = (
                    np.searchsorted(sizes[lists].cumsum(), neighbors, side="right") + 1
                )
                routes[0].append(lists[:enough].astype(np.int32))
                routes[1].append(lists[enough:probes].astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(leg, pa.list_(pa.int32())) for leg in routes], ["first", "later"]
        )

    return queries.withColumn("route", route("vector"))


def _scan(
    visits: DataFrame, index: VectorIndex, neighbors: int, margin: float
) -> DataFrame:
    """The best rows of each block for the queries that visit its ``list_id`` with a ``bound``."""
    lists = len(index.layout.centroids)
    shared = broadcast_model(visits.sparkSession, index.layout)
    shards = shard_counts(index.list_sizes, lists, index.block_rows)
    parties = shard_counts(
        dict(visits.groupBy("list_id").count().collect()), lists, index.block_rows
    )
    visits = visits.withColumn("party", F.pmod(F.hash("id"), parties))
    visits = visits.withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1)))
    blocks = index.blocks.withColumn(
        "party", F.explode(F.sequence(F.lit(0), parties - 1))
    )

    def meet(party: pa.Table, stored: pa.Table) -> pa.Table:
        if not party.num_rows or not stored.num_rows:
            return _RESULT_SCHEMA.empty_table()
        layout = shared.value
        queries = layout.block(
            np.asarray(party["id"]), as_matrix(party["vector"], layout.dimensions)
        )
        vectors = layout.stored_block(
            stored["ids"][0], stored["originals"][0], stored["rotated"][0]
        )
        bounds = np.asarray(party["bound"])
        turns = range(0, party.num_rows, QUERY_BATCH_SIZE)
        found = [
            nearest_in_block(queries[some], vectors, bounds[some], neighbors, margin)
            for some in (slice(start, start + QUERY_BATCH_SIZE) for start in turns)
        ]
        return pa.table(
            [np.concatenate(column) for column in zip(*found)], schema=_RESULT_SCHEMA
        )

    meeting = ["list_id", "shard", "party"]
    pairs = visits.groupBy(*meeting).cogroup(blocks.groupBy(*meeting))
    return pairs.applyInArrow(meet, "query_id bigint, vec_id bigint, distance double")


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    neighbors: int = 10,
    probes: int | None = None,
    margin: float = PRUNING_MARGIN,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and the exact Euclidean ``distance`` of the nearest rows found.

    Each query gets ``neighbors`` rows, or all if there are fewer, but never the row with its own
    id. Ties go to the smaller id. Queries that are not ``usable_vectors`` of the index's length get
    none. ``probes`` defaults to the index's own figure. Probing all lists with an infinite ``margin``
    makes the search exact. Other columns are not read.
    """
    if neighbors < 1 or margin < 0:
        raise ValueError(
            "A search needs a neighbor to look for and a margin that is not negative."
        )
    asking = select_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == index.layout.dimensions
    )
    routed = materialize(
        _route_queries(asking, index, neighbors, probes or index.probes)
    )

    def scan(bounded: DataFrame, leg: str) -> DataFrame:
        visits = bounded.select(
            "id", "vector", "bound", F.explode(F.col("route")[leg]).alias("list_id")
        )
        return _scan(visits, index, neighbors, margin)

    def best(found: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            found, ["distance", "vec_id"], neighbors, "rank", ["query_id"]
        )

    near = materialize(best(scan(routed.withColumn("bound", F.lit(math.inf)), "first")))
    bounds = near.filter(F.col("rank") == neighbors).selectExpr(
        "query_id AS id", "distance AS bound"
    )
    found = near.drop("rank").unionByName(scan(routed.join(bounds, "id"), "later"))
    return best(found).select("query_id", "rank", "vec_id", "distance")


def measure_recall(
    index: VectorIndex, queries: DataFrame, neighbors: int = 10, **columns: str
) -> float:
    """The share of the true nearest rows, by a scan of all lists and dimensions, that a default search finds."""
    exact = nearest_neighbors(
        index, queries, neighbors, len(index.layout.centroids), math.inf, **columns
    )
    found = nearest_neighbors(index, queries, neighbors, **columns).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    recall = (
        exact.join(found, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


register_pickle_by_value(__name__)
