"""Connected components of a graph whose edges connect nearby grid cells.

Each spatial region is contracted in a single task, regardless of path length. Only edges that
cross a region boundary are carried, between contracted nodes, into the next pass with larger regions.
The number of passes is bounded by the extent of the global grid, not by the size or shape of the graph.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.arrays import to_column_matrix, register_pickle_by_value, with_arrays
from wreckon.geo.cells import region_mask
from wreckon.runtime import materialize

MAX_EDGES_PER_TASK = 500_000

# Regions start 256 cells wide and grow at least 16 times wider per pass; the last covers the globe.
_REGION_BITS = (8, 12, 16, 21)


def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a ``(2, n)`` edge array and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _contract(edges: DataFrame, mask: int, group_keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, using only the edges within its region."""

    def contract_region(region_edges: pa.Table) -> pa.Table:
        nodes, roots = find_component_roots(to_column_matrix(region_edges, ["a", "b"]))
        repeated_keys = region_edges.select(group_keys).take(
            np.zeros(len(nodes), dtype=np.int64)
        )
        return with_arrays(repeated_keys, group_keys, {"node": nodes, "root": roots})

    schema = edges.select(
        *group_keys, F.col("a").alias("node"), F.col("b").alias("root")
    ).schema
    regions = edges.withColumn("region", F.col("a").bitwiseAND(mask)).groupBy(
        *group_keys, "region"
    )
    return regions.applyInArrow(contract_region, schema.toNullable())


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", column), [*group_keys, column], "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def connected_components(
    cells: DataFrame,
    edges: DataFrame,
    group_keys: Sequence[str] = (),
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` column with the smallest connected ``cell``, given ``edges`` between cells ``a`` and ``b``.

    Once at most ``task_edges`` edges are left, the remaining passes are collapsed into one.
    """
    labelled = cells.withColumn("component", F.col("cell"))
    for bits in _REGION_BITS:
        edges = materialize(edges.select(*group_keys, "a", "b"))
        mask = region_mask(bits) if edges.count() > task_edges else 0
        in_same_region = F.col("a").bitwiseAND(mask) == F.col("b").bitwiseAND(mask)
        roots = materialize(_contract(edges.filter(in_same_region), mask, group_keys))
        labelled = _replace_with_roots(labelled, "component", roots, group_keys)
        if mask == 0:
            break
        cross_region_edges = _replace_with_roots(
            edges.filter(~in_same_region), "a", roots, group_keys
        )
        edges = _replace_with_roots(
            cross_region_edges, "b", roots, group_keys
        ).distinct()
    return labelled


register_pickle_by_value(__name__)
