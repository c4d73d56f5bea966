"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.arrays import Batches, to_column_matrix, register_pickle_by_value
from wreckon.geo.components import find_component_roots
from wreckon.llm.groups import relabel
from wreckon.runtime import materialize

MAX_EDGES_PER_TASK = 100_000


def _label_by_priority(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node of lowest random priority among itself and its neighbors."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("priority"),
            F.col(column).alias("label"),
        )
        for column in "ab"
    ]
    return endpoints.groupBy("node").agg(
        F.min(F.least(*candidates))["label"].alias("label")
    )


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled = relabel(
        relabel(edges, "a", labels, spread_by="b"), "b", labels, spread_by="a"
    )
    return (
        relabeled.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _label_in_memory(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        nodes, labels = find_component_roots(
            to_column_matrix(pa.Table.from_batches(edge_batches), ["a", "b"])
        )
        yield pa.record_batch({"node": nodes, "label": labels})


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and its component ``label`` for every endpoint in the edge columns ``a`` and ``b``.

    The label is one of the component's nodes. Each round merges neighbors and shrinks the graph by
    a constant factor, regardless of topology, until at most ``task_edges`` edges remain for a single
    task to process. The labels are then propagated back through the rounds.
    """
    edges, round_labels = materialize(edges), []
    while edges.count() > task_edges:
        round_labels.append(
            materialize(_label_by_priority(edges, seed=len(round_labels)))
        )
        edges = materialize(_contract(edges, round_labels[-1]))
    labels = materialize(
        edges.coalesce(1).mapInArrow(_label_in_memory, "node bigint, label bigint")
    )
    for leaders in reversed(round_labels):
        members = leaders.toDF("member", "leader")
        labels = materialize(
            relabel(members, "leader", labels, spread_by="member").toDF("node", "label")
        )
    return labels


register_pickle_by_value(__name__)
