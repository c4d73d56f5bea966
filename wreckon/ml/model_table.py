"""Save, load and query a boosted model as a table with one row per tree."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.ml.inputs import FEATURES, LABELS
from wreckon.ml.trees import LEAF, NODE_DTYPE, BoostedModel, Tree
from wreckon.operators.ranking import get_top_n_per_group
from wreckon.runtime import create_local_df

TREE_SCHEMA = (
    "tree_id bigint, boost_round int, class_label int, nodes array<struct<"
    "node: int, feature: string, threshold: double, left_node: int, right_node: int, "
    "leaf_value: double, gain: double, cover: double>>"
)

TOP_FEATURES = 15

# The model is shipped with every task, so its size is capped: at these limits it takes 90 MB.
MAX_TREES = 4_000
MAX_DEPTH = 8
_MAX_NODES = 2 ** (MAX_DEPTH + 1) - 1


def load_model(table: DataFrame, features: tuple[str, ...] = FEATURES) -> BoostedModel:
    """Load a model from a tree table, validating that it is small enough to send to tasks."""
    nodes = F.when(F.size("nodes") <= _MAX_NODES, F.col("nodes"))
    rows = (
        table.withColumn("nodes", nodes)
        .orderBy("boost_round", "tree_id")
        .take(MAX_TREES + 1)
    )
    if len(rows) > MAX_TREES or any(row.nodes is None for row in rows):
        raise ValueError(
            f"A model may have at most {MAX_TREES} trees of {_MAX_NODES} nodes."
        )

    def parse_node(node) -> tuple:
        if node.feature is None:
            return LEAF, 0, LEAF, LEAF, node.leaf_value, 0, node.cover
        if node.feature not in features:
            raise ValueError(
                f"The model splits on {node.feature!r}, which the input lacks."
            )
        split = (
            features.index(node.feature),
            node.threshold,
            node.left_node,
            node.right_node,
        )
        return *split, 0, node.gain, node.cover

    def parse_tree(row) -> Tree:
        sorted_nodes = sorted(row.nodes, key=lambda node: node.node)
        return Tree(
            row.boost_round,
            row.class_label,
            np.array([parse_node(n) for n in sorted_nodes], NODE_DTYPE),
        )

    return BoostedModel(features, len(LABELS), tuple(parse_tree(row) for row in rows))


def model_to_table(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Serialize a model to a tree table that round-trips through ``load_model``."""

    def serialize_node(
        node_id: int, feature, threshold, left, right, value, gain, cover
    ) -> tuple:
        if feature == LEAF:
            return node_id, None, None, None, None, value, None, cover
        return (
            node_id,
            model.features[feature],
            threshold,
            left,
            right,
            None,
            gain,
            cover,
        )

    def serialize_tree(tree: Tree) -> list[tuple]:
        return [
            serialize_node(node_id, *fields)
            for node_id, fields in enumerate(tree.nodes.tolist())
        ]

    rows = [
        (i, t.boost_round, t.class_label, serialize_tree(t))
        for i, t in enumerate(model.trees, start=1)
    ]
    return create_local_df(spark, rows, TREE_SCHEMA)


def rank_by_gain(table: DataFrame, limit: int = TOP_FEATURES) -> DataFrame:
    """Return the top ``limit`` features in a tree table, ranked by mean gain per split."""
    splits_df = table.select(F.inline("nodes")).filter(F.col("feature").isNotNull())
    gains_df = splits_df.groupBy("feature").agg(
        F.count("*").alias("n_splits"), F.avg("gain").alias("mean_gain")
    )
    ranked_df = get_top_n_per_group(
        gains_df, [F.desc("mean_gain"), "feature"], limit, "feature_rank"
    )
    return ranked_df.select("feature", "feature_rank", "n_splits", "mean_gain")
