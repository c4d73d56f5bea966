"""Test Shapley values against their definition, a weighted sum over all feature subsets."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pytest

from tests.builders import SPLIT_POINTS, write_data_folder
from wreckon.arrays import to_column_matrix
from wreckon.ml.inputs import FEATURES, LABELS, select_scorable_rows
from wreckon.queries import models
from wreckon.sources.tables import read_accidents, read_table

USED_FEATURES = list(SPLIT_POINTS)
SHAP_COLUMNS = [f"shap_{feature}" for feature in FEATURES]


def expected_value(
    nodes: list, known_features: dict[str, np.ndarray], node_index: int = 0
):
    """Return a tree's expected output, using a cover-weighted average at splits on unknown features."""
    node = nodes[node_index]
    if node.feature is None:
        return node.leaf_value
    left, right = (
        expected_value(nodes, known_features, child)
        for child in (node.left_node, node.right_node)
    )
    if node.feature in known_features:
        return np.where(known_features[node.feature] <= node.threshold, left, right)
    return (
        left * nodes[node.left_node].cover + right * nodes[node.right_node].cover
    ) / node.cover


class BruteForceExplainer:
    """Compute Shapley values by brute force for the saved model and scorable rows in a data directory."""

    def __init__(self, spark, data_dir: str):
        self.folder = data_dir
        self.trees = read_table(spark, data_dir, "model_trees").collect()
        rows = (
            select_scorable_rows(read_accidents(spark, data_dir))
            .orderBy("row_id")
            .toArrow()
        )
        self.row_ids = rows["row_id"].to_pylist()
        self.x = {name: np.asarray(rows[name]) for name in FEATURES}

    def worth(self, subset, interventional: bool = False) -> np.ndarray:
        n_rows = len(self.row_ids)
        known_features = (
            {name: self.x[name][None, :] for name in USED_FEATURES}
            if interventional
            else {}
        )
        known_features.update({name: self.x[name][:, None] for name in subset})
        margins = np.zeros((n_rows, len(LABELS)))
        for tree in self.trees:
            by_row_and_background = np.broadcast_to(
                expected_value(tree.nodes, known_features), (n_rows, n_rows)
            )
            margins[:, tree.class_label] += by_row_and_background.mean(axis=1)
        return margins

    def values(self, interventional: bool = False) -> np.ndarray:
        """Return Shapley values with shape (rows, classes, features)."""
        subsets = [
            frozenset(s)
            for size in range(len(USED_FEATURES) + 1)
            for s in combinations(USED_FEATURES, size)
        ]
        subset_margins = {
            subset: self.worth(subset, interventional) for subset in subsets
        }
        values = np.zeros((len(self.row_ids), len(LABELS), len(FEATURES)))
        for subset in subsets:
            for name in set(USED_FEATURES) - subset:
                weight = 1 / (
                    len(USED_FEATURES) * comb(len(USED_FEATURES) - 1, len(subset))
                )
                values[:, :, FEATURES.index(name)] += weight * (
                    subset_margins[subset | {name}] - subset_margins[subset]
                )
        return values


def leaders(values: np.ndarray) -> list[str]:
    importances = dict(zip(FEATURES, np.abs(values).mean(axis=0).sum(axis=0)))
    return sorted(FEATURES, key=lambda name: (-importances[name], name))[:15]


@pytest.fixture(scope="module")
def game(spark, tmp_path_factory) -> BruteForceExplainer:
    return BruteForceExplainer(
        spark, write_data_folder(spark, tmp_path_factory.mktemp("explained"), 150, 0)
    )


@pytest.mark.parametrize(
    "query", [models.shap_path_dependent, models.shap_interventional]
)
def test_shap_values_match_brute_force(spark, game, query):
    interventional = query is models.shap_interventional
    actual = query(spark, game.folder).orderBy("row_id", "class_label").toArrow()
    expected = game.values(interventional).reshape(-1, len(FEATURES))
    np.testing.assert_allclose(
        to_column_matrix(actual, SHAP_COLUMNS).T, expected, atol=1e-12
    )
    np.testing.assert_allclose(
        actual["base_value"], game.worth([], interventional).ravel(), atol=1e-12
    )


@pytest.mark.parametrize(
    "query", [models.shap_path_dependent, models.shap_interventional]
)
def test_shap_values_and_base_value_sum_to_model_margin(spark, data_dir, query):
    actual = query(spark, data_dir).orderBy("class_label", "row_id").toArrow()
    rows = (
        select_scorable_rows(read_accidents(spark, data_dir))
        .orderBy("row_id")
        .toArrow()
    )
    margins = models.saved_model(spark, data_dir).margins(
        to_column_matrix(rows, FEATURES)
    )
    sums = to_column_matrix(actual, ["base_value", *SHAP_COLUMNS]).sum(axis=0)
    np.testing.assert_allclose(sums, margins.ravel(), atol=1e-11)


@pytest.mark.parametrize("query", [models.shap_importance, models.explanation_job])
def test_importance_ranks_unused_features_last_by_name(spark, game, query):
    values = game.values(query is models.explanation_job)
    mean_abs_shap = np.abs(values).mean(axis=0)
    actual = query(spark, game.folder).orderBy("feature_rank", "class_label").collect()
    assert [row.feature for row in actual[::4]] == leaders(values) and len(actual) == 60
    for row in actual:
        by_class = mean_abs_shap[:, FEATURES.index(row.feature)]
        assert (row.mean_abs_shap, row.total_importance) == pytest.approx(
            (by_class[row.class_label], by_class.sum())
        )


def test_distribution_pairs_shap_values_with_feature_values(spark, game):
    values = game.values()
    top_features = leaders(values)
    actual = models.shap_distribution(spark, game.folder).collect()
    assert len({row[:3] for row in actual}) == len(actual) == len(game.row_ids) * 60
    for row in actual:
        row_index = game.row_ids.index(row.row_id)
        assert (top_features[row.feature_rank - 1], row.feature_value) == (
            row.feature,
            game.x[row.feature][row_index],
        )
        assert row.shap_value == pytest.approx(
            values[row_index, row.class_label, FEATURES.index(row.feature)]
        )


def test_top_reasons_have_largest_absolute_shap_for_predicted_class(spark, game):
    expected = []
    for row_id, margins, values in zip(
        game.row_ids, game.worth(USED_FEATURES), game.values()
    ):
        shap_by_feature = dict(zip(FEATURES, values[margins.argmax()]))
        top_features = sorted(
            FEATURES, key=lambda name: (-round(abs(shap_by_feature[name]), 9), name)
        )[:3]
        expected += [
            (row_id, n, margins.argmax(), f, pytest.approx(shap_by_feature[f]))
            for n, f in enumerate(top_features, start=1)
        ]
    actual_df = (
        models.shap_top_reasons(spark, game.folder)
        .drop("feature_value")
        .orderBy("row_id", "reason_no")
    )
    assert [tuple(row) for row in actual_df.collect()] == expected


def test_explanations_are_empty_without_scorable_rows(spark, tmp_path):
    input_dir = write_data_folder(spark, tmp_path, 0, 0)
    queries = (
        models.shap_interventional,
        models.shap_distribution,
        models.shap_top_reasons,
        models.explanation_job,
    )
    assert [query(spark, input_dir).collect() for query in queries] == [[]] * len(
        queries
    )
