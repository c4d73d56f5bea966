"""In-memory boosted trees for use in tasks. Feature matrices have one row per feature and one column per report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wreckon.arrays import register_pickle_by_value

LEAF = -1

# A report goes to the left child when its value at feature index ``feature`` is at most ``threshold``.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
        ("cover", "f8"),
    ]
)


@dataclass
class Tree:
    """A decision tree whose leaf values add to the margin of one class. Node 0 is the root."""

    boost_round: int
    class_label: int
    nodes: np.ndarray

    def leaves_reached(
        self, x: np.ndarray, node_codes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each report's leaf index, or that leaf's entry in the unsigned ``node_codes`` array if given.

        Each split is evaluated for all reports and selects between its subtrees' results. On byte arrays,
        this is several times faster than traversing each report's own path.
        """
        feature, left, right = (
            self.nodes[field].tolist() for field in ("feature", "left", "right")
        )
        threshold = self.nodes["threshold"].astype(x.dtype)
        if node_codes is None:
            node_codes = np.arange(len(feature), dtype=np.min_scalar_type(len(feature)))

        def evaluate_subtree(node: int):
            if feature[node] == LEAF:
                return node_codes[node]
            left_result = evaluate_subtree(left[node])
            right_result = evaluate_subtree(right[node])
            goes_right = (x[feature[node]] > threshold[node]).view(np.uint8)
            return left_result ^ ((left_result ^ right_result) * goes_right)

        return np.broadcast_to(evaluate_subtree(0), x.shape[1])


def add_leaf_values(
    margins: np.ndarray, trees: Sequence[Tree], x: np.ndarray
) -> np.ndarray:
    """Add each tree's leaf values to the row of ``margins`` for its class, in place."""
    for tree in trees:
        margins[tree.class_label] += tree.nodes["value"].take(tree.leaves_reached(x))
    return margins


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Compute class log probabilities from margins with one row per class."""
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


@dataclass(frozen=True)
class BoostedModel:
    """An ensemble of trees in training order, with the feature names that their feature indices refer to."""

    features: tuple[str, ...]
    classes: int
    trees: tuple[Tree, ...]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each class and report."""
        return add_leaf_values(np.zeros((self.classes, x.shape[1])), self.trees, x)


register_pickle_by_value(__name__)
