"""Batch model inference, vectorised across applicants at each tree node."""

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np

from riskloom.model import Model, Tree

# A (feature index, threshold) pair.
Split = tuple[int, float]

# Maps a split to a row mask: 1 for rows that take the yes branch, 0 otherwise.
SplitEvaluator = Callable[[Split], np.ndarray]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities, clipping to avoid overflow."""
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def make_split_evaluator(values: np.ndarray) -> SplitEvaluator:
    """Create a split evaluator for a feature matrix, caching results across trees."""
    return cache(lambda split: (values[split[0]] < split[1]).view(np.uint8))


def _traverse_tree(
    tree: Tree, node: int, evaluate_split: SplitEvaluator, node_ids: np.ndarray
):
    if tree.yes_node[node] is None:
        return node_ids[node]
    yes_leaves = _traverse_tree(tree, tree.yes_node[node], evaluate_split, node_ids)
    no_leaves = _traverse_tree(tree, tree.no_node[node], evaluate_split, node_ids)
    yes_leaves ^= no_leaves
    yes_leaves *= evaluate_split((tree.feature[node], tree.threshold[node]))
    yes_leaves ^= no_leaves
    return yes_leaves


def predict_leaf_indices(tree: Tree, evaluate_split: SplitEvaluator) -> np.ndarray:
    """Return each row's leaf node index, or a scalar 0 if the tree has no splits.

    Subtrees are selected with branchless bitwise arithmetic, avoiding the branch mispredictions
    that row-by-row traversal risks at every level.
    """
    node_ids = np.arange(len(tree.leaf)).astype(np.min_scalar_type(len(tree.leaf) - 1))
    return _traverse_tree(tree, 0, evaluate_split, node_ids).astype(np.intp)


def predict_leaf_values(
    trees: Iterable[Tree], evaluate_split: SplitEvaluator
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the margin of every row."""
    for tree in trees:
        yield np.array(tree.leaf, dtype=np.float64).take(
            predict_leaf_indices(tree, evaluate_split)
        )


def margins(model: Model, values: np.ndarray) -> np.ndarray:
    """Compute margins, summing in a fixed order so identical rows get bit-identical results."""
    total = np.full(values.shape[1], float(model.intercept))
    for feature, feature_values in zip(model.inputs, values):
        if feature.weight:
            total += feature.weight * feature_values
    for leaf_values in predict_leaf_values(model.trees, make_split_evaluator(values)):
        total += leaf_values
    return total
