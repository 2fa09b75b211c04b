"""Gradient-boosted trees with monotonic constraints, which MLlib's trees do not support."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np

_NUM_BINS = 256
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 1.0
# Fraction of features sampled per tree, so that no prediction relies on a single feature.
_FEATURE_FRACTION = 0.5


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. A leaf is its own left and right child."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Each level is vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


def _bounded_newton_step(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped Newton step and its gain, given gradient and hessian sums."""
    gradient = sums[0]
    hessian = sums[1] + _L2_REGULARIZATION
    step = np.clip(-gradient / hessian, low, high)
    return step, -2 * gradient * step - hessian * step**2


class _TreeBuilder:
    """Grows trees from feature histograms and appends their nodes to one list."""

    def __init__(
        self, features: np.ndarray, directions: Sequence[int], learning_rate: float
    ):
        self._features = features
        self._directions = np.array(directions)
        self._learning_rate = learning_rate
        ranks = [np.searchsorted(np.sort(column), column) for column in features.T]
        self._bins = np.array(ranks) * _NUM_BINS // max(len(features), 1)
        self._draws = np.random.default_rng(0)
        self.nodes: list[_Node] = []

    def add_tree(self, labels: np.ndarray, margins: np.ndarray, depth: int) -> int:
        """Fit a tree to the residuals, update ``margins`` in place, and return the root's index."""
        probs = _sigmoid(margins)
        grad_stats = np.stack(
            [probs - labels, probs * (1 - probs), np.ones(len(labels))]
        )
        num_features = len(self._directions)
        excluded_features = self._draws.permutation(num_features)[
            ceil(_FEATURE_FRACTION * num_features) :
        ]

        def grow(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            split = (
                self._best_split(
                    rows, grad_stats[:, rows], excluded_features, low, high
                )
                if remaining_depth
                else None
            )
            if split is None:
                step, _ = _bounded_newton_step(
                    grad_stats[:, rows].sum(axis=1), low, high
                )
                margins[rows] += self._learning_rate * step
                leaf = len(self.nodes)
                self.nodes.append(_Node(0, 0.0, leaf, leaf, self._learning_rate * step))
                return leaf
            feature, left_mask, midpoint = split
            # After a split on a monotonic feature, the midpoint bounds the steps in both subtrees.
            bounds = {
                1: [(low, midpoint), (midpoint, high)],
                -1: [(midpoint, high), (low, midpoint)],
            }
            left_bounds, right_bounds = bounds.get(
                self._directions[feature], [(low, high)] * 2
            )
            left = grow(rows[left_mask], remaining_depth - 1, *left_bounds)
            right = grow(rows[~left_mask], remaining_depth - 1, *right_bounds)
            values = self._features[rows, feature]
            threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            self.nodes.append(_Node(feature, threshold, left, right, 0.0))
            return len(self.nodes) - 1

        return grow(np.arange(len(labels)), depth, -np.inf, np.inf)

    def _best_split(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        excluded_features: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split's feature, left-row mask and midpoint of child steps, or None."""
        bins = self._bins[:, rows]
        histograms = [
            [np.bincount(feature_bins, stat, _NUM_BINS) for feature_bins in bins]
            for stat in grad_stats
        ]
        left_sums = np.cumsum(histograms, axis=2)
        total = left_sums[:, :, -1:]
        left_step, left_gain = _bounded_newton_step(left_sums, low, high)
        right_step, right_gain = _bounded_newton_step(total - left_sums, low, high)

        gain = left_gain + right_gain - _bounded_newton_step(total, low, high)[1]
        gain[np.minimum(left_sums[2], len(rows) - left_sums[2]) < _MIN_LEAF_ROWS] = 0
        gain[self._directions[:, None] * (right_step - left_step) < 0] = 0
        gain[excluded_features] = 0
        feature, split_bin = best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < _MIN_GAIN:
            return None
        return (
            feature,
            bins[feature] <= split_bin,
            (left_step[best] + right_step[best]) / 2,
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    num_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit boosted trees to 0/1 labels with logistic loss. With no rows, the model predicts 0.5.

    ``directions`` sets each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    builder = _TreeBuilder(features, directions, learning_rate)
    roots = [builder.add_tree(labels, margins, depth) for _ in range(num_trees)]
    return Forest(bias, depth, np.array(roots), *map(np.array, zip(*builder.nodes)))
