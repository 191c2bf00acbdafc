"""Isolation forest: points that are isolated by fewer random splits are more anomalous.

Splits are sampled uniformly over the summed ranges of all features, so features should be on
comparable scales. A point outside a node's bounding box could have been isolated at that node had
it been in the training sample, and path lengths account for that probability. A forest trained
only on inliers therefore also detects anomalies in features that were constant during training.
"""

import math
from dataclasses import dataclass

import numpy as np


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / n for n in range(2, n_points + 1))


@dataclass(frozen=True)
class _Tree:
    """An array-backed tree. Node n has children 2n + 1 and 2n + 2, and leaves have feature -1."""

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    further_path: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> "_Tree":
        n_internal = 2 ** math.ceil(math.log2(len(points))) - 1
        n_nodes = 2 * n_internal + 1
        n_features = points.shape[1]
        low, high = np.zeros((2, n_nodes, n_features), np.float32)
        tree = cls(
            low, high, np.full(n_nodes, -1), np.zeros(n_nodes), np.zeros(n_nodes)
        )
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            low[node], high[node] = node_points.min(axis=0), node_points.max(axis=0)
            ranges = high[node].astype(float) - low[node]
            if node >= n_internal or not ranges.any():
                tree.further_path[node] = _average_path_length(len(node_points))
                continue
            feature = tree.feature[node] = rng.choice(
                n_features, p=ranges / ranges.sum()
            )
            tree.cut[node] = low[node, feature] + rng.random() * ranges[feature]
            is_above = node_points[:, feature] > tree.cut[node]
            stack += [
                (2 * node + 1, node_points[~is_above]),
                (2 * node + 2, node_points[is_above]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        extent = (self.high - self.low).sum(axis=1)
        lengths = np.zeros(len(points))
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        survival_prob = np.ones(len(points))
        while len(rows):
            active = points[rows]
            distance = np.abs(
                active - np.clip(active, self.low[nodes], self.high[nodes])
            ).sum(axis=1)
            lengths[rows] += survival_prob
            survival_prob *= 1 - distance / np.maximum(distance + extent[nodes], 1e-30)
            lengths[rows] += survival_prob * self.further_path[nodes]

            is_internal = self.feature[nodes] >= 0
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            survival_prob = survival_prob[is_internal]
            nodes = (
                2 * nodes + 1 + (points[rows, self.feature[nodes]] > self.cut[nodes])
            )
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """A tree ensemble whose size depends only on the number of trees and the points per tree."""

    trees: tuple[_Tree, ...]
    usual_path: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        n_trees: int = 48,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        points = points.astype(np.float32)
        samples = (
            rng.choice(points, sample_size, replace=False) for _ in range(n_trees)
        )
        return cls(
            tuple(_Tree.grow(sample, rng) for sample in samples),
            _average_path_length(sample_size) + 1,
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, higher for outliers."""
        points = points.astype(np.float32)
        mean_path = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path / self.usual_path)
