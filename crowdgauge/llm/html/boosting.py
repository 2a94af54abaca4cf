"""Histogram-based gradient-boosted decision trees for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.25
_L2 = 3.0
_FEATURE_FRACTION = 0.5
_ROWS_PER_TREE = 8_000


def _find_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each column of `features` in a complete, level-order tree."""
    n_samples = features.shape[1]
    flat = features.ravel()
    column = np.arange(n_samples)
    node = np.zeros(n_samples, np.int64)
    row_offsets = split_features * n_samples
    for _ in range(len(split_features).bit_length()):
        node += (
            node
            + 1
            + (flat.take(row_offsets.take(node) + column) > thresholds.take(node))
        )
    return node - len(split_features)


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A tree ensemble stored as split features, thresholds and leaf values, one row per tree."""

    split_on: np.ndarray
    split_at: np.ndarray
    values: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each column of `features`."""
        trees = zip(self.split_on, self.split_at, self.values)
        return sum(
            values.take(_find_leaf_indices(features, split_features, thresholds))
            for split_features, thresholds, values in trees
        )


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split of each internal node, as its feature and last left bin."""
    n_features, n_samples = bins.shape
    node, splits = np.zeros(n_samples, np.int64), []
    bin_offsets = bins + np.arange(n_features)[:, None] * _BINS
    weights = [np.tile(values, n_features) for values in (gradient, hessian)]
    for level in range(depth):
        shape = (1 << level, n_features, _BINS)
        bin_ids = (bin_offsets + node * n_features * _BINS).ravel()
        g, h = (
            np.bincount(bin_ids, w, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for w in weights
        )
        gain = g**2 / (h + _L2) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + _L2)
        feature, split_bin = np.divmod(
            gain.reshape(1 << level, -1).argmax(axis=1), _BINS
        )
        node = 2 * node + (bins[feature[node], np.arange(n_samples)] > split_bin[node])
        splits.append((feature, split_bin))
    return tuple(map(np.concatenate, zip(*splits)))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps. Samples are columns of `features`.

    Each tree chooses its splits from a random feature subset and a reweighted importance sample
    that favours large gradients. Leaf values are computed from all samples.
    """
    rng, (n_features, n_samples) = np.random.default_rng(seed), features.shape
    edges = np.full((n_features, _BINS), np.inf, np.float32)
    for row, values in enumerate(features):
        cut_points = np.unique(values)
        if len(cut_points) >= _BINS:
            cut_points = np.unique(
                np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
            )
        edges[row, : len(cut_points)] = cut_points
    bins = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, features)]
    )

    logits, trees = np.zeros(n_samples), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-logits))
        gradient, hessian = probs - labels, probs * (1 - probs)
        importance = np.abs(gradient) + 0.2 * np.abs(gradient).mean() + 1e-12
        sampling_probs = np.minimum(1, _ROWS_PER_TREE * importance / importance.sum())
        rows = np.flatnonzero(rng.random(n_samples) < sampling_probs)
        feature_ids = rng.permutation(n_features)[
            : max(1, round(n_features * _FEATURE_FRACTION))
        ]
        reweighted = (
            values[rows] / sampling_probs[rows] for values in (gradient, hessian)
        )
        feature, split_bin = _grow_tree(
            bins[np.ix_(feature_ids, rows)], *reweighted, depth
        )
        split_features = feature_ids[feature]
        thresholds = edges[feature_ids[feature], split_bin]
        leaf = _find_leaf_indices(features, split_features, thresholds)
        g, h = (np.bincount(leaf, values, 1 << depth) for values in (gradient, hessian))
        values = -_LEARNING_RATE * g / (h + _L2)
        logits += values[leaf]
        trees.append((split_features, thresholds, values))
    return BoostedTrees(*map(np.array, zip(*trees)))
