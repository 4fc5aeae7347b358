"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Every tree is complete: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``, so a model is one
array of features, one of thresholds and one of leaf values, and all rows walk all trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.15
LEAF_WEIGHT = 1.0


class Trees(NamedTuple):
    """``feature`` and ``threshold`` by tree and inner node, ``leaf`` by tree and leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            right = np.take_along_axis(rows, self.feature[trees, node], 1) > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaf[trees, node - (2**DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-total))


def _grow(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree on binned rows: for each inner node a feature and the last bin that goes left; leaf values."""
    count, features = bins.shape
    feature, last = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, BINS)
    node = np.zeros(count, np.int64)
    for depth in range(DEPTH):
        width, start = 2**depth, 2**depth - 1
        keys = ((node - start)[:, None] * features + np.arange(features)) * BINS + bins
        size = width * features * BINS
        g, h = (np.bincount(keys.ravel(), np.repeat(x, features), size).reshape(width, features, BINS).cumsum(2) for x in (slope, weight))
        value = lambda a, b: a**2 / (b + LEAF_WEIGHT)
        gain = value(g, h) + value(g[..., -1:] - g, h[..., -1:] - h) - value(g[..., -1:], h[..., -1:])
        gain[(h < LEAF_WEIGHT) | (h[..., -1:] - h < LEAF_WEIGHT)] = 0
        best = gain.reshape(width, -1).argmax(1)
        found = gain.reshape(width, -1).max(1) > 1e-9
        feature[start : start + width] = best // BINS
        last[start : start + width] = np.where(found, best % BINS, BINS)
        node = 2 * node + 1 + (bins[np.arange(count), feature[node]] > last[node])
    leaf = node - (2**DEPTH - 1)
    g, h = (np.bincount(leaf, x, 2**DEPTH) for x in (slope, weight))
    return feature, last, RATE * g / (h + LEAF_WEIGHT)


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Trees that tell rows with label 1 from the others. Without both labels every row gets their share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(base, *(np.zeros((0, n)) for n in (2**DEPTH - 1, 2**DEPTH - 1, 2**DEPTH)))._replace(feature=np.zeros((0, 2**DEPTH - 1), np.int64))
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    bins = np.stack([np.searchsorted(edges[:, i], rows[:, i]) for i in range(rows.shape[1])], 1)
    limits = np.vstack((edges, np.full((2, rows.shape[1]), np.inf)))
    total, made = np.full(len(rows), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        feature, last, leaf = _grow(bins, labels - p, p * (1 - p))
        tree = Trees(0.0, feature[None], limits[last, feature][None], leaf[None])
        odds = tree.scores(rows)
        total += np.log(odds / (1 - odds))
        made.append(tree)
    return Trees(base, *(np.concatenate(x) for x in list(zip(*made, strict=True))[1:]))
