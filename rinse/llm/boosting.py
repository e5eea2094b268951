"""Histogram gradient-boosted trees for binary labels, stored as flat arrays.

Training runs on one machine over a bounded feature matrix (a sample of labelled
documents). Every tree is a complete binary tree in heap order, so scoring a
batch walks all rows of all trees level by level with array indexing only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` are trees x inner nodes, ``leaf`` is trees x leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Sum of the trees' leaves (log odds) for every row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit trees to 0/1 labels with the logistic loss.

    Without rows the model answers 0.5; with one class it answers that class's
    smoothed share.
    """
    x, y = np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64)
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    base = float(np.log(share / (1.0 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(y) == 0 or y.min() == y.max():
        trees = 0
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if not trees:
        return BoostedTrees(base, feature, threshold, leaf)

    width = x.shape[1]
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, j], quantiles)) for j in range(width)]
    # A row's code is at most b exactly when its value is at most edges[b].
    codes = np.stack([np.searchsorted(edges[j], x[:, j]) for j in range(width)], axis=1)
    cells = codes + np.arange(width) * bins

    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        gradient, weight = p - y, p * (1.0 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            size = count * width * bins
            g = np.bincount(at, np.repeat(gradient, width), size).reshape(count, width, bins)
            h = np.bincount(at, np.repeat(weight, width), size).reshape(count, width, bins)
            left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - all_g**2 / (all_h + l2)
            gain[(left_h < 1e-3) | (right_h < 1e-3)] = 0.0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                j, b = divmod(int(best[k]), bins)
                if gain[k, j, b] > 1e-9 and b < len(edges[j]):
                    feature[t, first + k], threshold[t, first + k] = j, edges[j][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = -rate * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + l2)
        margin += leaf[t, at]
    return BoostedTrees(base, feature, threshold, leaf)


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from scores to label shares, as (score, share) knots for interpolation.

    Neighbouring groups of equal scores are pooled until shares rise; every share
    is pulled towards one half by one pseudo-label, so none is exactly 0 or 1.
    """
    if len(score) == 0:
        return np.array([0.0]), np.array([0.5])
    points, at = np.unique(score, return_inverse=True)
    blocks: list[list[float]] = []
    for low, ones, rows in zip(points, np.bincount(at, y), np.bincount(at)):
        blocks.append([low, low, ones, rows])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, high, ones, rows = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + ones, blocks[-1][3] + rows]
    knots, shares = [], []
    for low, high, ones, rows in blocks:
        share = (ones + 0.5) / (rows + 1.0)
        knots += [low, high] if high > low else [low]
        shares += [share, share] if high > low else [share]
    return np.array(knots), np.maximum.accumulate(shares)
