"""A small gradient-boosted classifier, for models that are fitted to a bounded sample and sent to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Thresholds tried for each feature.
BINS = 16
#: Keeps the values of leaves with few examples small.
RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Trees that ask one question a level: ``feature`` and ``threshold`` by tree and level, ``value`` by tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for every row of ``x``."""
        total = np.full(len(x), self.start)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            total += value[(x[:, feature] > threshold) @ (1 << np.arange(len(feature)))]
        return total


def logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_boosted_trees(x: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit trees to rows ``x`` with a boolean ``label`` by Newton steps on the log loss."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[:-1], axis=0)
    above = x[:, :, None] > edges.T[None]  # by row, feature and threshold
    share = np.clip(label.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    margin = np.full(len(x), start)
    features, thresholds, values = [], [], []
    for _ in range(trees):
        p = logistic(margin)
        slope, weight = label - p, p * (1 - p)
        leaf, feature, threshold = np.zeros(len(x), int), [], []
        for level in range(depth):
            gain = np.zeros(above.shape[1:])
            for part in range(1 << level):
                rows = leaf == part
                up = np.tensordot(np.stack([slope[rows], weight[rows]]), above[rows].astype(float), 1)
                whole = np.array([slope[rows].sum(), weight[rows].sum()])[:, None, None]
                gain += up[0] ** 2 / (up[1] + RIDGE) + (whole - up)[0] ** 2 / ((whole - up)[1] + RIDGE)
            f, t = np.unravel_index(gain.argmax(), gain.shape)
            leaf += above[:, f, t].astype(int) << level
            feature.append(f)
            threshold.append(edges[t, f])
        sums = np.bincount(leaf, slope, 1 << depth), np.bincount(leaf, weight, 1 << depth)
        value = rate * sums[0] / (sums[1] + RIDGE)
        margin += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(values), start)
