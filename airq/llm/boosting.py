"""Gradient-boosted regression trees for yes-or-no labels, on a few hundred features at most."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Full binary trees of one depth: a feature and a threshold for each inner node, a value for each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        inner, each = self.features.shape[1], np.arange(len(rows))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), np.int64)
            while inner and node.min(initial=inner) < inner:
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += values[node - inner]
        return total


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 16) -> BoostedTrees:
    """Fit trees one by one to what the ones before leave unexplained."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    cuts = [c[c < column.max()] for c, column in zip(cuts, rows.T)]
    cuts = [c if len(c) or column.min() == column.max() else np.array([column.min()]) for c, column in zip(cuts, rows.T)]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], axis=1)
    width, inner = bins + 1, 2**depth - 1
    flat = binned + np.arange(rows.shape[1]) * width
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    at, grown = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-at))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        features, thresholds, values = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            g, h = (
                np.bincount(flat[here].ravel(), np.repeat(x[here], rows.shape[1]), rows.shape[1] * width).reshape(-1, width).cumsum(axis=1)
                for x in (slope, bend)
            )
            gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
            column, cut = np.unravel_index(np.argmax(gain), gain.shape)
            if cut < len(cuts[column]):
                features[i], thresholds[i] = column, cuts[column][cut]
            node[here] = 2 * i + 1 + (rows[here, features[i]] > thresholds[i])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        at = at + values[leaf]
        grown.append((features, thresholds, values))
    return BoostedTrees(*(np.array(x) for x in zip(*grown)), start)
