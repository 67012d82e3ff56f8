"""Small gradient-boosted decision trees for yes-or-no questions about a few thousand rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, TREES, RATE, BINS, LEAST = 3, 40, 0.3, 32, 1.0


@dataclass
class BoostedTrees:
    """Complete binary trees: the feature and cut of each inner node, and the value of each leaf."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for features, cuts, values in zip(self.features, self.cuts, self.values, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            out += values[node - len(features)]
        return out

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES) -> BoostedTrees:
    """Boost ``trees`` trees on 0-1 ``labels`` by the second-order expansion of the logistic loss."""
    inner = 2**DEPTH - 1
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), int), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)))
    margin = np.full(len(rows), model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), int)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            feature, cut = _best_cut(binned[here], slope[here], bend[here]) if len(here) else (0, None)
            if cut is not None:
                model.features[tree, at], model.cuts[tree, at] = feature, edges[feature][cut]
                node[here] = 2 * at + 1 + (binned[here, feature] > cut)
            else:
                node[here] = 2 * at + 1
        leaf = node - inner
        values = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + LEAST)
        model.values[tree] = values
        margin += values[leaf]
    return model


def _best_cut(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int | None]:
    """The feature and bin after which a split lowers the loss most, or no bin if none does."""
    best, found = 1e-6, (0, None)
    whole = slope.sum() ** 2 / (bend.sum() + LEAST)
    for feature in range(binned.shape[1]):
        g = np.bincount(binned[:, feature], slope).cumsum()
        h = np.bincount(binned[:, feature], bend).cumsum()
        gain = g[:-1] ** 2 / (h[:-1] + LEAST) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + LEAST) - whole
        if len(gain) and gain.max() > best:
            best, found = gain.max(), (feature, int(gain.argmax()))
    return found
