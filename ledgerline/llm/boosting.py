"""A small gradient-boosted tree classifier in numpy, for models trained when a job starts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth; node ``i`` has children ``2i + 1`` and ``2i + 2``, leaves come last."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        margin = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def _best_split(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    """Feature and threshold with the largest gain; (0, inf) sends every row left."""
    best = (1e-9, 0, np.inf)
    total_g, total_h = gradient.sum(), hessian.sum()
    for f, values in enumerate(cuts):
        if not len(values):
            continue
        place = np.searchsorted(values, x[:, f], side="left")
        g = np.cumsum(np.bincount(place, gradient, len(values) + 1))[:-1]
        h = np.cumsum(np.bincount(place, hessian, len(values) + 1))[:-1]
        gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
        k = int(gain.argmax())
        if gain[k] > best[0]:
            best = (gain[k], f, values[k])
    return best[1], best[2]


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Boosted trees for logistic loss; the same rows always give the same model."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1], method="lower")) for column in x.T]
    inner = 2**depth - 1
    share = y.mean()
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    margin = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            if len(here):
                f, cut = _best_split(x[here], gradient[here], hessian[here], cuts)
                model.feature[t, i], model.threshold[t, i] = f, cut
                node[here] = 2 * i + 1 + (x[here, f] > cut)
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, hessian, inner + 1)
        model.leaf[t] = rate * g / (h + 1)
        margin += model.leaf[t][leaf]
    return model
