"""Two boosted models on binned features: an additive model of lookup tables, and trees.

Both are fitted on a bounded sample held in memory and score whole tables inside tasks.
"""

from __future__ import annotations

import numpy as np

SMOOTHING = 1.0  # weight of a leaf's pull towards zero


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int, int]:
    """Gain, axis and place of the best straight cut through a histogram of gradients."""
    best = (1e-6, -1, 0)
    for axis in range(g.ndim):
        others = tuple(a for a in range(g.ndim) if a != axis)
        left_g, left_h = np.cumsum(g.sum(others)), np.cumsum(h.sum(others))
        all_g, all_h = left_g[-1], left_h[-1]
        gain = left_g**2 / (left_h + SMOOTHING) + (all_g - left_g) ** 2 / (all_h - left_h + SMOOTHING)
        at = int(np.argmax(gain[:-1])) if len(gain) > 1 else -1
        if at >= 0 and gain[at] - all_g**2 / (all_h + SMOOTHING) > best[0]:
            best = (float(gain[at] - all_g**2 / (all_h + SMOOTHING)), axis, at + 1)
    return best


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A tree over the cells of a histogram, given as each cell's value."""
    _, axis, at = _best_cut(g, h) if depth else (0, -1, 0)
    if axis < 0:
        return np.full(g.shape, -g.sum() / (h.sum() + SMOOTHING))
    parts = [_shallow_tree(*half, depth - 1) for half in zip(np.split(g, [at], axis), np.split(h, [at], axis), strict=True)]
    return np.concatenate(parts, axis)


class AdditiveModel:
    """Generalised additive model with pairwise interactions for a yes-or-no label.

    Each feature, and each of a few pairs of features, has a table of scores by
    bin.  Fitting visits them in turn and adds a small step of a shallow tree
    each time, so that no feature takes credit for another.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, bins: int = 32, pair_bins: int = 8, pairs: int = 5, rounds: int = 150, rate: float = 0.1):
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.intercept = float(np.log(share / (1 - share)))
        n = x.shape[1]
        self.terms: list[tuple[tuple[int, ...], list[np.ndarray]]] = [((i,), [_edges(x[:, i], bins)]) for i in range(n)] if len(y) else []
        self.tables = [np.zeros([len(e) + 1 for e in edges]) for _, edges in self.terms]
        if len(np.unique(y)) < 2:
            return
        logit = self._boost(x, y, np.full(len(y), self.intercept), range(n), rounds, rate)
        coarse = [_edges(x[:, i], pair_bins) for i in range(n)]
        p = _sigmoid(logit)
        gains = []
        for i in range(n):
            for j in range(i):
                term = ((i, j), [coarse[i], coarse[j]])
                cells, shape = self._cells(x, term)
                g, h = (np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in (p - y, p * (1 - p)))
                step = _shallow_tree(g, h, 2)
                gains.append((-float((g * step).sum()), i, j, term))
        for *_, term in sorted(gains, key=lambda gain: gain[:3], reverse=True)[:pairs]:
            self.terms.append(term)
            self.tables.append(np.zeros([len(e) + 1 for e in term[1]]))
        self._boost(x, y, logit, range(n, len(self.terms)), rounds // 3, rate)

    @staticmethod
    def _cells(x: np.ndarray, term: tuple) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(e) + 1 for e in term[1])
        return np.ravel_multi_index([np.searchsorted(e, x[:, i], "right") for i, e in zip(*term, strict=True)], shape), shape

    def _boost(self, x, y, logit, terms, rounds, rate) -> np.ndarray:
        cells = {t: self._cells(x, self.terms[t]) for t in terms}
        for _ in range(rounds):
            for t, (cell, shape) in cells.items():
                p = _sigmoid(logit)
                g, h = (np.bincount(cell, w, np.prod(shape)).reshape(shape) for w in (p - y, p * (1 - p)))
                step = rate * _shallow_tree(g, h, 2)
                self.tables[t] += step
                logit = logit + step.ravel()[cell]
        return logit

    def score(self, x: np.ndarray) -> np.ndarray:
        logit = np.full(len(x), self.intercept)
        for term, table in zip(self.terms, self.tables, strict=True):
            logit += table.ravel()[self._cells(x, term)[0]]
        return _sigmoid(logit)


class BoostedTrees:
    """Gradient-boosted trees for a yes-or-no label, calibrated by isotonic regression on rows kept apart."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 32, rate: float = 0.15):
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.intercept = float(np.log(share / (1 - share)))
        self.edges = [_edges(x[:, i], bins) for i in range(x.shape[1])] if len(y) else []
        self.trees: list = []
        self.levels = self.values = None
        if len(np.unique(y)) < 2:
            return
        apart = np.arange(len(y)) % 4 == 0
        binned, logit = self._bin(x), np.full(len(y), self.intercept)
        for _ in range(trees):
            p = _sigmoid(logit)
            tree = self._grow(binned[~apart], (p - y)[~apart], (p * (1 - p))[~apart], depth)
            self.trees.append(tree)
            logit += rate * self._walk(tree, binned)
        self.rate = rate
        self.levels, self.values = _isotonic(logit[apart], y[apart].astype(float))

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def _grow(self, binned, g, h, depth):
        """A leaf's value, or (feature, first bin of the right side, left tree, right tree)."""
        cuts = [_best_cut(np.bincount(b, g, len(e) + 1), np.bincount(b, h, len(e) + 1)) for b, e in zip(binned.T, self.edges, strict=True)]
        feature = int(np.argmax([gain if axis == 0 else -1 for gain, axis, _ in cuts])) if depth else -1
        if feature < 0 or cuts[feature][1] < 0:
            return -g.sum() / (h.sum() + SMOOTHING)
        left = binned[:, feature] < cuts[feature][2]
        return feature, cuts[feature][2], *(self._grow(binned[side], g[side], h[side], depth - 1) for side in (left, ~left))

    def _walk(self, tree, binned: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(binned), tree)
        feature, at, left, right = tree
        return np.where(binned[:, feature] < at, self._walk(left, binned), self._walk(right, binned))

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.levels is None:
            return np.full(len(x), _sigmoid(np.array(self.intercept)))
        binned = self._bin(x)
        logit = self.intercept + self.rate * sum(self._walk(tree, binned) for tree in self.trees)
        # the slope of the uncalibrated score orders rows that calibration puts level
        return 0.98 * np.interp(logit, self.levels, self.values) + 0.02 * _sigmoid(logit)


def _isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step values of y along x: neighbours out of order are pooled."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # sum of y, rows, sum of x
    for level, value in zip(x[order], y[order], strict=True):
        pools.append([value, 1.0, level])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[2] / p[1] for p in pools]), np.array([p[0] / p[1] for p in pools])
