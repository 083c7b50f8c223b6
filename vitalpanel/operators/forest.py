"""A small seeded random-forest regressor in NumPy, for per-group models run inside
``applyInPandas`` (one group's rows per call).

Bagged regression trees: each tree sees a bootstrap sample and, at every node, a
random subset of features; splits minimise the squared error, found for all
thresholds of a feature at once from sorted cumulative sums.
"""

from __future__ import annotations

import numpy as np


class _Tree:
    def __init__(self, max_depth: int, min_leaf: int, max_features: int, rng: np.random.Generator):
        self.max_depth, self.min_leaf, self.max_features, self.rng = max_depth, min_leaf, max_features, rng
        self.feature, self.threshold, self.left, self.right, self.value = [], [], [], [], []

    def _leaf(self, y):
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(float(y.mean()))
        return len(self.value) - 1

    def _best_split(self, x, y):
        n, k = x.shape
        best = (None, None, np.inf)
        for f in self.rng.choice(k, size=min(self.max_features, k), replace=False):
            order = np.argsort(x[:, f], kind="mergesort")
            xs, ys = x[order, f], y[order]
            csum, csq = np.cumsum(ys), np.cumsum(ys * ys)
            left_n = np.arange(1, n)
            left_sum, left_sq = csum[:-1], csq[:-1]
            right_sum, right_sq = csum[-1] - left_sum, csq[-1] - left_sq
            right_n = n - left_n
            sse = (left_sq - left_sum ** 2 / left_n) + (right_sq - right_sum ** 2 / right_n)
            valid = (xs[1:] > xs[:-1]) & (left_n >= self.min_leaf) & (right_n >= self.min_leaf)
            if not valid.any():
                continue
            sse = np.where(valid, sse, np.inf)
            i = int(np.argmin(sse))
            if sse[i] < best[2]:
                best = (int(f), float((xs[i] + xs[i + 1]) / 2.0), float(sse[i]))
        return best

    def build(self, x, y, depth=0):
        if depth >= self.max_depth or len(y) < 2 * self.min_leaf or np.all(y == y[0]):
            return self._leaf(y)
        f, t, _ = self._best_split(x, y)
        if f is None:
            return self._leaf(y)
        node = self._leaf(y)
        mask = x[:, f] <= t
        self.feature[node], self.threshold[node] = f, t
        self.left[node] = self.build(x[mask], y[mask], depth + 1)
        self.right[node] = self.build(x[~mask], y[~mask], depth + 1)
        return node

    def predict(self, x):
        feature, threshold = np.array(self.feature), np.array(self.threshold)
        left, right, value = np.array(self.left), np.array(self.right), np.array(self.value)
        node = np.zeros(len(x), dtype=int)
        for _ in range(self.max_depth + 1):
            f = feature[node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = np.where(inner, x[np.arange(len(x)), np.maximum(f, 0)] <= threshold[node], False)
            node = np.where(inner, np.where(go_left, left[node], right[node]), node)
        return value[node]


class RandomForestRegressor:
    def __init__(self, n_trees: int = 50, max_depth: int = 10, min_leaf: int = 1, max_features: float = 1.0,
                 seed: int = 42):
        self.n_trees, self.max_depth, self.min_leaf = n_trees, max_depth, min_leaf
        self.max_features, self.seed = max_features, seed
        self.trees: list[_Tree] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "RandomForestRegressor":
        rng = np.random.default_rng(self.seed)
        k = x.shape[1]
        m = max(1, int(round(self.max_features * k)))
        self.trees = []
        for _ in range(self.n_trees):
            idx = rng.integers(0, len(y), size=len(y))
            tree = _Tree(self.max_depth, self.min_leaf, m, rng)
            tree.build(x[idx], y[idx])
            self.trees.append(tree)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.mean([t.predict(x) for t in self.trees], axis=0)
