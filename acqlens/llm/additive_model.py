"""A generalised additive model with pairwise interactions, for yes or no labels.

Features are cut into bins.  Boosting takes the features in turn, fits a
shallow tree of one feature to what is still unexplained, and adds it to that
feature's table of one number per bin.  Pairs of features are boosted the same
way once the single features have settled.  A row's score is the sum of the
numbers its bins hold.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS = 32
ROUNDS = 200
PAIRS = 6  # interactions that are learned
PAIR_ROUNDS = 60
RATE = 0.1
LEAST_ROWS = 5  # in a leaf
SMOOTHING = 1.0  # added to each leaf's weight


def _best_cut(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, w, n = np.cumsum(gradient), np.cumsum(weight), np.cumsum(count)
    gain = g**2 / (w + SMOOTHING) + (g[-1] - g) ** 2 / (w[-1] - w + SMOOTHING) - g[-1] ** 2 / (w[-1] + SMOOTHING)
    gain[(n < LEAST_ROWS) | (n[-1] - n < LEAST_ROWS)] = 0
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _leaves(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray, depth: int) -> np.ndarray:
    """A tree over one row of bins, as the value of each bin."""
    if depth and len(gradient) > 1:
        gain, at = _best_cut(gradient, weight, count)
        if gain > 1e-9:
            halves = ((slice(None, at)), (slice(at, None)))
            return np.concatenate([_leaves(gradient[h], weight[h], count[h], depth - 1) for h in halves])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + SMOOTHING))


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over a grid of bins: one cut across, then one along each half."""
    best = (0.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w, n = (x.T if turned else x for x in (gradient, weight, count))
        gain, at = _best_cut(g.sum(1), w.sum(1), n.sum(1))
        halves = [slice(None, at), slice(at, None)]
        cuts = [_best_cut(g[h].sum(0), w[h].sum(0), n[h].sum(0)) for h in halves]
        total = gain + sum(c[0] for c in cuts)
        if total > best[0]:
            rows = [_leaves(g[h].sum(0), w[h].sum(0), n[h].sum(0), 1) for h in halves]
            grid = np.repeat(np.stack(rows), [at, len(g) - at], axis=0)
            best = (total, grid.T if turned else grid)
    return best


class AdditiveModel:
    """Fit once on a sample, then score any number of rows by table look-ups."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        """`features` is rows by columns; `labels` are 0 or 1.  No rows give a score of 0.5."""
        n_features = features.shape[1]
        grid = np.linspace(0, 1, BINS + 1)[1:-1]
        self._edges = [np.unique(np.quantile(x, grid)) if len(x) else np.empty(0) for x in features.T]
        bins = self._bins(features)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self._base = float(np.log(share / (1 - share)))
        self._tables = np.zeros((n_features, BINS))
        self._pairs: list[tuple[int, int]] = []
        self._grids = np.zeros((0, BINS, BINS))
        if len(labels):
            self._fit(bins, labels.astype(float))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self._edges, features.T, strict=True)])

    def _fit(self, bins: np.ndarray, labels: np.ndarray) -> None:
        score = np.full(len(labels), self._base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return labels - p, p * (1 - p)

        counts = [np.bincount(b, minlength=BINS) for b in bins]
        for _ in range(ROUNDS):
            for i, b in enumerate(bins):
                gradient, weight = slopes()
                step = RATE * _leaves(
                    np.bincount(b, gradient, BINS), np.bincount(b, weight, BINS), counts[i], depth=2
                )
                self._tables[i] += step
                score += step[b]

        def grids(cell: np.ndarray) -> tuple[float, np.ndarray]:
            gradient, weight = slopes()
            sums = (np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (gradient, weight, np.ones(len(cell))))
            return _pair_leaves(*sums)

        cells = {(i, j): bins[i] * BINS + bins[j] for i, j in combinations(range(len(bins)), 2)}
        self._pairs = sorted(cells, key=lambda pair: -grids(cells[pair])[0])[:PAIRS]
        self._grids = np.zeros((len(self._pairs), BINS, BINS))
        for _ in range(PAIR_ROUNDS):
            for k, pair in enumerate(self._pairs):
                step = RATE * grids(cells[pair])[1]
                self._grids[k] += step
                score += step.ravel()[cells[pair]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        bins = self._bins(features)
        total = np.full(len(features), self._base)
        for table, b in zip(self._tables, bins, strict=True):
            total += table[b]
        for grid, (i, j) in zip(self._grids, self._pairs, strict=True):
            total += grid[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))
