"""Small decision trees in numpy: one regression tree, or a boosted sum of them.

A tree is complete to its depth and lies flat in three arrays, so that scoring
is one comparison per level for all rows at once.  Node i has the children
2i + 1 and 2i + 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node arrays of several trees, one row each; scores add up."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float = 0.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.features.shape[1]
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - inner]
        return total


def _best_split(rows, gradient, hessian, cuts, signs, low, high):
    """(gain, feature, limit) of the best split that keeps the wanted directions."""
    best = (1e-6, 0, np.inf)
    total_g, total_h = gradient.sum(), hessian.sum()
    for f, sign in enumerate(signs):
        at = np.searchsorted(cuts[f], rows[:, f])
        left_g = np.cumsum(np.bincount(at, gradient, len(cuts[f]) + 1))[:-1]
        left_h = np.cumsum(np.bincount(at, hessian, len(cuts[f]) + 1))[:-1]
        right_g, right_h = total_g - left_g, total_h - left_h
        left, right = (np.clip(-g / (h + 1.0), low, high) for g, h in ((left_g, left_h), (right_g, right_h)))
        gain = left_g ** 2 / (left_h + 1) + right_g ** 2 / (right_h + 1) - total_g ** 2 / (total_h + 1)
        gain[(left_h < 0.5) | (right_h < 0.5) | (sign * (right - left) < 0)] = 0
        if len(gain) and gain.max() > best[0]:
            i = int(gain.argmax())
            best = (gain[i], f, cuts[f][i])
    return best


def _grow(rows, gradient, hessian, depth, cuts, signs):
    """One tree; a node's value stays within the bounds that the splits above set."""
    inner = 2 ** depth - 1
    features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
    leaves = np.zeros(inner + 1)
    open_nodes = [(0, np.arange(len(rows)), -np.inf, np.inf)]
    while open_nodes:
        node, own, low, high = open_nodes.pop()
        g, h = gradient[own], hessian[own]
        if node >= inner:
            leaves[node - inner] = np.clip(-g.sum() / (h.sum() + 1.0), low, high) if len(own) else 0.0
            continue
        gain, f, limit = _best_split(rows[own], g, h, cuts, signs, low, high) if len(own) else (0, 0, np.inf)
        features[node], limits[node] = f, limit
        right = rows[own, f] > limit
        bounds = [(low, high), (low, high)]
        if signs[f] and np.isfinite(limit):
            values = [np.clip(-g[s].sum() / (h[s].sum() + 1.0), low, high) for s in (~right, right)]
            middle = sum(values) / 2
            bounds = [(low, middle), (middle, high)] if signs[f] > 0 else [(middle, high), (low, middle)]
        open_nodes += [(2 * node + 1, own[~right], *bounds[0]), (2 * node + 2, own[right], *bounds[1])]
    return features, limits, leaves


def _cuts(rows: np.ndarray, bins: int) -> list[np.ndarray]:
    out = []
    for column in rows.T:
        values = np.unique(column)
        middles = (values[1:] + values[:-1]) / 2
        out.append(middles if len(middles) <= bins else np.unique(np.quantile(middles, np.linspace(0, 1, bins))))
    return out


def boosted_trees(rows, labels, signs=None, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 64) -> Trees:
    """Gradient-boosted trees whose score is the log-odds of label 1.

    ``signs`` has, for each feature, 1 if the score may only rise with it, -1
    if it may only fall, and 0 if it is free.
    """
    signs = signs or [0] * rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(np.zeros((0, 2 ** depth - 1), np.int64), np.zeros((0, 2 ** depth - 1)), np.zeros((0, 2 ** depth)),
                  float(np.log(share / (1 - share))))
    cuts, grown, score = _cuts(rows, bins), [], np.full(len(rows), model.start)
    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-score))
        features, limits, leaves = _grow(rows, chance - labels, chance * (1 - chance), depth, cuts, signs)
        grown.append((features, limits, leaves * rate))
        score += Trees(*(x[None] for x in grown[-1])).score(rows)
    return Trees(*map(np.array, zip(*grown)), model.start) if grown else model


def decision_tree(rows, labels, depth: int = 5) -> Trees:
    """One tree whose score is above 0 where label 1 prevails."""
    grown = _grow(rows, 1.0 - 2.0 * labels, np.ones(len(rows)), depth, _cuts(rows, 256), [0] * rows.shape[1])
    return Trees(*(x[None] for x in grown))
