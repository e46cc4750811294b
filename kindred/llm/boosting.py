"""Gradient-boosted trees in flat numpy arrays, with monotonic constraints and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: node i has children 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray    # (trees, nodes)
    thresholds: np.ndarray  # (trees, nodes); a greater value goes right
    leaves: np.ndarray      # (trees, leaves)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the trees' leaf values, all rows stepping down a tree together."""
        total, index = np.full(len(rows), self.base), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[index, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 32, penalty: float = 1.0) -> Trees:
    """Fit logistic loss by Newton steps on binned features.

    ``monotone`` maps a feature to +1 or -1, the direction in which the prediction may move as
    it grows. A split against the direction is not taken, and the two sides of a split may not
    cross the middle of its values further down.
    """
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], 1)
    sign = np.array([(monotone or {}).get(f, 0) for f in range(width)])[:, None]
    rate_of_ones = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    margin, inner = np.full(n, base), 2**depth - 1
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node, low, high = np.zeros(n, np.int64), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            mine = np.flatnonzero(node == at)
            low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
            if len(mine):
                cell = (binned[mine] + np.arange(width) * bins).ravel()
                sums = [np.bincount(cell, np.repeat(v[mine], width), width * bins).reshape(width, bins).cumsum(1)
                        for v in (slope, curve)]
                (g, h), (all_g, all_h) = sums, (slope[mine].sum(), curve[mine].sum())
                left = np.clip(g / (h + penalty), low[at], high[at])
                right = np.clip((all_g - g) / (all_h - h + penalty), low[at], high[at])
                worth = lambda value, a, b: a * value - (b + penalty) * value**2 / 2
                whole = worth(np.clip(all_g / (all_h + penalty), low[at], high[at]), all_g, all_h)
                gain = worth(left, g, h) + worth(right, all_g - g, all_h - h) - whole
                gain[(sign * (right - left) < 0) | (h < 1e-3) | (all_h - h < 1e-3)] = 0
                for f, e in enumerate(edges):
                    gain[f, len(e):] = 0
                f, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[f, cut] > 1e-6:
                    out.features[tree, at], out.thresholds[tree, at] = f, edges[f][cut]
                    if sign[f, 0]:
                        middle = (left[f, cut] + right[f, cut]) / 2
                        (high if sign[f, 0] > 0 else low)[2 * at + 1] = middle
                        (low if sign[f, 0] > 0 else high)[2 * at + 2] = middle
                node[mine] = 2 * at + 1 + (rows[mine, out.features[tree, at]] > out.thresholds[tree, at])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        out.leaves[tree] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        margin += out.leaves[tree][leaf]
    return out


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (score, chance) with the least squared error; read between by interpolation."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # [sum of labels, count, first score, last score]
    for score, label in zip(scores[order], labels[order]):
        blocks.append([label, 1, score, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2], last]
    if not blocks:
        return np.array([0.0]), np.array([0.5])
    return (np.array([x for b in blocks for x in b[2:]]), np.repeat([b[0] / b[1] for b in blocks], 2))
