"""A generalised additive model with pairwise interactions, in numpy.

Features are cut into bins.  Shallow trees are boosted on one feature at a
time, in turn, and add up to one lookup table per feature; the pairs of
features that explain most of what is left get tables of their own.  A score
is the sum of one entry of each table.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np

BINS = 24
ROUNDS = 150
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.15
RIDGE = 2.0


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The step of each bin by a tree over adjacent bins."""
    step = np.full(len(gradient), gradient.sum() / (weight.sum() + RIDGE))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + RIDGE) + (gradient.sum() - g)**2 / (weight.sum() - w + RIDGE)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > gradient.sum()**2 / (weight.sum() + RIDGE) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return step


def _corners(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-way table into four corners: gain and steps."""
    def sums(table: np.ndarray) -> np.ndarray:
        low = table.cumsum(0).cumsum(1)
        left, top, all_ = low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        inner = low[:-1, :-1]
        return np.stack([inner, left - inner, top - inner, all_ - left - top + inner])

    g, w = sums(gradient), sums(weight)
    gain = (g**2 / (w + RIDGE)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = g[:, i, j] / (w[:, i, j] + RIDGE)
    table = np.empty_like(gradient)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = step
    return float(gain[i, j]), table


@dataclass
class AdditiveModel:
    """Bin edges, lookup tables and interaction tables of a fitted model."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[b[i]]
        for (i, j), table in self.pairs.items():
            total += table[b[i], b[j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit to the rows of ``x`` with labels 0 and 1; without rows, or with one
    label alone, the model scores every row alike."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not 0 < y.sum() < len(y):
        return model
    bins, total = model.bins(x), np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for b, table in zip(bins, model.tables):
            g, w = (np.bincount(b, s, len(table)) for s in slopes())
            step = RATE * _tree(g, w, 2)
            table += step
            total += step[b]

    def corners(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return _corners(*(np.bincount(bins[i] * shape[1] + bins[j], s, shape[0] * shape[1]).reshape(shape) for s in slopes()))

    wide = [i for i, table in enumerate(model.tables) if len(table) > 1]
    ranked = sorted(itertools.combinations(wide, 2), key=lambda pair: -corners(*pair)[0])[:PAIRS]
    for i, j in ranked:
        model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * corners(i, j)[1]
            table += step
            total += step[bins[i], bins[j]]
    return model
