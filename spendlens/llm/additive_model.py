"""Generalised additive model with pairwise interactions (GA2M) for binary classification.

The log odds are a sum of lookup tables, one per feature and one per selected feature pair. Cyclic boosting updates
each table in turn with a shallow tree fitted on that table's bins. See Lou, Caruana, Gehrke and Hooker,
"Accurate Intelligible Models with Pairwise Interactions" (KDD 2013).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters."""

    rounds: int = 200
    learning_rate: float = 0.05
    bins: int = 256
    leaves: int = 3
    pairs: int = 6
    pair_bins: int = 32
    # L2 regularisation; shrinks the values of leaves with few rows.
    ridge: float = 1.0
    # Minimum deviance reduction for a split. Boosting stops early when none qualifies; increase for noisy labels.
    min_gain: float = 0.25


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return sigmoid(log_odds)

    def to_json(self) -> str:
        terms = [
            [
                term.features,
                [edges.tolist() for edges in term.edges],
                term.table.tolist(),
            ]
            for term in self.terms
        ]
        return json.dumps({"intercept": self.intercept, "terms": terms})

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        data = json.loads(text)
        terms = (
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in data["terms"]
        )
        return cls(data["intercept"], tuple(terms))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. With no rows, the model predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept)
    booster = _Booster(rows, labels, intercept, config)
    varying_features = np.flatnonzero(np.ptp(rows, axis=0)).tolist()
    main_effects = [
        _init_term({feature: _compute_bin_edges(rows[:, feature], config.bins)})
        for feature in varying_features
    ]
    booster.cycle(main_effects)
    coarse_edges = {
        feature: _compute_bin_edges(rows[:, feature], config.pair_bins)
        for feature in varying_features
    }
    candidates = [
        _init_term(dict(pair)) for pair in combinations(coarse_edges.items(), 2)
    ]
    interactions = sorted(candidates, key=booster.promise, reverse=True)[: config.pairs]
    booster.cycle(interactions)
    return AdditiveModel(
        intercept,
        tuple(term for term in main_effects + interactions if term.table.any()),
    )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values: at quantiles, and in the widest gaps to isolate rare clusters."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), num_bins - num_bins // 8 + 1)[1:-1],
    )
    gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[: num_bins // 8]
    lower_indices = np.union1d(
        np.minimum(quantile_indices, len(unique_values) - 2), gap_indices
    )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _init_term(bin_edges: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(bin_edges),
        tuple(bin_edges.values()),
        np.zeros([len(edges) + 1 for edges in bin_edges.values()]),
    )


class _Booster:
    """Holds the training data and current log odds, and fits trees on histograms of residual and Hessian sums."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ) -> None:
        self._rows = rows
        self._labels = labels
        self._settings = config
        self._log_odds = np.full(len(labels), intercept)

    def cycle(self, terms: list[Term]) -> None:
        """Boost the terms round-robin for the configured rounds, stopping early if no split has enough gain."""
        indexed_terms = [(term, term.cells(self._rows)) for term in terms]
        for _ in range(self._settings.rounds):
            if not sum(
                self._add_tree(term, bin_indices) for term, bin_indices in indexed_terms
            ):
                return

    def promise(self, interaction: Term) -> float:
        """Score a candidate interaction by the gain of its best four-quadrant split on the current residuals."""
        return float(
            self._quadrant_gains(
                self._sums(interaction, interaction.cells(self._rows))
            ).max()
        )

    def _add_tree(self, term: Term, bin_indices: np.ndarray) -> bool:
        histogram = self._sums(term, bin_indices)
        leaves = (
            self._intervals(histogram)
            if term.table.ndim == 1
            else self._quadrants(histogram)
        )
        if len(leaves) < 2:
            return False
        tree = np.zeros_like(term.table)
        for leaf in leaves:
            tree[leaf] = histogram[0][leaf].sum() / (
                histogram[1][leaf].sum() + self._settings.ridge
            )
        tree *= self._settings.learning_rate
        term.table[:] += tree
        self._log_odds += tree.ravel()[bin_indices]
        return True

    def _sums(self, term: Term, bin_indices: np.ndarray) -> np.ndarray:
        probs = sigmoid(self._log_odds)
        histogram = [
            np.bincount(bin_indices, weights, term.table.size)
            for weights in (self._labels - probs, probs * (1 - probs))
        ]
        return np.reshape(histogram, (2, *term.table.shape))

    def _fit(self, leaf_sums: np.ndarray) -> np.ndarray:
        return leaf_sums[0] ** 2 / (leaf_sums[1] + self._settings.ridge)

    def _intervals(self, histogram: np.ndarray) -> list[slice]:
        """Grow a single-feature tree best-first and return its leaves as bin slices."""
        leaves = [slice(0, histogram.shape[1])]
        while len(leaves) < self._settings.leaves:
            gain, split, index = max(
                (*self._best_cut(histogram, leaf), index)
                for index, leaf in enumerate(leaves)
            )
            if gain <= self._settings.min_gain:
                break
            leaves[index : index + 1] = [
                slice(leaves[index].start, split),
                slice(split, leaves[index].stop),
            ]
        return leaves

    def _best_cut(self, histogram: np.ndarray, leaf: slice) -> tuple[float, int]:
        left_sums = histogram[:, leaf].cumsum(axis=1)
        total = left_sums[:, -1:]
        gains = self._fit(left_sums) + self._fit(total - left_sums) - self._fit(total)
        return float(gains.max()), leaf.start + int(gains.argmax()) + 1

    def _quadrants(self, histogram: np.ndarray) -> list[tuple[slice, ...]]:
        """Split each of two features once and return the leaves. Splits are searched jointly to detect interactions."""
        gains = self._quadrant_gains(histogram)
        if gains.max() <= self._settings.min_gain * 3:
            return []
        splits = np.unravel_index(gains.argmax(), gains.shape)
        return list(
            product(*((slice(split + 1), slice(split + 1, None)) for split in splits))
        )

    def _quadrant_gains(self, histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
        return sum(map(self._fit, quadrants)) - self._fit(total)
