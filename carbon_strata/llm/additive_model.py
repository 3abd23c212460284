"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are an intercept plus one lookup table entry per feature and per selected feature pair.
Tables are learned by cyclic gradient boosting of shallow trees over the binned features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with few samples."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 80
    pair_cycles: int = 25
    leaves: int = 3
    learning_rate: float = 0.04
    ridge: float = 2.0


@dataclass
class Term:
    """The lookup table for one feature or feature pair, with each feature's bin ``edges``."""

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


@dataclass
class AdditiveModel:
    """A binary classifier whose log-odds are the sum of an intercept and lookup table entries."""

    intercept: float
    terms: list[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _logistic(log_odds)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, the model predicts the smoothed positive rate (0.5 for empty input).
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    )
    if labels.all() or not labels.any():
        return model
    log_odds = np.full(len(labels), model.intercept)

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log-likelihood per table cell."""
        probs = _logistic(log_odds)
        sums = [
            np.bincount(cells, weights, term.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(terms: list[Term], cycles: int) -> None:
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(cycles):
            for term, cells in zip(terms, cells_by_term):
                fit_tree = (
                    _fit_interval_tree if term.table.ndim == 1 else _fit_pair_tree
                )
                step = (
                    settings.learning_rate
                    * fit_tree(build_histogram(term, cells), settings)[1]
                )
                term.table += step
                np.add(log_odds, step.ravel()[cells], out=log_odds)
        model.terms += terms

    def init_terms(order: int, bins: int) -> list[Term]:
        edges = [_bin_edges(column, bins) for column in rows.T]
        specs = [
            (features, [edges[i] for i in features])
            for features in combinations(range(len(edges)), order)
        ]
        return [
            Term(
                features, tuple(term_edges), np.zeros([len(e) + 1 for e in term_edges])
            )
            for features, term_edges in specs
        ]

    boost(init_terms(1, settings.bins), settings.cycles)
    pairs = init_terms(2, settings.pair_bins)
    pairs.sort(
        key=lambda term: -_fit_pair_tree(
            build_histogram(term, term.cells(rows)), settings
        )[0]
    )
    boost(pairs[: settings.pairs], settings.pair_cycles)
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between values: most at quantiles, some in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.linspace(0, 1, bins - bins // 4), method="lower")
    indices = np.union1d(
        np.searchsorted(distinct, quantiles),
        np.argsort(-np.diff(distinct), kind="stable")[: bins // 4],
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _leaf_gain(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + settings.ridge)


def _leaf_value(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return sums[0] / (sums[1] + settings.ridge)


def _fit_interval_tree(
    sums: np.ndarray, settings: BoostingSettings
) -> tuple[float, np.ndarray]:
    """Fit a single-feature tree, best split first, and return its gain and per-bin values."""
    prefix = np.pad(sums.cumsum(axis=1), [(0, 0), (1, 0)])
    splits = np.array([0, sums.shape[1]])
    candidates = np.arange(sums.shape[1])
    for _ in range(settings.leaves - 1):
        leaf = np.searchsorted(splits, candidates, "right")
        left = prefix[:, candidates] - prefix[:, splits[leaf - 1]]
        right = prefix[:, splits[leaf]] - prefix[:, candidates]
        gains = (
            _leaf_gain(left, settings)
            + _leaf_gain(right, settings)
            - _leaf_gain(left + right, settings)
        )
        splits = np.union1d(splits, gains.argmax())
    leaf_sums = np.diff(prefix[:, splits], axis=1)
    return _leaf_gain(leaf_sums, settings).sum(), np.repeat(
        _leaf_value(leaf_sums, settings), np.diff(splits)
    )


def _fit_pair_tree(
    sums: np.ndarray, settings: BoostingSettings
) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree that splits on one feature, then on the other in each branch."""

    def split_rows_first(histogram: np.ndarray) -> tuple[float, np.ndarray]:
        prefix = np.pad(
            histogram.cumsum(axis=1).cumsum(axis=2), [(0, 0), (1, 0), (1, 0)]
        )
        branches = [
            (left, left[:, :, -1:] - left) for left in (prefix, prefix[:, -1:] - prefix)
        ]
        gains = [
            _leaf_gain(left, settings) + _leaf_gain(right, settings)
            for left, right in branches
        ]
        total_gains = gains[0].max(axis=1) + gains[1].max(axis=1)
        row = total_gains.argmax()
        values = np.zeros(histogram.shape[1:])
        for branch_values, gain, (left, right) in zip(
            (values[:row], values[row:]), gains, branches
        ):
            column = gain[row].argmax()
            branch_values[:, :column] = _leaf_value(left[:, row, column], settings)
            branch_values[:, column:] = _leaf_value(right[:, row, column], settings)
        return total_gains[row], values

    row_first_fit, (gain, values) = split_rows_first(sums), split_rows_first(
        sums.swapaxes(1, 2)
    )
    return row_first_fit if row_first_fit[0] >= gain else (gain, values.T)
