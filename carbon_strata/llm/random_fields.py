"""Conditional random fields (CRFs) with pairwise potentials: sum-product inference and training.

Documents are batched as disjoint components of one graph, so each step takes only a few vectorized operations.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from carbon_strata.llm.arrays import find_sorted_indices

LOOPY_SWEEPS = 6


class Edges(NamedTuple):
    """Edges that share the potential matrix at index ``kind``, whose rows are indexed by head label."""

    kind: int
    heads: np.ndarray
    tails: np.ndarray


class Graph(NamedTuple):
    """A CRF input graph: one row of hashed features per node, plus the edge sets."""

    features: np.ndarray
    edges: list[Edges]


class Beliefs(NamedTuple):
    """Node marginals and, per edge set, the head and tail beliefs excluding each edge's own message."""

    marginals: np.ndarray
    ends: list[tuple[np.ndarray, np.ndarray]]


Inference = Callable[[np.ndarray, list[Edges], np.ndarray], Beliefs]


def tree_beliefs(
    scores: np.ndarray, levels: list[Edges], potentials: np.ndarray
) -> Beliefs:
    """Compute exact marginals on a forest with one upward and one downward pass of belief propagation.

    Edges must point from parent to child, and ``levels`` must be ordered from the roots down.
    """
    log_beliefs = scores.copy()
    upward = []
    edge_beliefs = []
    for kind, parents, children in reversed(levels):
        child_beliefs = _softmax(log_beliefs[children])
        message = np.log(child_beliefs @ potentials[kind].T)
        np.add.at(log_beliefs, parents, message)
        upward.append((child_beliefs, message))
    for (kind, parents, children), (child_beliefs, message) in zip(
        levels, reversed(upward)
    ):
        parent_beliefs = _softmax(log_beliefs[parents] - message)
        log_beliefs[children] += np.log(parent_beliefs @ potentials[kind])
        edge_beliefs.append((parent_beliefs, child_beliefs))
    return Beliefs(_softmax(log_beliefs), edge_beliefs)


def loopy_beliefs(
    scores: np.ndarray, edges: list[Edges], potentials: np.ndarray
) -> Beliefs:
    """Approximate the marginals of an arbitrary graph with loopy belief propagation.

    The iteration count is fixed, so disjoint components cannot affect each other's results.
    """
    log_beliefs, messages = scores, [(0.0, 0.0)] * len(edges)
    for _ in range(LOOPY_SWEEPS):
        edge_beliefs = [
            (
                _softmax(log_beliefs[heads] - to_head),
                _softmax(log_beliefs[tails] - to_tail),
            )
            for (_, heads, tails), (to_head, to_tail) in zip(edges, messages)
        ]
        messages = [
            (np.log(tail @ potentials[kind].T), np.log(head @ potentials[kind]))
            for (kind, _, _), (head, tail) in zip(edges, edge_beliefs)
        ]
        targets = np.concatenate(
            [nodes for _, *endpoints in edges for nodes in endpoints]
        )
        log_beliefs = scores + _sum_rows(
            targets,
            np.concatenate([msg for pair in messages for msg in pair]),
            len(scores),
        )
    return Beliefs(_softmax(log_beliefs), edge_beliefs)


@dataclass
class RandomField:
    """A pairwise CRF model.

    ``weights`` has a row of per-label weights for each of the sorted ``features``, plus a final row of
    zeros for unseen features. ``couplings`` holds the log-potentials for each edge kind.
    """

    infer: Inference
    features: np.ndarray
    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label for each node."""
        scores = sum(
            self.weights[find_sorted_indices(self.features, column)]
            for column in graph.features.T
        )
        return self.infer(scores, graph.edges, np.exp(self.couplings)).marginals


def fit_field(
    graph: Graph,
    labels: np.ndarray,
    shape: tuple[int, int],
    infer: Inference,
    steps: int = 80,
    ridge: float = 0.1,
) -> RandomField:
    """Fit a CRF by regularized maximum likelihood with Adam. ``shape`` is (number of edge kinds, number of labels)."""
    n_kinds, n_labels = shape
    features, codes = np.unique(graph.features, return_inverse=True)
    # Deduplicate feature rows so that nodes with identical features are scored only once.
    unique_rows, inverse = np.unique(
        codes.reshape(graph.features.shape), axis=0, return_inverse=True
    )
    inverse = inverse.ravel()
    model = RandomField(
        infer,
        features,
        np.zeros((len(features) + 1, n_labels)),
        np.zeros((n_kinds, *[n_labels] * 2)),
    )
    one_hot = np.eye(n_labels)[labels]
    observed_pairs = np.zeros_like(model.couplings)
    for kind, heads, tails in graph.edges:
        observed_pairs[kind] += one_hot[heads].T @ one_hot[tails]

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        potentials = np.exp(model.couplings)
        pair_grad = observed_pairs.copy()
        beliefs = infer(
            sum(model.weights[column] for column in unique_rows.T)[inverse],
            graph.edges,
            potentials,
        )
        for (kind, _, _), (head, tail) in zip(graph.edges, beliefs.ends):
            normalizers = np.einsum("el,el->e", head @ potentials[kind], tail)
            pair_grad[kind] -= potentials[kind] * (
                (head / normalizers[:, None]).T @ tail
            )
        errors = _sum_rows(inverse, one_hot - beliefs.marginals, len(unique_rows))
        return (
            _sum_rows(
                unique_rows.ravel(),
                np.repeat(errors, unique_rows.shape[1], axis=0),
                len(model.weights),
            ),
            pair_grad,
        )

    parameters = (model.weights, model.couplings)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, steps + 1):
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, compute_gradients(), moments
        ):
            gradient = gradient - ridge * param
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.2 * (gradient**2 - second_moment)
            param += (
                0.4
                * (1 - step / (steps + 1))
                * first_moment
                / (np.sqrt(second_moment) + 0.1)
            )
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    # With few labels, reducing column by column is several times faster than along each row.
    by_label = np.ascontiguousarray(scores.T)
    exp_scores = np.exp(by_label - by_label.max(axis=0))
    return (exp_scores / exp_scores.sum(axis=0)).T


def _sum_rows(targets: np.ndarray, rows: np.ndarray, n_targets: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(targets, column, n_targets) for column in rows.T]
    )
