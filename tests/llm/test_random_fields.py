"""Tests for belief propagation against brute-force enumeration of all label assignments."""

from itertools import product

import numpy as np
import pytest

from carbon_strata.llm.random_fields import Edges, loopy_beliefs, tree_beliefs

TREE_EDGES = [
    Edges(0, np.array([0, 0]), np.array([1, 2])),
    Edges(1, np.array([1, 1, 2]), np.array([3, 4, 5])),
]
CYCLIC_EDGES = [*TREE_EDGES, Edges(0, np.array([3]), np.array([5]))]


@pytest.mark.parametrize(
    ("infer", "edges", "error"),
    [
        (tree_beliefs, TREE_EDGES, 1e-12),
        (loopy_beliefs, TREE_EDGES, 1e-12),
        (loopy_beliefs, CYCLIC_EDGES, 0.01),
    ],
)
def test_marginals_match_brute_force_enumeration(infer, edges, error):
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(7, 3))
    potentials = np.exp(rng.normal(size=(2, 3, 3)))
    exact, nodes = np.zeros_like(scores), np.arange(7)
    for labels in map(np.array, product(range(3), repeat=7)):
        edge_factors = [
            potentials[kind][labels[heads], labels[tails]].prod()
            for kind, heads, tails in edges
        ]
        exact[nodes, labels] += np.exp(scores[nodes, labels].sum()) * np.prod(
            edge_factors
        )
    np.testing.assert_allclose(
        infer(scores, edges, potentials).marginals, exact / exact[0].sum(), atol=error
    )
