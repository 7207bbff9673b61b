"""Test CRF message passing against brute-force enumeration of all labellings."""

from itertools import product

import numpy as np
import pytest

from draftlens.llm.crf import Forest, fit_crf, sum_product

FORESTS = [
    Forest.chains(np.array([4, 0, 1, 3])),
    Forest(
        np.array([0, 0, 1, 1, 0, 4, 5, 7, 7]), np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    ),
]


@pytest.mark.parametrize("forest", FORESTS)
def test_marginals_edges_and_normaliser_are_exact(forest):
    rng = np.random.default_rng(1)
    log_odds = rng.normal(size=len(forest.parent))
    coupling = rng.normal(size=(2, 2))
    labellings = np.array(list(product([0, 1], repeat=len(log_odds))))
    edge_states = (
        2 * labellings[:, forest.parent[forest.children]]
        + labellings[:, forest.children]
    )
    weights = np.exp(labellings @ log_odds + coupling.ravel()[edge_states].sum(axis=1))
    probs = weights / weights.sum()

    marginals, expected_edges, log_normaliser = sum_product(forest, log_odds, coupling)
    np.testing.assert_allclose(marginals, probs @ labellings)
    np.testing.assert_allclose(
        expected_edges.ravel(),
        [probs @ (edge_states == n).sum(axis=1) for n in range(4)],
    )
    assert log_normaliser == pytest.approx(np.log(weights.sum()))


def test_learned_coupling_improves_accuracy_on_noisy_features():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.random(300) < 0.5, 10)
    features = (labels + rng.normal(scale=0.8, size=len(labels)))[:, None]
    chains = Forest.chains(np.full(100, 30))
    predictions = fit_crf(chains, features, labels).marginals(chains, features) > 0.5
    assert (
        (predictions == labels).mean()
        > 0.85
        > 0.76
        > ((features[:, 0] > 0.5) == labels).mean()
    )
