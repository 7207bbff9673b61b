"""A binary conditional random field (CRF) on a forest. Linear chains are represented as paths.

A node's features give the log-odds of label 1, and a pairwise potential table scores the labels of
each parent and child. All trees in a batch are processed together, one level at a time.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from draftlens.llm import ragged

_LBFGS_HISTORY_SIZE = 20
_CONVERGENCE_TOLERANCE = 1e-5


class Forest:
    """Trees stored as per-node ``parent`` index and ``depth`` arrays. Roots have depth 0."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        self.parent, self.depth = parent, depth
        self.children = np.flatnonzero(depth)
        by_depth = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depth))[:-1]
        )

    @classmethod
    def chains(cls, sizes: np.ndarray) -> "Forest":
        """Build linear chains of the given lengths, where each node's parent is the previous node."""
        depth = ragged.concat_ranges(0, sizes)
        return cls(np.arange(len(depth)) - 1, depth)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parent[nodes]]
        return flags


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters: unary ``weights`` and ``bias``, and pairwise ``coupling[parent label, child label]``."""

    weights: np.ndarray
    bias: float
    coupling: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each node, given its whole tree."""
        return sum_product(forest, self._log_odds(features), self.coupling)[0]

    def independent(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each node, ignoring pairwise potentials."""
        return sigmoid(self._log_odds(features))

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this rounds a row the same way regardless of its position in the batch.
        return (features * self.weights).sum(axis=1, dtype=float) + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def sum_product(
    forest: Forest, log_odds: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return node marginals, expected edge counts per label pair, and the log partition function.

    The upward pass computes each node's log-odds given its subtree; the downward pass adds evidence
    from the rest of the tree. On a chain these are the backward and forward passes, respectively.
    """
    subtree_log_odds = log_odds.astype(float)
    log_partition = 0.0
    for nodes in reversed(forest.levels):
        message = np.logaddexp(
            coupling[:, :1], coupling[:, 1:] + subtree_log_odds[nodes]
        )
        np.add.at(subtree_log_odds, forest.parent[nodes], message[1] - message[0])
        log_partition += message[0].sum()
    log_partition += np.logaddexp(0, subtree_log_odds[forest.roots]).sum()

    conditional_probs = sigmoid(subtree_log_odds + (coupling[:, 1:] - coupling[:, :1]))
    marginals = sigmoid(subtree_log_odds)
    for nodes in forest.levels:
        parent_probs = marginals[forest.parent[nodes]]
        marginals[nodes] = (1 - parent_probs) * conditional_probs[
            0, nodes
        ] + parent_probs * conditional_probs[1, nodes]

    parent_probs = marginals[forest.parent[forest.children]]
    parent_dist = np.stack((1 - parent_probs, parent_probs))
    positive_counts = (parent_dist * conditional_probs[:, forest.children]).sum(axis=1)
    return (
        marginals,
        np.column_stack((parent_dist.sum(axis=1) - positive_counts, positive_counts)),
        log_partition,
    )


def fit_crf(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1.0,
    max_steps: int = 200,
) -> CrfModel:
    """Fit a CRF by maximum likelihood, with an L2 ``penalty`` on all parameters."""
    labels = labels.astype(np.int64)
    feature_means = features.sum(axis=0, dtype=float) / max(len(features), 1)
    edge_counts = np.bincount(
        2 * labels[forest.parent[forest.children]] + labels[forest.children],
        minlength=4,
    )

    def unpack_params(params: np.ndarray) -> CrfModel:
        weights = params[5:]
        return CrfModel(
            weights.astype(features.dtype),
            params[4] - feature_means @ weights,
            params[:4].reshape(2, 2),
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        log_odds = features @ model.weights + model.bias
        marginals, expected_edge_counts, log_partition = sum_product(
            forest, log_odds, model.coupling
        )
        errors = marginals - labels
        weight_gradient = (
            errors.astype(features.dtype) @ features - errors.sum() * feature_means
        )
        gradient = np.concatenate(
            (
                expected_edge_counts.ravel() - edge_counts,
                [errors.sum()],
                weight_gradient,
            )
        )
        neg_log_likelihood = (
            log_partition - log_odds @ labels - params[:4] @ edge_counts
        )
        return (
            neg_log_likelihood + penalty * (params @ params) / 2,
            gradient + penalty * params,
        )

    return unpack_params(
        _minimize(compute_loss_and_gradient, np.zeros(5 + features.shape[1]), max_steps)
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> CrfModel:
    """Fit a logistic regression as a CRF with no edges."""
    return fit_crf(Forest.chains(np.ones(len(labels), int)), features, labels, penalty)


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``loss_fn`` using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_inverse_hessian_times(gradient, history)
        new_loss, new_gradient = loss_fn(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-9:
            step = step / 2
            new_loss, new_gradient = loss_fn(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= _CONVERGENCE_TOLERANCE * max(loss, 1):
            break
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector
