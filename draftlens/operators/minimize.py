"""Minimize a smooth convex function that has too many variables for one machine.

Implements vector-free BFGS (Chen, Wang and Zhou, 2014). Every BFGS iterate is the starting point
plus a linear combination of past gradients. Each variable therefore stores its gradient history in
its own row, and only the inner products of those gradients are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.sources.scratch import truncate_lineage

# Restart the optimizer from the current point after this many gradients, to bound the row size.
_HISTORY = 48
_MAX_STEPS = 1000
_NO_HISTORY = "CAST(array() AS array<double>) AS history"


def minimize(
    variables: DataFrame,
    key: str,
    gradient_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Return each variable's ``key`` and ``value`` once no gradient component exceeds ``tolerance``.

    ``variables`` has the ``key`` and an upper bound on the ``curvature`` along that variable. Given
    a point as ``key`` and ``value``, ``gradient_fn`` returns two columns: keys, and terms that sum
    to each key's gradient component. It is evaluated once per iteration.
    """
    state = variables.selectExpr(key, "curvature", "0D AS origin", _NO_HISTORY)
    optimizer = _BFGSOptimizer()
    for iteration in range(_MAX_STEPS):
        state = truncate_lineage(
            _evaluate_gradient(state, key, optimizer.weights(), gradient_fn), iteration
        )
        gradient_stats = sorted(_inner_products(state).collect())
        if not gradient_stats or gradient_stats[0].largest <= tolerance:
            return state.select(key, "value")
        optimizer.learn([row.product for row in gradient_stats])
        if optimizer.seen == _HISTORY:
            state = state.selectExpr(key, "curvature", "value AS origin", _NO_HISTORY)
            optimizer = _BFGSOptimizer()
    raise RuntimeError(f"No convergence in {_MAX_STEPS} steps.")


def _evaluate_gradient(
    state: DataFrame,
    key: str,
    weights: list[float],
    gradient_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Evaluate the ``gradient`` at the point defined by ``weights`` and append it to the history."""
    # Passing the weights as one array literal keeps the generated code identical across iterations.
    weights_sql = ", ".join(f"{weight!r}D" for weight in weights)
    terms_sql = (
        f"zip_with(history, array({weights_sql}), (past, weight) -> past * weight)"
    )
    value_sql = f"origin + aggregate({terms_sql}, 0D, (total, term) -> total + term) / curvature AS value"
    packed_state = state.selectExpr(
        key, "0D AS term", f"struct(curvature, origin, history, {value_sql}) AS kept"
    )
    gradient_terms = gradient_fn(state.selectExpr(key, value_sql)).selectExpr(
        "*", "NULL"
    )
    return (
        packed_state.union(gradient_terms)
        .groupBy(key)
        .agg(F.expr("sum(term) AS gradient"), F.expr("first(kept, true) AS kept"))
        .selectExpr(
            key,
            "gradient",
            "kept.value",
            "kept.curvature",
            "kept.origin",
            "array_append(kept.history, gradient) AS history",
        )
    )


def _inner_products(state: DataFrame) -> DataFrame:
    """Return each stored gradient's inner ``product`` with the latest gradient.

    ``largest`` is the maximum absolute component of the latest gradient.
    """
    return (
        state.selectExpr(
            "gradient", "curvature", "posexplode(history) AS (index, past)"
        )
        .groupBy("index")
        .agg(
            F.expr("sum(past * gradient / curvature) AS product"),
            F.expr("max(abs(gradient)) AS largest"),
        )
    )


class _BFGSOptimizer:
    """BFGS on vectors represented as linear combinations of past gradients."""

    def __init__(self) -> None:
        self.seen = 0
        self._gram = np.zeros((_HISTORY, _HISTORY))
        self._point, self._gradient, self._step = np.zeros((3, _HISTORY))
        self._updates: list[tuple[np.ndarray, np.ndarray]] = []

    def weights(self) -> list[float]:
        """Return the next trial point as weights on the past gradients."""
        return (self._point + self._step)[: self.seen].tolist()

    def learn(self, inner_products: list[float]) -> None:
        """Update the state from the inner products of the trial gradient with all gradients so far."""
        index, self.seen = self.seen, self.seen + 1
        self._gram[index, : self.seen] = self._gram[: self.seen, index] = inner_products
        gradient = np.eye(_HISTORY)[index]
        if index > 0:
            initial_slope = self._dot(self._gradient, self._step)
            trial_slope = self._dot(gradient, self._step)
            if trial_slope > -0.9 * initial_slope:
                # The step far overshot the line minimum, so backtrack to where the slope is zero.
                self._step = self._step * max(
                    initial_slope / (initial_slope - trial_slope), 0.1
                )
                return
            if trial_slope > initial_slope:
                self._updates.append((self._step, gradient - self._gradient))
        self._point, self._gradient = self._point + self._step, gradient
        self._step = -self._inverse_hessian_times(gradient)

    def _dot(self, left: np.ndarray, right: np.ndarray) -> float:
        return left @ self._gram @ right

    def _inverse_hessian_times(self, vector: np.ndarray) -> np.ndarray:
        alphas = []
        for step, grad_delta in reversed(self._updates):
            alphas.append(self._dot(step, vector) / self._dot(step, grad_delta))
            vector = vector - alphas[-1] * grad_delta
        if self._updates:
            step, grad_delta = self._updates[-1]
            vector = (
                vector * self._dot(step, grad_delta) / self._dot(grad_delta, grad_delta)
            )
        for (step, grad_delta), alpha in zip(self._updates, reversed(alphas)):
            vector = (
                vector
                + (alpha - self._dot(grad_delta, vector) / self._dot(step, grad_delta))
                * step
            )
        return vector
