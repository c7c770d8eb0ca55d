"""Newton's method for L2-regularised logistic regression, split into aggregation and update.

Partial sums are additive across tasks, and each update needs only their total.
"""

from typing import NamedTuple

import numpy as np

from riskloom.functions.trees import sigmoid

# Stop below this step size. Convergence is quadratic, so the remaining error is about its square.
STEP_TOLERANCE = 1e-5
MAX_ITERATIONS = 1_000


def compute_loss_sums(
    features: np.ndarray, target: np.ndarray, weight: np.ndarray, params: np.ndarray
):
    """Return the weighted log loss, gradient and Hessian at ``params`` as one flat array.

    ``features`` has one row per feature. ``params`` holds the coefficients, then the intercept.
    """
    margin = params[:-1] @ features + params[-1]
    probability = sigmoid(margin)
    loss = weight @ (np.logaddexp(0, margin) - target * margin)
    residual = weight * (probability - target)
    weighted_design = np.empty((len(params), len(target)))
    weighted_design[-1] = np.sqrt(weight * probability * (1 - probability))
    np.multiply(features, weighted_design[-1], out=weighted_design[:-1])
    hessian = weighted_design @ weighted_design.T
    return np.concatenate(
        [[loss], features @ residual, [residual.sum()], hessian.ravel()]
    )


def balanced_class_weights(n_good: int, n_bad: int) -> np.ndarray:
    """Return class weights, indexed by target, that give both classes equal total weight."""
    return (n_good + n_bad) / (2 * np.array([n_good, n_bad], dtype=np.float64))


class NewtonSearch(NamedTuple):
    """Solver state for minimising ``0.5 * |coefficients|^2 + c * loss`` with step halving."""

    c: float
    point: np.ndarray
    best_point: np.ndarray
    best_objective: float = np.inf
    iterations: int = 0
    converged: bool = False

    @classmethod
    def start(cls, n_features: int, c: float) -> "NewtonSearch":
        """Initialise the solver with ``n_features`` coefficients and an intercept, all zero."""
        return cls(c, np.zeros(n_features + 1), np.zeros(n_features + 1))

    def advanced(self, loss_sums: np.ndarray) -> "NewtonSearch":
        """Return the next state, given :func:`compute_loss_sums` over all rows at ``point``."""
        if self.iterations >= MAX_ITERATIONS or not np.isfinite(loss_sums).all():
            raise ArithmeticError("The logistic model does not converge on these rows.")
        n_params = len(self.point)
        iterations = self.iterations + 1
        penalty_mask = np.append(np.ones(n_params - 1), 0.0)
        loss, gradient, hessian = np.split(self.c * loss_sums, [1, 1 + n_params])
        objective = loss[0] + penalty_mask @ self.point**2 / 2
        if objective > self.best_objective * (1 + 1e-10):
            return self._replace(
                point=(self.point + self.best_point) / 2, iterations=iterations
            )
        step = np.linalg.solve(
            hessian.reshape(n_params, n_params) + np.diag(penalty_mask),
            gradient + penalty_mask * self.point,
        )
        converged = bool(np.abs(step).max() < STEP_TOLERANCE)
        return NewtonSearch(
            self.c, self.point - step, self.point, objective, iterations, converged
        )
