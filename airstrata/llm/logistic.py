"""L2-regularised logistic regression for a bounded sample of sparse rows."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 50
_TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseRows":
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise the log loss plus ``penalty / 2 * |weights - prior|**2``.

    Uses Newton's method with step halving. Returns ``prior`` if there are no rows.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        weighted_product = probs * (1 - probs) * features.times(vector)
        return features.transposed_times(weighted_product) + penalty * vector

    weights = prior.astype(np.float64)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = features.transposed_times(probs - labels) + penalty * (
            weights - prior
        )
        if np.abs(gradient).max(initial=0) < _TOLERANCE:
            break
        step = _solve_conjugate_gradient(apply_hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 0.01."""
    solution = np.zeros_like(rhs)
    residual = direction = rhs
    sq_error = initial_sq_error = np.sum(rhs**2)
    for _ in range(_CONJUGATE_STEPS):
        product = matvec(direction)
        step_size = sq_error / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_error, prev_sq_error = np.sum(residual**2), sq_error
        if sq_error < 1e-4 * initial_sq_error:
            break
        direction = residual + sq_error / prev_sq_error * direction
    return solution
