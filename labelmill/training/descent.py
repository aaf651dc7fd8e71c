"""L-BFGS optimizer that picks a head's next trial point from the previous pass's aggregates."""

from __future__ import annotations

import math
from collections import deque

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_CURVATURE_FLOOR = 1e-12


class LbfgsOptimizer:
    """L-BFGS with backtracking line search (Nocedal and Wright, 2006), driven by the caller.

    The caller evaluates the loss at ``trial`` and passes it to :meth:`observe`. ``point`` and
    ``objective`` hold the best iterate so far and its value, after ``steps`` accepted steps.

    Instead of the usual identity matrix, the initial Hessian approximation is estimated per class:
    the feature covariance scaled by the mean of p * (1 - p) for that class. This preconditioning
    corrects for correlated features and rare classes, the two causes of slow convergence in plain
    L-BFGS.
    """

    def __init__(
        self, start: np.ndarray, weight_decay: float, covariance: np.ndarray
    ) -> None:
        self.point = self.trial = start
        self.objective, self.steps = math.inf, -1
        self._decay = np.append(np.full(len(covariance), weight_decay), 0)
        eigenvalues, self._axes = np.linalg.eigh(covariance)
        self._variances = eigenvalues.clip(min=0)
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_HISTORY_SIZE
        )

    def has_converged(self, tolerance: float) -> bool:
        """Return whether the next step's predicted relative decrease is at most ``tolerance``."""
        return self.steps >= 0 and self._promise() <= tolerance * self.objective

    def observe(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Accept ``trial`` or backtrack, then choose the next trial point.

        All arguments are means over the examples, evaluated at ``trial``. ``curvature`` is the
        mean of p * (1 - p) * [features, 1].
        """
        objective = loss + float(np.sum(self._decay * self.trial**2)) / 2
        gradient = gradient + self._decay * self.trial
        step = self.trial - self.point
        if self.steps >= 0:
            predicted_decrease = self._promise()
            actual_decrease = self.objective - objective
            if not actual_decrease >= _SUFFICIENT_DECREASE * predicted_decrease:
                interpolated_step_size = predicted_decrease / (
                    2 * (predicted_decrease - actual_decrease)
                )
                self.trial = self.point + step * max(0.1, interpolated_step_size)
                return
            if np.vdot(step, gradient - self._gradient) > 0:
                self._history.append((step, gradient - self._gradient))
        self.point, self.objective, self._gradient = self.trial, objective, gradient
        self.steps += 1
        self.trial = self.point - self._direction(curvature)

    def _promise(self) -> float:
        """Return the first-order estimate of the objective's decrease at ``trial``."""
        return float(np.vdot(self._gradient, self.point - self.trial))

    def _direction(self, curvature: np.ndarray) -> np.ndarray:
        direction, alphas = self._gradient.copy(), []
        for step, grad_diff in reversed(self._history):
            alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
            direction -= alphas[-1] * grad_diff
        direction = self._solve(curvature, direction)
        if self._history:
            step, grad_diff = self._history[-1]
            direction *= np.vdot(step, grad_diff) / np.vdot(
                grad_diff, self._solve(curvature, grad_diff)
            )
        for (step, grad_diff), alpha in zip(self._history, reversed(alphas)):
            direction += (
                alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
            ) * step
        # Softmax is invariant to a shift shared by all classes, so remove that component.
        return direction - direction.mean(axis=0)

    def _solve(self, curvature: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Multiply ``rhs`` by the inverse of the estimated Hessian, separately for each class."""
        scale = curvature[:, -1:] + _CURVATURE_FLOOR
        weighted_mean = curvature[:, :-1] / scale
        projected_rhs = (rhs[:, :-1] - weighted_mean * rhs[:, -1:]) @ self._axes
        hessian_eigenvalues = (
            scale * self._variances + self._decay[:-1] + _CURVATURE_FLOOR
        )
        weights = (projected_rhs / hessian_eigenvalues) @ self._axes.T
        bias = rhs[:, -1:] / scale - np.sum(
            weighted_mean * weights, axis=1, keepdims=True
        )
        return np.hstack([weights, bias])
