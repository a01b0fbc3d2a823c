"""Minimization of a smooth convex function of a few thousand parameters with lower bounds."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_MAX_STEPS = 500
_MAX_HALVINGS = 50
_REMEMBERED_STEPS = 20
_GRADIENT_TOLERANCE = 1e-2


def minimize_with_lower_bounds(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Return the minimizer subject to ``lower_bounds``, using L-BFGS on the free parameters."""
    params = initial_params
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = loss_and_gradient(params)
    for _ in range(_MAX_STEPS):
        is_free = (params > lower_bounds) | (gradient < 0)
        if np.abs(gradient * is_free).max() < _GRADIENT_TOLERANCE:
            break
        step = _quasi_newton_step(
            gradient * is_free, [(s * is_free, y * is_free) for s, y in history]
        )
        for halvings in range(_MAX_HALVINGS):
            trial_params = np.maximum(params - step / 2**halvings, lower_bounds)
            trial_loss, trial_gradient = loss_and_gradient(trial_params)
            if trial_loss < loss:
                break
        else:
            break
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over parameter deltas ``s`` and gradient deltas ``y``."""
    curvature_pairs = [(s, y) for s, y in history if s @ y > 1e-12]
    if not curvature_pairs:
        return gradient / np.abs(gradient).max()
    step, alphas = gradient.copy(), []
    for s, y in reversed(curvature_pairs):
        alphas.append(s @ step / (s @ y))
        step -= alphas[-1] * y
    s, y = curvature_pairs[-1]
    step *= s @ y / (y @ y)
    for s, y in curvature_pairs:
        step += (alphas.pop() - y @ step / (s @ y)) * s
    return step
