"""L-BFGS optimizer for small models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, x0: np.ndarray, max_steps: int = 200) -> np.ndarray:
    """Find the minimizer of a smooth convex `objective` that returns its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(max_steps):
        step = _search_direction(gradient, history)
        new_value, new_gradient = objective(x + step)
        while new_value > value + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step = step / 2
            new_value, new_gradient = objective(x + step)
        if value - new_value <= 1e-7 * max(abs(value), 1):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
