"""L-BFGS optimizer for the smooth losses of small models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


def minimize(
    loss_fn: LossFunction, initial_weights: np.ndarray, max_steps: int
) -> np.ndarray:
    """Run L-BFGS and return the fitted weights. ``loss_fn`` returns the loss and its gradient."""
    weights, (loss, gradient) = initial_weights, loss_fn(initial_weights)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_scale_by_curvature(gradient, history)
        while (expected_decrease := -np.vdot(gradient, step)) > _TOLERANCE:
            new_loss, new_gradient = loss_fn(weights + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return weights
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _scale_by_curvature(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
