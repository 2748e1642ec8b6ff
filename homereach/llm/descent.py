"""Gradient descent utilities for the NumPy models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """The Adam optimizer (Kingma and Ba, ICLR 2015). Updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate = learning_rate
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step, given a gradient for each parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (parameter, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
