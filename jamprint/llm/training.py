"""Training utilities shared by the small models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits`` to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer that updates ``weights`` in place.

    The learning rate decays linearly to zero over ``total_steps``.
    """

    def __init__(
        self, weights: Sequence[np.ndarray], learning_rate: float, total_steps: int
    ):
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in weights
        ]
        self._rate = learning_rate
        self._steps = total_steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
