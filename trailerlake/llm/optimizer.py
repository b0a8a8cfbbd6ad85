"""Adam optimizer shared by the trainable models."""

from __future__ import annotations

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates `parameters` in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _MEMORY) * (gradient**2 - self._square)
        corrected_mean = self._mean / (1 - _MOMENTUM**self._steps)
        corrected_rms = np.sqrt(self._square / (1 - _MEMORY**self._steps))
        self._parameters -= self._rate * corrected_mean / (corrected_rms + 1e-8)
