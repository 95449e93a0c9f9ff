"""The Adam optimiser (Kingma and Ba, 2015) for models trained in numpy."""

import numpy as np


class Adam:
    """Updates a weight array in place, decaying the learning rate linearly to 0 over `total_steps`."""

    def __init__(
        self,
        weights: np.ndarray,
        learning_rate: float,
        total_steps: int,
        floor: float = 1e-8,
    ):
        self.weights = weights
        self.rate = learning_rate
        self.total_steps = total_steps
        self.floor = floor
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update. Weights whose gradients stay well below `floor` (epsilon) barely change."""
        learning_rate = self.rate * (1 - self.steps / self.total_steps)
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        scale = np.sqrt(self.square / (1 - 0.999**self.steps)) + self.floor
        self.weights -= learning_rate * self.mean / (1 - 0.9**self.steps) / scale
