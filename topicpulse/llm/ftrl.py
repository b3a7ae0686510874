"""Multinomial logistic regression by FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and an elastic-net penalty.

    `state` has shape (2, columns, classes) and holds each weight's adjusted gradient sum and sum of
    squared gradients. A weight is exactly zero while its adjusted sum has magnitude at most `l1`.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss."""
        gradient_sums, squared_sums = state
        soft_thresholded = gradient_sums - np.clip(gradient_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(squared_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place with one example, whose `columns` must be distinct."""
        active_state = state[:, columns]
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradients = np.outer(values, errors)
        squared_sums = active_state[1] + gradients * gradients
        active_state[0] += (
            gradients
            - (np.sqrt(squared_sums) - np.sqrt(active_state[1])) / self.rate * weights
        )
        active_state[1] = squared_sums
        state[:, columns] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
