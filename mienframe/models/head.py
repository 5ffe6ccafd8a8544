"""The linear classifier that turns a feature vector into one logit per class."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

# Maps the gradient of a model's outputs to the gradient of its parameters, summed over the batch.
BackwardFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Head:
    """Linear classification head. ``matrix`` has one row per class: feature weights, then bias."""

    matrix: np.ndarray

    @classmethod
    def zeros(cls, n_classes: int, n_features: int) -> Head:
        return cls(np.zeros((n_classes, n_features + 1)))

    @classmethod
    def of(cls, weights: ArrayLike, bias: ArrayLike) -> Head:
        return cls(
            np.column_stack([np.asarray(weights, float), np.asarray(bias, float)])
        )

    @property
    def weights(self) -> np.ndarray:
        return self.matrix[:, :-1]

    @property
    def bias(self) -> np.ndarray:
        return self.matrix[:, -1]

    @property
    def n_classes(self) -> int:
        return len(self.matrix)

    @property
    def n_features(self) -> int:
        return self.weights.shape[1]

    @property
    def parameters(self) -> np.ndarray:
        return self.matrix.ravel()

    def with_parameters(self, parameters: np.ndarray) -> Head:
        return Head(parameters.reshape(self.matrix.shape))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Compute double-precision logits. Each row's result is independent of its batch."""
        return (
            np.vecdot(np.asarray(features, float)[:, None, :], self.weights) + self.bias
        )

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        """Return the logits and a function that runs the backward pass."""

        def backward(grad: np.ndarray) -> np.ndarray:
            return np.column_stack([grad.T @ features, grad.sum(axis=0)]).ravel()

        return self(features), backward
