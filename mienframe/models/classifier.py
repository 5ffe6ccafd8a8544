"""A backbone and a head, used and trained as one network."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from mienframe.defaults import IMAGE_SIZE
from mienframe.models.head import BackwardFn, Head

# Maps a batch of image tensors to one feature or logit vector per image.
Network = Callable[[np.ndarray], np.ndarray]


def count_outputs(network: Network, image_size: int = IMAGE_SIZE) -> int:
    """Return the number of values the network outputs per image."""
    return np.size(network(np.zeros((1, 3, image_size, image_size), np.float32)))


@dataclass(frozen=True, eq=False)
class Classifier:
    """Image classifier. Inference accepts any backbone; training requires a ``Backbone``."""

    backbone: Network
    head: Head

    @property
    def parameters(self) -> np.ndarray:
        return np.concatenate([self.backbone.parameters, self.head.parameters])

    def with_parameters(self, parameters: np.ndarray) -> Classifier:
        backbone_params, head_params = np.split(
            parameters, [-self.head.parameters.size]
        )
        return Classifier(
            self.backbone.with_parameters(backbone_params),
            self.head.with_parameters(head_params),
        )

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        return self.head(np.reshape(self.backbone(tensors), (len(tensors), -1)))

    def forward(self, tensors: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        """Return the logits and a function that runs the backward pass."""
        features, backbone_backward = self.backbone.forward(tensors)
        logits, head_backward = self.head.forward(features)

        def backward(grad: np.ndarray) -> np.ndarray:
            backbone_grad = backbone_backward(grad @ self.head.weights)
            return np.concatenate([backbone_grad, head_backward(grad)])

        return logits, backward
