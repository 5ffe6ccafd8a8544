"""Adapter for passing raw images to a network that expects normalized tensors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mienframe.functions import kernels
from mienframe.models.backbone import Backbone
from mienframe.models.classifier import Classifier, Network


@dataclass(eq=False)
class ImageNetworkAdapter:
    """Wraps a network so that it accepts a batch of raw images.

    The three tensor channels of a greyscale image are redundant. If the network supports it,
    such images are passed in directly without tensor conversion, which cuts runtime by a third.
    """

    network: Network

    @cached_property
    def _grey_network(self) -> Network | None:
        return _to_greyscale_network(self.network)

    def __call__(self, images: np.ndarray) -> np.ndarray:
        if images.shape[3] == 1 and self._grey_network:
            return self._grey_network(images.transpose(0, 3, 1, 2))
        return self.network(kernels.normalize_batch(images))


def _to_greyscale_network(network: Network) -> Network | None:
    if isinstance(network, Classifier):
        backbone = _to_greyscale_network(network.backbone)
        return backbone and Classifier(backbone, network.head)
    if isinstance(network, Backbone) and not network.layers[0].padding:
        means, stds = np.array([kernels.CHANNEL_MEANS, kernels.CHANNEL_STDS])
        return network.for_one_channel(1 / (255 * stds), -means / stds)
    return None
