"""A stack of convolutions with ReLU that turns image tensors into feature vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mienframe.models.head import BackwardFn


@dataclass(frozen=True, eq=False)
class ConvLayer:
    """``weights`` has the shape (output channels, input channels, kernel height, kernel width)."""

    layer_no: int
    weights: np.ndarray
    bias: np.ndarray
    stride: int
    padding: int

    def patches(self, inputs: np.ndarray) -> np.ndarray:
        """Extract input patches (im2col) with shape (image, kernel element, row, column)."""
        padded = self._padded(inputs)
        windows = sliding_window_view(padded, self.weights.shape[2:], axis=(2, 3))
        windows = windows[:, :, :: self.stride, :: self.stride]
        return windows.transpose(0, 1, 4, 5, 2, 3).reshape(
            len(inputs), -1, *windows.shape[2:4]
        )

    def activate(self, patches: np.ndarray) -> np.ndarray:
        # Process one image at a time so that bytes converted to floats stay in the CPU cache.
        z = (
            np.stack(
                [self._kernels @ image for image in _flatten_spatial_dims(patches)]
            )
            + self.bias[:, None]
        )
        return np.maximum(z, 0, out=z).reshape(len(patches), -1, *patches.shape[2:])

    def input_error(self, inputs: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of this layer's pre-activations to its inputs."""
        grad_patches = (self._kernels.T @ _flatten_spatial_dims(grad)).reshape(
            len(grad), *self.weights.shape[1:], *grad.shape[2:]
        )
        grad_input = np.zeros_like(self._padded(inputs))
        rows, columns = (self.stride * length for length in grad.shape[2:])
        for i, j in np.ndindex(self.weights.shape[2:]):
            view = grad_input[
                :, :, i : i + rows : self.stride, j : j + columns : self.stride
            ]
            view += grad_patches[:, :, i, j]
        height, width = inputs.shape[2:]
        return grad_input[:, :, self.padding :, self.padding :][:, :, :height, :width]

    @property
    def _kernels(self) -> np.ndarray:
        return self.weights.reshape(len(self.weights), -1)

    def _padded(self, inputs: np.ndarray) -> np.ndarray:
        border = (self.padding, self.padding)
        return (
            np.pad(inputs, [(0, 0), (0, 0), border, border]) if self.padding else inputs
        )


def _flatten_spatial_dims(feature_maps: np.ndarray) -> np.ndarray:
    return feature_maps.reshape(*feature_maps.shape[:2], -1)


@dataclass(frozen=True, eq=False)
class Backbone:
    """Convolutional layers applied in sequence; the last layer's output is the feature vector."""

    layers: tuple[ConvLayer, ...]

    @property
    def parameters(self) -> np.ndarray:
        params = [
            param.ravel()
            for layer in self.layers
            for param in (layer.weights, layer.bias)
        ]
        return np.concatenate(params, dtype=float)

    def with_parameters(self, parameters: np.ndarray) -> Backbone:
        layers, rest = [], parameters.astype(np.float32)
        for layer in self.layers:
            weights, bias, rest = np.split(
                rest, np.cumsum([layer.weights.size, layer.bias.size])
            )
            layers.append(
                replace(layer, weights=weights.reshape(layer.weights.shape), bias=bias)
            )
        return Backbone(tuple(layers))

    def for_one_channel(self, scales: np.ndarray, shifts: np.ndarray) -> Backbone:
        """Return a double-precision version of this network that takes a single channel ``x``.

        It is equivalent to running this network on the channels ``scales * x + shifts``.
        Convolution is linear, so the scales and shifts can be folded into the first layer,
        provided that it has no padding.
        """
        first, *rest = (
            replace(conv, weights=conv.weights.astype(float)) for conv in self.layers
        )
        if first.padding:
            raise ValueError(
                "A first layer with padding cannot absorb a shift of its input."
            )
        weights = (first.weights * scales[:, None, None]).sum(axis=1, keepdims=True)
        bias = first.bias + first.weights.sum(axis=(2, 3)) @ shifts
        return Backbone((replace(first, weights=weights, bias=bias), *rest))

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        for layer in self.layers:
            tensors = layer.activate(layer.patches(tensors))
        return tensors.reshape(len(tensors), -1)

    def forward(self, tensors: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        """Return the features and a function that runs the backward pass."""
        activations, patches = [tensors], []
        for layer in self.layers:
            patches.append(layer.patches(activations[-1]))
            activations.append(layer.activate(patches[-1]))

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = grad.astype(activations[-1].dtype).reshape(activations[-1].shape)
            param_grads = []
            for i in reversed(range(len(self.layers))):
                grad = grad * (activations[i + 1] > 0)
                image_grads = _flatten_spatial_dims(grad) @ _flatten_spatial_dims(
                    patches[i]
                ).transpose(0, 2, 1)
                param_grads = [
                    image_grads.sum(axis=0).ravel(),
                    grad.sum(axis=(0, 2, 3)),
                    *param_grads,
                ]
                if i:
                    grad = self.layers[i].input_error(activations[i], grad)
            return np.concatenate(param_grads, dtype=float)

        return activations[-1].reshape(len(tensors), -1), backward
