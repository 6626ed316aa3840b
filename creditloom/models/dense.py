"""Fully connected networks with ReLU hidden layers and sigmoid outputs.

A network's parameters are stored as one flat vector, which training averages and saves. Passing
stacked parameter vectors with one batch each evaluates all model replicas in a single call.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

import numpy as np

from creditloom.functions.numeric import MAX_PROBABILITY, MIN_PROBABILITY

# The loss of a single model, or one loss per replica for stacked parameters.
Loss = float | list[float]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    exp_neg_abs = np.exp(-np.abs(logits))
    return np.where(logits >= 0, 1, exp_neg_abs) / (1 + exp_neg_abs)


def log_loss_and_gradient(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[Loss, np.ndarray]:
    """Return the mean log loss of the clamped scores and its gradient with respect to the logits."""
    clamped = scores.clip(MIN_PROBABILITY, MAX_PROBABILITY)
    loss = -np.log(np.where(labels == 1, clamped, 1 - clamped)).mean(axis=(-2, -1))
    is_unclamped = (scores > MIN_PROBABILITY) & (scores < MAX_PROBABILITY)
    return loss.tolist(), (scores - labels) * is_unclamped / math.prod(
        labels.shape[-2:]
    )


def split_parameters(
    parameters: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat parameter vector into views with the given shapes."""
    views, start = [], 0
    for shape in shapes:
        stop = start + math.prod(shape)
        views.append(parameters[..., start:stop].reshape(parameters.shape[:-1] + shape))
        start = stop
    return views


def _logits(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[..., :-1, :] + layer[..., -1:, :]


@dataclass(frozen=True)
class DenseNet:
    """A network architecture. `sizes` is the input size followed by each layer's number of units."""

    sizes: tuple[int, ...]

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return each layer's weight matrix, with one column per unit and biases in the last row."""
        return split_parameters(
            parameters, [(fan_in + 1, units) for fan_in, units in pairwise(self.sizes)]
        )

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Return He-initialized weights, which preserve scale across layers, and zero biases."""
        layers = [
            np.vstack(
                [rng.normal(0, math.sqrt(2 / fan_in), (fan_in, units)), np.zeros(units)]
            )
            for fan_in, units in pairwise(self.sizes)
        ]
        return np.concatenate(layers, axis=None)

    def forward(self, parameters: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
        """Return the inputs followed by each layer's activations, ending with the network output."""
        *hidden_layers, output_layer = self.layers(parameters)
        activations = [inputs]
        for layer in hidden_layers:
            activations.append(np.maximum(_logits(layer, activations[-1]), 0))
        return [*activations, sigmoid(_logits(output_layer, activations[-1]))]

    def backward(
        self,
        parameters: np.ndarray,
        activations: list[np.ndarray],
        grad_output: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate the loss gradient from the output logits to the parameters."""
        gradient = np.empty_like(parameters)
        steps = list(zip(self.layers(parameters), self.layers(gradient), activations))
        for layer, layer_gradient, layer_input in reversed(steps):
            np.matmul(layer_input.mT, grad_output, out=layer_gradient[..., :-1, :])
            layer_gradient[..., -1, :] = grad_output.sum(axis=-2)
            if layer_input is not activations[0]:
                grad_output = grad_output @ layer[..., :-1, :].mT
                grad_output *= layer_input > 0
        return gradient

    def input_slope(
        self,
        parameters: np.ndarray,
        activations: list[np.ndarray],
        grad_output: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate the loss gradient from the output logits to the inputs."""
        for layer, layer_input in reversed(
            list(zip(self.layers(parameters), activations))
        ):
            grad_output = grad_output @ layer[..., :-1, :].mT
            if layer_input is not activations[0]:
                grad_output *= layer_input > 0
        return grad_output


@dataclass(frozen=True)
class DenseClassifier:
    """A loan default classifier and its training objective.

    The objective is `loss_weight` times the mean log loss, plus `l1` times the L1 norm and `l2`
    times the squared L2 norm of all weights and biases.
    """

    net: DenseNet
    loss_weight: float = 1.0
    l1: float = 0.0
    l2: float = 0.0

    takes_stacks: ClassVar[bool] = True

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Return the initial parameters for training."""
        return self.net.initial(rng)

    def predict(self, parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of default for each row."""
        return self.net.forward(parameters, inputs)[-1][:, 0]

    def gradient(
        self, parameters: np.ndarray, batch: np.ndarray, rng: np.random.Generator | None
    ) -> tuple[Loss, np.ndarray]:
        """Return the log loss and objective gradient for a batch whose last column is the label."""
        activations = self.net.forward(parameters, batch[..., :-1])
        loss, grad_logits = log_loss_and_gradient(activations[-1], batch[..., -1:])
        gradient = self.net.backward(
            parameters, activations, self.loss_weight * grad_logits
        )
        if self.l1:
            gradient += self.l1 * np.sign(parameters)
        if self.l2:
            gradient += 2 * self.l2 * parameters
        return loss, gradient
