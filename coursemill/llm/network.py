"""A two-layer MLP for binary classification, small enough to train on a sample in one process."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coursemill.llm.calibration import sigmoid

_TRAINING_STEPS = 3_000
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class MLP(NamedTuple):
    """A multilayer perceptron with one ReLU hidden layer and a single linear output."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(features @ self.hidden_weights + self.hidden_biases, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1."""
        return self.hidden(features) @ self.output_weights + self.output_bias

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> MLP:
        """Return the gradients of the mean weighted cross-entropy loss, with weight decay."""
        activations = self.hidden(features)
        logits = activations @ self.output_weights + self.output_bias
        logit_grads = sample_weights * (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (activations > 0)
        return MLP(
            features.T @ hidden_grads + _WEIGHT_DECAY * self.hidden_weights,
            hidden_grads.sum(axis=0),
            activations.T @ logit_grads + _WEIGHT_DECAY * self.output_weights,
            logit_grads.sum(keepdims=True),
        )


def build_constant_mlp(num_features: int, logit: float) -> MLP:
    """Build an MLP that returns the same logit for every input."""
    return MLP(np.zeros((num_features, 0)), np.zeros(0), np.zeros(0), np.array([logit]))


def train_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    hidden_units: int,
    seed: int,
) -> MLP:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    network = MLP(
        rng.normal(0, np.sqrt(2 / num_features), (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, np.sqrt(1 / hidden_units), hidden_units),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = network.gradients(
            features[batch_indices],
            labels[batch_indices],
            sample_weights[batch_indices],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
