"""A two-layer network for small feature vectors, with temperature-calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np

from halfstar.llm.labelled import NUM_FOLDS, sigmoid, smooth_labels, fit_standardizer

HIDDEN_UNITS = 32
TRAINING_STEPS = 800
BATCH_SIZE = 256
LEARNING_RATE = 0.01
# Strength of the L2 penalty (a Gaussian prior on the weights), in equivalent training rows.
PRIOR_ROWS = 1.0
TEMPERATURES = np.geomspace(0.2, 20, 200)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one hidden ReLU layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    # The hidden weights and biases, then the output weights and bias.
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> Network:
    """Train on all rows and calibrate the temperature on out-of-fold logits.

    With no training rows, every predicted probability is 0.5.
    """
    oof_logits = np.zeros(len(labels))
    for fold in range(NUM_FOLDS):
        held_out = folds == fold
        oof_logits[held_out] = _train(features[~held_out], labels[~held_out]).logits(
            features[held_out]
        )
    return replace(
        _train(features, labels), temperature=best_temperature(oof_logits, labels)
    )


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy against the smoothed labels."""
    targets = smooth_labels(labels)

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(TEMPERATURES, key=loss))


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Minimize L2-regularized cross-entropy with Adam, decaying the learning rate to zero."""
    rng = np.random.default_rng(0)
    n_rows, n_features = features.shape
    centre, scale = fit_standardizer(features)
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    layers = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1) if n_rows else ():
        batch = rng.integers(n_rows, size=BATCH_SIZE)
        inputs = (features[batch] - centre) / scale
        hidden, logits = _forward(layers, inputs)
        logit_grad = (sigmoid(logits) - labels[batch]) / BATCH_SIZE
        hidden_grad = np.outer(logit_grad, layers[2]) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grad + PRIOR_ROWS / n_rows * layers[0],
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + PRIOR_ROWS / n_rows * layers[2],
            logit_grad.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, m, v in zip(
            layers, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(centre, scale, layers)
