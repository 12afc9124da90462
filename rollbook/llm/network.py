"""A two-layer neural network for binary classification, with temperature scaling (Guo et al. 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
_STEPS = 3_000
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_GROUP_LASSO_PENALTY = 1e-3
_CALIBRATION_ONE_IN = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class Network:
    """A ReLU hidden layer and a single output, whose logit is divided by `temperature`."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        hidden = np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each row's label is 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on a stratified 80% split and fit the temperature on the held-out 20%.

    If either class is missing, the network always predicts (positives + 1) / (rows + 2).
    """
    positives = np.flatnonzero(labels == 1)
    negatives = np.flatnonzero(labels == 0)
    if not len(positives) or not len(negatives):
        odds = (len(positives) + 1) / (len(negatives) + 1)
        return Network(
            np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), np.log(odds)
        )

    is_holdout = np.zeros(len(labels), bool)
    for class_indices in (positives, negatives):
        is_holdout[class_indices[_CALIBRATION_ONE_IN - 1 :: _CALIBRATION_ONE_IN]] = True
    network = _train(
        features[~is_holdout].astype(float),
        labels[~is_holdout],
        np.random.default_rng(seed),
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss, or 1 for empty input.

    Platt's label smoothing prevents overconfidence on a small sample with no misclassified rows.
    """
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimise the log loss with Adam, then fold the feature scaling into the first layer.

    A group lasso penalty suppresses features that only help to memorise individual examples.
    """
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    scale = std + std.mean() + 1e-9
    inputs = (features - mean) / scale
    n_features = inputs.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    hidden_bias = np.zeros(HIDDEN_UNITS)
    output_bias = np.zeros(1)
    parameters = (hidden_weights, hidden_bias, output_weights, output_bias)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]

    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        output_error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
        weight_norms = np.linalg.norm(hidden_weights, axis=1, keepdims=True) + 1e-6
        gradients = (
            inputs[batch_indices].T @ hidden_error
            + _GROUP_LASSO_PENALTY * hidden_weights / weight_norms,
            hidden_error.sum(axis=0),
            hidden.T @ output_error + _WEIGHT_DECAY * output_weights,
            output_error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    hidden_weights /= scale[:, None]
    return Network(
        hidden_weights,
        hidden_bias - mean @ hidden_weights,
        output_weights,
        float(output_bias[0]),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
