"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS, _BATCH_ROWS = 2_000, 256
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, one hidden ReLU layer, and one output logit divided by `temperature`."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        # Unlike matmul, `einsum` gives a row the same floating-point rounding regardless of batch size.
        hidden = (
            np.einsum(
                "ij,jk->ik", (features - self.centre) / self.spread, self.hidden_weights
            )
            + self.hidden_bias
        )
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train on 80% of the rows and fit the temperature on the held-out 20%. Rows must be in random order.

    If the training split lacks either class, the network predicts the smoothed positive rate for every input.
    """
    is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_EVERY == 0
    if len(np.unique(labels[~is_held_out])) < 2:
        input_dim = features.shape[1]
        log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        return Network(
            np.zeros(input_dim),
            np.ones(input_dim),
            np.zeros((input_dim, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        )
    network = _train(
        features[~is_held_out],
        labels[~is_held_out],
        hidden_units,
        np.random.default_rng(seed),
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_held_out]), labels[is_held_out]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises the log loss of `logits` against `labels` (Guo et al., 2017).

    Weak regularisation towards 1 keeps it stable when the rows are few or all correctly classified.
    """
    negative_margins = np.where(labels == 1, -logits, logits)
    losses = [
        np.logaddexp(0, negative_margins / t).sum() + np.log(t) ** 2
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
) -> Network:
    """Minimise cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    inputs = (features - mean) / std
    input_dim = features.shape[1]
    parameters = hidden_weights, hidden_bias, output_weights, output_bias = (
        rng.normal(0, input_dim**-0.5, (input_dim, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(
            np.einsum("ij,jk->ik", inputs[batch_indices], hidden_weights) + hidden_bias,
            0,
        )
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_grad = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            np.einsum("ij,ik->jk", inputs[batch_indices], hidden_grad),
            hidden_grad.sum(axis=0),
            error @ hidden,
            error.sum(),
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            gradient = gradient + _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, std, *parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
