"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from cabstand.llm.labelled import sigmoid

HIDDEN_UNITS = 64
STEPS = 3000
BATCH_ROWS = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-5
# One in every N examples is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 6


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Minimize the log loss with Adam, then calibrate. Deterministic given the same examples, order and seed."""
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        feature_means = inputs.sum(axis=0, dtype=float) / max(len(inputs), 1)
        initial_weights = rng.normal(
            0, np.sqrt(2 / num_features), (num_features, HIDDEN_UNITS)
        )
        network = cls(
            feature_means,
            initial_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        if not len(inputs):
            return network
        holdout_idx, train_idx = np.split(
            rng.permutation(len(inputs)), [len(inputs) // CALIBRATION_STRIDE]
        )
        parameters = (
            network.hidden_weights,
            network.hidden_bias,
            network.output_weights,
            network.output_bias,
        )
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch_idx = rng.choice(train_idx, BATCH_ROWS)
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = network.gradients(inputs[batch_idx], labels[batch_idx])
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments, strict=True
            ):
                gradient += WEIGHT_DECAY * parameter
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                parameter -= step_size * m / (np.sqrt(v) + 1e-8)
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(inputs[holdout_idx]), labels[holdout_idx]
            ),
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        # Use einsum rather than matmul so that a row's rounding does not depend on the other rows in the batch.
        hidden = np.maximum(
            np.einsum("ri,ih->rh", inputs - self.centre, self.hidden_weights)
            + self.hidden_bias,
            0,
        )
        return np.einsum("rh,h->r", hidden, self.output_weights) + self.output_bias

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients for the hidden weights, hidden bias, output weights and output bias."""
        centred = inputs - self.centre
        hidden = np.maximum(centred @ self.hidden_weights + self.hidden_bias, 0)
        errors = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            centred.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            hidden.T @ errors,
            errors.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimizes the log loss. Return 1 if there are no examples.

    Uses Platt's label smoothing to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).mean()

    return float(min(np.geomspace(1 / 16, 16, 321), key=log_loss))
