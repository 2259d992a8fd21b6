"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Every nth example is held out of training for calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 8, 101)
# Inputs are clipped to this many standard deviations from the mean.
_INPUT_LIMIT = 8


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one tanh hidden layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute logits row by row, so results are bitwise identical regardless of batching."""
        return self.forward(self.standardised(features)[:, None, :])[1][:, 0]

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Standardise and clip the features to produce the network's inputs."""
        return np.clip(
            (features - self.centre) / self.spread, -_INPUT_LIMIT, _INPUT_LIMIT
        )

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass and return the hidden activations and logits."""
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        return hidden, hidden @ self.output_weights + self.output_bias


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on a stratified 80% split and fit the temperature on the remaining examples."""
    label_order = np.argsort(labels, kind="stable")
    is_held_out = np.zeros(len(labels), dtype=bool)
    is_held_out[label_order[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    network = _train(
        features[~is_held_out], labels[~is_held_out], np.random.default_rng(seed)
    )
    temperature = fit_temperature(
        network.logits(features[is_held_out]), labels[is_held_out]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Labels are smoothed with Laplace's rule of succession to avoid overconfidence on small samples.
    """
    if labels.all() or not labels.any():
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    soft_labels = np.where(labels, 1 - smoothing, smoothing)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled) - soft_labels * scaled).sum(axis=1).argmin()
        ]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimise log loss with Adam, decaying the learning rate linearly to 0."""
    num_features = features.shape[1]
    network = Network(
        centre=features.mean(axis=0, dtype=np.float64),
        spread=features.std(axis=0, dtype=np.float64) + 1e-3,
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output_weights=rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    inputs = network.standardised(features)
    first_moments, second_moments = {}, {}
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in _gradients(network, inputs[batch], labels[batch]).items():
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.999 * second_moments.get(name, 0) + 0.001 * gradient**2
            )
            getattr(network, name)[...] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def _gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    hidden, logits = network.forward(inputs)
    output_grad = (_sigmoid(logits) - labels) / len(labels)
    hidden_grad = np.outer(output_grad, network.output_weights) * (1 - hidden**2)
    return {
        "hidden_weights": inputs.T @ hidden_grad
        + _WEIGHT_DECAY * network.hidden_weights,
        "hidden_bias": hidden_grad.sum(axis=0),
        "output_weights": hidden.T @ output_grad
        + _WEIGHT_DECAY * network.output_weights,
        "output_bias": output_grad.sum(keepdims=True),
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
