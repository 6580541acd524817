"""A small two-layer neural network for binary classification, with calibrated probabilities."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
# Divided by the sample size to give the weight decay, so small samples are regularised more than large ones.
_PRIOR_STRENGTH = 0.5
# Prevents standardisation from amplifying noise in low-variance features.
_MIN_SCALE = 0.1
# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999
_TEMPERATURES = np.geomspace(0.25, 16, 121)
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, a tanh hidden layer and one logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        units: int = 32,
        steps: int = 1500,
    ) -> Self:
        """Train on 80% of the rows and select the temperature that minimises log loss on the held-out rows.

        See Guo et al., "On Calibration of Modern Neural Networks" (2017). Targets lie between 0 and 1. If they
        are all equal, the model always predicts their smoothed mean, which is 0.5 for an empty training set.
        """
        rng = np.random.default_rng(0)
        holdout_idx, train_idx = np.split(
            rng.permutation(len(targets)), [int(len(targets) * _CALIBRATION_FRACTION)]
        )
        num_features = features.shape[1]
        train_features = (
            features[train_idx] if len(train_idx) else np.zeros((1, num_features))
        )
        network = cls(
            centre=train_features.mean(axis=0),
            scale=train_features.std(axis=0) + _MIN_SCALE,
            hidden_weights=rng.normal(0, num_features**-0.5, (num_features, units)),
            hidden_bias=np.zeros(units),
            output_weights=np.zeros(units),
            output_bias=np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)]),
        )
        if len(np.unique(targets)) < 2:
            return network
        network._train(features, targets, rng.choice(train_idx, (steps, _BATCH_ROWS)))
        return (
            network._calibrated(features[holdout_idx], targets[holdout_idx])
            if len(holdout_idx)
            else network
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features)[2] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _train(
        self, features: np.ndarray, targets: np.ndarray, batches: np.ndarray
    ) -> None:
        """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
        parameters = (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        weight_decay = _PRIOR_STRENGTH / len(targets)
        for step, batch_idx in enumerate(batches, start=1):
            inputs, hidden, logits = self._forward(features[batch_idx])
            error = (_sigmoid(logits) - targets[batch_idx]) / len(batch_idx)
            hidden_error = np.outer(error, self.output_weights) * (1 - hidden**2)
            gradients = (
                inputs.T @ hidden_error + weight_decay * self.hidden_weights,
                hidden_error.sum(axis=0),
                hidden.T @ error + weight_decay * self.output_weights,
                error.sum(),
            )
            bias_correction = np.sqrt(1 - _SQUARE_MOMENTUM**step) / (
                1 - _MOMENTUM**step
            )
            step_size = _LEARNING_RATE * bias_correction * (1 - step / len(batches))
            for parameter, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments, strict=True
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _calibrated(self, features: np.ndarray, targets: np.ndarray) -> Self:
        """Return a temperature-scaled copy. Label smoothing avoids overconfidence when every prediction is correct."""
        smoothed = (targets * len(targets) + 1) / (len(targets) + 2)
        logits = self._forward(features)[2] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - smoothed * logits).mean(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
