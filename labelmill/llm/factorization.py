"""A second-order factorization machine over binary features (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BATCH_SIZE = 256
_INIT_SCALE = 0.1

# The final steps run without dropout, which downweights features that only co-occur with
# predictive ones.
_DROPOUT_STEP_FRACTION = 0.95


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters for a factorization machine.

    Attributes:
        rank: dimension of each feature's latent factor vector.
        steps: number of AdaGrad mini-batch updates.
        learning_rate: initial step size.
        sparsity: L1 penalty, relative to the loss summed over all rows. It keeps uninformative
            weights at exactly zero, so that long texts do not accumulate noise.
        shrinkage: L2 penalty on the factors, relative to the mean loss.
        dropout: fraction of features masked in each step, to prevent co-adaptation. One of each
            row's highest-weighted features is always kept, so its label can still be predicted.
        seed: random seed for factor initialization, batch sampling and dropout.
    """

    rank: int = 8
    steps: int = 500
    learning_rate: float = 0.5
    sparsity: float = 0.3
    shrinkage: float = 0.001
    dropout: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with logit = bias + feature weights + pairwise factor dot products.

    The interaction term is divided by the number of active features to avoid quadratic growth.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: pa.ListArray,
        labels: np.ndarray,
        num_features: int,
        settings: FitConfig,
    ) -> FactorizationMachine:
        """Minimize the logistic loss. Each row lists distinct feature IDs below ``num_features``.

        Each weight's learning rate is scaled by its feature's absolute log odds ratio (Wang and
        Manning, 2012), which favours a few strong features over many weak ones.
        """
        rng = np.random.default_rng(settings.seed)
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        factors = rng.normal(0, _INIT_SCALE, (num_features, settings.rank))
        model = cls(np.log([prior_odds]), np.zeros(num_features), factors)
        params = model.bias, model.weights, model.factors
        lr_scales = (
            1,
            np.abs(_log_odds_ratios(rows, labels, num_features, prior_odds)),
            1,
        )
        grad_sq_sums = [np.full_like(param, 1e-6) for param in params]
        for step in range(settings.steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            row_ids, feature_ids = _gather_batch_features(rows, batch)
            draws = rng.random(len(row_ids))
            dropout = settings.dropout * (
                step < _DROPOUT_STEP_FRACTION * settings.steps
            )
            keep_mask = (draws >= dropout) | _is_positive_row_max(
                row_ids, draws * model.weights[feature_ids]
            )
            indicators = _indicator_matrix(
                row_ids[keep_mask], feature_ids[keep_mask], len(batch), num_features
            )
            grads = model.gradients(indicators, labels[batch])
            for param, lr_scale, grad_sq_sum, grad in zip(
                params, lr_scales, grad_sq_sums, grads
            ):
                grad_sq_sum += grad**2
                param -= settings.learning_rate * lr_scale * grad / np.sqrt(grad_sq_sum)
            l1_threshold = (
                settings.learning_rate
                * settings.sparsity
                / len(labels)
                / np.sqrt(grad_sq_sums[1])
            )
            model.weights[:] -= np.clip(model.weights, -l1_threshold, l1_threshold)
            factors /= 1 + settings.learning_rate * settings.shrinkage / np.sqrt(
                grad_sq_sums[2]
            )
        return model

    def probabilities(self, rows: pa.ListArray) -> np.ndarray:
        """Return the positive-class probability for each list of distinct feature IDs."""
        logits = np.empty(len(rows))
        for start in range(0, len(rows), _BATCH_SIZE):
            batch = np.arange(start, min(start + _BATCH_SIZE, len(rows)))
            indicators = _indicator_matrix(
                *_gather_batch_features(rows, batch), len(batch), len(self.weights)
            )
            logits[batch] = self._forward(indicators)[0]
        return _sigmoid(logits)

    def gradients(self, indicators: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""
        logits, factor_sums, scale = self._forward(indicators)
        errors = ((_sigmoid(logits) - labels) / len(labels))[:, None]
        totals = (
            np.hstack([errors, errors * scale, errors * scale * factor_sums]).T
            @ indicators
        ).T
        return [
            errors.sum(axis=0),
            totals[:, 0],
            totals[:, 2:] - totals[:, 1:2] * self.factors,
        ]

    def _forward(
        self, indicators: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute logits in linear time, using the square of the sum minus the sum of squares."""
        columns = [
            np.ones_like(self.weights),
            self.weights,
            (self.factors**2).sum(axis=1),
        ]
        totals = indicators @ np.column_stack([*columns, self.factors])
        (counts, linear, sum_of_squares), factor_sums = totals[:, :3].T, totals[:, 3:]
        scale = 1 / np.maximum(counts, 1)
        interactions = scale * ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2
        return self.bias + linear + interactions, factor_sums, scale[:, None]


def _gather_batch_features(
    rows: pa.ListArray, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the rows in ``batch`` into parallel arrays of batch positions and feature IDs."""
    batch_rows = rows.take(batch)
    return (
        np.repeat(np.arange(len(batch)), batch_rows.value_lengths()),
        batch_rows.flatten().to_numpy(),
    )


def _log_odds_ratios(
    rows: pa.ListArray, labels: np.ndarray, num_features: int, prior_odds: float
) -> np.ndarray:
    """Return the log odds given each feature minus the prior log odds, smoothed towards 0."""
    pos_counts, neg_counts = (
        np.bincount(rows.filter(labels == label).flatten(), minlength=num_features)
        for label in (1, 0)
    )
    return np.log((pos_counts / prior_odds + 1) / (neg_counts + 1))


def _is_positive_row_max(row_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that are both positive and the maximum of their row."""
    row_max = np.zeros(_BATCH_SIZE)
    np.maximum.at(row_max, row_ids, values)
    return (values > 0) & (values == row_max[row_ids])


def _indicator_matrix(
    row_ids: np.ndarray, feature_ids: np.ndarray, num_rows: int, num_features: int
) -> np.ndarray:
    indicators = np.zeros((num_rows, num_features))
    indicators[row_ids, feature_ids] = 1
    return indicators


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
