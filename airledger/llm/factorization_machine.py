"""A factorization machine (Rendle, 2010) for binary classification over binary features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np

from airledger.llm.text import offsets_to_group_ids, sum_by_group

BATCH_SIZE = 2048


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, linear weights and pairwise interaction weights.

    An interaction weight is the dot product of the two features' columns in ``factors``, which lets
    the model generalize to unseen pairs. Input is in CSR layout: ``features`` concatenates each
    row's distinct feature indices, and ``offsets`` marks the row boundaries.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(features, offsets)[0]

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list]:
        # The pairwise interactions add up to (square of the sum - sum of the squares) / 2.
        pooled = [sum_by_group(factor[features], offsets) for factor in self.factors]
        unary = self.weights - np.square(self.factors).sum(axis=0) / 2
        logits = (
            self.bias
            + sum_by_group(unary[features], offsets)
            + sum(map(np.square, pooled)) / 2
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), pooled

    def _gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean log loss, flattened as bias, weights, then factors."""
        probabilities, pooled = self._forward(features, offsets)
        errors = (probabilities - labels) / len(labels)
        row_ids = offsets_to_group_ids(offsets)

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(features, row_values[row_ids], len(self.weights))

        weight_grad = sum_by_feature(errors)
        factor_grads = [
            sum_by_feature(errors * s) - f * weight_grad
            for s, f in zip(pooled, self.factors)
        ]
        return np.concatenate([[errors.sum()], weight_grad, *factor_grads])


def fit_factorization_machine(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    *,
    rank: int,
    steps: int = 800,
    learning_rate: float = 0.2,
    weight_penalty: float = 0.3,
    factor_penalty: float = 30.0,
) -> FactorizationMachine:
    """Minimize the total log loss on pre-shuffled rows with Adam. Empty input gives even odds.

    L1 regularization keeps the linear weights sparse, so that many small spurious weights cannot
    add up to a false positive on a long text. The factors use L2 regularization.
    """
    rng = np.random.default_rng(0)
    params = np.append(np.zeros(1 + n_features), rng.normal(0, 0.01, rank * n_features))
    linear = slice(1, 1 + n_features)
    latent = slice(1 + n_features, None)
    model = FactorizationMachine(
        params[:1], params[linear], params[latent].reshape(rank, n_features)
    )
    batch_offsets = np.linspace(
        0, len(labels), 1 - (-len(labels) // BATCH_SIZE), dtype=int
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step, (start, end) in zip(range(1, steps + 1), cycle(pairwise(batch_offsets))):
        batch = (
            features[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        gradient = len(labels) * model._gradient(*batch, labels[start:end])
        gradient[latent] += factor_penalty * params[latent]
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient * gradient - second_moment) / min(step, 50)
        step_sizes = learning_rate * (1 - step / steps) / (np.sqrt(second_moment) + 0.1)
        step_sizes[latent] /= 5
        params -= step_sizes * first_moment
        magnitudes = np.maximum(
            np.abs(params[linear]) - weight_penalty * step_sizes[linear], 0
        )
        params[linear] = np.copysign(magnitudes, params[linear])
    return model
