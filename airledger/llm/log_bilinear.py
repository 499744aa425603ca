"""A log-bilinear model that predicts a symbol from the previous two (Mnih and Teh, 2012)."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from airledger.llm.text import counts_to_offsets

CONTEXT_SIZE = 2
NOISE_SAMPLES = 16
TOKENS_PER_NOISE_DRAW = 64
TOKENS_PER_STEP = 2048


class LogBilinear:
    """Score a symbol as the dot product of its embedding and the projected context, plus a bias.

    Symbol ids index into ``unigram``, the marginal symbol distribution. Id ``len(unigram)`` pads
    the context at the start of a text. ``state`` concatenates all parameters and their accumulated
    squared gradients into one vector so that models can be averaged.
    """

    def __init__(
        self, unigram: np.ndarray, dimensions: int, state: np.ndarray | None = None
    ):
        n_symbols = len(unigram)
        shapes = [
            (n_symbols + 1, dimensions),
            (CONTEXT_SIZE * dimensions, dimensions),
            (n_symbols, dimensions),
            (n_symbols,),
        ]
        self.unigram = unigram
        self.dimensions = dimensions
        self._shapes = shapes
        self._cuts = counts_to_offsets([np.prod(shape) for shape in shapes])
        self.state = np.zeros(2 * self._cuts[-1], np.float32)
        self._parameters, self._squares = np.split(self.state, 2)
        self.inputs, self.mixing, self.outputs, self.bias = self._parts(
            self._parameters
        )
        if state is None:
            rng = np.random.default_rng(0)
            self.inputs[:] = rng.normal(0, 0.1, self.inputs.shape)
            self.outputs[:] = rng.normal(0, 0.01, self.outputs.shape)
            self.mixing[:] = (
                np.tile(np.eye(dimensions), (CONTEXT_SIZE, 1)) / CONTEXT_SIZE
            )
            self._squares[:] = 1
        else:
            self.state[:] = state

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        parts = np.split(flat, self._cuts[1:-1])
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(
            len(contexts), len(self.mixing)
        )

    def learn(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        lr: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the tokens in random order."""
        order = rng.permutation(len(symbols))
        unigram_cdf = np.cumsum(self.unigram)[:-1]
        for start in range(0, len(order), TOKENS_PER_STEP):
            batch_idx = order[start : start + TOKENS_PER_STEP]
            n_draws = -(-len(batch_idx) // TOKENS_PER_NOISE_DRAW)
            batch_idx = np.resize(batch_idx, n_draws * -(-len(batch_idx) // n_draws))
            noise = np.searchsorted(unigram_cdf, rng.random((n_draws, NOISE_SAMPLES)))
            gradient = self._contrast(
                contexts.take(batch_idx, axis=0), symbols[batch_idx], noise
            )
            self._squares += gradient * gradient
            self._parameters -= lr * gradient / np.sqrt(self._squares)

    def _contrast(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive estimation (NCE) loss.

        Each group of tokens shares one row of negative samples in ``noise``. These are drawn from
        ``unigram`` and the bias is relative to it, so the unigram term cancels in the log-odds.
        """
        context_emb = self._context_vectors(contexts)
        predicted = context_emb @ self.mixing
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        pos_emb = self.outputs.take(symbols, axis=0)
        neg_emb = self.outputs.take(noise, axis=0)
        bias = self.bias - np.float32(np.log(NOISE_SAMPLES))
        pos_err = (
            _sigmoid(np.einsum("td,td->t", predicted, pos_emb) + bias[symbols]) - 1
        )
        neg_err = _sigmoid(
            neg_emb @ grouped.transpose(0, 2, 1) + bias[noise][:, :, None]
        )
        grad_pred = pos_err[:, None] * pos_emb + (
            neg_err.transpose(0, 2, 1) @ neg_emb
        ).reshape(pos_emb.shape)

        gradient = np.zeros_like(self._parameters)
        grad_inputs, grad_mixing, grad_outputs, grad_bias = self._parts(gradient)
        _scatter_add_rows(grad_inputs, contexts, grad_pred @ self.mixing.T)
        grad_mixing += context_emb.T @ grad_pred
        _scatter_add_rows(grad_outputs, symbols, pos_err[:, None] * predicted)
        _scatter_add_rows(grad_outputs, noise, neg_err @ grouped)
        np.add.at(grad_bias, symbols, pos_err)
        np.add.at(grad_bias, noise.ravel(), neg_err.sum(axis=2).ravel())
        return gradient

    @cached_property
    def _log_normalisers(self) -> np.ndarray:
        """The log-sum-exp of all symbol scores for every possible context.

        A score has one additive term per context position, so its exponential factorises and the
        sums for all pairs of context symbols reduce to a single matrix multiplication.
        """
        first, second = (
            self.inputs @ part @ self.outputs.T for part in np.split(self.mixing, 2)
        )
        first += self.bias + np.log(self.unigram, dtype=np.float32)
        max_scores = [scores.max(axis=1, keepdims=True) for scores in (first, second)]
        for scores, max_score in zip((first, second), max_scores):
            np.exp(np.subtract(scores, max_score, out=scores), out=scores)
        return np.log(first @ second.T) + max_scores[0] + max_scores[1].T

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's exactly normalised natural log probability given its context."""
        predicted = self._context_vectors(contexts) @ self.mixing
        scores = np.einsum("td,td->t", predicted, self.outputs.take(symbols, axis=0))
        bias = self.bias + np.log(self.unigram)
        return (
            scores
            + bias[symbols]
            - self._log_normalisers[contexts[:, 0], contexts[:, 1]]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``matrix[rows] += values``, accumulating over duplicate row indices.

    The indices are flattened because ``np.add.at`` is only fast in one dimension.
    """
    flat_idx = rows.reshape(-1, 1) * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_idx.ravel(), values.ravel())
