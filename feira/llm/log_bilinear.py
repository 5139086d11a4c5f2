"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

The model (Mnih and Hinton 2007) predicts a vector from the context embeddings, each projected by a
position-specific matrix. A symbol's score is its log prior plus the dot product of its embedding and that vector.
Training (Mnih and Teh 2012) discriminates true symbols from samples of the prior, avoiding a sum over the vocabulary.
"""

from __future__ import annotations

import numpy as np

_NOISE_SAMPLES = 16
# Tokens in a group share noise samples, so the noise can be scored with a matrix product.
_TOKENS_PER_GROUP = 32
_TOKENS_PER_STEP = 2048
_LEARNING_RATE = 0.1


class LogBilinear:
    """A model backed by views into a flat ``state`` array: the parameters, then AdaGrad's squared-gradient sums.

    Each example is a row of two context symbols, oldest first, and a target symbol. The last component of every
    predicted vector is fixed at one, so the last component of a target embedding acts as its bias.
    """

    def __init__(self, prior: np.ndarray, dimensions: int, state: np.ndarray):
        self.prior = prior
        self.state = state
        self._dimensions = dimensions
        # Restore the canonical dtype: an unpickled array has its own copy, which makes ``np.add.at`` 20x slower.
        self._parameters, self._squares = state.view(state.dtype.type).reshape(2, -1)
        self._contexts, self._targets, self._positions = self._tables(self._parameters)

    @classmethod
    def untrained(cls, prior: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        """Initialize a model that predicts ``prior`` in every context."""
        model = cls(
            prior,
            dimensions,
            np.zeros(4 * (len(prior) + dimensions) * dimensions, np.float32),
        )
        model._contexts[:] = np.random.default_rng(seed).normal(
            0, 0.1, model._contexts.shape
        )
        model._positions[:] = np.tile(np.eye(dimensions), (2, 1))
        model._squares[:] = 0.1
        return model

    def learn(self, examples: np.ndarray, rng: np.random.Generator) -> None:
        """Train for one epoch over ``examples`` in random order."""
        num_groups = -(-len(examples) // _TOKENS_PER_GROUP)
        order = np.resize(
            rng.permutation(len(examples)), num_groups * _TOKENS_PER_GROUP
        )
        noise_counts = rng.multinomial(num_groups * _NOISE_SAMPLES, self.prior)
        noise = rng.permutation(
            np.repeat(np.arange(len(noise_counts)), noise_counts)
        ).reshape(num_groups, _NOISE_SAMPLES)
        for start in range(0, len(order), _TOKENS_PER_STEP):
            stop = start + _TOKENS_PER_STEP
            gradient = self.gradient(
                examples[order[start:stop]],
                noise[start // _TOKENS_PER_GROUP : stop // _TOKENS_PER_GROUP],
            )
            self._squares += gradient * gradient
            self._parameters -= _LEARNING_RATE * gradient / np.sqrt(self._squares)

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the NCE loss gradient. Each row of ``noise`` is shared by an equal-sized group of ``examples``."""
        context_embeddings, predicted = self._predict(examples)
        grouped = predicted.reshape(len(noise), -1, self._dimensions)
        target_embeddings = self._targets.take(examples[:, 2], axis=0)
        noise_embeddings = self._targets.take(noise, axis=0)
        # The prior cancels against the noise distribution, leaving only the number of noise samples.
        log_num_samples = np.float32(np.log(noise.shape[1]))
        target_errors = (
            _sigmoid(
                np.einsum("nd,nd->n", predicted, target_embeddings) - log_num_samples
            )[:, None]
            - 1
        )
        noise_errors = _sigmoid(
            grouped @ noise_embeddings.transpose(0, 2, 1) - log_num_samples
        )
        grad_predicted = target_errors * target_embeddings + (
            noise_errors @ noise_embeddings
        ).reshape(predicted.shape)
        grad_predicted[:, -1] = 0

        gradient = np.zeros_like(self._parameters)
        grad_contexts, grad_targets, grad_positions = self._tables(gradient)
        _scatter_add_rows(grad_targets, examples[:, 2], target_errors * predicted)
        _scatter_add_rows(
            grad_targets, noise, noise_errors.transpose(0, 2, 1) @ grouped
        )
        _scatter_add_rows(
            grad_contexts, examples[:, :2], grad_predicted @ self._positions.T
        )
        grad_positions[:] = context_embeddings.T @ grad_predicted
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of all target scores for every pair of context symbols.

        Scores decompose into one term per context position, so the whole table is a single matrix product.
        """
        factors, max_scores = [], []
        half_bias = (np.log(self.prior) + self._targets[:, -1]).astype(np.float32) / 2
        for projection in np.split(self._positions, 2):
            scores = (self._contexts @ projection[:, :-1]) @ self._targets[:, :-1].T
            scores += half_bias
            max_scores.append(scores.max(axis=1, keepdims=True))
            scores -= max_scores[-1]
            factors.append(np.exp(scores, out=scores))
        sums = factors[0] @ factors[1].T
        np.log(sums, out=sums)
        sums += max_scores[0]
        sums += max_scores[1].T
        return sums

    def log_probabilities(
        self, examples: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each example's target symbol."""
        batches = np.split(
            examples, range(_TOKENS_PER_STEP, len(examples), _TOKENS_PER_STEP)
        )
        scores = [
            np.einsum(
                "nd,nd->n",
                self._predict(batch)[1],
                self._targets.take(batch[:, 2], axis=0),
            )
            for batch in batches
        ]
        second_last, last, target = examples.T
        return (
            np.log(self.prior)[target]
            + np.concatenate(scores)
            - log_normalisers[second_last, last]
        )

    def _predict(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_embeddings = self._contexts.take(examples[:, :2], axis=0).reshape(
            len(examples), 2 * self._dimensions
        )
        predicted = context_embeddings @ self._positions
        predicted[:, -1] = 1
        return context_embeddings, predicted

    def _tables(self, flat: np.ndarray) -> list[np.ndarray]:
        return np.split(
            flat.reshape(-1, self._dimensions), [len(self.prior), 2 * len(self.prior)]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    width = table.shape[1]
    np.add.at(
        table.ravel(),
        (row_indices.reshape(-1, 1) * width + np.arange(width)).ravel(),
        values.ravel(),
    )
