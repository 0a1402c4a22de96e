"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific
matrix. A unit's score is the dot product of that vector with its target embedding, plus its bias.
Scores adjust a unigram distribution, which is also the noise distribution, so an untrained model is
a unigram model and training only has to learn the effect of the context.

A context word can have its own embedding: its unit's embedding plus an offset. The ids of these
words follow the unit ids. They are never targets, so they do not enter the softmax normalizer.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike

from tillworks.llm.kernels import MAX_EXPONENT, sum_powers_of_two

BATCH_TOKENS = 2048

# Each batch is split into groups of tokens that share the same noise samples.
GROUP_TOKENS = 64
NOISE_SAMPLES = 16

LEARNING_RATE = 0.1


@dataclass
class LogBilinear:
    """Log-bilinear model with unit weights in a flat `parameters` array for easy replica averaging.

    `word_units` and `word_offsets` have one row per word with its own context embedding. Updates
    are sparse: a training step only touches the rows of the words in its batch.
    """

    unigram: np.ndarray
    context_units: int
    dimensions: int
    parameters: np.ndarray
    word_units: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        context_units: int,
        dimensions: int,
        word_units: ArrayLike = (),
    ) -> Self:
        """Initialize a model from unit `counts`. It acts as a unigram model until trained."""
        n_parameters = (
            len(counts) * (2 * dimensions + 1) + context_units * dimensions**2
        )
        parameters = (
            np.random.default_rng(0).normal(0, 0.1, n_parameters).astype(np.float32)
        )
        unigram = (counts + 1) / (counts + 1).sum()
        word_arrays = np.array(word_units, np.int32), np.zeros(
            (len(word_units), dimensions), np.float32
        )
        model = cls(unigram, context_units, dimensions, parameters, *word_arrays)
        model._parts(parameters)[2][:] = 0
        return model

    def with_parameters(self, parameters: np.ndarray) -> Self:
        """Return a new model with copies of the given parameters and the current word offsets."""
        # An unpickled array has its own dtype instance, which makes `np.add.at` many times slower.
        parameters_copy = np.array(parameters, np.float32).view(np.float32)
        offsets_copy = np.array(self.word_offsets, np.float32).view(np.float32)
        return replace(self, parameters=parameters_copy, word_offsets=offsets_copy)

    def log10_probabilities(
        self, contexts: np.ndarray, units: np.ndarray
    ) -> np.ndarray:
        """Return each unit's log10 probability given its context, normalized over all units."""
        targets = self._parts(self.parameters)[2].copy()
        targets[:, -1] += np.log(self.unigram)
        unique_contexts, inverse = _distinct_rows(contexts, len(self._unit_of))
        predicted = self._predict(unique_contexts)[1]
        logits = np.einsum(
            "td,td->t", predicted.take(inverse, axis=0), targets.take(units, axis=0)
        )
        return (logits - _log_normalizers(predicted, targets)[inverse]) / np.log(10)

    def learn(
        self, contexts: np.ndarray, units: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run mini-batch AdaGrad over all the given tokens in random order."""
        n_groups = -(-len(units) // GROUP_TOKENS)
        groups = np.resize(rng.permutation(len(units)), (n_groups, GROUP_TOKENS))
        noise = rng.choice(len(self.unigram), (n_groups, NOISE_SAMPLES), p=self.unigram)
        groups_per_batch = BATCH_TOKENS // GROUP_TOKENS
        for start in range(0, n_groups, groups_per_batch):
            indices = groups[start : start + groups_per_batch].ravel()
            batch_contexts = contexts.take(indices, axis=0)
            batch_noise = noise[start : start + groups_per_batch]
            gradient, grad_inputs = self._gradients(
                batch_contexts, units[indices], batch_noise
            )
            self._step_words(
                batch_contexts.ravel(), grad_inputs.reshape(-1, self.dimensions)
            )
            self._squared_gradients += gradient * gradient
            self.parameters += (
                LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )

    def gradient(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient, contrasting each unit with its group's `noise`."""
        return self._gradients(contexts, units, noise)[0]

    def _gradients(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients with respect to `parameters` and each input embedding."""
        _, projection, targets = self._parts(self.parameters)
        inputs, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, self.dimensions + 1)
        true_targets = targets.take(units, axis=0)
        noise_targets = targets.take(noise, axis=0)
        log_noise_ratio = np.float32(np.log(noise.shape[1]))
        true_errors = _sigmoid(
            log_noise_ratio - np.einsum("td,td->t", predicted, true_targets)
        )[:, None]
        noise_errors = -_sigmoid(
            grouped @ noise_targets.transpose(0, 2, 1) - log_noise_ratio
        )
        grad_predicted = true_errors * true_targets + (
            noise_errors @ noise_targets
        ).reshape(predicted.shape)

        gradient = np.zeros_like(self.parameters)
        grad_embeddings, grad_projection, grad_targets = self._parts(gradient)
        _scatter_add_rows(grad_targets, units, true_errors * predicted)
        _scatter_add_rows(
            grad_targets, noise, noise_errors.transpose(0, 2, 1) @ grouped
        )
        grad_inputs = grad_predicted[:, :-1] @ projection.T
        _scatter_add_rows(grad_embeddings, self._unit_of.take(contexts), grad_inputs)
        grad_projection += inputs.T @ grad_predicted[:, :-1]
        return gradient, grad_inputs

    def _step_words(self, input_ids: np.ndarray, grad_inputs: np.ndarray) -> None:
        """Apply a sparse AdaGrad update to the input words' offsets, with a per-word learning rate."""
        positions = np.flatnonzero(input_ids >= len(self.unigram))
        inverse, word_ids = pd.factorize(input_ids.take(positions) - len(self.unigram))
        gradient = np.zeros((len(word_ids), self.dimensions), np.float32)
        _scatter_add_rows(gradient, inverse, grad_inputs.take(positions, axis=0))
        squared_grads = self._squared_word_gradients.take(word_ids)
        squared_grads += np.einsum("wd,wd->w", gradient, gradient) / self.dimensions
        self._squared_word_gradients[word_ids] = squared_grads
        gradient *= (LEARNING_RATE / np.sqrt(squared_grads))[:, None]
        self.word_offsets[word_ids] = (
            self.word_offsets.take(word_ids, axis=0) + gradient
        )

    @cached_property
    def _squared_gradients(self) -> np.ndarray:
        return np.ones_like(self.parameters)

    @cached_property
    def _squared_word_gradients(self) -> np.ndarray:
        return np.ones(len(self.word_units), np.float32)

    @cached_property
    def _unit_of(self) -> np.ndarray:
        return np.concatenate(
            [np.arange(len(self.unigram), dtype=np.int32), self.word_units]
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predicted vectors with a trailing bias of 1."""
        embeddings, projection, _ = self._parts(self.parameters)
        inputs = embeddings.take(self._unit_of.take(contexts), axis=0)
        if len(self.word_units):
            # Gathering rows of zeros or ones is much faster than broadcasting along such a short axis.
            masks = np.repeat(np.float32([[0], [1]]), self.dimensions, axis=1)
            for start in range(0, len(contexts), BATCH_TOKENS):
                word_ids = contexts[start : start + BATCH_TOKENS] - len(embeddings)
                offsets = self.word_offsets.take(word_ids, axis=0, mode="clip")
                offsets *= masks.take(word_ids + 1, axis=0, mode="clip")
                inputs[start : start + BATCH_TOKENS] += offsets
        inputs = inputs.reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.dimensions + 1), inputs.dtype)
        predicted[:, :-1] = inputs @ projection
        return inputs, predicted

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of context embeddings, projection matrices and target embeddings with biases."""
        n_units, dim = len(self.unigram), self.dimensions
        embeddings_end = n_units * dim
        projection_end = (n_units + self.context_units * dim) * dim
        embeddings = flat[:embeddings_end]
        projection = flat[embeddings_end:projection_end]
        targets = flat[projection_end:]
        return (
            embeddings.reshape(-1, dim),
            projection.reshape(-1, dim),
            targets.reshape(n_units, -1),
        )


def _distinct_rows(rows: np.ndarray, n_values: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and their inverse indices. All values must be below `n_values`."""
    keys = np.zeros(len(rows), np.int64)
    for column in rows.T:
        if keys.max(initial=0) > 2**62 // n_values:
            keys = pd.factorize(keys)[0]
        keys = keys * n_values + column
    inverse, unique_keys = pd.factorize(keys)
    unique_rows = np.empty((len(unique_keys), rows.shape[1]), rows.dtype)
    unique_rows[inverse] = rows
    return unique_rows, inverse


def _log_normalizers(predicted: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of all unit scores for each predicted vector."""
    sums = np.empty(len(predicted))
    ones = np.ones(len(targets), targets.dtype)
    # Size the batches so that their scores fit in the CPU cache.
    batch_size = max(16, 2**15 // len(targets))
    targets_base2 = np.ascontiguousarray(targets.T / math.log(2))
    buffers = np.empty((3, batch_size, len(targets)), targets.dtype)
    in_safe_range = abs(predicted) @ abs(targets_base2).max(axis=1) < MAX_EXPONENT
    with np.errstate(all="ignore"):
        for start in range(0, len(predicted), batch_size):
            batch = slice(start, start + batch_size)
            scores, *scratch = buffers[:, : len(predicted) - start]
            np.matmul(predicted[batch], targets_base2, out=scores)
            if scores.dtype == np.float32 and in_safe_range[batch].all():
                sums[batch] = sum_powers_of_two(scores, scratch)
            else:
                sums[batch] = np.exp2(scores, out=scores) @ ones
        log_sums = np.log(sums)
    # Training keeps the sums near 1, so the slower overflow-safe fallback is rarely needed.
    for row in np.flatnonzero(~(abs(log_sums) < 60)):
        log_sums[row] = np.logaddexp.reduce(targets @ predicted[row])
    return log_sums


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add `updates` to `table[rows]`, accumulating duplicates. NumPy is fastest on flat arrays."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), updates.ravel())
