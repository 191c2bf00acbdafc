"""Task-side NumPy code for a one-hidden-layer network: inference, gradients and optimizer steps.

The input is a row's numeric features concatenated with the mean embedding of its token ids. Either
may be absent. All weights are stored in one flat array, which Spark broadcasts and averages.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from almoner.operators.vocabulary import PADDING_ID

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999
_ADAM_EPSILON = 1e-7

# Each token contributes little to the mean embedding, so embeddings use a higher learning rate.
_EMBEDDING_LR_MULTIPLIER = 10

_EMBEDDING_INIT_SCALE = 0.05
_ROWS_PER_CHUNK = 64


class Layers(NamedTuple):
    vectors: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class NetworkShape:
    """The dimensions of a network. A classifier's raw output is interpreted as a logit."""

    n_numbers: int
    n_ids: int
    n_dimensions: int
    n_hidden: int
    is_classifier: bool

    @property
    def n_inputs(self) -> int:
        return self.n_numbers + self.n_dimensions

    @property
    def n_weights(self) -> int:
        return self.n_ids * self.n_dimensions + (self.n_inputs + 2) * self.n_hidden + 1

    def layers(self, weights: np.ndarray) -> Layers:
        """Return per-layer views of the flat weight array."""
        sizes = self.n_ids * self.n_dimensions, self.n_inputs * self.n_hidden
        embed, hidden, *rest = np.split(
            weights, np.cumsum([*sizes, *[self.n_hidden] * 2])
        )
        matrices = embed.reshape(self.n_ids, self.n_dimensions), hidden.reshape(
            -1, self.n_hidden
        )
        return Layers(*matrices, *rest)

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return random weights with a zero output layer, so all initial predictions are equal."""
        embed = (
            rng.uniform(-1, 1, self.n_ids * self.n_dimensions) * _EMBEDDING_INIT_SCALE
        )
        hidden = rng.uniform(-1, 1, self.n_inputs * self.n_hidden)
        hidden *= np.sqrt(6 / (self.n_inputs + self.n_hidden))
        return np.concatenate(
            [embed, hidden, np.zeros(2 * self.n_hidden + 1)], dtype=np.float32
        )

    def estimate(
        self, weights: np.ndarray, features: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Predict each row without dropout. Classifiers return probabilities."""
        layers = self.layers(weights)
        outputs = np.zeros(len(features))
        for start in range(0, len(features), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            pooled = layers.vectors[ids[chunk]].sum(axis=1) / max(ids.shape[1], 1)
            inputs = np.hstack([features[chunk], pooled], dtype=float)
            activations = np.maximum(inputs @ layers.hidden + layers.hidden_bias, 0)
            outputs[chunk] = activations @ layers.output + layers.output_bias
        return self.response(outputs)

    def response(self, outputs: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -outputs)) if self.is_classifier else outputs

    def gradients(
        self,
        layers: Layers,
        features: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        dropout_mask: np.ndarray,
    ) -> tuple[np.ndarray, Layers]:
        """Backpropagate a batch's cross-entropy loss, or half its mean squared error.

        Returns the batch's unique ids and the gradients, whose ``vectors`` cover only those ids.
        """
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        flat_indices = (
            inverse.reshape(ids.shape) + len(unique_ids) * np.arange(len(ids))[:, None]
        )
        counts = np.bincount(flat_indices.ravel(), minlength=len(ids) * len(unique_ids))
        term_freqs = counts.reshape(len(ids), -1).astype(features.dtype) / max(
            ids.shape[1], 1
        )
        inputs = np.hstack([features, term_freqs @ layers.vectors[unique_ids]])
        preact = inputs @ layers.hidden + layers.hidden_bias
        mask = (preact > 0) * dropout_mask
        hidden = preact * mask

        d_out = (
            self.response(hidden @ layers.output + layers.output_bias) - labels
        ) / len(labels)
        d_preact = d_out[:, None] * layers.output * mask
        d_embeddings = term_freqs.T @ (d_preact @ layers.hidden[self.n_numbers :].T)
        return unique_ids, Layers(
            d_embeddings,
            inputs.T @ d_preact,
            d_preact.sum(axis=0),
            d_out @ hidden,
            d_out.sum(),
        )


class AdamOptimizer:
    """In-place Adam with dropout. Each step updates only the embeddings used by its batch."""

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> None:
        self._shape = shape
        self._dropout = dropout
        self._random = rng
        self._layers = shape.layers(weights)
        self._means = shape.layers(np.zeros_like(weights))
        self._squares = shape.layers(np.zeros_like(weights))
        self._n_steps = 0

    def step(
        self, features: np.ndarray, ids: np.ndarray, labels: np.ndarray, lr: float
    ) -> None:
        draws = self._random.random((len(labels), self._shape.n_hidden), np.float32)
        dropout_mask = (draws >= self._dropout) / np.float32(1 - self._dropout)
        unique_ids, grads = self._shape.gradients(
            self._layers, features, ids, labels, dropout_mask
        )

        self._n_steps += 1
        lr *= (1 - _SCALE_MEMORY**self._n_steps) ** 0.5 / (1 - _MOMENTUM**self._n_steps)
        # Padding fills most positions, so an undamped update of its embedding would dominate.
        damping = np.where(unique_ids == PADDING_ID, ids.shape[1], 1)[:, None]
        embed_lr = np.float32(lr * _EMBEDDING_LR_MULTIPLIER / damping)
        for layer, avg, avg_sq, grad in zip(
            self._layers, self._means, self._squares, grads
        ):
            rows, step_size = (
                (unique_ids, embed_lr) if layer is self._layers.vectors else (..., lr)
            )
            avg[rows] = m = _MOMENTUM * avg[rows] + (1 - _MOMENTUM) * grad
            avg_sq[rows] = v = (
                _SCALE_MEMORY * avg_sq[rows] + (1 - _SCALE_MEMORY) * grad**2
            )
            layer[rows] -= step_size * m / (np.sqrt(v) + _ADAM_EPSILON)
