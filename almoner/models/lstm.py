"""Task-side NumPy code for an LSTM language model: next-token probabilities and gradients.

Word embeddings feed a single LSTM layer (Hochreiter and Schmidhuber, 1997), followed by a softmax
over the vocabulary. Sequences are right-padded rows of token ids. Padding is never an input, but
it is the target after a sequence's last token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from almoner.operators.vocabulary import PADDING_ID

# Matrix products are fastest on many rows; the softmax after them on chunks that fit in cache.
_CHANCES_PER_PRODUCT = 4_000_000
_ROWS_PER_CHUNK = 32


class LstmShape(NamedTuple):
    n_ids: int
    n_dimensions: int
    n_units: int

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each weight array of an ``Lstm``."""
        vocab_size, embed_dim, n_units = self
        gate_shapes = [(embed_dim + n_units, 4 * n_units), (4 * n_units,)]
        return [
            (vocab_size, embed_dim),
            *gate_shapes,
            (n_units, vocab_size),
            (vocab_size,),
        ]

    @property
    def n_weights(self) -> int:
        return sum(map(math.prod, self.shapes))


class LstmState(NamedTuple):
    """Hidden and cell state after one time step. ``trace`` caches values for backpropagation."""

    output: np.ndarray
    memory: np.ndarray
    trace: tuple[np.ndarray, ...] = ()


# A position, the indices of the sequences with a token there, and their state after that token.
StepOutput = tuple[int, np.ndarray, LstmState]


@dataclass(frozen=True)
class Lstm:
    """LSTM weights. ``gates`` holds the input, forget and output gates, then the cell candidate."""

    vectors: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def within(cls, weights: np.ndarray, sizes: LstmShape) -> "Lstm":
        """Build a model from views of the flat array Spark broadcasts and averages in training."""
        parts = np.split(weights, np.cumsum(list(map(math.prod, sizes.shapes))))
        return cls(*map(np.reshape, parts, sizes.shapes))

    def after(
        self, ids: np.ndarray, state: LstmState | None
    ) -> tuple[np.ndarray, LstmState]:
        """Consume one token per sequence and return next-token probabilities and the new state."""
        state = self._advance(ids, state)
        return self._chances(state.output), state

    def judge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted next id and the target's probability at each position but the last.

        Probabilities are computed once per distinct prefix.
        """
        predicted = np.zeros_like(ids[:, 1:])
        target_probs = np.zeros(ids[:, 1:].shape)
        prefix_ids = np.zeros(len(ids), int)
        for pos, rows, state in self._read(ids):
            prefix_keys = prefix_ids[rows] * len(self.vectors) + ids[rows, pos]
            _, first_rows, inverse = np.unique(
                prefix_keys, return_index=True, return_inverse=True
            )
            probs, prefix_ids[rows] = self._chances(state.output[first_rows]), inverse
            predicted[rows, pos] = probs.argmax(axis=1)[inverse]
            target_probs[rows, pos] = probs[inverse, ids[rows, pos + 1]]
        return predicted, target_probs

    def back_propagate(self, ids: np.ndarray, grads: "Lstm") -> None:
        """Accumulate the gradients of the batch's mean cross-entropy into ``grads``."""
        steps = list(self._read(ids))[::-1]
        if steps:
            d_outputs = self._through_output(ids, steps, grads)
            self._through_units(ids, steps, d_outputs, grads)

    def _through_output(
        self, ids: np.ndarray, steps: list[StepOutput], grads: "Lstm"
    ) -> list[np.ndarray]:
        """Accumulate output layer gradients into ``grads`` and return each step's output gradient.

        Time steps are independent here, so they are batched into one pass over the largest matrix.
        """
        n_targets = sum(len(rows) for _, rows, _ in steps)
        d_weights = np.empty_like(self.output)
        d_outputs = []
        for group in _group_steps(steps, _CHANCES_PER_PRODUCT // len(self.vectors)):
            outputs = [state.output for _, _, state in group]
            targets = np.concatenate([ids[rows, pos + 1] for pos, rows, _ in group])
            d_logits = self._chances(np.vstack(outputs))
            d_logits[np.arange(len(targets)), targets] -= 1
            offsets = np.cumsum(list(map(len, outputs)))[:-1]
            for output, d_step_logits in zip(outputs, np.split(d_logits, offsets)):
                d_step_logits /= n_targets
                grads.output_bias[:] += d_step_logits.sum(axis=0)
                grads.output[:] += np.dot(output.T, d_step_logits, out=d_weights)
            d_outputs += np.split(d_logits @ self.output.T, offsets)
        return d_outputs

    def _through_units(
        self,
        ids: np.ndarray,
        steps: list[StepOutput],
        d_outputs: list[np.ndarray],
        grads: "Lstm",
    ) -> None:
        """Backpropagate through time, accumulating gate and embedding gradients into ``grads``."""
        embed_dim = self.vectors.shape[1]
        n_units = len(self.output)
        d_state = np.zeros((2, len(ids), n_units), self.output.dtype)
        gates_transposed = np.ascontiguousarray(self.gates.T)
        d_preacts = []
        d_embeddings = []
        for (_, rows, state), d_output in zip(steps, d_outputs):
            _, prev_cell, in_gate, forget_gate, out_gate, candidate, tanh_cell = (
                state.trace
            )
            d_hidden, d_cell = d_state[:, : len(rows)]
            d_hidden += d_output
            d_cell += d_hidden * out_gate * (1 - tanh_cell**2)
            d_preact = np.hstack(
                [
                    d_cell * candidate * in_gate * (1 - in_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_hidden * tanh_cell * out_gate * (1 - out_gate),
                    d_cell * in_gate * (1 - candidate**2),
                ]
            )
            d_inputs = d_preact @ (gates_transposed if len(rows) > 1 else self.gates.T)
            d_hidden[:] = d_inputs[:, embed_dim:]
            d_cell *= forget_gate
            d_preacts.append(d_preact)
            d_embeddings.append(d_inputs[:, :embed_dim])

        d_weights = np.empty_like(self.gates)
        for (_, _, state), d_preact in zip(steps, d_preacts):
            grads.gates[:] += np.dot(state.trace[0].T, d_preact, out=d_weights)
            grads.gate_bias[:] += d_preact.sum(axis=0)

        # Flatten first: scatter-add with np.add.at is only fast on 1-D arrays.
        token_ids = np.concatenate(
            [ids[rows, pos] for pos, rows, _ in steps], dtype=int
        )
        flat_indices = token_ids[:, None] * embed_dim + np.arange(embed_dim)
        np.add.at(
            grads.vectors.reshape(-1),
            flat_indices.ravel(),
            np.vstack(d_embeddings).ravel(),
        )

    def _read(self, ids: np.ndarray) -> Iterator[StepOutput]:
        """Run the forward pass, yielding each position, its active rows (longest first) and state."""
        rows = np.argsort((ids == PADDING_ID).sum(axis=1), kind="stable")
        state = None
        for pos in range(ids.shape[1] - 1):
            rows = rows[ids[rows, pos] != PADDING_ID]
            if len(rows):
                state = self._advance(ids[rows, pos], state)
                yield pos, rows, state

    def _advance(self, ids: np.ndarray, state: LstmState | None) -> LstmState:
        """Advance the first ``len(ids)`` sequences by one time step. The default state is zero."""
        state = state or LstmState(
            *np.zeros((2, len(ids), len(self.output)), self.output.dtype)
        )
        inputs = np.hstack([self.vectors[ids], state.output[: len(ids)]])
        preact = inputs @ self.gates
        preact += self.gate_bias
        gates = np.ascontiguousarray(
            preact.reshape(len(ids), 4, len(self.output)).swapaxes(0, 1)
        )
        # Apply sigmoid, as (1 + tanh(x / 2)) / 2, to the three gates, and tanh to the candidate.
        gates[:3] *= 0.5
        np.tanh(gates, out=gates)
        gates[:3] += 1
        gates[:3] *= 0.5
        (i, f, o, g), prev_cell = gates, state.memory[: len(ids)]
        cell = f * prev_cell + i * g
        tanh_cell = np.tanh(cell)
        return LstmState(
            o * tanh_cell, cell, (inputs, prev_cell, i, f, o, g, tanh_cell)
        )

    def _chances(self, outputs: np.ndarray) -> np.ndarray:
        probs = outputs @ self.output
        for start in range(0, len(probs), _ROWS_PER_CHUNK):
            chunk = probs[start : start + _ROWS_PER_CHUNK]
            chunk += self.output_bias
            chunk -= chunk.max(axis=1, keepdims=True)
            np.exp(chunk, out=chunk)
            chunk /= chunk.sum(axis=1, keepdims=True)
        return probs


def _group_steps(steps: list[StepOutput], min_rows: int) -> Iterator[list[StepOutput]]:
    """Group steps, in ascending row count, for one matrix product each.

    Single-row steps are not grouped, so they remain vector-matrix products.
    """
    group, n_rows = [], 0
    for step in steps:
        group.append(step)
        n_rows += len(step[1])
        if n_rows == 1 or n_rows >= min_rows or step is steps[-1]:
            yield group
            group, n_rows = [], 0


def initial_weights(
    sizes: LstmShape, counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return random weights with a forget gate bias of 1 and a unigram prior from ``counts``."""
    weights = np.zeros(sizes.n_weights, np.float32)
    model = Lstm.within(weights, sizes)
    model.vectors[:] = rng.normal(size=model.vectors.shape)
    model.gates[:] = rng.normal(size=model.gates.shape) / math.sqrt(len(model.gates))
    model.gate_bias[sizes.n_units : 2 * sizes.n_units] = 1
    model.output_bias[:] = np.log((counts + 1) / (counts + 1).sum())
    return weights
