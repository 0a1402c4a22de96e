"""A bidirectional LSTM that computes per-tag scores for each symbol of a sequence.

Both directions are computed in the same matrix multiplications. Arrays are indexed by position,
direction, feature and sequence, so that every gate is one contiguous block for a whole batch.
"""

from typing import NamedTuple, Self

import numpy as np

from tillworks.llm.kernels import tanh


class Lstm(NamedTuple):
    """LSTM weights, or their gradients. The gate order is input, forget, output, candidate."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        n_symbols: int,
        n_tags: int,
        embedding_dim: int,
        n_hidden: int,
        rng: np.random.Generator,
    ) -> Self:
        """Initialize random weights, with forget biases spread to cover different time scales."""
        gates = rng.normal(0, 0.15, (2, 4 * n_hidden, n_hidden + embedding_dim + 1))
        gates[:, n_hidden : 2 * n_hidden, -1] = np.linspace(0, 1.5, n_hidden)
        embedding = rng.normal(0, 1, (n_symbols, embedding_dim))
        weights = (
            embedding,
            gates,
            rng.normal(0, 0.1, (2, n_tags, n_hidden)),
            np.zeros(n_tags),
        )
        return cls(*[weight.astype(np.float32) for weight in weights])

    def scores(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return scores indexed by position, tag and sequence.

        If `cache` is given, the activations that `gradients` needs are appended to it.
        """
        n_hidden, (length, n_sequences) = self.output.shape[2], symbols.shape
        # Each step's input is the previous hidden state, the symbol's embedding and a 1 for the biases.
        inputs = np.empty(
            (length + 1, 2, self.gates.shape[2], n_sequences), self.gates.dtype
        )
        embedded = self.embedding.T.take(symbols, axis=1).transpose(1, 0, 2)
        inputs[:-1, 0, n_hidden:-1], inputs[:-1, 1, n_hidden:-1] = (
            embedded,
            embedded[::-1],
        )
        inputs[0, :, :n_hidden], inputs[:, :, -1] = 0, 1
        cell = np.zeros((2, n_hidden, n_sequences), inputs.dtype)
        for t in range(length):
            gates = (self.gates @ inputs[t]).reshape(2, 4, n_hidden, n_sequences)
            np.tanh(gates, out=gates)
            # A scaled and shifted tanh is a sigmoid, and is much faster to compute.
            gates[:, :3] *= 0.5
            gates[:, :3] += 0.5
            input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            np.multiply(output_gate, cell_tanh, out=inputs[t + 1, :, :n_hidden])
            if cache is not None:
                cache.append((inputs[t], gates, prev_cell, cell_tanh))
        scores = self.output @ inputs[1:, :, :n_hidden]
        return scores[:, 0] + scores[::-1, 1] + self.bias[:, None]

    def middle_scores(self, symbols: np.ndarray, margin: int) -> np.ndarray:
        """Compute `scores` for inference only, omitting `margin` positions at each end.

        Each direction skips its trailing margin, which affects no returned score. All steps reuse
        the same few buffers, so they stay in the CPU cache.
        """
        n_hidden, (length, n_sequences) = self.output.shape[2], symbols.shape
        embedding = np.ascontiguousarray(self.embedding.T)
        symbols = np.ascontiguousarray(symbols, np.intp)
        inputs = np.zeros((2, self.gates.shape[2], n_sequences), np.float32)
        inputs[:, -1] = 1
        gates, *gate_scratch = np.empty((3, 2, 4, n_hidden, n_sequences), np.float32)
        cell, cell_tanh, *cell_scratch = np.zeros(
            (4, 2, n_hidden, n_sequences), np.float32
        )
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        scores = np.empty(
            (length - 2 * margin, 2, len(self.bias), n_sequences), np.float32
        )
        for t in range(length - margin):
            for direction_inputs, step_symbols in zip(
                inputs, (symbols[t], symbols[-1 - t])
            ):
                embedding.take(
                    step_symbols, axis=1, out=direction_inputs[n_hidden:-1], mode="clip"
                )
            np.matmul(self.gates, inputs, out=gates.reshape(2, -1, n_sequences))
            for sigmoids in tanh(gates, gates, gate_scratch)[:, :3]:
                sigmoids *= 0.5
                sigmoids += 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=cell_tanh)
            np.multiply(
                output_gate,
                tanh(cell, cell_tanh, cell_scratch),
                out=inputs[:, :n_hidden],
            )
            if t >= margin:
                np.matmul(self.output, inputs[:, :n_hidden], out=scores[t - margin])
        combined = scores[:, 0] + scores[::-1, 1]
        combined += self.bias[:, None]
        return combined

    def gradients(self, symbols: np.ndarray, cache: list, d_scores: np.ndarray) -> Self:
        """Backpropagate the score gradients through time and return the weight gradients."""
        n_hidden = self.output.shape[2]
        n_sequences = symbols.shape[1]
        inputs, gates, prev_cell, cell_tanh = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        gate_derivatives = 2 * gates * (1 - gates)
        gate_derivatives[:, :, 3] = 1 - candidate**2
        d_gates = gate_derivatives * np.stack(
            [candidate, prev_cell, cell_tanh, input_gate], axis=2
        )
        output_derivatives = output_gate * (1 - cell_tanh**2)

        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.output.transpose(0, 2, 1) @ d_direction_scores
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_recurrent = 0
        for t in reversed(range(len(symbols))):
            d_output = d_outputs[t] + d_recurrent
            d_cell = d_cell + d_output * output_derivatives[t]
            d_gates[t] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
            d_inputs[t] = self.gates.transpose(0, 2, 1) @ d_gates[t].reshape(
                2, -1, n_sequences
            )
            d_cell = d_cell * forget_gate[t]
            d_recurrent = d_inputs[t, :, :n_hidden]

        d_embedded = d_inputs[:, 0, n_hidden:-1] + d_inputs[::-1, 1, n_hidden:-1]
        d_embedding = [
            np.bincount(symbols.ravel(), feature.ravel(), len(self.embedding))
            for feature in d_embedded.swapaxes(0, 1)
        ]
        d_gates = d_gates.reshape(len(symbols), 2, -1, n_sequences)
        return type(self)(
            np.transpose(d_embedding).astype(inputs.dtype),
            (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_direction_scores @ (output_gate * cell_tanh).swapaxes(2, 3)).sum(axis=0),
            d_scores.sum(axis=(0, 2)),
        )
