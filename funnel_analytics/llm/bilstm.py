"""Bidirectional LSTM that outputs one logit per element for a batch of sequences."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from funnel_analytics.llm import arrays


@dataclass(frozen=True)
class BiLstm:
    """BiLSTM with weights keyed by name and the two directions stacked along the first axis.

    `direct` is a skip connection from the inputs to the logit; `output` projects the hidden states.
    Sequences are passed as concatenated rows in `inputs`, with their `lengths`.
    """

    weights: dict[str, np.ndarray]

    @staticmethod
    def initial(
        skip_weights: np.ndarray, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        """Initialize a network with small random weights and a positive forget gate bias."""
        bias = np.zeros((2, 1, 4 * hidden_size))
        bias[..., hidden_size : 2 * hidden_size] = 2
        return BiLstm(
            {
                "input": rng.normal(
                    0,
                    len(skip_weights) ** -0.5,
                    (2, len(skip_weights), 4 * hidden_size),
                ),
                "recurrent": rng.normal(
                    0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
                ),
                "bias": bias,
                "output": rng.normal(0, 0.1, (2, hidden_size, 1)),
                "direct": skip_weights.astype(float),
            }
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per input row."""
        return _ForwardPass(self.weights, inputs, lengths).logits

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss. Rows with a NaN target only add context."""
        forward = _ForwardPass(self.weights, inputs, lengths)
        errors = np.nan_to_num(arrays.sigmoid(forward.logits) - targets)
        return forward.backward(errors / max(len(errors), 1))

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rate: float = 0.02,
    ) -> BiLstm:
        """Return a copy trained with one Adam step per `(inputs, lengths, targets)` batch."""
        model = BiLstm({name: values.copy() for name, values in self.weights.items()})
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step, batch in enumerate(batches, 1):
            for name, gradient in model.gradients(*batch).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
                rms = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
                model.weights[name] -= (
                    learning_rate * first_moment[name] / (1 - 0.9**step) / rms
                )
        return model


class _ForwardPass:
    """Forward pass over packed sequences, with rows grouped by time step.

    Sequences are sorted by descending length, so the active sequences at each step are a prefix of
    those at the previous step and no padding is needed.
    """

    def __init__(
        self, weights: dict[str, np.ndarray], inputs: np.ndarray, lengths: np.ndarray
    ):
        self._weights, self._inputs = weights, inputs
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        seq_ids = np.argsort(-lengths, kind="stable")[
            arrays.concat_ranges(0, batch_sizes)
        ]
        timesteps = arrays.sizes_to_group_ids(batch_sizes)
        offsets = arrays.sizes_to_offsets(lengths)
        self._rows = np.stack(
            [offsets[seq_ids] + timesteps, offsets[seq_ids + 1] - 1 - timesteps]
        )
        step_offsets = arrays.sizes_to_offsets(batch_sizes).tolist()
        self._steps = [
            slice(start, stop) for start, stop in zip(step_offsets, step_offsets[1:])
        ]
        # Index of each row's previous time step; first rows point to a trailing zero state.
        self._before = np.where(
            timesteps > 0,
            np.arange(len(timesteps)) - batch_sizes[timesteps - 1],
            len(timesteps),
        )

        hidden_size = weights["recurrent"].shape[1]
        self._gates = inputs[self._rows] @ weights["input"] + weights["bias"]
        self._cells, self._states = np.zeros((2, 2, len(inputs) + 1, hidden_size))
        for step in self._steps:
            prev_rows = self._before[step]
            gates = self._gates[:, step]
            gates += self._states[:, prev_rows] @ weights["recurrent"]
            gates[..., :-hidden_size] = arrays.sigmoid(gates[..., :-hidden_size])
            gates[..., -hidden_size:] = np.tanh(gates[..., -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            self._cells[:, step] = (
                forget_gate * self._cells[:, prev_rows] + input_gate * candidate
            )
            self._states[:, step] = output_gate * np.tanh(self._cells[:, step])

        packed_logits = self._states[:, :-1] @ weights["output"]
        lstm_logits = np.bincount(
            self._rows.ravel(), packed_logits.ravel(), len(inputs)
        )
        self.logits = inputs @ weights["direct"] + lstm_logits

    def backward(self, d_logits: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the logit gradients through time and return the weight gradients."""
        d_packed_logits = d_logits[self._rows][..., None]
        d_cells, d_states = np.zeros((2, *self._states.shape))
        d_states[:, :-1] = d_packed_logits @ self._weights["output"].mT
        d_gates = np.zeros_like(self._gates)
        for step in reversed(self._steps):
            prev_rows = self._before[step]
            tanh_cell = np.tanh(self._cells[:, step])
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[:, step]
            )
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            d_gates[:, step] = np.concatenate(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell
                    * self._cells[:, prev_rows]
                    * forget_gate
                    * (1 - forget_gate),
                    d_states[:, step] * tanh_cell * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=-1,
            )
            d_cells[:, prev_rows] = d_cell * forget_gate
            d_states[:, prev_rows] += d_gates[:, step] @ self._weights["recurrent"].mT
        return {
            "input": self._inputs[self._rows].mT @ d_gates,
            "recurrent": self._states[:, self._before].mT @ d_gates,
            "bias": d_gates.sum(1, keepdims=True),
            "output": self._states[:, :-1].mT @ d_packed_logits,
            "direct": d_logits @ self._inputs,
        }


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden_size]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]
