"""A bidirectional LSTM in NumPy for binary sequence labeling.

A batch consists of one matrix with a row per element, plus the length of each sequence. There is
no padding: each time step processes only the sequences that are still active.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pegledger.llm.arrays import counts_to_offsets, concat_ranges

type Weights = dict[str, np.ndarray]

_DIRECTION_INDICES = np.arange(2)[:, None]


@dataclass(frozen=True)
class BiLstm:
    """A bidirectional LSTM. The first axis of the weights is the direction: forward, backward."""

    weights: Weights

    @classmethod
    def untrained(cls, input_size: int, hidden_size: int, seed: int) -> "BiLstm":
        """Initialize with small random weights and a forget gate bias of 1 to retain state."""
        rng = np.random.default_rng(seed)
        bias = np.zeros((2, 1, 4 * hidden_size))
        bias[..., hidden_size : 2 * hidden_size] = 1
        weights = {
            "input": rng.normal(0, 0.05, (2, input_size, 4 * hidden_size)),
            "recurrent": rng.normal(
                0, 0.5 / hidden_size**0.5, (2, hidden_size, 4 * hidden_size)
            ),
            "bias": bias,
            "output": rng.normal(0, 0.3, (2, hidden_size, 1)),
            "offset": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's log odds of the positive class, given its whole sequence."""
        return self._read_out(self._states(inputs, lengths, tape=None))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean cross-entropy by backpropagation through time."""
        tape: list[tuple] = []
        states = self._states(inputs, lengths, tape)
        d_logits = (_sigmoid(self._read_out(states)) - labels)[:, None] / len(labels)
        d_states = d_logits @ self.weights["output"].mT
        d_gates = np.zeros((*states.shape[:2], 4 * states.shape[2]), states.dtype)
        prev_states = np.zeros_like(states)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), states.shape[2]), states.dtype
        )
        for (
            rows,
            state,
            cell,
            (in_gate, forget_gate, out_gate, candidate),
            cell_tanh,
        ) in reversed(tape):
            n_active = rows.shape[1]
            d_state = d_states[_DIRECTION_INDICES, rows] + d_state_next[:, :n_active]
            d_cell = d_state * out_gate * (1 - cell_tanh**2) + d_cell_next[:, :n_active]
            d_gate_parts = (
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * cell * forget_gate * (1 - forget_gate),
                d_state * cell_tanh * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            )
            d_gates[_DIRECTION_INDICES, rows] = d_step_gates = np.concatenate(
                d_gate_parts, axis=2
            )
            prev_states[_DIRECTION_INDICES, rows] = state
            d_state_next[:, :n_active] = d_step_gates @ self.weights["recurrent"].mT
            d_cell_next[:, :n_active] = d_cell * forget_gate
        return {
            "input": inputs.T @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": states.mT @ d_logits,
            "offset": d_logits.sum(axis=0),
        }

    def _states(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list | None
    ) -> np.ndarray:
        """Compute each element's hidden state in both directions.

        If `tape` is given, the activations needed for backpropagation are appended to it.
        """
        recurrent = self.weights["recurrent"]
        hidden_size = recurrent.shape[1]
        projected = inputs @ self.weights["input"]
        projected += self.weights["bias"]
        states = np.zeros((2, len(inputs), hidden_size), projected.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_size), projected.dtype)
        for rows in _steps(lengths):
            state = state[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            preact = projected[_DIRECTION_INDICES, rows] + state @ recurrent
            gates, candidate = _sigmoid(preact[..., :-hidden_size]), np.tanh(
                preact[..., -hidden_size:]
            )
            in_gate, forget_gate, out_gate = (
                gates[..., i : i + hidden_size]
                for i in (0, hidden_size, 2 * hidden_size)
            )
            next_cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(next_cell)
            if tape is not None:
                tape.append(
                    (
                        rows,
                        state,
                        cell,
                        (in_gate, forget_gate, out_gate, candidate),
                        cell_tanh,
                    )
                )
            states[_DIRECTION_INDICES, rows] = state = out_gate * cell_tanh
            cell = next_cell
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return (states @ self.weights["output"]).sum(axis=(0, 2)) + self.weights[
            "offset"
        ]


def train(
    inputs: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 24,
    epochs: int = 8,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> BiLstm:
    """Train a model with Adam and linear learning rate decay. Deterministic for a given seed."""
    model = BiLstm.untrained(inputs.shape[1], hidden_size, seed)
    rng = np.random.default_rng(seed)
    batches = [
        batch
        for _ in range(epochs)
        for batch in _batch_by_length(lengths, batch_size, rng)
    ]
    moments = {
        name: np.zeros((2, *w.shape), w.dtype) for name, w in model.weights.items()
    }
    offsets = counts_to_offsets(lengths)
    for step, batch in enumerate(batches, 1):
        rows = concat_ranges(offsets[batch], lengths[batch])
        step_size = (
            learning_rate
            * (1 - step / (len(batches) + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(
            inputs[rows], lengths[batch], labels[rows]
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            model.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
    return model


def _batch_by_length(
    lengths: np.ndarray, batch_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Batch one epoch by similar length, as the longest sequence sets a batch's step count."""
    order = np.argsort(lengths * rng.uniform(0.7, 1.3, len(lengths)))
    order = order[lengths[order] > 0]
    return [
        order[start : start + batch_size]
        for start in rng.permutation(range(0, len(order), batch_size))
    ]


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each time step, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = counts_to_offsets(lengths)
    starts = np.stack([offsets[order], offsets[order + 1] - 1])
    directions = np.array([[1], [-1]])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return (
        starts[:, :count] + step * directions
        for step, count in enumerate(active_counts)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
