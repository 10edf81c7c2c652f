"""A NumPy bidirectional LSTM that outputs one logit per sequence item.

Variable-length sequences are concatenated into one matrix. Time step t processes item t of every
sequence that is long enough, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starloom.llm.batches import sizes_to_offsets

_DIRECTIONS = ("forward", "backward")

Arrays = dict[str, np.ndarray]


@dataclass
class SequenceLabeller:
    """An embedding layer, forward and backward LSTMs, and a linear output layer over all three."""

    weights: Arrays

    @classmethod
    def untrained(
        cls, num_features: int, embedding_dim: int = 32, hidden_dim: int = 16
    ) -> SequenceLabeller:
        """Initialise with a fixed seed. Embeddings start at zero, so unseen features have no effect."""
        rng = np.random.default_rng(0)
        shapes = {"read_out": (embedding_dim + 2 * hidden_dim,)}
        for direction in _DIRECTIONS:
            shapes[f"{direction}_input"] = (embedding_dim, 4 * hidden_dim)
            shapes[f"{direction}_state"] = (hidden_dim, 4 * hidden_dim)
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights["embedding"] = np.zeros((num_features, embedding_dim))
        weights |= {
            f"{direction}_bias": np.zeros(4 * hidden_dim) for direction in _DIRECTIONS
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Project each item's features to the low-dimensional embedding used as LSTM input."""
        return np.tanh(features @ self.weights["embedding"])

    def logits(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per embedded item, conditioned on its full sequence."""
        states = [
            self._run(direction, embeddings, lengths) for direction in _DIRECTIONS
        ]
        return np.hstack([embeddings, *states]) @ self.weights["read_out"]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Arrays]:
        """Compute the mean cross-entropy loss and its gradients by backpropagation through time."""
        embeddings = self.embed(features)
        caches = {direction: [] for direction in _DIRECTIONS}
        states = [
            self._run(direction, embeddings, lengths, cache)
            for direction, cache in caches.items()
        ]
        concatenated = np.hstack([embeddings, *states])
        logits = concatenated @ self.weights["read_out"]
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        gradients = {"read_out": d_logits @ concatenated}
        split_indices = np.cumsum([embeddings.shape[1], states[0].shape[1]])
        d_embeddings, *d_states = np.hsplit(
            np.outer(d_logits, self.weights["read_out"]), split_indices
        )
        for direction, d_state in zip(_DIRECTIONS, d_states):
            d_gates, prev_states = self._run_back(direction, caches[direction], d_state)
            gradients[f"{direction}_input"] = embeddings.T @ d_gates
            gradients[f"{direction}_state"] = prev_states.T @ d_gates
            gradients[f"{direction}_bias"] = d_gates.sum(axis=0)
            d_embeddings += d_gates @ self.weights[f"{direction}_input"].T
        gradients["embedding"] = features.T @ (d_embeddings * (1 - embeddings**2))
        return np.mean(np.logaddexp(0, logits) - labels * logits), gradients

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int,
        batch_size: int = 32,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam on the features and labels of non-empty sequences."""
        by_length = sorted(examples, key=lambda example: len(example[1]))
        batches = []
        for start in range(0, len(by_length), batch_size):
            features, labels = zip(*by_length[start : start + batch_size])
            batches.append(
                (np.vstack(features), np.array([*map(len, labels)]), np.hstack(labels))
            )
        rng = np.random.default_rng(0)
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        first_moments = dict.fromkeys(self.weights, 0)
        second_moments = dict.fromkeys(self.weights, 0)
        for step, batch_index in enumerate(batch_order, start=1):
            step_size = (
                learning_rate
                * (1 - step / len(batch_order))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batches[batch_index])[1].items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-7)
                )

    def _run(
        self,
        direction: str,
        embeddings: np.ndarray,
        lengths: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        """Return each item's hidden state, saving activations for `_run_back` in `cache` if given."""
        recurrent_weights = self.weights[f"{direction}_state"]
        inputs = (
            embeddings @ self.weights[f"{direction}_input"]
            + self.weights[f"{direction}_bias"]
        )
        offsets = sizes_to_offsets(lengths)
        longest_first = np.argsort(-lengths, kind="stable")
        starts, stride = (
            (offsets[:-1], 1) if direction == "forward" else (offsets[1:] - 1, -1)
        )
        starts = starts[longest_first]
        active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        states = np.empty((len(embeddings), len(recurrent_weights)), inputs.dtype)
        state = cell = np.zeros((len(lengths), len(recurrent_weights)), inputs.dtype)
        for step, count in enumerate(active_counts):
            indices = starts[:count] + stride * step
            prev_state = state[:count]
            prev_cell = cell[:count]
            gates = _sigmoid(inputs[indices] + prev_state @ recurrent_weights)
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                count, 4, -1
            ).swapaxes(0, 1)
            # 2 * sigmoid(x) - 1 = tanh(x / 2), so one call activates the gates and the candidate.
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            cell_tanh = np.tanh(cell)
            states[indices] = state = output_gate * cell_tanh
            if cache is not None:
                cache.append((indices, prev_state, prev_cell, gates, cell_tanh))
        return states

    def _run_back(
        self, direction: str, cache: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's gate pre-activation gradients and previous hidden state."""
        recurrent_weights = self.weights[f"{direction}_state"]
        d_gates = np.empty((len(d_states), recurrent_weights.shape[1]), d_states.dtype)
        prev_states = np.empty_like(d_states)
        d_state_next, d_cell_next = np.zeros((2, *cache[0][1].shape), d_states.dtype)
        for indices, prev_state, prev_cell, gates, cell_tanh in reversed(cache):
            count = len(indices)
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                count, 4, -1
            ).swapaxes(0, 1)
            d_state = d_states[indices] + d_state_next[:count]
            d_cell = d_state * output_gate * (1 - cell_tanh**2) + d_cell_next[:count]
            d_activations = (
                d_cell * (2 * candidate - 1),
                d_cell * prev_cell,
                d_state * cell_tanh,
            )
            d_inputs = (
                np.hstack([*d_activations, 2 * d_cell * input_gate])
                * gates
                * (1 - gates)
            )
            d_gates[indices], prev_states[indices] = d_inputs, prev_state
            d_state_next[:count], d_cell_next[:count] = (
                d_inputs @ recurrent_weights.T,
                d_cell * forget_gate,
            )
        return d_gates, prev_states


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
