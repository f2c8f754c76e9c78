"""A NumPy bidirectional GRU for per-byte classification.

Inputs are time-major (time, batch) arrays of token IDs: the 256 byte values plus ``PAD``. Gates are computed
as ``(1 + tanh(x)) / 2``, which equals ``sigmoid(2x)``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PAD = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass
class BiGru:
    """Bidirectional GRU weights or their gradients. Axis 0 is the direction for every array except ``bias``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls,
        hidden_size: int,
        n_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BiGru":
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
        # Give each unit a different initial timescale. Padding zeroes the update gate, leaving the state unchanged.
        inputs[:, _UPDATE] += np.linspace(-1.5, 1, hidden_size)
        inputs[:, _UPDATE, PAD] = -100
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_labels, hidden_size))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def _steps(
        self, direction: int, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state and, for backprop, the previous state, activations and candidate's recurrent term."""
        state = np.zeros((tokens.shape[1], self.recurrent.shape[-1]), self.bias.dtype)
        for step_tokens in tokens[_DIRECTIONS[direction]]:
            activations = self.inputs[direction].take(step_tokens, axis=1)
            h_proj = state @ self.recurrent[direction]
            gates = activations[:_CANDIDATE]
            candidate = activations[_CANDIDATE]
            gates += h_proj[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * h_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= gates[_UPDATE]
            state += prev_state
            yield state, prev_state, activations, h_proj[_CANDIDATE]

    def _softmax(
        self, passes: Iterable[Iterable[tuple[np.ndarray, ...]]]
    ) -> np.ndarray:
        forward, backward = (
            np.stack([weights @ state.T for state, *_ in steps])
            for weights, steps in zip(self.outputs, passes)
        )
        scores = forward + backward[::-1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (time, label, batch). Padded positions are zero."""
        return (
            self._softmax(self._steps(direction, tokens) for direction in (0, 1))
            * (tokens != PAD)[:, None]
        )

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "BiGru":
        """Backpropagate the mean per-token cross-entropy through time, given one label per sequence."""
        passes = [list(self._steps(direction, tokens)) for direction in (0, 1)]
        d_logits = self._softmax(passes)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (tokens != PAD)[:, None] / np.count_nonzero(tokens != PAD)
        grads = BiGru(*map(np.zeros_like, self.arrays()))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, steps in enumerate(passes):
            order = _DIRECTIONS[direction]
            recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
            d_state = np.zeros_like(steps[0][0])
            d_inputs = np.empty((3, len(steps), *d_state.shape), d_state.dtype)
            for t in reversed(range(len(steps))):
                (state, prev_state, (update, reset, candidate), h_proj), d_output = (
                    steps[t],
                    d_logits[order][t],
                )
                grads.outputs[direction] += d_output @ state
                d_state += d_output.T @ self.outputs[direction]
                d_candidate = d_state * update
                d_gates = d_inputs[:, t]
                d_gates[_CANDIDATE] = d_candidate * (1 - candidate * candidate)
                d_gates[_UPDATE] = (
                    2 * d_candidate * (1 - update) * (candidate - prev_state)
                )
                d_h_proj = d_gates[_CANDIDATE] * reset
                d_gates[_RESET] = 2 * d_h_proj * (1 - reset) * h_proj
                d_gates = d_gates.copy()
                d_gates[_CANDIDATE] = d_h_proj
                grads.recurrent[direction] += prev_state.T @ d_gates
                d_state += (d_gates @ recurrent_transposed).sum(axis=0) - d_candidate
            flat_indices = (
                tokens[order][:, :, None] * d_state.shape[1]
                + np.arange(d_state.shape[1])
            ).ravel()
            for d_embedding, step_grads in zip(grads.inputs[direction], d_inputs):
                d_embedding[:] = np.bincount(
                    flat_indices, step_grads.ravel(), d_embedding.size
                ).reshape(d_embedding.shape)
        return grads

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per (batch, learning rate) pair, clipping the global gradient norm to 1."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.arrays()] for _ in range(2)
        )
        for step, (batch, lr) in enumerate(zip(batches, learning_rates), 1):
            grads = self.gradients(*batch).arrays()
            norm = max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
            for weights, grad, m, v in zip(
                self.arrays(), grads, first_moments, second_moments
            ):
                m += 0.1 * (grad / norm - m)
                v += 0.01 * (np.square(grad / norm) - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )
