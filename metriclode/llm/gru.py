"""A bidirectional GRU for byte-level sequence labeling, implemented in NumPy.

Inputs are integer matrices of shape (positions, windows), with short windows padded by ``PADDING``.
The gates use hard sigmoids, which are much cheaper than the logistic function on a CPU.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

PADDING = 256

_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_CLOSED_GATE_LOGIT = -1e4


class Network(NamedTuple):
    """The GRU's weights, or their gradients. All fields except ``bias`` have one set per direction.

    Attributes:
        inputs: Per-byte embeddings for the reset gate, update gate and candidate state.
        recurrent: Hidden-to-hidden weights for the gates and the candidate state.
        outputs: Projection from the hidden state to the label logits.
        bias: Output bias for each label.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> Network:
        """Initialize small random weights. Padding closes the update gate, preserving the state."""
        inputs = rng.normal(0, 0.05, (2, 3, PADDING + 1, hidden_size))
        inputs[:, _RESET] += 0.5
        inputs[:, _UPDATE] += np.linspace(0.1, 0.9, hidden_size)
        inputs[:, _CANDIDATE] *= 10
        inputs[:, _UPDATE, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(
            0, 0.2 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 0.3, (2, num_labels, hidden_size))
        weights = (inputs, recurrent, outputs, np.zeros(num_labels))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (labels, positions, windows)."""
        return next(self.sweep([symbols]))

    def sweep(self, chunks: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield :meth:`probabilities` for consecutive chunks of the same texts, in reverse order.

        Both directions carry their hidden state across chunks. Texts must be sorted longest first,
        so that each chunk's columns are a prefix of the previous chunk's columns.
        """
        forward_logits, state = [], None
        for symbols in chunks:
            states = self._scan(0, symbols, before=state)
            forward_logits.append(self._scores(0, states))
            state = states[-1]
        state = None
        for symbols in reversed(chunks):
            states = self._scan(1, symbols[::-1], before=state)
            yield self._softmax(forward_logits.pop(), self._scores(1, states))
            state = states[-1]

    def gradient(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Network]:
        """Return the per-byte cross-entropy and its gradient, via backpropagation through time."""
        caches: tuple[list, list] = ([], [])
        states = [
            self._scan(d, symbols[order], caches[d])
            for d, order in enumerate(_DIRECTIONS)
        ]
        probs = self._softmax(*map(self._scores, (0, 1), states))
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        loss_weights = ((symbols != PADDING) / np.sum(symbols != PADDING)).astype(
            probs.dtype
        )
        loss = -np.sum(np.log(probs) * one_hot * loss_weights)

        grad_logits = (probs - one_hot) * loss_weights
        grads = Network(*map(np.zeros_like, self))
        grads.bias[:] = grad_logits.sum(axis=(1, 2))
        for d, order in enumerate(_DIRECTIONS):
            grads.outputs[d] = np.tensordot(grad_logits[:, order], states[d], 2)
            grad_states = np.tensordot(grad_logits[:, order], self.outputs[d], (0, 0))
            self._backpropagate(d, symbols[order], caches[d], grad_states, grads)
        return float(loss), grads

    def _scan(
        self,
        direction: int,
        symbols: np.ndarray,
        cache: list | None = None,
        before: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the hidden state after each position, saving backprop activations to ``cache``.

        ``before`` provides initial hidden states. Columns it does not cover start from zero.
        """
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty((*symbols.shape, recurrent.shape[-1]), inputs.dtype)
        state = np.zeros_like(states[0])
        if before is not None:
            state[: len(before)] = before[: len(state)]
        gate_min = np.zeros((2, *state.shape), state.dtype)
        gate_max = np.ones_like(state)
        for position, step_symbols in enumerate(symbols):
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            np.minimum(np.maximum(gates, gate_min, out=gates), gate_max, out=gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, candidate, hidden_proj[_CANDIDATE]))
            delta = candidate - state
            delta *= gates[_UPDATE]
            state = np.add(state, delta, out=states[position])
        return states

    def _scores(self, direction: int, states: np.ndarray) -> np.ndarray:
        return np.tensordot(self.outputs[direction], states, (1, 2))

    def _softmax(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Sum both directions' logits and the bias, then apply softmax in place.

        Hidden states lie in [-1, 1], so the logits are too small to overflow.
        """
        forward += backward[:, ::-1]
        forward += self.bias[:, None, None]
        exp_logits = np.exp(forward, out=forward)
        return np.divide(exp_logits, exp_logits.sum(axis=0), out=exp_logits)

    def _backpropagate(
        self,
        direction: int,
        symbols: np.ndarray,
        cache: list,
        grad_states: np.ndarray,
        grads: Network,
    ) -> None:
        transposed = self.recurrent[direction].transpose(0, 2, 1)
        grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_next = np.zeros_like(grad_states[0])
        for position in reversed(range(len(cache))):
            prev_state, gates, candidate, hidden_proj = cache[position]
            grad_state = grad_states[position] + grad_next
            grad_preact = grad_inputs[:, position]
            grad_preact[_CANDIDATE] = (
                grad_state * gates[_UPDATE] * (1 - candidate * candidate)
            )
            grad_preact[_UPDATE] = grad_state * (candidate - prev_state)
            grad_preact[_RESET] = grad_preact[_CANDIDATE] * hidden_proj
            grad_preact[:_CANDIDATE] *= (gates > 0) & (gates < 1)
            grad_hidden_proj = grad_preact.copy()
            grad_hidden_proj[_CANDIDATE] *= gates[_RESET]
            grads.recurrent[direction] += prev_state.T @ grad_hidden_proj
            grad_next = grad_state * (1 - gates[_UPDATE]) + (
                grad_hidden_proj @ transposed
            ).sum(axis=0)

        hidden_size = grad_states.shape[-1]
        flat_indices = (
            symbols[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        for grad_table, grad_input in zip(grads.inputs[direction], grad_inputs):
            grad_table[:] = np.bincount(
                flat_indices, grad_input.ravel(), grad_table.size
            ).reshape(grad_table.shape)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train a network in place with Adam, gradient clipping and linear learning rate decay."""
    exp_avgs, exp_avg_sqs = (Network(*map(np.zeros_like, network)) for _ in range(2))
    for step, (symbols, labels) in zip(range(1, steps + 1), batches):
        _, grads = network.gradient(symbols, labels)
        norm = max(float(np.sqrt(sum(np.sum(grad * grad) for grad in grads))), 1.0)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            grad /= norm
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
