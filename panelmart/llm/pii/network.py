"""A character-level bidirectional LSTM with a linear-chain CRF layer (Lample et al., 2016), in NumPy.

The batch dimension (one entry per window) is the last axis, so every step works on long contiguous rows.
Both directions are computed together, along a leading axis of size two. Tag 0 is the outside tag, for
characters that are not part of any span. Every window is implicitly preceded and followed by tag 0.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Model weights. `gates` maps [hidden state, embedding, 1] to the input, forget, output and cell gates."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls, embedding: np.ndarray, n_hidden: int, n_tags: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize a network with random weights and the given embedding (one column per symbol)."""
        n_inputs = n_hidden + len(embedding) + 1
        gates = rng.standard_normal((2, 4 * n_hidden, n_inputs)) / np.sqrt(n_inputs)
        gates[:, :, -1] = 0
        gates[:, n_hidden : 2 * n_hidden, -1] = np.linspace(0, 1.5, n_hidden)
        readout = rng.standard_normal((2, n_tags, n_hidden)) / np.sqrt(n_hidden)
        weights = (
            embedding,
            gates,
            readout,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (position, tag, window) for symbols of shape (position, window)."""
        return self._read_out(self._hidden_states(symbols))

    def gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean loss per character and its gradient.

        The loss is the CRF negative log-likelihood plus a per-character cross-entropy term.
        The second term encourages confident scores on plain text, where decoding can then be skipped.
        """
        cache: list[tuple] = []
        hidden = self._hidden_states(symbols, cache)
        scores = self._read_out(hidden)
        one_hot = (tags[:, None] == np.arange(len(self.bias))[:, None]).astype(
            scores.dtype
        )
        crf_loss, d_scores, d_transitions = _crf_gradient(
            scores, self.transitions, one_hot
        )
        log_probs = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
        d_scores += np.exp(log_probs) - one_hot

        d_directional_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_readout = (d_directional_scores @ hidden.mT).sum(axis=0)
        d_embedding, d_gates = self._backpropagate(
            symbols, cache, self.readout.mT @ d_directional_scores
        )
        grads = (
            d_embedding,
            d_gates,
            d_readout,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )
        return (crf_loss - (one_hot * log_probs).sum()) / tags.size, Network(
            *(grad / tags.size for grad in grads)
        )

    def _hidden_states(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return hidden states of shape (step, direction, unit, window). The second direction runs in reverse."""
        n_hidden, (n_steps, n_windows) = self.readout.shape[2], symbols.shape
        embedded = self.embedding.take(symbols, axis=1)
        inputs = np.zeros((2, self.gates.shape[2], n_windows), self.gates.dtype)
        inputs[:, -1] = 1
        hidden = np.empty((n_steps, 2, n_hidden, n_windows), inputs.dtype)
        cell = np.zeros_like(hidden[0])
        for step in range(n_steps):
            inputs[0, n_hidden:-1], inputs[1, n_hidden:-1] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            gates = (self.gates @ inputs).reshape(2, 4, n_hidden, n_windows)
            # A single tanh call covers all four gates, since sigmoid(2x) = (1 + tanh x) / 2.
            sigmoids = np.tanh(gates, out=gates)[:, :3]
            sigmoids += 1
            sigmoids *= 0.5
            prev_cell, cell = cell, gates[:, 1] * cell
            cell += gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, tanh_cell))
            inputs[:, :n_hidden] = np.multiply(gates[:, 2], tanh_cell, out=hidden[step])
        return hidden

    def _read_out(self, hidden: np.ndarray) -> np.ndarray:
        scores = self.readout[0] @ hidden[:, 0]
        scores += self.readout[1] @ hidden[::-1, 1]
        scores += self.bias
        return scores

    def _backpropagate(
        self, symbols: np.ndarray, cache: list, d_hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the embedding and gate gradients by backpropagation through time."""
        n_hidden = self.readout.shape[2]
        d_gates = np.zeros_like(self.gates)
        d_embedded = np.zeros((len(self.embedding), *symbols.shape), d_gates.dtype)
        d_cell = d_hidden_next = 0
        for step, (inputs, gates, prev_cell, tanh_cell) in reversed(
            list(enumerate(cache))
        ):
            input_gate, forget_gate, output_gate, cell_gate = gates.swapaxes(0, 1)
            d_state = d_hidden[step] + d_hidden_next
            d_cell = d_cell + d_state * output_gate * (1 - tanh_cell**2)
            d_preact = np.stack(
                [
                    d_cell * cell_gate,
                    d_cell * prev_cell,
                    d_state * tanh_cell,
                    d_cell * input_gate,
                ],
                axis=1,
            )
            d_preact[:, :3] *= 2 * gates[:, :3] * (1 - gates[:, :3])
            d_preact[:, 3] *= 1 - cell_gate**2
            d_preact = d_preact.reshape(2, 4 * n_hidden, -1)
            d_gates += d_preact @ inputs.mT
            d_inputs = self.gates.mT @ d_preact
            d_embedded[:, step] += d_inputs[0, n_hidden:-1]
            d_embedded[:, -1 - step] += d_inputs[1, n_hidden:-1]
            d_cell = d_cell * forget_gate
            d_hidden_next = d_inputs[:, :n_hidden]
        n_symbols = self.embedding.shape[1]
        return (
            np.array(
                [
                    np.bincount(symbols.ravel(), row.ravel(), n_symbols)
                    for row in d_embedded
                ]
            ),
            d_gates,
        )


def fit(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    lr: float = 0.04,
) -> Network:
    """Train a copy of the network using Adam, with gradient clipping and a learning rate that decays to 0."""
    network = Network(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        _, grads = network.gradient(*sample_batch())
        clip_factor = 1 / max(
            np.sqrt(sum(np.square(grad).sum() for grad in grads)) / 0.25, 1
        )
        step_size = (
            lr
            * min(2 * (1 - step / n_steps), 1)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_factor * grad - first_moment)
            second_moment += 0.01 * ((clip_factor * grad) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def outside_margins(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum gain in transition score when it replaces tag 0 at a single position.

    Wherever tag 0 outscores every other tag by that tag's margin, some optimal path has tag 0 in any context.
    """
    return (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for a ragged array of sequences in one batch. `scores` has shape (position, tag)."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, n in enumerate(n_active):
        path_scores = best_scores[:n, None, :] + transitions.T
        backpointers[starts[:n] + step] = path_scores.argmax(axis=2)
        best_scores[:n] = path_scores.max(axis=2) + scores[starts[:n] + step]

    tags = np.empty(len(scores), np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(n_active))):
        positions = starts[: n_active[step]] + step
        tags[positions] = current_tags[: len(positions)]
        current_tags[: len(positions)] = backpointers[positions, tags[positions]]
    return tags


def _crf_gradient(
    scores: np.ndarray, transitions: np.ndarray, one_hot: np.ndarray
) -> tuple:
    """Compute the negative log-likelihood and its score and transition gradients using forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    outside = np.zeros_like(one_hot[:1])
    outside[:, 0] = 1
    one_hot = np.concatenate([outside, one_hot, outside])
    exp_scores = np.concatenate([outside, np.exp(scores, dtype=np.float64), outside])
    exp_trans = np.exp(transitions)

    forward = exp_scores.copy()
    normalizers = np.ones_like(exp_scores[:, :1])
    for step in range(1, len(forward)):
        forward[step] *= exp_trans.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    backward = np.ones_like(forward)
    weighted_backward = exp_scores / normalizers
    for step in reversed(range(len(forward) - 1)):
        weighted_backward[step + 1] *= backward[step + 1]
        backward[step] = exp_trans @ weighted_backward[step + 1]

    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_trans * (forward[:-1] @ weighted_backward[1:].mT).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot[1:-1] * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot)[1:-1].astype(scores.dtype),
        expected_counts - observed_counts,
    )
