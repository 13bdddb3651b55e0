"""A bidirectional LSTM in NumPy that predicts a probability for each item of a sequence.

Sequences are not padded or truncated. Each timestep processes both directions of all active sequences as one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cartflow.llm.learning import Weights, random_matrix, sigmoid

_DIRECTIONS = np.arange(2)[:, None]


def init_weights(
    rng: np.random.Generator,
    n_features: int,
    encoder_size: int = 48,
    hidden_size: int = 24,
) -> Weights:
    weights = {
        "encoder": 2 * random_matrix(rng, n_features, encoder_size),
        "encoder_bias": np.zeros(encoder_size),
        "input": random_matrix(rng, 2, encoder_size, 4 * hidden_size),
        "recurrent": random_matrix(rng, 2, hidden_size, 4 * hidden_size),
        # Gate order: input, forget, output, candidate. A forget bias of 1 retains the cell state early in training.
        "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)),
        "output": random_matrix(rng, 2, hidden_size, 1),
        "shortcut": np.zeros((encoder_size, 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _iter_timesteps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward item indices for each timestep, longest sequence first."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    neg_lengths = -np.diff(offsets)[order]
    for step, n_active in enumerate(
        np.searchsorted(neg_lengths, -np.arange(-neg_lengths.min(initial=0)))
    ):
        yield endpoints[:, :n_active] + step * (1 - 2 * _DIRECTIONS)


class BiLSTMPass:
    """A forward pass over a batch of sequences. Saves the activations for backpropagation only if ``training``."""

    def __init__(
        self,
        weights: Weights,
        features: np.ndarray,
        offsets: np.ndarray,
        training: bool = False,
    ):
        self.weights = weights
        self.features = features
        self.tape = []
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        n_hidden = weights["recurrent"].shape[1]
        self.states = np.zeros((2, len(features), n_hidden), self.encoded.dtype)
        h = c = np.zeros((2, len(offsets), n_hidden), self.encoded.dtype)
        for indices in _iter_timesteps(offsets):
            h_prev = h[:, : indices.shape[1]]
            c_prev = c[:, : indices.shape[1]]
            preact = (
                self.encoded[indices] @ weights["input"]
                + h_prev @ weights["recurrent"]
                + weights["gate_bias"]
            )
            gates = sigmoid(preact[..., :-n_hidden])
            candidate = np.tanh(preact[..., -n_hidden:])
            c = (
                gates[..., :n_hidden] * candidate
                + gates[..., n_hidden:-n_hidden] * c_prev
            )
            tanh_c = np.tanh(c)
            self.states[_DIRECTIONS, indices] = h = gates[..., -n_hidden:] * tanh_c
            if training:
                self.tape.append((indices, h_prev, c_prev, gates, candidate, tanh_c))
        self.chances = sigmoid(
            (self.states @ weights["output"]).sum(axis=0)
            + self.encoded @ weights["shortcut"]
        )[:, 0]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self.weights
        n_hidden = self.states.shape[2]
        d_logits = ((self.chances - labels) / len(labels))[:, None]
        dh_output = d_logits @ weights["output"].swapaxes(1, 2)
        d_preact = np.zeros((2, len(labels), 4 * n_hidden), d_logits.dtype)
        prev_states = np.zeros_like(self.states)
        dh_next, dc_next = np.zeros((2, *self.tape[0][1].shape), d_logits.dtype)
        for indices, h_prev, c_prev, gates, candidate, tanh_c in reversed(self.tape):
            n_active = indices.shape[1]
            dh = dh_output[_DIRECTIONS, indices] + dh_next[:, :n_active]
            dc = dh * gates[..., -n_hidden:] * (1 - tanh_c**2) + dc_next[:, :n_active]
            d_gates = (
                np.concatenate([dc * candidate, dc * c_prev, dh * tanh_c], axis=2)
                * gates
                * (1 - gates)
            )
            d_preact_t = np.concatenate(
                [d_gates, dc * gates[..., :n_hidden] * (1 - candidate**2)], axis=2
            )
            d_preact[_DIRECTIONS, indices], prev_states[_DIRECTIONS, indices] = (
                d_preact_t,
                h_prev,
            )
            dh_next[:, :n_active] = d_preact_t @ weights["recurrent"].swapaxes(1, 2)
            dc_next[:, :n_active] = dc * gates[..., n_hidden:-n_hidden]

        d_encoded = (d_preact @ weights["input"].swapaxes(1, 2)).sum(
            axis=0
        ) + d_logits @ weights["shortcut"].T
        d_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "input": self.encoded.T @ d_preact,
            "recurrent": prev_states.swapaxes(1, 2) @ d_preact,
            "gate_bias": d_preact.sum(axis=1, keepdims=True),
            "output": self.states.swapaxes(1, 2) @ d_logits,
            "shortcut": self.encoded.T @ d_logits,
        }
