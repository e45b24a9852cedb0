"""A bidirectional LSTM in numpy that gives every element of a sequence a probability."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction for ``x`` (sequences x steps x features); masked steps keep the state."""
    count, steps, _ = x.shape
    size = u.shape[0]
    gates_in = x @ w + b
    h, c = np.zeros((count, size), np.float32), np.zeros((count, size), np.float32)
    states, trace = np.empty((count, steps, size), np.float32), []
    for t in range(steps):
        a = gates_in[:, t] + h @ u
        gates = _sigmoid(a[:, : 3 * size])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        g = np.tanh(a[:, 3 * size :])
        m = mask[:, t : t + 1]
        new_c = f * c + i * g
        squashed = np.tanh(new_c)
        trace.append((h, c, i, f, o, g, squashed, m))
        h, c = m * o * squashed + (1 - m) * h, m * new_c + (1 - m) * c
        states[:, t] = h
    return states, trace


def _back(grad: np.ndarray, trace: list, x: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the weights of one direction from the gradient of its states."""
    count, steps, size = grad.shape
    d_gates = np.empty((count, steps, 4 * size), np.float32)
    d_h, d_c, d_u = np.zeros((count, size), np.float32), np.zeros((count, size), np.float32), np.zeros_like(u)
    for t in range(steps - 1, -1, -1):
        h, c, i, f, o, g, squashed, m = trace[t]
        d_h = d_h + grad[:, t]
        inner = m * d_h
        d_new = m * d_c + inner * o * (1 - squashed**2)
        d_a = np.concatenate(
            [d_new * g * i * (1 - i), d_new * c * f * (1 - f), inner * squashed * o * (1 - o), d_new * i * (1 - g**2)], axis=1
        )
        d_gates[:, t] = d_a
        d_u += h.T @ d_a
        d_h, d_c = (1 - m) * d_h + d_a @ u.T, (1 - m) * d_c + d_new * f
    flat = d_gates.reshape(-1, 4 * size)
    return x.reshape(-1, x.shape[2]).T @ flat, d_u, flat.sum(axis=0)


class SequenceLabeller:
    """Two LSTM directions and a logistic output; the same data always give the same weights."""

    def __init__(self, features: int, size: int = 24, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = []
        for _ in range(2):
            bias = np.zeros(4 * size, np.float32)
            bias[size : 2 * size] = 1  # remember by default
            self.weights += [normal(features, 4 * size), normal(size, 4 * size), bias]
        self.weights += [normal(2 * size, 1), np.zeros(1, np.float32)]

    def _forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        ahead, trace_ahead = _run(x, mask, *self.weights[:3])
        behind, trace_behind = _run(x[:, ::-1], mask[:, ::-1], *self.weights[3:6])
        states = np.concatenate([ahead, behind[:, ::-1]], axis=2)
        return _sigmoid((states @ self.weights[6])[..., 0] + self.weights[7]), states, (trace_ahead, trace_behind)

    def predict(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """Probabilities for each element of each sequence (elements x features)."""
        out: list[np.ndarray] = [np.empty(0, np.float32)] * len(sequences)
        order = [i for i in sorted(range(len(sequences)), key=lambda i: len(sequences[i])) if len(sequences[i])]
        for start in range(0, len(order), 64):
            group = order[start : start + 64]
            x, mask = padded([sequences[i] for i in group])
            p = self._forward(x, mask)[0]
            for row, i in enumerate(group):
                out[i] = p[row, : len(sequences[i])]
        return out

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int, rate: float = 0.01, seed: int = 5) -> None:
        """Trains with Adam on the mean log loss of all elements."""
        rng = np.random.default_rng(seed)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for start in range(0, len(order), 32):
                group = order[start : start + 32]
                x, mask = padded([sequences[i] for i in group])
                y = padded([labels[i][:, None] for i in group])[0][..., 0]
                p, states, traces = self._forward(x, mask)
                error = ((p - y) * mask / mask.sum()).astype(np.float32)[..., None]
                size = states.shape[2] // 2
                d_states = error @ self.weights[6].T
                grads = [
                    *_back(d_states[..., :size], traces[0], x, self.weights[1]),
                    *_back(d_states[:, ::-1, size:], traces[1], x[:, ::-1], self.weights[4]),
                    states.reshape(-1, 2 * size).T @ error.reshape(-1, 1),
                    error.sum(axis=(0, 1)),
                ]
                step += 1
                for w, g, m, v in zip(self.weights, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences filled up with zeros to the longest one, and a mask of the real elements."""
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, sequences[0].shape[1]), np.float32)
    mask = np.zeros((len(sequences), longest), np.float32)
    for i, s in enumerate(sequences):
        x[i, : len(s)], mask[i, : len(s)] = s, 1
    return x, mask
