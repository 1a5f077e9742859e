"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Each character gets a label: 0 for none, or the number of a kind of span.  The
LSTMs read every window in both directions; a linear layer turns their states
into label scores; the CRF adds a score for each step from label to label, and
Viterbi decoding picks the best sequence.

Arrays are laid out as (time, units, windows): many windows advance together,
one character per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNITS = 6
CODES = 129  # ASCII, and one code for all other characters
WINDOW = 512  # characters read at a time
MARGIN = 24  # characters at either end of a window that only give context


def codes_of(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), CODES - 1).astype(np.uint8)


def _lstm(inputs: np.ndarray, recurrent: np.ndarray, x: np.ndarray, keep: bool = False):
    """States over the time steps of ``x`` (time, windows).  Gates: in, forget, out, candidate.

    The first three gates use sigmoid(z) = (1 + tanh(z / 2)) / 2 with the half in the weights.
    """
    steps, n = x.shape
    h, c = np.zeros((UNITS, n), np.float32), np.zeros((UNITS, n), np.float32)
    states = np.empty((steps, UNITS, n), np.float32)
    trace = []
    for t in range(steps):
        gates = np.take(inputs, x[t], 1)
        gates += recurrent @ h
        np.tanh(gates, out=gates)
        gates[: 3 * UNITS] += 1
        gates[: 3 * UNITS] *= 0.5
        before = c
        c = gates[UNITS : 2 * UNITS] * c
        c += gates[:UNITS] * gates[3 * UNITS :]
        squashed = np.tanh(c)
        if keep:
            trace.append((gates, before, squashed, h))
        h = np.multiply(gates[2 * UNITS : 3 * UNITS], squashed, out=states[t])
    return states, trace


def _lstm_gradient(recurrent: np.ndarray, x: np.ndarray, trace: list, d_states: np.ndarray):
    """Gradients of the two weight tables given those of the states."""
    d_inputs, d_recurrent = np.zeros((4 * UNITS, CODES), np.float32), np.zeros_like(recurrent)
    d_h, d_c = np.zeros_like(d_states[0]), np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        gates, before, squashed, h = trace[t]
        i, f, o, g = (gates[k * UNITS : (k + 1) * UNITS] for k in range(4))
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_gates = np.concatenate([
            d_c * g * 2 * i * (1 - i), d_c * before * 2 * f * (1 - f), d_h * squashed * 2 * o * (1 - o), d_c * i * (1 - g**2)
        ])
        np.add.at(d_inputs.T, x[t], d_gates.T)
        d_recurrent += d_gates @ h.T
        d_h, d_c = recurrent.T @ d_gates, d_c * f
    return d_inputs, d_recurrent


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


@dataclass
class CharTagger:
    """The weights: for each direction two tables, then scores per label and between labels."""

    weights: list[np.ndarray]

    @classmethod
    def start(cls, labels: int, seed: int = 1) -> CharTagger:
        rng = np.random.default_rng(seed)
        sizes = [(4 * UNITS, CODES), (4 * UNITS, UNITS)] * 2 + [(labels, UNITS)] * 2 + [(labels, 1), (labels, labels)]
        return cls([rng.normal(0, 0.3, size).astype(np.float32) for size in sizes])

    def _scores(self, x: np.ndarray, keep: bool = False):
        ahead, trace_ahead = _lstm(*self.weights[:2], x, keep)
        back, trace_back = _lstm(*self.weights[2:4], x[::-1], keep)
        scores = self.weights[4] @ ahead + self.weights[5] @ back[::-1] + self.weights[6]
        return scores, ahead, back, trace_ahead, trace_back

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood per character of labels ``y``, and its gradients (``x``, ``y``: time, windows)."""
        scores, ahead, back, trace_ahead, trace_back = self._scores(x, True)
        step = self.weights[7][:, :, None]  # from label, to label
        steps, n = x.shape
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, steps):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, None] + step, 0)
        for t in range(steps - 2, -1, -1):
            backward[t] = _log_sum(step + (scores[t + 1] + backward[t + 1])[None], 1)
        total = _log_sum(forward[-1], 0)
        d_scores = np.exp(forward + backward - total)
        d_step = np.zeros_like(self.weights[7])
        for t in range(1, steps):
            d_step += np.exp(forward[t - 1][:, None] + step + (scores[t] + backward[t])[None] - total).sum(2)
        time, window = np.indices(x.shape)
        gold = scores[time, y, window].sum() + self.weights[7][y[:-1], y[1:]].sum()
        d_scores[time, y, window] -= 1
        np.add.at(d_step, (y[:-1], y[1:]), -1)
        d_ahead, d_back = self.weights[4].T @ d_scores, (self.weights[5].T @ d_scores)[::-1]
        gradients = [
            *_lstm_gradient(self.weights[1], x, trace_ahead, d_ahead),
            *_lstm_gradient(self.weights[3], x[::-1], trace_back, d_back),
            np.einsum("tkn,tun->ku", d_scores, ahead),
            np.einsum("tkn,tun->ku", d_scores, back[::-1]),
            d_scores.sum((0, 2))[:, None],
            d_step,
        ]
        return float((total.sum() - gold) / x.size), [g / x.size for g in gradients]

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 1) -> float:
        """Adam steps over random windows of ``x``, ``y`` (time, windows); returns the last loss."""
        rng, mean, spread = np.random.default_rng(seed), [0.0] * 8, [0.0] * 8
        loss = 0.0
        for k in range(1, rounds + 1):
            pick = rng.integers(0, x.shape[1], batch)
            loss, gradients = self.loss(x[:, pick], y[:, pick])
            pace = rate * min(1.0, 2 * (1 - k / (rounds + 1)))
            for w, g in enumerate(gradients):
                mean[w] = 0.9 * mean[w] + 0.1 * g
                spread[w] = 0.99 * spread[w] + 0.01 * g * g
                move = mean[w] / (1 - 0.9**k) / (np.sqrt(spread[w] / (1 - 0.99**k)) + 1e-8)
                self.weights[w] = (self.weights[w] - pace * move).astype(np.float32)
        return loss

    def _decode(self, x: np.ndarray) -> np.ndarray:
        """The best label sequence of every window (time, windows)."""
        scores = self._scores(x)[0]
        labels = scores.shape[1]
        best, came = scores[0], np.zeros(scores.shape, np.uint8)
        for t in range(1, len(x)):
            # The best origin so far, for all labels and windows at once.
            lead = best[0] + self.weights[7][0][:, None]
            for origin in range(1, labels):
                way = best[origin] + self.weights[7][origin][:, None]
                np.putmask(came[t], way > lead, origin)
                np.maximum(lead, way, out=lead)
            best = scores[t] + lead
        path = np.empty(x.shape, np.uint8)
        path[-1] = best.argmax(0)
        lanes = np.arange(x.shape[1])
        for t in range(len(x) - 1, 0, -1):
            path[t - 1] = came[t, path[t], lanes]
        return path

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """A label for each character of a text of any length.

        Windows overlap by twice ``MARGIN``.  Where two windows cover a
        character, the one that sees more of its surroundings decides, and the
        labels of all windows are joined before anyone looks for spans.
        """
        stride = WINDOW - 2 * MARGIN
        windows = max(1, -(-len(codes) // stride))
        padded = np.full(windows * stride + 2 * MARGIN, 10, np.uint8)
        padded[MARGIN : MARGIN + len(codes)] = codes
        x = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::stride]
        labels = self._decode(np.ascontiguousarray(x.T))
        return labels[MARGIN:-MARGIN].T.ravel()[: len(codes)]
