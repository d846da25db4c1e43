"""A small character-level BiLSTM with CRF transitions, in numpy.

Texts are rows of character classes of one width. Two LSTMs read them in both directions, a
linear layer scores every tag at every character, and learned transitions join tags to spans.
Both LSTMs run side by side: the first axis of their weights and states is the direction.
"""

from __future__ import annotations

import numpy as np


def _both_ways(x: np.ndarray) -> np.ndarray:
    """Rows read from the left and from the right."""
    return np.stack([x, x[:, ::-1]])


class Tagger:
    """Weights by name; ``w`` maps character classes, ``u`` the state, to the LSTMs' gates."""

    def __init__(self, classes: int, tags: int, hidden: int = 16, seed: int = 7):
        self.classes, self.tags, self.hidden, self.seed = classes, tags, hidden, seed
        rng, h = np.random.default_rng(seed), hidden
        start = {"w": rng.normal(0, 0.3, (2, classes, 4 * h)),
                 "u": rng.normal(0, 0.3 / h**0.5, (2, h, 4 * h)),
                 "b": np.tile(np.r_[np.zeros(h), np.ones(h), np.zeros(2 * h)], (2, 1, 1)),
                 "out": rng.normal(0, 0.1, (2 * h, tags)), "bias": np.zeros(tags),
                 "step": np.zeros((tags, tags))}
        self.weights = {name: w.astype(np.float32) for name, w in start.items()}

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States of both LSTMs at every character, and what the way back needs."""
        h, ways = self.hidden, _both_ways(x)
        given = np.stack([self.weights["w"][d][ways[d]] for d in (0, 1)]) + self.weights["b"][:, None]
        state = np.zeros((2, len(x), h), np.float32)
        cell, kept = state, []
        states = np.empty((x.shape[1], 2, len(x), h), np.float32)
        for t in range(x.shape[1]):
            z = given[:, :, t] + state @ self.weights["u"]
            gates = 1 / (1 + np.exp(-z[..., :3 * h]))
            i, f, o = gates[..., :h], gates[..., h:2 * h], gates[..., 2 * h:]
            g = np.tanh(z[..., 3 * h:])
            before, cell = cell, f * cell + i * g
            squashed = np.tanh(cell)
            kept.append((i, f, o, g, before, squashed, state))
            state = o * squashed
            states[t] = state
        return np.concatenate([states[:, 0], states[::-1, 1]], 2), kept

    def _read_back(self, x: np.ndarray, kept: list, grad: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the LSTMs' weights from those of their states."""
        h, turned = self.hidden, self.weights["u"].transpose(0, 2, 1)
        grad = np.stack([grad[..., :h], grad[::-1, :, h:]], 1)
        dz = np.empty((x.shape[1], 2, len(x), 4 * h), np.float32)
        d_state, d_cell = 0, 0
        for t in reversed(range(x.shape[1])):
            i, f, o, g, before, squashed, _ = kept[t]
            d_state = d_state + grad[t]
            d_cell = d_cell + d_state * o * (1 - squashed**2)
            dz[t, ..., :h] = d_cell * g * i * (1 - i)
            dz[t, ..., h:2 * h] = d_cell * before * f * (1 - f)
            dz[t, ..., 2 * h:3 * h] = d_state * squashed * o * (1 - o)
            dz[t, ..., 3 * h:] = d_cell * i * (1 - g**2)
            d_state, d_cell = dz[t] @ turned, d_cell * f
        flat = dz.transpose(1, 0, 2, 3).reshape(2, -1, 4 * h)
        chosen = np.eye(self.classes, dtype=np.float32)[
            _both_ways(x).transpose(0, 2, 1).reshape(2, -1)]
        states = np.stack([k[-1] for k in kept], 1).reshape(2, -1, h)
        return {"w": chosen.transpose(0, 2, 1) @ flat, "u": states.transpose(0, 2, 1) @ flat,
                "b": flat.sum(1, keepdims=True)}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores by character, row and tag."""
        return self._read(x)[0] @ self.weights["out"] + self.weights["bias"]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of every row."""
        step, best, back = self.weights["step"], scores[0], []
        for t in range(1, len(scores)):
            total = best[:, :, None] + step
            back.append(total.argmax(1))
            best = total.max(1) + scores[t]
        tags = [best.argmax(1)]
        for choice in reversed(back):
            tags.append(choice[np.arange(len(choice)), tags[-1]])
        return np.array(tags[::-1]).T

    def certainty(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities over all tag sequences: of each tag by character and row, and the
        expected number of each pair of successive tags."""
        step = np.exp(self.weights["step"])
        odds = np.exp(scores - scores.max(2, keepdims=True))
        ahead, behind = np.empty_like(odds), np.ones_like(odds)
        scale = np.empty((*odds.shape[:2], 1), odds.dtype)
        for t in range(len(odds)):
            ahead[t] = odds[t] * (ahead[t - 1] @ step if t else 1)
            scale[t] = ahead[t].sum(1, keepdims=True)
            ahead[t] /= scale[t]
        after = odds / scale
        for t in reversed(range(len(odds) - 1)):
            behind[t] = (after[t + 1] * behind[t + 1]) @ step.T
        following = (after * behind)[1:].reshape(-1, self.tags)
        return ahead * behind, step * (ahead[:-1].reshape(-1, self.tags).T @ following)

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 8, batch: int = 80,
            rate: float = 0.02) -> None:
        """Raise the likelihood of the tags ``y`` of rows ``x``, by Adam."""
        rng = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, total = 0, rounds * (len(x) // batch)
        for _ in range(rounds):
            order = rng.permutation(len(x))
            for at in range(0, len(x) - batch + 1, batch):
                rows = order[at:at + batch]
                steps += 1
                for name, grad in self._gradients(x[rows], y[rows]).items():
                    grad = np.clip(grad / batch, -1, 1)
                    mean[name] = 0.9 * mean[name] + 0.1 * grad
                    square[name] = 0.99 * square[name] + 0.01 * grad**2
                    speed = rate * (1 - steps / (total + 1))
                    change = speed * (mean[name] / (1 - 0.9**steps)) / (
                        np.sqrt(square[name] / (1 - 0.99**steps)) + 1e-8)
                    self.weights[name] = (self.weights[name] - change).astype(np.float32)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        states, kept = self._read(x)
        error, pairs = self.certainty(states @ self.weights["out"] + self.weights["bias"])
        given = np.bincount((y[:, :-1] * self.tags + y[:, 1:]).ravel(), minlength=self.tags**2)
        error -= np.eye(self.tags, dtype=np.float32)[y.T]
        flat = error.reshape(-1, self.tags)
        return {"out": states.reshape(-1, 2 * self.hidden).T @ flat, "bias": flat.sum(0),
                "step": pairs - given.reshape(self.tags, self.tags),
                **self._read_back(x, kept, error @ self.weights["out"].T)}
