"""A character tagger in numpy: bidirectional LSTM with CRF transitions."""

from __future__ import annotations

import numpy as np

#: Characters that have a class of their own; letters, digits and the rest share one each.
SINGLE = "@.-+ ()_%/:=\n\"',"
CLASSES = len(SINGLE) + 6


def char_classes(text: str) -> np.ndarray:
    """Class of every character: 0 is kept for padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(codes, 128)]


def _table() -> np.ndarray:
    table = np.full(129, CLASSES - 1, np.int64)
    for code in range(128):
        c = chr(code)
        table[code] = 1 if c.isdigit() else 2 if c.islower() else 3 if c.isupper() else 5 + SINGLE.index(c) if c in SINGLE else 4
    return table


_TABLE = _table()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Tags windows of character classes; all windows of a call have one length."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, tags, scale=0.3), "bias": np.zeros(tags, np.float32), "move": draw(tags, tags, scale=0.1)}
        for side in "fb":
            self.weights[side + "x"] = draw(CLASSES, 4 * hidden, scale=0.3)
            self.weights[side + "h"] = draw(hidden, 4 * hidden, scale=0.3)

    def _run(self, chars: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (windows, length, hidden) of one direction."""
        n, length = chars.shape
        size, inputs, recur = self.hidden, self.weights[side + "x"], self.weights[side + "h"]
        state, cell = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
        out = np.empty((n, length, size), np.float32)
        for t in range(length) if side == "f" else reversed(range(length)):
            z = inputs[chars[:, t]] + state @ recur
            gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
            before, old = state, cell
            cell = gates[:, size:2 * size] * cell + gates[:, :size] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * size:] * squashed
            out[:, t] = state
            if keep is not None:
                keep.append((t, before, old, gates, new, squashed))
        return out

    def _scores(self, chars: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {side: [] if keep is not None else None for side in "fb"}
        states = np.concatenate([self._run(chars, side, steps[side]) for side in "fb"], axis=2)
        if keep is not None:
            keep.update(steps, states=states)
        return states @ self.weights["out"] + self.weights["bias"]

    def tag(self, chars: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores, move = self._scores(chars), self.weights["move"]
        n, length, _ = scores.shape
        best, back = scores[:, 0], np.empty((length, n, scores.shape[2]), np.int8)
        for t in range(1, length):
            ways = best[:, :, None] + move
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
        tags = np.empty((n, length), np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = back[t][np.arange(n), tags[:, t]]
        return tags

    def _gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        kept: dict = {}
        scores, move = self._scores(chars, kept), self.weights["move"]
        n, length, count = scores.shape
        spread = lambda x, axis: (top := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = spread(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = spread(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = spread(ahead[:, -1], 1)
        slope = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        slope[np.arange(n)[:, None], np.arange(length), tags] -= 1
        slope /= n
        flat = slope.reshape(-1, count)
        found = {"move": pairs / n, "bias": flat.sum(axis=0), "out": kept["states"].reshape(-1, 2 * self.hidden).T @ flat}
        states = slope @ self.weights["out"].T
        for side, part in (("f", states[:, :, :self.hidden]), ("b", states[:, :, self.hidden:])):
            found |= self._back(chars, side, part, kept[side])
        return found

    def _back(self, chars: np.ndarray, side: str, slope: np.ndarray, steps: list) -> dict[str, np.ndarray]:
        size, recur = self.hidden, self.weights[side + "h"]
        inputs, recurrent = np.zeros_like(self.weights[side + "x"]), np.zeros_like(recur)
        state, cell = np.zeros_like(slope[:, 0]), np.zeros_like(slope[:, 0])
        for t, before, old, gates, new, squashed in reversed(steps):
            enter, forget, leave = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            state = state + slope[:, t]
            cell = cell + state * leave * (1 - squashed**2)
            z = np.concatenate([
                cell * new * enter * (1 - enter), cell * old * forget * (1 - forget),
                state * squashed * leave * (1 - leave), cell * enter * (1 - new**2),
            ], axis=1)
            np.add.at(inputs, chars[:, t], z)
            recurrent += before.T @ z
            state, cell = z @ recur.T, cell * forget
        return {side + "x": inputs, side + "h": recurrent}

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 150, batch: int = 64, rate: float = 0.02, seed: int = 11) -> Tagger:
        """Train with Adam on labelled windows; equal input gives equal weights."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(chars), batch)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradients(chars[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= (pace * change).astype(np.float32)
        return self
