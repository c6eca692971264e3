"""A small character tagger in numpy: a bidirectional LSTM under a linear-chain CRF."""

from __future__ import annotations

import numpy as np

HIDDEN, BATCH, RATE = 12, 96, 0.05


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags characters given as class numbers. Arrays are (row, place)."""

    def __init__(self, classes: int, tags: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        h = HIDDEN

        def near_zero(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.25, shape).astype(np.float32)

        self.w = {
            "in_f": near_zero(classes, 4 * h), "in_b": near_zero(classes, 4 * h), "re_f": near_zero(h, 4 * h), "re_b": near_zero(h, 4 * h),
            "out": near_zero(2 * h, tags), "bias": np.zeros(tags, np.float32), "step": np.zeros((tags, tags), np.float32),
        }
        self.w["in_f"][:, h:2 * h] += 1  # remember by default
        self.w["in_b"][:, h:2 * h] += 1

    def _run(self, chars: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``keep`` collects what training needs."""
        h, (rows, places) = HIDDEN, chars.shape
        state, cell = np.zeros((rows, h), np.float32), np.zeros((rows, h), np.float32)
        out = np.empty((places, rows, h), np.float32)
        inputs, recur = self.w[f"in_{way}"], self.w[f"re_{way}"]
        for t in range(places) if way == "f" else range(places - 1, -1, -1):
            z = inputs[chars[:, t]] + state @ recur
            gates = _sigmoid(z[:, :3 * h])
            i, f, o = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            new = np.tanh(z[:, 3 * h:])
            before, cell = cell, f * cell + i * new
            bent = np.tanh(cell)
            if keep is not None:
                keep.append((t, i, f, o, new, before, bent, state))
            state = o * bent
            out[t] = state
        return out

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Scores (place, row, tag) before transitions."""
        both = np.concatenate([self._run(chars, "f"), self._run(chars, "b")], axis=2)
        return both @ self.w["out"] + self.w["bias"]

    def _slopes(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the negative log likelihood per character."""
        h, (rows, places) = HIDDEN, chars.shape
        kept = {"f": [], "b": []}
        both = np.concatenate([self._run(chars, way, kept[way]) for way in "fb"], axis=2)
        scores, step = both @ self.w["out"] + self.w["bias"], self.w["step"]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, places):
            ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + step, 1)
        for t in range(places - 2, -1, -1):
            back[t] = _logsum(step + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsum(ahead[-1], 1)
        miss = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        miss[np.arange(places)[:, None], np.arange(rows), tags.T] -= 1
        miss /= rows * places
        slopes = {"step": pairs / (rows * places), "bias": miss.sum((0, 1)), "out": both.reshape(-1, 2 * h).T @ miss.reshape(-1, miss.shape[2])}
        marks = np.eye(len(self.w["in_f"]), dtype=np.float32)[chars.T]
        down = miss @ self.w["out"].T
        for n, way in enumerate("fb"):
            recur = self.w[f"re_{way}"]
            d_in, d_re = np.zeros_like(self.w[f"in_{way}"]), np.zeros_like(recur)
            d_state, d_cell = np.zeros((rows, h), np.float32), np.zeros((rows, h), np.float32)
            for t, i, f, o, new, before, bent, state in reversed(kept[way]):
                d_state = d_state + down[t][:, n * h:(n + 1) * h]
                d_cell = d_cell + d_state * o * (1 - bent**2)
                z = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f), d_state * bent * o * (1 - o), d_cell * i * (1 - new**2)], axis=1)
                d_in += marks[t].T @ z
                d_re += state.T @ z
                d_state, d_cell = z @ recur.T, d_cell * f
            slopes[f"in_{way}"], slopes[f"re_{way}"] = d_in, d_re
        return slopes

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int, seed: int = 7) -> None:
        """Adam steps on random batches of windows."""
        rng, mean, square = np.random.default_rng(seed), {k: 0.0 for k in self.w}, {k: 0.0 for k in self.w}
        for n in range(1, steps + 1):
            rows = rng.integers(0, len(chars), BATCH)
            for name, slope in self._slopes(chars[rows], tags[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                rate = RATE * min(1, 3 * (1 - n / (steps + 1)))
                self.w[name] -= (rate * (mean[name] / (1 - 0.9**n)) / (np.sqrt(square[name] / (1 - 0.99**n)) + 1e-6)).astype(np.float32)

    def best_path(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tags (row, place) given emissions (place, row, tag); places past a row's length are 0."""
        places, rows, _ = scores.shape
        best, came = scores[0].copy(), np.zeros(scores.shape, np.int8)
        for t in range(1, places):
            ways = best[:, :, None] + self.w["step"]
            came[t] = ways.argmax(1)
            best = np.where((t < lengths)[:, None], ways.max(1) + scores[t], best)
        out, tag = np.zeros((rows, places), np.int8), best.argmax(1)
        for t in range(places - 1, -1, -1):
            inside = t < lengths
            out[inside, t] = tag[inside]
            if t:
                tag = np.where(inside, came[t][np.arange(rows), tag], tag)
        return out
