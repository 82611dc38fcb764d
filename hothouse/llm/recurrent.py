"""A bidirectional gated recurrent network with attention pooling over windows of words, in numpy.

A word enters as the sum of a vector for the word and the mean of vectors for its
runs of four characters, both looked up by hash. Its part in the gates is computed
once for each distinct word of a chunk of texts.
"""

from __future__ import annotations

import numpy as np

from hothouse.llm.bytewords import ALPHANUMERIC, LOWER, Words, split

WINDOW, STRIDE = 32, 16
SLOTS, SIZE, STATE = 1 << 14, 12, 8


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values (one vector each) that belong to each of ``size`` rows."""
    width = values.shape[1]
    at = (rows[:, None] * width + np.arange(width)).ravel()
    return np.bincount(at, values.ravel(), size * width).reshape(size, width).astype(values.dtype)


class Inputs:
    """The distinct words of a chunk of texts and the windows over them (last index: no word)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = split(data, offsets, ALPHANUMERIC)
        hashes, first, index = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.words = (hashes % np.uint64(SLOTS)).astype(np.int64)
        self.runs, self.run_starts = self._characters(data, words, first)
        counts = np.diff(words.bounds)
        self.count = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(counts)), self.count)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(self.count) - self.count, self.count)
        at = (words.bounds[self.text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < words.bounds[self.text + 1][:, None]
        self.windows = np.where(inside, np.append(index, len(hashes))[np.minimum(at, len(index))], len(hashes))

    def part(self, chosen: np.ndarray) -> Inputs:
        """Some of the windows, with the words that occur in them."""
        own = object.__new__(Inputs)
        none = len(self.words)
        used, windows = np.unique(np.append(self.windows[chosen], none), return_inverse=True)
        own.windows, own.text, used = windows[:-1].reshape(-1, WINDOW), self.text[chosen], used[:-1]
        starts = np.append(self.run_starts, len(self.runs))
        size = starts[used + 1] - starts[used]
        own.words, own.run_starts = self.words[used], np.cumsum(size) - size
        own.runs = self.runs[np.arange(size.sum()) + np.repeat(starts[used] - own.run_starts, size)]
        return own

    @staticmethod
    def _characters(data: np.ndarray, words: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        plain = np.append(np.where(ALPHANUMERIC[data], LOWER[data], 32), [32] * 4).astype(np.uint32)
        start = np.maximum(words.starts[first] - 1, 0)
        size = np.maximum(words.ends[first] - 2 - start, 1)
        begin = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(begin - start, size)
        value = plain[at] | plain[at + 1] << 8 | plain[at + 2] << 16 | plain[at + 3] << 24
        return ((value * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64), begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Network:
    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, by: (draw.standard_normal(shape) * by).astype(np.float32)
        self.p = {"word": normal(SLOTS, SIZE, by=0.1), "run": normal(SLOTS, SIZE, by=0.1), "attend": normal(2 * STATE, by=0.1),
                  "out": normal(2 * STATE, by=0.3), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"x{side}": normal(SIZE, 3 * STATE, by=SIZE**-0.5), f"h{side}": normal(STATE, 3 * STATE, by=STATE**-0.5),
                       f"c{side}": np.zeros(3 * STATE, np.float32)}

    def vectors(self, inputs: Inputs) -> np.ndarray:
        """Vector of each distinct word, and zeros for no word."""
        sizes = np.diff(np.append(inputs.run_starts, len(inputs.runs)))[:, None].astype(np.float32)
        runs = np.add.reduceat(self.p["run"][inputs.runs], inputs.run_starts, axis=0) / sizes if len(sizes) else 0
        return np.concatenate([self.p["word"][inputs.words] + runs, np.zeros((1, SIZE), np.float32)]).astype(np.float32)

    def _pass(self, gates: np.ndarray, windows: np.ndarray, there: np.ndarray, side: str, kept: list | None) -> np.ndarray:
        """States [step, window, state] of one direction. ``kept`` gets what the way back needs."""
        h, matrix = np.zeros((len(windows), STATE), np.float32), self.p[f"h{side}"]
        states = np.empty((WINDOW, len(windows), STATE), np.float32)
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            x, own = gates[windows[:, t]], h @ matrix
            open_ = _sigmoid(x[:, : 2 * STATE] + own[:, : 2 * STATE])
            reset, keep = open_[:, :STATE], open_[:, STATE:]
            new = np.tanh(x[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
            if kept is not None:
                kept.append((t, h, own[:, 2 * STATE:], reset, keep, new))
            h = (new + keep * (h - new)) * there[:, t, None]
            states[t] = h
        return states

    def logits(self, vectors: np.ndarray, windows: np.ndarray, kept: dict | None = None) -> np.ndarray:
        there = (windows < len(vectors) - 1).astype(np.float32)
        both = [self._pass(vectors @ self.p[f"x{s}"] + self.p[f"c{s}"], windows, there, s,
                           None if kept is None else kept.setdefault(s, [])) for s in "fb"]
        states = np.concatenate(both, axis=2)
        weight = states @ self.p["attend"] + np.where(there.T > 0, 0, -1e9).astype(np.float32)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", weight, states)
        if kept is not None:
            kept |= {"states": states, "weight": weight, "pooled": pooled, "there": there}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, inputs: Inputs, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the windows (a label each) and its derivative by each parameter."""
        vectors, windows, kept = self.vectors(inputs), inputs.windows, {}
        logits = self.logits(vectors, windows, kept)
        chance = _sigmoid(logits)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        error = ((chance - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        grad = {"out": error @ pooled, "bias": np.array([error.sum()], np.float32)}
        by_pooled = error[:, None] * self.p["out"]
        by_weight = weight * np.einsum("bs,tbs->tb", by_pooled, states - pooled)
        grad["attend"] = np.einsum("tb,tbs->s", by_weight, states)
        by_states = weight[:, :, None] * by_pooled + by_weight[:, :, None] * self.p["attend"]
        by_vectors = np.zeros_like(vectors)
        for i, side in enumerate("fb"):
            matrix, by_h = self.p[f"h{side}"], np.zeros((len(windows), STATE), np.float32)
            by_matrix, by_inputs, order = np.zeros_like(matrix), [], []
            for t, h, own, reset, keep, new in reversed(kept[side]):
                by_h = (by_h + by_states[t, :, i * STATE:(i + 1) * STATE]) * kept["there"][:, t, None]
                by_new = by_h * (1 - keep) * (1 - new * new)
                by_x = np.concatenate([by_new * own * reset * (1 - reset), by_h * (h - new) * keep * (1 - keep), by_new], axis=1)
                by_own = np.concatenate([by_x[:, : 2 * STATE], by_new * reset], axis=1)
                by_matrix += h.T @ by_own
                by_h = by_h * keep + by_own @ matrix.T
                by_inputs.append(by_x)
                order.append(windows[:, t])
            by_gates = _sums(np.concatenate(order), np.concatenate(by_inputs), len(vectors))
            grad |= {f"h{side}": by_matrix, f"c{side}": by_gates.sum(axis=0), f"x{side}": vectors.T @ by_gates}
            by_vectors += by_gates @ self.p[f"x{side}"].T
        by_vectors = by_vectors[:-1]
        sizes = np.diff(np.append(inputs.run_starts, len(inputs.runs)))
        grad["word"] = _sums(inputs.words, by_vectors, SLOTS)
        grad["run"] = _sums(inputs.runs, np.repeat(by_vectors / sizes[:, None], sizes, axis=0), SLOTS)
        return loss, grad


class Adam:
    def __init__(self, network: Network, rate: float):
        self.p, self.rate, self.steps = network.p, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.p.items()}

    def step(self, grad: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grad.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            size = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.p[k] -= size * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)
