"""A character-level bidirectional LSTM with CRF transitions, in numpy.

The tagger reads short windows of characters and labels each character as
outside any span, or as the first or a later character of a span of some kind.
It is trained by gradient descent on the exact CRF likelihood and decodes with
Viterbi. Everything is seeded, so the same examples give the same tagger.
"""

from __future__ import annotations

import numpy as np

PUNCTUATION = " \n\t.,:;@()[]{}<>+-_/|*#%$&!?'\"="
N_SYMBOLS = 4 + len(PUNCTUATION) + 26
_SYMBOL = np.full(0x250, 3, np.uint8)  # 0 pads, 1 digit, 2 capital, 3 other, then punctuation and a-z
_SYMBOL[48:58], _SYMBOL[65:91] = 1, 2
for _i, _c in enumerate(PUNCTUATION):
    _SYMBOL[ord(_c)] = 4 + _i
_SYMBOL[97:123] = 4 + len(PUNCTUATION) + np.arange(26)


def symbols(text: str, width: int) -> np.ndarray:
    """The input symbol of each character, padded with zeros to ``width``."""
    codes = np.frombuffer(text[:width].encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros(width, np.uint8)
    out[: len(codes)] = _SYMBOL[np.minimum(codes, len(_SYMBOL) - 1)]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Tags: 0 outside; 2k + 1 the first and 2k + 2 a later character of kind k."""

    def __init__(self, n_kinds: int, hidden: int = 20, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.n_tags, self.hidden = 2 * n_kinds + 1, hidden
        weights = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"out": weights(2 * hidden, self.n_tags), "out_b": np.zeros(self.n_tags, np.float32), "next": np.zeros((self.n_tags, self.n_tags), np.float32)}
        for side in ("f", "b"):
            # The input matrix acts on one-hot symbols, so it serves as the embedding too.
            self.p[f"{side}_in"] = weights(N_SYMBOLS, 4 * hidden) * np.float32(4)
            self.p[f"{side}_rec"] = weights(hidden, 4 * hidden)
            self.p[f"{side}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)
        # A later character follows only the first or a later one of its own kind.
        self.allowed = np.zeros((self.n_tags, self.n_tags), np.float32)
        for tag in range(2, self.n_tags, 2):
            self.allowed[:, tag] = -1e4
            self.allowed[[tag - 1, tag], tag] = 0
        # Nor does a window begin with one: a span that is cut starts anew.
        self.begins = np.zeros(self.n_tags, np.float32)
        self.begins[2::2] = -1e4

    def _lstm(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, batch, hidden) and what the backward pass needs."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        n, states, cache = self.hidden, [], []
        enter, rec = self.p[f"{side}_in"][x] + self.p[f"{side}_bias"], self.p[f"{side}_rec"]
        for t in range(len(x)):
            z = enter[t] + h @ rec
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before_h, before_c = h, c
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * n :] * squashed
            states.append(h)
            cache.append((gates, new, before_h, before_c, squashed))
        return np.stack(states), cache

    def _lstm_back(self, side: str, x: np.ndarray, cache: list, d_states: np.ndarray, grad: dict) -> None:
        n, rec = self.hidden, self.p[f"{side}_rec"]
        dh = dc = np.zeros_like(d_states[0])
        dz_all = np.empty((*x.shape, 4 * n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            gates, new, before_h, before_c, squashed = cache[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
            grad[f"{side}_rec"] += before_h.T @ dz
            dz_all[t], dh, dc = dz, dz @ rec.T, dc * f
        np.add.at(grad[f"{side}_in"], x.ravel(), dz_all.reshape(-1, 4 * n))
        grad[f"{side}_bias"] += dz_all.sum((0, 1))

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        forward, cache_f = self._lstm("f", x)
        backward, cache_b = self._lstm("b", x[::-1])
        both = np.concatenate([forward, backward[::-1]], 2)
        return both @ self.p["out"] + self.p["out_b"], (both, cache_f, cache_b)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags ``y`` (time, batch), and its gradients."""
        emit, (both, cache_f, cache_b) = self._emissions(x)
        follow, (steps, size) = self.p["next"] + self.allowed, x.shape
        alpha, beta = [emit[0] + self.begins], [np.zeros_like(emit[0])]
        for t in range(1, steps):
            alpha.append(_logsumexp(alpha[-1][:, :, None] + follow, 1) + emit[t])
            beta.append(_logsumexp(follow + (emit[steps - t] + beta[-1])[:, None, :], 2))
        beta.reverse()
        total = _logsumexp(alpha[-1], 1)
        rows = np.arange(size)
        score = sum(emit[t, rows, y[t]] for t in range(steps)) + sum(follow[y[t - 1], y[t]] for t in range(1, steps))
        d_emit = np.exp(np.stack(alpha) + np.stack(beta) - total[None, :, None]) / size
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(steps):
            d_emit[t, rows, y[t]] -= 1 / size
            if t:
                pair = alpha[t - 1][:, :, None] + follow + (emit[t] + beta[t])[:, None, :] - total[:, None, None]
                grad["next"] += np.exp(pair).sum(0) / size
                np.add.at(grad["next"], (y[t - 1], y[t]), np.float32(-1 / size))
        grad["out"] = np.einsum("tbh,tbk->hk", both, d_emit, optimize=True)
        grad["out_b"] = d_emit.sum((0, 1))
        d_both = d_emit @ self.p["out"].T
        self._lstm_back("f", x, cache_f, d_both[:, :, : self.hidden], grad)
        self._lstm_back("b", x[::-1], cache_b, d_both[::-1, :, self.hidden :], grad)
        return float((total - score).mean()), grad

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 96, rate: float = 0.01, seed: int = 7) -> list[float]:
        """Adam over shuffled batches of windows ``x`` with tags ``y`` (rows, time); the mean loss of each epoch."""
        rng, losses, step = np.random.default_rng(seed), [], 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order, loss = rng.permutation(len(x)), []
            for start in range(0, len(x), batch):
                pick = order[start : start + batch]
                value, grad = self.gradients(x[pick].T, y[pick].T)
                norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
                step, pace = step + 1, rate * (1 - epoch / epochs)
                for k, g in grad.items():
                    g = g * min(1, 5 / max(norm, 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    self.p[k] -= (pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
                loss.append(value)
            losses.append(float(np.mean(loss)))
        return losses

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags (rows, time) of the windows ``x``."""
        emit, _ = self._emissions(x.T)
        follow, best, came = self.p["next"] + self.allowed, emit[0] + self.begins, []
        for t in range(1, len(emit)):
            scores = best[:, :, None] + follow
            came.append(scores.argmax(1))
            best = scores.max(1) + emit[t]
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(back)), tags[-1]])
        return np.stack(tags[::-1], 1)
