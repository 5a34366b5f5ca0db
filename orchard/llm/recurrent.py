"""A gated recurrent language model in numpy with a class-factored output.

Word ids are ranks by frequency. ``CLASS_WORDS`` neighbours in rank form an output class, so a
word costs one choice of its class and one within it. All rarer words share the last class; how
likely each is within it is left to the caller.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASS_WORDS, HIDDEN, LANES, WINDOW = 32, 16, 256, 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _choose(e: np.ndarray, at: np.ndarray, learn: bool) -> np.ndarray:
    """Natural log probability of the choice in each row of scores, which become their slopes if asked for."""
    rows = np.arange(len(e))
    e -= e.max(1, keepdims=True, initial=-np.inf)
    picked = e[rows, at]
    np.exp(e, out=e)
    total = e.sum(1)
    if learn:
        e /= -total[:, None]
        e[rows, at] += 1
    return picked - np.log(total)


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``total`` that ``at`` names."""
    order = np.argsort(at.astype(np.uint16), kind="stable")
    at = at[order]
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    total[at[first]] += np.add.reduceat(rows[order], first, axis=0)


def in_lanes(lengths: np.ndarray, lanes: int) -> list[list[int]]:
    """Documents dealt to lanes of about equal length, longest first."""
    heap = [(0, k) for k in range(min(lanes, max(len(lengths), 1)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for d in np.argsort(-lengths, kind="stable"):
        size, k = heapq.heappop(heap)
        dealt[k].append(int(d))
        heapq.heappush(heap, (size + int(lengths[d]), k))
    return dealt


class GatedModel:
    """Weights, training by truncated backpropagation, and scoring with the state carried along."""

    def __init__(self, counts: list[int], rare: float = 1.0, seed: int = 1):
        """``counts`` of the words by rank and the mass of all rarer ones, from which the output starts."""
        words = len(counts)
        rng = np.random.default_rng(seed)
        self.classes = -(-words // CLASS_WORDS)
        full = self.classes * CLASS_WORDS
        self.words, self.rare = words, full
        small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "x": small(full + 1, 3 * HIDDEN), "u": small(HIDDEN, 3 * HIDDEN),
            "c": small(HIDDEN, self.classes + 1), "cb": np.zeros(self.classes + 1, np.float32),
            "o": small(self.classes, HIDDEN, CLASS_WORDS), "ob": np.zeros((self.classes, CLASS_WORDS), np.float32),
        }
        mass = np.full(full, 1e-9)
        mass[:words] = counts
        self.weights["ob"][:] = np.log(mass).reshape(-1, CLASS_WORDS)
        self.weights["cb"][:] = np.log([*mass.reshape(-1, CLASS_WORDS).sum(1), rare])
        self.steps, self.moments = 0, None

    def flat(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([v.ravel() for v in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        at = 0
        for v in self.weights.values():
            v[...] = values[at : at + v.size].reshape(v.shape)
            at += v.size

    def _run(self, tokens: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: bool):
        """States after reading each row of ``tokens`` (step, lane); ``fresh`` marks document starts."""
        x, u, saved = self.weights["x"][tokens], self.weights["u"], []
        states = np.empty((*tokens.shape, HIDDEN), np.float32)
        for t in range(len(tokens)):
            state = state * ~fresh[t][:, None]
            g = state @ u
            gates = _sigmoid(x[t, :, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[t, :, 2 * HIDDEN :] + r * g[:, 2 * HIDDEN :])
            if keep:
                saved.append((state, g[:, 2 * HIDDEN :], z, r, new))
            state = states[t] = new + z * (state - new)
        return states, state, saved

    def _output(self, h: np.ndarray, target: np.ndarray, slopes: dict | None = None):
        """Natural log probability of each target, rare words by their class; slopes if asked for."""
        w, learn = self.weights, slopes is not None
        kind = np.minimum(target // CLASS_WORDS, self.classes).astype(np.uint16)
        order = np.argsort(kind, kind="stable")
        h, target, kind = h[order], target[order], kind[order]
        ends = np.searchsorted(kind, np.arange(self.classes + 1))
        own = [(k, slice(ends[k], ends[k + 1])) for k in range(self.classes) if ends[k] < ends[k + 1]]
        e = h @ w["c"] + w["cb"]
        logp = _choose(e, kind, learn)
        inner = np.empty((ends[-1], CLASS_WORDS), np.float32)
        for k, at in own:
            np.matmul(h[at], w["o"][k], out=inner[at])
            inner[at] += w["ob"][k]
        logp[: ends[-1]] += _choose(inner, target[: ends[-1]] % CLASS_WORDS, learn)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if not learn:
            return logp[back], None
        slopes["c"], slopes["cb"], dh = h.T @ e, e.sum(0), e @ w["c"].T
        for k, at in own:
            slopes["o"][k], slopes["ob"][k] = h[at].T @ inner[at], inner[at].sum(0)
            dh[at] += inner[at] @ w["o"][k].T
        return logp[back], dh[back]

    def _stream(self, docs: list[np.ndarray], lanes: int, window: int = WINDOW):
        """Windows of inputs, targets, document starts and owners; a document's input starts with its end id.

        The longest lanes come first, and a window holds only those that reach it.
        """
        size = lambda lane: sum(len(docs[d]) for d in lane)
        dealt = sorted(in_lanes(np.array([len(d) for d in docs]), lanes), key=size, reverse=True)
        sizes = np.array([size(lane) for lane in dealt])
        steps = -(-int(sizes.max(initial=0)) // window) * window
        target, owner = np.zeros((steps, len(dealt)), np.int32), np.full((steps, len(dealt)), -1, np.int32)
        source, fresh = np.zeros_like(target), np.zeros(target.shape, bool)
        for k, lane in enumerate(dealt):
            at = 0
            for d in lane:
                ids = docs[d]
                to = at + len(ids)
                target[at:to, k], owner[at:to, k], fresh[at, k] = ids, d, True
                source[at, k], source[at + 1 : to, k] = ids[-1], ids[:-1]
                at = to
        for t in range(0, steps, window):
            w = slice(t, t + window), slice(int((sizes > t).sum()))
            yield source[w], target[w], fresh[w], owner[w]

    def _even_stream(self, docs: list[np.ndarray]):
        """Windows of inputs, targets, document starts and real places, from all documents in a row cut into even lanes."""
        ids = np.concatenate(docs).astype(np.int32)
        start = np.cumsum([0, *map(len, docs[:-1])])
        source, fresh = np.roll(ids, 1), np.zeros(len(ids), bool)
        source[start], fresh[start] = [d[-1] for d in docs], True
        lanes = min(LANES, -(-len(ids) // WINDOW))
        steps = -(-len(ids) // (lanes * WINDOW)) * WINDOW
        laid = []
        for x in (source, ids, fresh, np.ones(len(ids), bool)):
            laid.append(np.r_[x, np.zeros(lanes * steps - len(x), x.dtype)].reshape(lanes, steps).T)
        for t in range(0, steps, WINDOW):
            yield tuple(x[t : t + WINDOW] for x in laid)

    def fit(self, docs: list[np.ndarray], passes: int = 2, rate: float = 0.02) -> None:
        """Truncated backpropagation over windows; the state goes on from window to window.

        A further call goes on from the weights and step sizes that the last one left.
        """
        w = self.weights
        mean, square = self.moments = self.moments or [{k: np.zeros_like(v) for k, v in w.items()} for _ in range(2)]
        for _ in range(passes):
            state = None
            for source, target, fresh, real in self._even_stream(docs):
                state = np.zeros((source.shape[1], HIDDEN), np.float32) if state is None else state
                states, state, saved = self._run(source, fresh, state, keep=True)
                real = real.ravel()
                slopes = {k: np.zeros_like(v) for k, v in w.items()}
                dh = np.zeros((*source.shape, HIDDEN), np.float32)
                _, dh.reshape(-1, HIDDEN)[real] = self._output(states.reshape(-1, HIDDEN)[real], target.ravel()[real], slopes)
                before, gn, z, r, new = map(np.stack, zip(*saved))
                by_new, by_z, by_r = (1 - z) * (1 - new * new), (before - new) * z * (1 - z), gn * r * (1 - r)
                dg, dn, back = np.empty((*source.shape, 3 * HIDDEN), np.float32), np.empty_like(dh), 0
                for t in range(len(source) - 1, -1, -1):
                    d, g = dh[t] + back, dg[t]
                    np.multiply(d, by_new[t], out=dn[t])
                    np.multiply(d, by_z[t], out=g[:, :HIDDEN])
                    np.multiply(dn[t], by_r[t], out=g[:, HIDDEN : 2 * HIDDEN])
                    np.multiply(dn[t], r[t], out=g[:, 2 * HIDDEN :])
                    back = (z[t] * d + g @ w["u"].T) * ~fresh[t][:, None]
                slopes["u"] += before.reshape(-1, HIDDEN).T @ dg.reshape(-1, 3 * HIDDEN)
                dx = dg
                dx[:, :, 2 * HIDDEN :] = dn
                _add_rows(slopes["x"], source.ravel(), dx.reshape(-1, 3 * HIDDEN))
                self.steps = step = self.steps + 1
                n = max(int(real.sum()), 1)
                for k, g in slopes.items():
                    g = g / n
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] += rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole document."""
        total, state = np.zeros(len(docs)), None
        for source, target, fresh, owner in self._stream(docs, LANES, 4 * WINDOW):
            state = np.zeros((source.shape[1], HIDDEN), np.float32) if state is None else state
            states, state, _ = self._run(source, fresh, state[: source.shape[1]], keep=False)
            real = owner.ravel() >= 0
            logp, _ = self._output(states.reshape(-1, HIDDEN)[real], target.ravel()[real])
            total += np.bincount(owner.ravel()[real], logp, len(docs))
        return total
