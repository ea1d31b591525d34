"""A character tagger in numpy: two LSTMs, one for each direction, and a conditional random field over their output."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

HIDDEN = 8
WINDOW, OVERLAP = 512, 64
BLOCK = 1024
# Kinds of characters: digits, small letters (and all letters beyond ASCII), capitals, white space, each ASCII sign.
SIGNS = string.punctuation
SPACE, LINE_END, FIRST_SIGN = 3, 4, 5
KINDS = FIRST_SIGN + len(SIGNS)


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, 1, np.uint8)
    kinds[:33], kinds[48:58], kinds[65:91], kinds[10], kinds[13] = SPACE, 0, 2, LINE_END, LINE_END
    for i, sign in enumerate(SIGNS):
        kinds[ord(sign)] = FIRST_SIGN + i
    return kinds


CHARACTER_KINDS = _character_kinds()


def character_kinds(text: str) -> np.ndarray:
    """The kind of every character; characters beyond Latin-1 count as question marks."""
    return CHARACTER_KINDS[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def _lstm(inputs: np.ndarray, recur: np.ndarray, kinds: np.ndarray, trace: bool = False):
    """Run an LSTM over kinds (steps, rows); returns outputs (steps, units, rows), and gates and cells for training.

    Input, forget and output gates are (1 + tanh) / 2, so one tanh serves all.
    """
    steps, rows = kinds.shape
    n = recur.shape[0]
    table, recur = np.ascontiguousarray(inputs.T), np.ascontiguousarray(recur.T)
    h, c = np.zeros((n, rows), table.dtype), np.zeros((n, rows), table.dtype)
    outputs, gates, cells = np.empty((steps, n, rows), table.dtype), [], []
    kinds, a = kinds.astype(np.intp), np.empty((4 * n, rows), table.dtype)
    for t in range(steps):
        if trace:
            a = np.empty_like(a)
        np.take(table, kinds[t], axis=1, out=a, mode="clip")  # much faster than with checks
        a += recur @ h
        np.tanh(a, out=a)
        open_ = a[:3 * n]
        open_ *= 0.5
        open_ += 0.5
        c = a[n:2 * n] * c
        c += a[:n] * a[3 * n:]
        h = np.multiply(a[2 * n:3 * n], np.tanh(c), out=outputs[t])
        if trace:
            gates.append(a), cells.append(c)
    return outputs, gates, cells


def _lstm_gradients(inputs, recur, kinds, outputs, gates, cells, error):
    """Gradients of both weight tables, given the loss's gradient for each output."""
    n = recur.shape[0]
    by_input, by_recur = np.zeros_like(inputs), np.zeros_like(recur)
    one_of = np.eye(len(inputs), dtype=inputs.dtype)
    h_next, c_next = np.zeros_like(error[0]), np.zeros_like(error[0])
    for t in range(len(kinds) - 1, -1, -1):
        a, bent = gates[t], np.tanh(cells[t])
        before = cells[t - 1] if t else np.zeros_like(bent)
        h = error[t] + h_next
        c = h * a[2 * n:3 * n] * (1 - bent ** 2) + c_next
        gate = np.concatenate([c * a[3 * n:], c * before, h * bent]) * 2 * a[:3 * n] * (1 - a[:3 * n])
        d = np.concatenate([gate, c * a[:n] * (1 - a[3 * n:] ** 2)])
        by_input += one_of[kinds[t]].T @ d.T
        if t:
            by_recur += outputs[t - 1] @ d.T
        h_next, c_next = recur @ d, c * a[n:2 * n]
    return by_input, by_recur


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights: inputs and recurrence of each direction, output scores, and scores of neighbouring tags."""

    weights: dict[str, np.ndarray]

    def scores(self, kinds: np.ndarray) -> np.ndarray:
        """Tag scores (steps, tags, rows)."""
        w = self.weights
        n = w["recur"].shape[0]
        out = w["output"][:n].T @ _lstm(w["inputs"], w["recur"], kinds)[0]
        out += (w["output"][n:].T @ _lstm(w["inputs_back"], w["recur_back"], kinds[::-1])[0])[::-1]
        return out + w["bias"][:, None]

    def decode(self, kinds: np.ndarray) -> np.ndarray:
        """The likeliest tags (steps, rows) by the Viterbi algorithm.

        Where tag 0 leads at every step by more than any links between tags
        could make up for, it is the answer, and the search is left out.
        """
        scores, links, tags = self.scores(kinds), self.weights["links"], np.zeros(kinds.shape, np.uint8)
        lead = (scores[:, 0] - scores[:, 1:].max(axis=1)).min(axis=0)
        open_rows = np.flatnonzero(lead <= 2 * (links.max() - links[0, 0]))
        if not len(open_rows):
            return tags
        best = np.ascontiguousarray(scores[:, :, open_rows])
        for t in range(1, len(best)):
            best[t] += (best[t - 1][:, None] + links[:, :, None]).max(axis=0)
        tag = best[-1].argmax(axis=0)
        tags[-1, open_rows] = tag
        for t in range(len(best) - 2, -1, -1):
            tag = (best[t] + links[:, tag]).argmax(axis=0)
            tags[t, open_rows] = tag
        return tags

    def gradients(self, kinds: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log likelihood of `tags`, for each row on average."""
        w, steps, rows = self.weights, *kinds.shape
        n, count = w["recur"].shape[0], w["bias"].shape[0]
        ahead = _lstm(w["inputs"], w["recur"], kinds, trace=True)
        behind = _lstm(w["inputs_back"], w["recur_back"], kinds[::-1], trace=True)
        states = np.concatenate([ahead[0], behind[0][::-1]], axis=1).transpose(0, 2, 1)
        scores, links = (states @ w["output"] + w["bias"]).astype(float), w["links"].astype(float)
        left, right = np.empty_like(scores), np.zeros_like(scores)
        left[0] = scores[0]
        for t in range(1, steps):
            left[t] = _log_sum(left[t - 1][:, :, None] + links, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            right[t] = _log_sum(links + (right[t + 1] + scores[t + 1])[:, None, :], 2)
        total = _log_sum(left[-1], 1)
        error = np.exp(left + right - total[None, :, None])
        pairs = np.exp(left[:-1, :, :, None] + links + (right + scores)[1:, :, None, :] - total[None, :, None, None])
        by_links = pairs.sum(axis=(0, 1))
        np.subtract.at(by_links, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        error -= np.eye(count)[tags]
        error = (error / rows).astype(np.float32)
        by_state = (error @ w["output"].T).transpose(0, 2, 1)
        one = _lstm_gradients(w["inputs"], w["recur"], kinds, *ahead, by_state[:, :n])
        two = _lstm_gradients(w["inputs_back"], w["recur_back"], kinds[::-1], *behind, by_state[::-1, n:])
        return {"inputs": one[0], "recur": one[1], "inputs_back": two[0], "recur_back": two[1],
                "output": np.einsum("trs,trk->sk", states, error, optimize=True), "bias": error.sum(axis=(0, 1)),
                "links": by_links / rows}

    def tag_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tags of all characters of the texts, end to end, and where each text begins.

        Every text is covered by windows that overlap; each character takes its
        tag from the window in which it lies further from an edge.
        """
        kinds = [character_kinds(t) for t in texts]
        sizes = np.array([len(k) for k in kinds], np.int64)
        begins = np.cumsum(sizes) - sizes
        flat, tags = np.concatenate([*kinds, np.zeros(0, np.uint8)]), np.zeros(int(sizes.sum()), np.uint8)
        counts = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // (WINDOW - OVERLAP))), 0)
        number = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        start, end = np.repeat(begins, counts) + number * (WINDOW - OVERLAP), np.repeat(begins + sizes, counts)
        last = number == np.repeat(counts, counts) - 1
        by_length = np.argsort(end - start, kind="stable")  # short texts share blocks, which then end early
        for i in range(0, len(start), BLOCK):
            rows = by_length[i:i + BLOCK]
            steps = np.arange(min(WINDOW, int((end - start)[rows].max())))[:, None]
            at = start[rows] + steps
            inside = at < end[rows]
            found = self.decode(np.where(inside, flat[np.minimum(at, len(flat) - 1)], LINE_END))
            own = inside & ((number[rows] == 0) | (steps >= OVERLAP // 2)) & (last[rows] | (steps < WINDOW - OVERLAP // 2))
            tags[at[own]] = found[own]
        return tags, begins


def train(kinds: np.ndarray, tags: np.ndarray, count: int, steps: int = 300, batch: int = 64, rate: float = 0.02,
          seed: int = 11) -> Tagger:
    """Fit a tagger to labelled windows (rows, characters) by Adam."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (0.3 * rng.standard_normal(shape)).astype(np.float32)
    model = Tagger({"inputs": draw(KINDS, 4 * HIDDEN), "recur": draw(HIDDEN, 4 * HIDDEN),
                    "inputs_back": draw(KINDS, 4 * HIDDEN), "recur_back": draw(HIDDEN, 4 * HIDDEN),
                    "output": draw(2 * HIDDEN, count), "bias": np.zeros(count, np.float32),
                    "links": np.zeros((count, count), np.float32)})
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    order = np.concatenate([rng.permutation(len(kinds)) for _ in range(-(-steps * batch // len(kinds)))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch:step * batch]
        found = model.gradients(kinds[rows].T, tags[rows].T)
        norm = np.sqrt(sum(float((g ** 2).sum()) for g in found.values()))
        for k, g in found.items():
            g = g / max(1.0, norm / 5)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g ** 2
            change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
            model.weights[k] = (model.weights[k] - rate * (1 - 0.95 * step / steps) * change).astype(np.float32)
    return model
