"""A double-array trie over numbered words, stepped for many positions of a text at once.

A state's transitions lie in one table of slots at `base + word`; the check
array names the row that owns a slot. A state with many transitions has several
rows, each with its own base, so that rows find room however common their first
words are.
"""

from __future__ import annotations

import numpy as np

ROW_WORDS = 4


def pack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of up to 4 word numbers (zero where shorter) as two 64-bit keys."""
    words = words.astype(np.int64)
    return words[:, 0] << 32 | words[:, 1], words[:, 2] << 32 | words[:, 3]


class PhraseTrie:
    """States of all phrases given and of the single words 1 to `vocabulary` that fall into this part.

    Part `part` of `parts` holds the words whose number leaves that remainder,
    and the phrases that begin with them. State 0 is none. Every prefix of a
    phrase must be given too, or be a single word. `head` and `tail` name the
    phrase of a state.
    """

    def __init__(self, head: np.ndarray, tail: np.ndarray, vocabulary: int, part: int = 0, parts: int = 1):
        self.part, self.parts = part, parts
        single = np.arange(part or parts, vocabulary + 1, parts, dtype=np.int64)
        words = np.stack([head >> 32, head & 0xFFFFFFFF, tail >> 32, tail & 0xFFFFFFFF], axis=1)
        length = (words > 0).sum(axis=1)
        heads, tails = [np.zeros(1, np.int64), single << 32], [np.zeros(1, np.int64), np.zeros(len(single), np.int64)]
        parents, symbols, levels, count = [], [], [], len(single) + 1
        for size in range(2, 5):
            own = words[length == size]
            parent = self._root(own[:, 0])
            for k, (keys, states) in enumerate(levels, start=1):
                parent = states[np.searchsorted(keys, parent << 32 | own[:, k])]
            key = parent << 32 | own[:, size - 1]
            order = np.argsort(key)
            levels.append((key[order], count + order))
            count += len(own)
            for held, new in zip((heads, tails, parents, symbols), (*pack(own), parent, own[:, size - 1])):
                held.append(new)
        self.head, self.tail = np.concatenate(heads), np.concatenate(tails)
        self._place(np.concatenate(parents), np.concatenate(symbols), len(single) + 1, vocabulary)

    def _root(self, words: np.ndarray) -> np.ndarray:
        """The states of single words."""
        own = (words > 0) & (words % self.parts == self.part)
        return np.where(own, (words - (self.part or self.parts)) // self.parts + 1, 0)

    def _place(self, parent: np.ndarray, symbol: np.ndarray, first_child: int, vocabulary: int) -> None:
        """Give every row a base at which the slots of all its words are free."""
        fanout = np.bincount(parent, minlength=len(self.head))
        self.rows = (-(-fanout // ROW_WORDS)).astype(np.int32)
        self.first = (np.cumsum(self.rows) - self.rows).astype(np.int32)
        slots = 1 << int(max(2 * len(parent), vocabulary + 1, 2)).bit_length()
        self.mask = slots - 1
        self.base = np.zeros(int(self.rows.sum()), np.int64)
        self.check, self.child = np.full(slots, -1, np.int32), np.zeros(slots, np.int32)
        if not len(parent):
            return
        row = self.first[parent] + symbol % self.rows[parent]
        child = first_child + np.arange(len(parent))
        size = np.bincount(row, minlength=len(self.base))[row]
        rng, claim = np.random.default_rng(1), np.zeros(slots, np.int32)
        for each in np.unique(size)[::-1]:  # the largest rows first, while there is most room
            own = np.flatnonzero(size == each)
            own = own[np.argsort(row[own], kind="stable")].reshape(-1, each)
            while len(own):
                base = rng.integers(0, slots, len(own))
                at = (base[:, None] + symbol[own]) & self.mask
                claim[at] = np.arange(len(own), dtype=np.int32)[:, None]
                fits = ((self.check[at] < 0) & (claim[at] == np.arange(len(own))[:, None])).all(axis=1)
                done = own[fits]
                self.base[row[done[:, 0]]] = base[fits]
                self.check[at[fits]], self.child[at[fits]] = row[done], child[done]
                own = own[~fits]

    def start(self, words: np.ndarray) -> np.ndarray:
        """The state at every position after its own word; 0 for none."""
        return self._root(words)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The state after one more word, for all positions at once; 0 where no phrase goes on so."""
        out = np.zeros(len(states), np.int64)
        live = np.flatnonzero((states > 0) & (words > 0) & (self.rows[states] > 0))
        state, word = states[live], words[live].astype(np.int64)
        row = self.first[state] + word % self.rows[state]
        at = (self.base[row] + word) & self.mask
        out[live] = np.where(self.check[at] == row, self.child[at], 0)
        return out
