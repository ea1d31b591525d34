"""One deterministic automaton for many regular expressions over bytes.

Rules are compiled by subset construction and minimised; the result is a
transition array over classes of bytes. Numpy then runs thousands of stretches
of text through it side by side, one byte of each at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ANY = frozenset(range(256))


class _Pattern:
    """A regular expression as an automaton with free moves: literals, \\xNN, [...], (...), |, ?, *, +, {m}, {m,n}, {m,}."""

    def __init__(self, pattern: str, ignore_case: bool, moves: list, free: list):
        self.text, self.at, self.fold, self.moves, self.free = pattern, 0, ignore_case, moves, free

    def state(self) -> int:
        self.moves.append([]), self.free.append([])
        return len(self.moves) - 1

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self, start: int) -> int:
        """Alternatives from `start`; returns the state after them."""
        end = self.state()
        while True:
            here = self.state()
            self.free[start].append(here)
            while self.peek() not in ("", "|", ")"):
                here = self.repeated(here)
            self.free[here].append(end)
            if self.peek() != "|":
                return end
            self.take()

    def repeated(self, start: int) -> int:
        begin = self.at
        end = self.single(start)
        after, least, most = self.at, 1, 1
        if self.peek() in ("?", "*", "+") and self.peek():
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[self.take()]
        elif self.peek() == "{":
            low, comma, high = self.text[self.at + 1:self.text.index("}", self.at)].partition(",")
            least, most = int(low), int(high) if high else None if comma else int(low)
            self.at = self.text.index("}", self.at) + 1
        else:
            return end
        after, here, last = self.at, start, self.state()
        if least == 0:
            self.free[start].append(last)
        for n in range(1, max(least, most or 1) + 1):  # each repetition is read anew from the pattern
            self.at = begin
            before, here = here, self.single(here)
            if n >= least:
                self.free[here].append(last)
        if most is None:
            again = self.state()
            self.free[here].append(again)
            self.at = begin
            self.free[self.single(again)].append(here)
        self.at = after
        return last

    def single(self, start: int) -> int:
        c = self.take()
        if c == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            end = self.choice(start)
            self.take()
            return end
        end = self.state()
        self.moves[start].append((self.cased(self.members() if c == "[" else ANY if c == "." else {self.code(c)}), end))
        return end

    def code(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self.take()
        if c == "x":
            self.at += 2
            return int(self.text[self.at - 2:self.at], 16)
        return ord(c)

    def members(self) -> set[int]:
        inverse = self.peek() == "^" and bool(self.take())
        out: set[int] = set()
        while self.peek() != "]":
            low = high = self.code(self.take())
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.code(self.take())
            out |= set(range(low, high + 1))
        self.take()
        return ANY - out if inverse else out

    def cased(self, codes: set[int]) -> frozenset[int]:
        if self.fold:
            codes = codes | {ord(chr(c).swapcase()) for c in codes if c < 128 and chr(c).isalpha()}
        return frozenset(codes)


@dataclass
class Automaton:
    """classes: byte to column; table: row of a state times columns, flat; accepts: bit set of rules, by state."""

    classes: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    columns: int

    def find(self, texts: list[bytes], lane: int = 512) -> np.ndarray:
        """Which rules match somewhere in each text, as bit sets.

        The texts are laid end to end, each closed by a zero byte, and cut into
        stretches that run side by side from the first state. A stretch whose
        predecessor ends in another state runs again from there, until all
        agree: the result is that of one pass over the bytes.
        """
        flat = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        lanes = -(-len(flat) // lane)
        columns = np.zeros(lanes * lane, np.uint8)
        columns[:len(flat)] = self.classes[flat]
        steps = np.ascontiguousarray(columns.reshape(lanes, lane).T)
        begins, ends = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        rows, at, hits = np.arange(lanes), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        np.cumsum([len(t) + 1 for t in texts[:-1]], out=at[1:])
        first_accept = self.first_accept
        while len(rows):
            state = begins[rows]
            for k, column in enumerate(steps if len(rows) == lanes else steps[:, rows]):
                state = self.table[state + column]
                if state.max() >= first_accept:
                    found = np.flatnonzero(state >= first_accept)
                    text = np.searchsorted(at, rows[found] * lane + k, "right") - 1
                    np.bitwise_or.at(hits, text, self.accepts[state[found] // self.columns])
            ends[rows] = state
            expected = np.concatenate([[0], ends[:-1]]).astype(np.int32)
            rows = np.flatnonzero(expected != begins)
            begins = expected
        return hits

    @property
    def first_accept(self) -> int:
        """Accepting states come last."""
        return int((self.accepts == 0).sum()) * self.columns


def compile_rules(rules: list[tuple[str, bool]]) -> Automaton:
    """Combine rules (pattern, whether case is ignored) into one automaton that finds matches anywhere.

    No rule may match a zero byte: it separates texts.
    """
    moves, free, finals = [[]], [[]], {}
    for number, (pattern, fold) in enumerate(rules):
        one = _Pattern(pattern, fold, moves, free)
        start = one.state()
        free[0].append(start)
        finals[one.choice(start)] = 1 << number
    if any(0 in codes for edges in moves for codes, _ in edges):
        raise ValueError("a rule matches the zero byte, which separates texts")

    kinds = {codes for edges in moves for codes, _ in edges}
    signature = [tuple(byte in k for k in kinds) for byte in range(256)]
    names = {s: i for i, s in enumerate(dict.fromkeys(signature))}
    classes = np.array([names[s] for s in signature], np.uint8)
    sample = [signature.index(s) for s in names]

    def closure(states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in free[todo.pop()]:
                if s not in seen:
                    seen.add(s), todo.append(s)
        return frozenset(s for s in seen if moves[s] or s in finals)

    # Subset construction; every state also holds the starts of all rules, as a match may begin anywhere.
    starts = closure([0])
    index, order, table = {starts: 0}, [starts], []
    for subset in order:
        row = []
        for byte in sample:
            target = starts | closure([t for s in subset for codes, t in moves[s] if byte in codes])
            if target not in index:
                index[target] = len(order)
                order.append(target)
            row.append(index[target])
        table.append(row)
    table = np.array(table)
    accepts = np.array([sum({finals[s] for s in subset if s in finals}) for subset in order], np.int64)

    # Minimisation: split groups of states until all members move to the same groups.
    group, count = np.unique(accepts, return_inverse=True)[1], 0
    while group.max() + 1 != count:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    _, member = np.unique(group, return_index=True)
    place = np.lexsort([group[member] != group[0], accepts[member] != 0])  # first state, others, accepting ones
    rank = np.empty(len(place), np.int64)
    rank[place] = np.arange(len(place))
    member = member[place]
    return Automaton(classes, (rank[group[table[member]]] * len(sample)).astype(np.int32).ravel(),
                     accepts[member], len(sample))
