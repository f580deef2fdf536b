"""Counting and looking up 64-bit keys with NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lunette.llm.scan import mixed


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts (1 each by default)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    if not len(keys):
        return keys, np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Adds up key counts over a task; hands them out whenever ``limit`` distinct keys have gathered."""

    def __init__(self, limit: int = 4_000_000):
        self.limit, self.parts, self.waiting = limit, [], 0

    def add(self, keys: np.ndarray) -> None:
        part = counted(keys)
        self.parts.append(part)
        self.waiting += len(part[0])

    def take(self, last: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.parts and (last or self.waiting > self.limit):
            merged = counted(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))
            if last or len(merged[0]) > self.limit // 2:
                self.parts, self.waiting = [], 0
                yield merged
            else:
                self.parts, self.waiting = [merged], len(merged[0])


class Lookup:
    """Open-addressing table from distinct 64-bit keys to their positions in the input."""

    def __init__(self, keys: np.ndarray):
        self.size = 1 << max(4, int(2 * len(keys)).bit_length())
        self.keys = np.zeros(self.size, dtype=np.uint64)
        self.at = np.full(self.size, -1, dtype=np.int32)
        self.held = 0
        self._place(keys)

    def _place(self, keys: np.ndarray) -> None:
        todo = np.arange(len(keys))
        slot = self._slot(keys)
        while len(todo):
            free = self.at[slot] < 0
            _, winner = np.unique(slot[free], return_index=True)
            won = np.flatnonzero(free)[winner]
            self.keys[slot[won]], self.at[slot[won]] = keys[todo[won]], todo[won] + self.held
            lost = np.ones(len(todo), dtype=bool)
            lost[won] = False
            todo, slot = todo[lost], (slot[lost] + 1) & (self.size - 1)
        self.held += len(keys)

    def add(self, keys: np.ndarray) -> None:
        """Append new distinct keys; their positions follow those already held."""
        if 2 * (self.held + len(keys)) > self.size:
            self.__init__(np.concatenate([self.in_order(), keys]))
        else:
            self._place(keys)

    def in_order(self) -> np.ndarray:
        """The keys by position."""
        used = self.at >= 0
        keys = np.empty(self.held, dtype=np.uint64)
        keys[self.at[used]] = self.keys[used]
        return keys

    def __reduce__(self) -> tuple:
        """Only the keys travel; the receiver builds the table again."""
        return Lookup, (self.in_order(),)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys) & np.uint64(self.size - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        slot = self._slot(keys)
        found = self.at[slot]
        wrong = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & (self.size - 1)
            found[wrong] = self.at[slot[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.keys[slot[wrong]] != keys[wrong])]
        return found
