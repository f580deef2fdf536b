"""Vectorised scans over the UTF-8 bytes of an Arrow batch of texts.

A polynomial prefix hash over the whole chunk gives the hash of any byte range
in constant time, so words, word prefixes and shingles are hashed without a
Python loop over words. Null texts count as empty.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.Generator(np.random.PCG64(20250106)).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values (shift, xor, multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def worker_state(name: str) -> dict:
    """A dict that outlives a task where Python workers are reused.

    Functions travel to the workers together with their module's globals, so
    a cache kept in a global would be shipped with every task.
    """
    holder = sys.modules.setdefault("_lunette_worker_state", types.ModuleType("_lunette_worker_state"))
    return holder.__dict__.setdefault(name, {})


def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""
    known = worker_state("powers")
    if len(known.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            known[name] = np.multiply.accumulate(steps)
    return known["up"], known["down"]


def powers(n: int) -> np.ndarray:
    """At least the first ``n`` powers of the hash base."""
    return _both_powers(n)[0]


@dataclass
class Chunk:
    """Some consecutive texts of a batch: their bytes and, per text, where they start and end."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts in runs of about ``limit`` bytes; a longer text is a chunk of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1, first + 1)
        last = min(last, len(texts))
        yield Chunk(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """White-space separated words of a chunk, A-Z lower-cased, in order."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def range_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the lower-cased bytes of each range, whatever its place."""
        _, down = _both_powers(len(self.sums))
        value = (self.sums[end] - self.sums[start]) * down[start]
        return mixed(value + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    @property
    def hash(self) -> np.ndarray:
        return self.range_hash(self.start, self.end)


def words(chunk: Chunk) -> Words:
    """Word ranges of the chunk; ``bounds[i]:bounds[i + 1]`` are the words of text ``i``."""
    data, n = chunk.data, len(chunk.data)
    solid = ~SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[chunk.bounds] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | cut[1:n]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | cut[1:n]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, _ = _both_powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * up[:n], out=sums[1:])
    return Words(start, end, np.searchsorted(start, chunk.bounds), sums)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; fewer words make one shingle, none make none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = mixed(total + hashes[k:len(hashes) - size + 1 + k])
    return total


def text_shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts of a chunk, repeats included, and the bounds of each text's."""
    hashes, bounds = found.hash, found.bounds
    n = np.diff(bounds)
    whole = shingles(hashes, size) if len(hashes) >= size else hashes[:0]
    long = np.maximum(n - size + 1, 0)
    starts = np.concatenate([[0], np.cumsum(long)])
    values = whole[np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], long)]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        values = np.insert(values, starts[short], np.concatenate(
            [shingles(hashes[bounds[i]:bounds[i + 1]], size) for i in short]))
    return values, np.concatenate([[0], np.cumsum(np.where((n > 0) & (n < size), 1, long))])


def hash_text(text: str) -> int:
    """The hash that ``Words`` gives to a word (or word prefix) equal to ``text``."""
    chunk = next(text_chunks(pa.array([text])))
    found = words(chunk)
    return int(found.range_hash(np.array([0]), np.array([len(chunk.data)]))[0])
