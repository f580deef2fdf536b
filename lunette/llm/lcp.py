"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: neighbouring symbols
are compared bit by bit until their labels are small, and local minima of the
labels open phrases. A phrase is named by the hash of its symbols, and the
names are parsed again, level after level. Where a phrase ends depends only on
the few symbols around it, so equal substrings get the same phrases inside,
wherever they lie. A fingerprint keeps, for each of ``SLOTS`` hash ranges, the
smallest phrase name; the share of equal slots estimates the overlap of the
phrases of two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunette.llm.scan import BYTE_VALUES, Chunk, mixed, powers, text_chunks

LEVELS = 3
SLOTS = 64


def _toss(label: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which two labels differ, plus that bit; 128 where they are equal."""
    differs = label ^ left
    lowest = differs & (~differs + np.uint64(1))
    place = np.bitwise_count(lowest - np.uint64(1))
    return np.where(lowest > 0, 2 * place + ((label & lowest) > 0), 128).astype(np.uint8)


#: The toss for every pair of small labels, left neighbour first.
SMALL_TOSS = _toss(*np.meshgrid(np.arange(256, dtype=np.uint64), np.arange(256, dtype=np.uint64))).ravel()


def coin_labels(names: np.ndarray, starts: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Small labels that differ between neighbours wherever the names do.

    Each round tosses a symbol against its left neighbour: 64 bits become at
    most 129 values, then 17, then 11. The first symbol of a text is
    compared with zero.
    """
    label = names
    for _ in range(rounds):
        left = np.empty_like(label)
        left[1:] = label[:-1]
        left[starts] = 0
        if label.dtype == np.uint8:
            label = SMALL_TOSS[(left.astype(np.uint16) << 8) | label]
        else:
            label = _toss(label, left)
    return label


def parse(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: phrase names of each text and the new bounds. No phrase spans two texts."""
    if not len(names):
        return names.astype(np.uint64), bounds
    filled = np.diff(bounds) > 0
    starts, ends = bounds[:-1][filled], bounds[1:][filled]
    label = coin_labels(names, starts)
    cut = np.zeros(len(names), dtype=bool)
    cut[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] <= label[2:])
    cut[ends - 1] = False
    cut[starts] = True
    phrase = np.flatnonzero(cut)
    sizes = np.diff(np.append(phrase, len(names)))
    place = np.arange(len(names)) - np.repeat(phrase, sizes)
    values = BYTE_VALUES[names] if names.dtype == np.uint8 else names
    named = mixed(np.add.reduceat(values * powers(int(sizes.max()))[place], phrase))
    return named, np.searchsorted(phrase, bounds)


def fingerprints(chunk: Chunk) -> list[str]:
    """A fingerprint of ``8 * SLOTS`` hexadecimal digits for each text of the chunk."""
    names, bounds = chunk.data, chunk.bounds
    gathered, owners = [], []
    for level in range(LEVELS):
        names, bounds = parse(names, bounds)
        if level:
            gathered.append(names)
            owners.append(np.repeat(np.arange(chunk.rows), np.diff(bounds)))
    value, owner = np.concatenate(gathered), np.concatenate(owners)
    smallest = np.full(chunk.rows * SLOTS, 1 << 32, dtype=np.uint64)
    slot = owner * SLOTS + (value % np.uint64(SLOTS)).astype(np.int64)
    np.minimum.at(smallest, slot, value >> np.uint64(32))
    # An empty slot takes the next filled one's value, turned by the distance, so short texts compare too.
    table = smallest.reshape(chunk.rows, SLOTS)
    empty = table == 1 << 32
    if empty.any():
        ahead = np.where(np.concatenate([empty, empty], axis=1), 2 * SLOTS, np.arange(2 * SLOTS))
        nearest = np.minimum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1][:, :SLOTS]
        far = nearest - np.arange(SLOTS)
        taken = np.take_along_axis(table, nearest % SLOTS, axis=1)
        turned = mixed(taken + far.astype(np.uint64)) & np.uint64(0xFFFFFFFF)
        table = np.where(empty, np.where(nearest < 2 * SLOTS, turned, 0), table)
    raw = table.astype(">u4").tobytes().hex()
    return [raw[i * 8 * SLOTS:(i + 1) * 8 * SLOTS] for i in range(chunk.rows)]


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Fingerprints of an Arrow array of texts; null counts as empty, whose fingerprint is all zeros."""
    return pa.array([f for chunk in text_chunks(texts) for f in fingerprints(chunk)], pa.string())


def add_fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` to every row."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            yield pa.record_batch({**columns, out: fingerprint_texts(batch.column(text))})

    kept = df.drop(out)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(add, f"{columns}, {out} string")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints, from 0 to 1."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(SLOTS - 1)), F.lit(0), lambda n, i: n + (
        F.substring(a, i * 8 + 1, F.lit(8)) == F.substring(b, i * 8 + 1, F.lit(8))).cast("int"))
    return same / F.lit(float(SLOTS))
