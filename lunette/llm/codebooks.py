"""Compressed vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

Codebooks are fitted by k-means over metric trees. The parts of a chunk of
vectors are gathered into balls from the middle out: anchor points far from
each other claim the parts nearest to them, anchors merge pairwise up to one
root, and large ones are split further in the same way. Every ball keeps the
sum and count of its parts. An assignment walks down from the roots with a list
of candidate entries that each ball inherits and shortens; once one candidate is
left, the ball belongs to it as a whole and only its cached sum is read. Results
equal those of comparing every part with every entry.

The trees are grown once and stored, one row per chunk, so every round and the
final assignment read them instead of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunette.llm.storage import stored

CHUNK_ROWS = 16_384
LEAF_PARTS = 256


def finite(vector: str) -> Column:
    """True for vectors that hold numbers only: neither null nor with a null, NaN or infinite component."""
    limit = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce((F.abs(x) < limit) & ~F.isnan(x), F.lit(False))), F.lit(False))


def to_cells(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row per vector; all must have the same length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(vectors), -1)


def anchor_groups(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Positions of the points, grouped around up to ``count`` anchors.

    The point farthest from its anchor opens the next one. A point can only
    change over when it is more than half as far from its anchor as the two
    anchors are from each other, so only those distances are computed.
    """
    anchors = [points[0]]
    owner = np.zeros(len(points), dtype=np.int32)
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(anchors) < count:
        farthest = int(away.argmax())
        if away[farthest] == 0:
            break
        new = points[farthest]
        between = np.sqrt(((np.array(anchors) - new) ** 2).sum(1))
        unsure = np.flatnonzero(away > between[owner] / 2)
        distance = np.sqrt(((points[unsure] - new) ** 2).sum(1))
        nearer = distance < away[unsure]
        owner[unsure[nearer]], away[unsure[nearer]] = len(anchors), distance[nearer]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors))))


def merged(balls: list[tuple]) -> tuple:
    """Join the two balls that fit into the smallest common one, again and again, until one is left."""
    centres = np.array([ball[0] for ball in balls])
    radii, sizes = np.array([ball[1] for ball in balls]), np.array([float(ball[2]) for ball in balls])
    width = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
    np.fill_diagonal(width, np.inf)
    a = 0
    for _ in range(len(balls) - 1):
        a, b = divmod(int(width.argmin()), len(balls))
        centre = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        radius = max(float(np.sqrt(((centres[i] - centre) ** 2).sum()) + radii[i]) for i in (a, b))
        balls[a] = centre, radius, balls[a][2] + balls[b][2], [balls[a], balls[b]]
        centres[a], radii[a], sizes[a] = centre, radius, balls[a][2]
        width[b], width[:, b] = np.inf, np.inf
        row = np.where(np.isinf(width[a]), np.inf, np.sqrt(((centres - centre) ** 2).sum(1)) + radii + radius)
        width[a], width[:, a] = row, row
    return balls[a]


def grown(points: np.ndarray, members: np.ndarray) -> tuple:
    """The ball ``(centre, radius, size, inside)`` of the members; inside are two balls, or the members themselves."""
    own = points[members]
    centre = own.mean(0)
    radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
    if len(members) <= LEAF_PARTS or radius == 0:
        return centre, radius, len(members), members
    groups = anchor_groups(own, int(np.ceil(max(2, min(len(own) ** 0.5, 2 * len(own) / LEAF_PARTS)))))
    return merged([grown(points, members[group]) for group in groups])


@dataclass
class Forest:
    """The trees of all parts of one chunk of vectors, flattened.

    ``order[part]`` lists the rows so that every ball's lie side by side, from
    ``first`` to ``last``. The children of a ball are ``child`` and the node
    after it; a leaf has -1.
    """

    cells: np.ndarray
    order: np.ndarray
    part: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    centre: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, parts: int) -> Forest:
        """Grow a tree over each part of the vectors ``cells``, numbering the balls level by level."""
        rows, width = len(cells), cells.shape[1] // parts
        order, nodes, sums = np.empty((parts, rows), dtype=np.int32), [], []
        for part in range(parts):
            points = cells[:, part * width:(part + 1) * width]
            level = [(grown(points.astype(np.float64), np.arange(rows)), 0)]
            start = len(nodes)
            while level:
                below, following = [], len(nodes) + len(level)
                for (centre, radius, size, inside), first in level:
                    leaf = isinstance(inside, np.ndarray)
                    nodes.append((part, first, first + size, -1 if leaf else following + len(below), radius, centre))
                    if leaf:
                        order[part, first:first + size] = inside
                    else:
                        below += [(inside[0], first), (inside[1], first + inside[0][2])]
                level = below
            running = np.concatenate([np.zeros((1, width), dtype=np.int64), np.cumsum(points[order[part]], axis=0)])
            sums += [running[node[2]] - running[node[1]] for node in nodes[start:]]
        part, first, last, child, radius, centre = zip(*nodes, strict=True)
        return cls(cells, order, *(np.array(x, dtype=np.int32) for x in (part, first, last, child)), np.array(radius),
                   np.array(centre), np.array(sums))

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of every part, ties to the lower one, with the sums and counts of each entry's parts.

        ``books`` has the shape parts x entries x components. A candidate is
        struck off a ball's list when the best one is nearer to every point that
        the ball can hold; ties keep both.
        """
        parts, entries, width = books.shape
        exact = books.astype(np.float64)
        squares = (exact ** 2).sum(2)
        apart = np.sqrt(((exact[:, :, None] - exact[:, None]) ** 2).sum(3))
        # An entry equal to an earlier one never wins.
        distinct = ~np.triu(apart == 0, 1).any(1)
        codes = np.empty((len(self.cells), parts), dtype=np.uint8 if entries <= 256 else np.int32)
        sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        nodes = np.flatnonzero(self.first == 0)
        nodes = nodes[np.unique(self.part[nodes], return_index=True)[1]]
        listed = distinct[self.part[nodes]]
        while len(nodes):
            part = self.part[nodes]
            away = ((exact[part] - self.centre[nodes][:, None]) ** 2).sum(2)
            away[~listed] = np.inf
            best = away.argmin(1)
            lead = away - away[np.arange(len(nodes)), best][:, None]
            listed = listed & (lead <= 2 * self.radius[nodes][:, None] * apart[part, best] * (1 + 1e-9) + 1e-6)
            owned = listed.sum(1) == 1
            np.add.at(sums, (part[owned], best[owned]), self.sums[nodes[owned]])
            np.add.at(counts, (part[owned], best[owned]), (self.last - self.first)[nodes[owned]])
            for node, p, entry in zip(nodes[owned], part[owned], best[owned], strict=True):
                codes[self.order[p, self.first[node]:self.last[node]], p] = entry
            leaf = ~owned & (self.child[nodes] < 0)
            for node, p, candidates in zip(nodes[leaf], part[leaf], listed[leaf], strict=True):
                rows, near = self.order[p, self.first[node]:self.last[node]], np.flatnonzero(candidates)
                points = self.cells[rows, p * width:(p + 1) * width].astype(np.float64)
                # The squared distance less the square of the point, which is the same for all candidates.
                chosen = near[(squares[p, near] - 2 * points @ exact[p, near].T).argmin(1)]
                codes[rows, p] = chosen
                counts[p] += np.bincount(chosen, minlength=entries)
                for i in range(width):
                    sums[p, :, i] += np.bincount(chosen, points[:, i], entries).astype(np.int64)
            inner = ~owned & ~leaf
            nodes = np.stack([self.child[nodes[inner]], self.child[nodes[inner]] + 1], axis=1).ravel()
            listed = np.repeat(listed[inner], 2, axis=0)
        return codes, sums, counts


#: How each array of a forest is stored.
STORED = {"cells": "int", "order": "int", "part": "int", "first": "int", "last": "int", "child": "int",
          "radius": "double", "centre": "double", "sums": "bigint"}


def _one_row(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch of one row whose columns are lists holding the given arrays."""
    return pa.record_batch({name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                            for name, values in columns.items()})


def grow_forests(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """One row per chunk of vectors: the other columns as ``rows``, and the trees over the parts."""
    kept = vectors.select(F.struct(*[c for c in vectors.columns if c != vector]).alias("row"), F.col(vector).alias("vector"))
    arrow = {"int": pa.int32(), "double": pa.float64(), "bigint": pa.int64()}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            cells = to_cells(part.column("vector"), scale)
            forest = Forest.of(cells, parts)
            yield _one_row({"rows": part.column("row")} | {
                name: pa.array(getattr(forest, name).ravel(), arrow[kind]) for name, kind in STORED.items()})

    columns = ", ".join(f"{name} array<{kind}>" for name, kind in STORED.items())
    return kept.mapInArrow(grow, f"rows array<{kept.schema['row'].dataType.simpleString()}>, {columns}")


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of up to ``CHUNK_ROWS``."""
    waiting, size = [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(first, CHUNK_ROWS)
            if size + part.num_rows > CHUNK_ROWS:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
            waiting.append(part)
            size += part.num_rows
    if size:
        yield pa.concat_batches(waiting)


def stored_forests(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.Array, Forest]]:
    """Each stored row as the other columns of its vectors and their forest."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows = batch.column("rows").slice(i, 1).flatten()
            arrays = {name: batch.column(name).slice(i, 1).flatten().to_numpy() for name in STORED}
            shapes = {"cells": (len(rows), -1), "order": (parts, -1), "centre": (len(arrays["part"]), -1),
                      "sums": (len(arrays["part"]), -1)}
            yield rows, Forest(**{name: values.reshape(shapes.get(name, -1)) for name, values in arrays.items()})


@dataclass
class Codebooks:
    """``books`` has the shape parts x entries x components; ``forests`` holds the vectors that they were fitted on."""

    books: np.ndarray
    forests: DataFrame

    def encode(self) -> DataFrame:
        """The fitted vectors' other columns as struct ``row``, the entry of each part as ``codes`` and the squared ``error``."""
        books = self.books

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, forest in stored_forests(batches, len(books)):
                codes, _, _ = forest.assign(books)
                nearest = books[np.arange(len(books)), codes].reshape(forest.cells.shape)
                error = ((forest.cells - nearest) ** 2).sum(1)
                at = np.arange(len(rows) + 1, dtype=np.int32) * len(books)
                codes = pa.ListArray.from_arrays(at, pa.array(codes.ravel(), pa.int32()))
                yield pa.record_batch({"row": rows, "codes": codes, "error": pa.array(error, pa.int64())})

        row = self.forests.schema["rows"].dataType.elementType.simpleString()
        return self.forests.select("rows", *STORED).mapInArrow(encoded, f"row {row}, codes array<int>, error bigint")


def learn_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2,
                    scale: int = 256) -> Codebooks:
    """Fit one codebook per part on ``floor(scale * x)`` of the components ``x``.

    The vectors with the smallest keys give the first entries; fewer vectors
    than ``entries`` give fewer. An entry moves to the floor of its parts' mean
    and stays where it has none. Vectors that are null or hold null, NaN or
    infinite components are left out, as are those of another length than the
    vector with the smallest key; that length must be a multiple of ``parts``.
    Repeated rows count as often as they occur. Results are exact for components
    below 2**20 / ``scale`` in size. Only the codebooks ever reach the driver.
    """
    usable = vectors.where(finite(vector))
    first = usable.orderBy(key, vector).limit(entries).select(vector).toArrow().column(0).combine_chunks()
    length = len(first[0]) if len(first) else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    same = first.filter(pa.array([len(v) == length for v in first], pa.bool_()))
    books = to_cells(same, scale).reshape(len(same), parts, -1).transpose(1, 0, 2) if len(same) else \
        np.zeros((parts, 0, 1), dtype=np.int64)
    forests = stored(grow_forests(usable.where(F.size(vector) == length), vector, parts, scale), "forests")

    for _ in range(rounds if books.size else 0):
        def gathered(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            for _, forest in stored_forests(batches, parts):
                _, sums, counts = forest.assign(books)
                totals = np.concatenate([counts[:, :, None], sums], axis=2).ravel()
                yield pa.record_batch({"place": pa.array(np.arange(len(totals)), pa.int64()), "total": pa.array(totals)})

        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        summed = forests.select("rows", *STORED).mapInArrow(gathered, "place long, total long").groupBy("place").agg(
            F.sum("total").alias("total")).toPandas()
        totals.ravel()[summed["place"]] = summed["total"]
        counts = totals[:, :, :1]
        books = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books)
    return Codebooks(books, forests)
