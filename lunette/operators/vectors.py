"""Vector search over embedding tables: exact cosine top-k, class-vote search, and helpers.

Exact search costs queries x gallery x dimensions. Both sides are cut into
blocks of bounded size; every (query block, gallery block) pair of the same
model meets in one group of a ``cogroup``, where NumPy computes the block's
scores tile by tile and keeps only each query's local best rows. A final
ranking per query merges the block winners. No row-level pair is ever emitted,
and no block grows with the data. Blocks are as large as the cores allow, since
each row is copied once for every block of the other side.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.operators.joins import grid
from lunette.operators.partitions import clustered
from lunette.sources.tables import stored

#: Most rows of either side that meet in one block.
BLOCK_ROWS = 98_304
#: Fewest pairs that are worth a block of their own.
BLOCK_PAIRS = 1 << 21
#: Rows of the gallery and of the queries that are scored at once, which fit a core's cache.
TILE = (1024, 512)
#: Queries of a block whose vectors are held as a matrix at once.
QUERY_ROWS = 16_384
#: Most rows of either side in one block of the class vote.
VOTE_ROWS = 32_768
#: Weights held at once by the class vote, and gallery rows weighed at once, which fit a core's cache.
VOTE_CELLS = 1 << 23
VOTE_TILE = 1024
#: Distance at which the weight of a pair steps from the square to the cube.
VOTE_STEP = math.log(2) / 1.5
#: Pairs whose exact scores are computed at once.
EXACT_PAIRS = 1 << 12


def l2_normalize(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Adds ``norm`` (Euclidean length, double) and ``unit`` (the vector over max(norm, 1e-12))."""
    norm = F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    with_norm = df.withColumn("norm", norm)
    return with_norm.withColumn("unit", F.transform(F.col(col), lambda x: x.cast("double") / F.greatest(
        F.col("norm"), F.lit(1e-12))))


def block_counts(queries: DataFrame, gallery: DataFrame, block_rows: int, few_gallery_blocks: bool = False) -> tuple[int, int]:
    """Blocks of the queries and of the gallery: enough pairs of blocks for all cores, with the fewest copied rows.

    ``few_gallery_blocks`` cuts the gallery only as far as ``block_rows`` demands.
    """
    n_queries, n_gallery = max(1, queries.count()), max(1, gallery.count())
    least = math.ceil(n_queries / block_rows), math.ceil(n_gallery / block_rows)
    wanted = min(4 * queries.sparkSession.sparkContext.defaultParallelism, math.ceil(n_queries * n_gallery / BLOCK_PAIRS))
    cut = (math.ceil(wanted / least[1]), 1) if few_gallery_blocks else grid(n_queries, n_gallery, wanted)
    return max(least[0], cut[0]), max(least[1], cut[1])


def _copied(df: DataFrame, own: str, block, other: str, n_other: int) -> DataFrame:
    """Each row gets its own block and is repeated once per block of the other side.

    Columns are re-aliased so that both sides of a cogroup have their own
    attribute ids even when they are read from the same table.
    """
    df = df.select(*[F.col(c).alias(c) for c in df.columns])
    return df.withColumn(own, block.cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))


def meet(queries: DataFrame, gallery: DataFrame, on: str, run, schema: str, blocks: int) -> DataFrame:
    """``run`` on the Arrow tables of every pair of blocks ``_qb``, ``_gb`` with equal ``on``."""
    keys = [on, "_qb", "_gb"]
    # Several partitions for each pair of blocks, so that few tasks get two of them.
    q, g = (clustered(df, *keys, least=4 * blocks).groupBy(*keys) for df in (queries, gallery))
    return q.cogroup(g).applyInArrow(run, schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as the rows of one matrix."""
    column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) and (np.diff(column.offsets.to_numpy()) * len(column) != len(rows)).any():
        raise ValueError("vectors differ in length")
    return rows.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)


def _directions(m: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The chosen rows as unit vectors in single precision; those with missing or infinite values count as all zeros."""
    out = np.empty((len(rows), m.shape[1]), dtype=np.float32)
    for i in range(0, len(rows), TILE[0]):
        units = _unit_rows(m[rows[i:i + TILE[0]]].astype(np.float64))
        out[i:i + TILE[0]] = np.where(np.isfinite(units).all(axis=1, keepdims=True), units, 0)
    return out


def first_copies(m: np.ndarray, k: int, within: np.ndarray | None = None, order: np.ndarray | None = None) -> np.ndarray:
    """Which rows are among the first ``k`` of all equal rows (with equal ``within``): later copies never rank among k.

    Rows are taken, and the answer is given, in the ``order`` of the given row numbers.
    """
    order = np.arange(len(m)) if order is None else order
    rows = pd.DataFrame({"row": np.fromiter((hash(m[i].tobytes()) for i in order), np.int64, len(m)), "within": 0 if within is None else within})
    first = np.ones(len(m), dtype=bool)
    # Rows with equal hashes are compared in full, where there are more than k of them.
    often = np.flatnonzero(rows.groupby(["row", "within"], sort=False)["row"].transform("size") > k)
    if len(often):
        copies = pd.DataFrame({"row": [m[i].tobytes() for i in order[often]], "within": rows["within"].to_numpy()[often]})
        first[often] = copies.groupby(["row", "within"], sort=False).cumcount() < k
    return first


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < n]


def _pairwise(score, q: np.ndarray, g: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """``score`` of chosen pairs of rows in double precision, a bounded number of pairs at a time."""
    parts = [score(q[rows[i:i + EXACT_PAIRS]].astype(np.float64), g[cols[i:i + EXACT_PAIRS]].astype(np.float64))
             for i in range(0, len(rows), EXACT_PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return np.divide(np.einsum("ij,ij->i", a, b), lengths, out=np.zeros(len(a)), where=lengths != 0)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a - b, axis=1)


def _candidates(near_q: np.ndarray, near_g: np.ndarray, k: int, slack: float, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and gallery rows of all pairs whose score is less than ``slack`` below the query's k-th highest.

    Scores are read once, for the best of each run of gallery rows. The k-th highest of
    these is reached by k rows, so only runs that come near it are looked into.
    """
    part, top = near_q.T, np.full((k, len(near_q)), -np.inf, dtype=np.float32)
    top[:, skipped] = np.inf
    run = max(1, min(32, min(TILE[0], len(near_g)) // (4 * k)))
    found = []
    for j in range(0, len(near_g), TILE[0]):
        scores = near_g[j:j + TILE[0]] @ part
        whole = len(scores) // run * run
        best = scores[:whole].reshape(-1, run, len(near_q)).max(axis=1)
        if whole < len(scores):
            best = np.concatenate([best, scores[whole:].max(axis=0, keepdims=True)])
        top = np.partition(np.concatenate([top, best]), len(best), axis=0)[len(best):]
        first, row = np.nonzero(best >= top[0] - slack)
        row, col = np.repeat(row, run), (first[:, None] * run + np.arange(run)).reshape(-1)
        inside = col < len(scores)
        row, col = row[inside], col[inside]
        score = scores[col, row]
        near = score >= top[0, row] - slack
        found.append((row[near], j + col[near], score[near]))
    row, col, score = (np.concatenate(part) for part in zip(*found, strict=True))
    near = score >= top[0, row] - slack
    return row[near], col[near]


def top_cosines(q: np.ndarray, g: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, gallery rows and cosines of each query's ``k`` most similar gallery rows, ties by smaller id.

    Single precision finds the rows that may be among them; their cosines are then computed in double.
    """
    order = np.argsort(ids, kind="stable")
    kept = order[first_copies(g, k, order=order)]
    near_g = _directions(g, kept)
    # A query of zeros is as similar to one row as to any other, so the first rows by id are its answer.
    blank = ~q.any(axis=1)
    first = kept[np.isfinite(g[kept[:64 * k]]).all(axis=1).nonzero()[0][:k]] if blank.any() else kept[:0]
    blank &= len(first) == min(k, len(kept))
    # Both the score and the bar may be off by the rounding of a sum over all dimensions.
    slack = np.float32(2 * (q.shape[1] + 4) * np.finfo(np.float32).eps)
    found = []
    for i in range(0, len(q), TILE[1]):
        asked = np.arange(i, min(i + TILE[1], len(q)))
        zeros = np.flatnonzero(blank[asked])
        row, col = _candidates(_directions(q, asked), near_g, k, slack, zeros)
        rows = i + np.concatenate([np.repeat(zeros, len(first)), row])
        cols = np.concatenate([np.tile(first, len(zeros)), kept[col]])
        exact = _pairwise(_cosine, q, g, rows, cols)
        best = leading(rows, exact, ids[cols], k)
        found.append((rows[best], cols[best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


TOPK_SCHEMA = "query_id long, ref_id long, label string, score double"
_TOPK_ARROW = pa.schema([("query_id", pa.int64()), ("ref_id", pa.int64()), ("label", pa.string()), ("score", pa.float64())])


def top_k_table(queries: pa.Table, gallery: pa.Table, rows: np.ndarray, cols: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table([queries["query_id"].take(pa.array(rows)), gallery["ref_id"].take(pa.array(cols)),
                     gallery["label"].take(pa.array(cols)), pa.array(scores)], schema=_TOPK_ARROW)


def _cosine_block(k: int):
    def run(queries: pa.Table, gallery: pa.Table) -> pa.Table:
        if not queries.num_rows or not gallery.num_rows:
            return _TOPK_ARROW.empty_table()
        g, ids = matrix(gallery["embedding"]), gallery["ref_id"].to_numpy()
        parts = [queries.slice(i, QUERY_ROWS) for i in range(0, queries.num_rows, QUERY_ROWS)]
        return pa.concat_tables([top_k_table(part, gallery, *top_cosines(matrix(part["embedding"]), g, ids, k)) for part in parts])
    return run


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's local best rows, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("ref_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "ref_id", "label", "score")


def cosine_top_k(queries: DataFrame, gallery: DataFrame, k: int = 5, on: str = "model",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, ref_id, label, score)``: the k most cosine-similar gallery rows per query.

    ``queries`` has ``query_id, <on>, embedding``; ``gallery`` has ``ref_id,
    label, <on>, embedding``. Only rows with equal ``on`` values are compared.
    Cosine is computed in double and is 0 when either vector is all zeros;
    ties go to the smaller ref_id.
    """
    qb, gb = block_counts(queries, gallery, block_rows)
    q = _copied(queries.select("query_id", on, "embedding"), "_qb", F.pmod(F.xxhash64("query_id"), F.lit(qb)), "_gb", gb)
    g = _copied(gallery.select("ref_id", "label", on, "embedding"), "_gb", F.pmod(F.xxhash64("ref_id"), F.lit(gb)), "_qb", qb)
    return ranked(meet(q, g, on, _cosine_block(k), TOPK_SCHEMA, qb * gb), k)


VOTE_SCHEMA = "query_id long, label string, least double, most double, ref_id long, weight double"
_VOTE_ARROW = pa.schema([("query_id", pa.int64()), ("label", pa.string()), ("least", pa.float64()), ("most", pa.float64()),
                         ("ref_id", pa.int64()), ("weight", pa.float64())])


def euclidean_distances(q: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Pairwise distances from inner products; those of close rows, which would lose digits, from the differences."""
    lengths = (q * q).sum(axis=1)[:, None] + (g * g).sum(axis=1)
    squares = q @ g.T
    squares *= -2
    squares += lengths
    lengths *= 1e-5
    close = np.flatnonzero(squares <= lengths)
    np.sqrt(np.maximum(squares, 0, out=squares), out=squares)
    squares.reshape(-1)[close] = _pairwise(_distance, q, g, *np.divmod(close, len(g)))
    return squares


def vote_weights(distance: np.ndarray) -> np.ndarray:
    """Pair weight from Euclidean distance: s = exp(-1.5 d); s squared above 0.5, else cubed."""
    s = np.exp(-1.5 * distance)
    return s * s * np.where(s > 0.5, 1.0, s)


class RoughWeights:
    """Pair weights in single precision, each off by a factor of at most ``1 + error``."""

    def __init__(self, q: np.ndarray, g: np.ndarray):
        self.q, self.g = q.astype(np.float32), g.astype(np.float32)
        self.q_squares, self.g_squares = (np.einsum("ij,ij->i", m, m) for m in (self.q, self.g))
        longest = float(self.q_squares.max()) + float(self.g_squares.max())
        # What rounding can change in a squared distance; pairs that it would change much are computed again.
        self.slack = (q.shape[1] + 8) * float(np.finfo(np.float32).eps) / 2 * longest
        self.near = longest / 50 + self.slack
        self.error = math.expm1(min(4.5 * self.slack / math.sqrt(4 * longest / 50), 100)) + 1e-5 if longest else 1e-5
        self.usable = self.error < 0.1  # false for missing values too

    def of(self, i: int, n: int) -> np.ndarray:
        """The weights of ``n`` queries from number ``i`` with all gallery rows."""
        q, lengths = self.q[i:i + n], self.q_squares[i:i + n, None]
        out = np.empty((len(q), len(self.g)), dtype=np.float32)
        for j in range(0, len(self.g), VOTE_TILE):
            g = self.g[j:j + VOTE_TILE]
            w = q @ g.T
            w *= -2
            w += lengths
            w += self.g_squares[j:j + VOTE_TILE]
            again = np.flatnonzero((w <= self.near) | (np.abs(w - np.float32(VOTE_STEP ** 2)) <= self.slack))
            np.sqrt(np.maximum(w, 0, out=w), out=w)
            w *= np.where(w > np.float32(VOTE_STEP), np.float32(-4.5), np.float32(-3))
            np.exp(w, out=w)
            w.reshape(-1)[again] = vote_weights(_pairwise(_distance, q, g, *np.divmod(again, len(g))))
            out[:, j:j + VOTE_TILE] = w
        return out


class ExactWeights:
    """Pair weights in double precision."""

    error = 0.0

    def __init__(self, q: np.ndarray, g: np.ndarray):
        self.q, self.g = q.astype(np.float64), g.astype(np.float64)

    def of(self, i: int, n: int) -> np.ndarray:
        tiles = [vote_weights(euclidean_distances(self.q[i:i + n], self.g[j:j + VOTE_TILE])) for j in range(0, len(self.g), VOTE_TILE)]
        return np.concatenate(tiles, axis=1)


def _kth_per_row(weights: np.ndarray, k: int) -> np.ndarray:
    """For each row a value that its k-th highest weight reaches, 0 if it has fewer than k."""
    run = max(1, min(32, weights.shape[1] // (4 * k)))
    runs = weights.shape[1] // run
    if runs < k:
        return np.zeros(len(weights), dtype=weights.dtype)
    best = weights[:, :runs * run].reshape(len(weights), runs, run).max(axis=2)
    return np.maximum(np.partition(best, runs - k, axis=1)[:, runs - k], 0)


def _vote_block(top_classes: int, rows_per_class: int, exact: bool):
    def run(queries: pa.Table, gallery: pa.Table) -> pa.Table:
        if not queries.num_rows or not gallery.num_rows:
            return _VOTE_ARROW.empty_table()
        rows = gallery.select(["label", "ref_id", "_divided"]).to_pandas().sort_values(["label", "ref_id"], kind="stable")
        labels, ids = rows["label"].to_numpy(), rows["ref_id"].to_numpy()
        g = matrix(gallery["embedding"])[rows.index]
        q = matrix(queries["embedding"])
        starts = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
        ends = np.r_[starts[1:], len(labels)]
        later_copies = np.flatnonzero(~first_copies(g, rows_per_class, np.repeat(np.arange(len(starts)), ends - starts)))
        divided = rows["_divided"].to_numpy()[starts]
        whole = np.flatnonzero(~divided)
        weights = None if exact else RoughWeights(q, g)
        if exact or not weights.usable:
            weights = ExactWeights(q, g)
        out = []
        step = max(1, VOTE_CELLS // len(g))
        for i in range(0, len(q), step):
            w = weights.of(i, step)
            sums = np.add.reduceat(w, starts, axis=1).astype(np.float64)
            # Underflow hides weights below the smallest single precision number.
            least, most = sums * (1 - weights.error), sums * (1 + weights.error) + (ends - starts) * (1e-37 if weights.error else 0)
            # A class that lies here whole and is not among the best here is not among the best anywhere.
            wanted = np.ones(sums.shape, dtype=bool)
            if len(whole) > top_classes:
                bar = np.partition(least[:, whole], len(whole) - top_classes, axis=1)[:, len(whole) - top_classes]
                wanted[:, whole] = ~(most[:, whole] < bar[:, None])
            w[:, later_copies] = -1
            row, col, of = [], [], []
            for c in np.flatnonzero(wanted.any(axis=0)):
                asked = np.flatnonzero(wanted[:, c])
                block = w[asked, starts[c]:ends[c]]
                bar = _kth_per_row(block, rows_per_class)
                # Weights that differ by rounding only are compared again below.
                r, x = np.nonzero(block >= (bar * (1 - 2 * weights.error - 1e-9))[:, None])
                row.append(asked[r])
                col.append(starts[c] + x)
                of.append(np.full(len(r), c))
            row, col, of = (np.concatenate(part) for part in (row, col, of))
            weight = vote_weights(_pairwise(_distance, q, g, i + row, col))
            group = row * len(starts) + of
            kept = leading(group, weight, ids[col], rows_per_class)
            once = np.diff(group[kept], prepend=-1) != 0
            scores = [np.where(once, bound[row[kept], of[kept]], np.nan) for bound in (least, most)]
            out.append((i + row[kept], col[kept], *scores, weight[kept]))
        row, col, least, most, weight = (np.concatenate(part) for part in zip(*out, strict=True))
        return pa.table([queries["query_id"].take(pa.array(row)), pa.array(labels[col], pa.string()), pa.array(least, from_pandas=True),
                         pa.array(most, from_pandas=True), pa.array(ids[col]), pa.array(weight)], schema=_VOTE_ARROW)
    return run


def _by_class(gallery: DataFrame, on: str, n_blocks: int, block_rows: int) -> DataFrame:
    """Adds the block ``_gb`` of each row: classes stay whole, but for large ones, which are ``_divided`` into pieces."""
    piece = max(1, block_rows // 8)
    large = gallery.groupBy(on, "label").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > piece)
    pieces = F.ceil(F.coalesce("_n", F.lit(1)) / piece)
    placed = F.pmod(F.xxhash64("label", F.pmod(F.xxhash64("ref_id"), pieces)), F.lit(n_blocks)).cast("int")
    return gallery.join(large, [on, "label"], "left").withColumns({
        "_gb": placed, "_divided": F.col("_n").isNotNull()}).drop("_n")


def _vote(queries: DataFrame, gallery: DataFrame, top_classes: int, rows_per_class: int, top_n: int, on: str,
          block_rows: int, exact: bool) -> DataFrame:
    """The answers of ``vote_search``, and whether rounding leaves the best classes of the query ``sure``."""
    # The exact search has few queries, so it is rather the gallery that is cut.
    qb, gb = block_counts(queries, gallery, block_rows, few_gallery_blocks=not exact)
    q = _copied(queries.select("query_id", on, "embedding"), "_qb", F.pmod(F.xxhash64("query_id"), F.lit(qb)), "_gb", gb)
    g = _by_class(gallery.select("ref_id", "label", on, "embedding"), on, gb, block_rows)
    local = meet(q, _copied(g, "_gb", F.col("_gb"), "_qb", qb), on, _vote_block(top_classes, rows_per_class, exact), VOTE_SCHEMA, qb * gb)
    # One shuffle by query serves all windows, so the blocks are compared once.
    query, of_class = Window.partitionBy("query_id"), Window.partitionBy("query_id", "label")
    scored = local.repartition("query_id").withColumns({c: F.sum(c).over(of_class) for c in ("least", "most")})
    placed = scored.withColumns({
        "_cr": F.dense_rank().over(query.orderBy(F.desc("least"), F.asc("label"))),
        "_rr": F.row_number().over(of_class.orderBy(F.desc("weight"), F.asc("ref_id")))})
    best = F.col("_cr") <= top_classes
    sure = F.coalesce(F.min(F.when(best, F.col("least"))).over(query) > F.max(F.when(~best, F.col("most"))).over(query), F.lit(True))
    rows = placed.withColumn("sure", sure).where(best & (F.col("_rr") <= rows_per_class))
    return rows.withColumn("rank", F.row_number().over(query.orderBy(F.desc("weight"), F.asc("ref_id")))).where(
        F.col("rank") <= top_n).select("query_id", "rank", "ref_id", "label", F.col("weight").alias("score"), "sure")


def vote_search(queries: DataFrame, gallery: DataFrame, top_classes: int = 5, rows_per_class: int = 3,
                top_n: int = 5, on: str = "model", block_rows: int = VOTE_ROWS) -> DataFrame:
    """``(query_id, rank, ref_id, label, score)`` by class vote over the whole gallery.

    Class score: the sum of pair weights over every gallery row of the class.
    The ``top_classes`` best classes (ties by label) keep their
    ``rows_per_class`` best rows (ties by ref_id); the ``top_n`` best of those
    are returned, scored by their weight. A block of the gallery holds whole
    classes, so it passes on only its best ones for each query.

    Classes are first scored in single precision with a bound on the error.
    Queries whose best classes it leaves open are searched again in double.
    """
    sizes = top_classes, rows_per_class, top_n, on, block_rows
    found = stored(_vote(queries, gallery, *sizes, exact=False), "votes")
    unsure = found.where(~F.col("sure")).select("query_id").distinct()
    if not unsure.isEmpty():
        again = _vote(queries.join(unsure, "query_id", "left_semi"), gallery, *sizes, exact=True)
        found = found.where("sure").unionByName(again)
    return found.drop("sure")


def pool_votes(hits: DataFrame, group_col: str = "group_id") -> DataFrame:
    """``(group, label, score_sum, confidence, is_best)`` pooling variant hits per query group."""
    sums = hits.groupBy(group_col, "label").agg(F.sum("score").alias("score_sum"))
    total = F.sum("score_sum").over(Window.partitionBy(group_col))
    best = F.row_number().over(Window.partitionBy(group_col).orderBy(F.desc("score_sum"), F.asc("label")))
    return sums.select(group_col, "label", "score_sum",
                       F.try_divide(F.col("score_sum"), F.when(total != 0, total)).alias("confidence"),
                       (best == 1).alias("is_best"))


def top_evidence(hits: DataFrame, n: int = 3, group_col: str = "group_id") -> DataFrame:
    """``(group, rank, ref_id, label, score)``: the n best distinct gallery rows over a group's variants."""
    best = hits.groupBy(group_col, "ref_id", "label").agg(F.max("score").alias("score"))
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc("score"), F.asc("ref_id"))))
    return ranked.where(F.col("rank") <= n).select(group_col, "rank", "ref_id", "label", "score")
