"""Hard negatives: rows of another label that score high against an anchor, but lower than its positives.

Scores are inner products of integer vectors. A block of rows is scanned
dimension by dimension, in the order of the anchor's largest components. The
smallest and largest value of each dimension in the block bound what the
remaining dimensions can still add, so rows that cannot reach a wanted range of
scores, or the best of one, drop out before they are read in full.

Anchors and rows are cut into blocks of bounded size, and every block of anchors
meets every block of rows in one group that returns only the best few rows of each
range. No pair of rows is ever written out otherwise.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunette.llm.storage import stored
from lunette.operators.partitions import clustered

BLOCK_ROWS = 32_768
SMALLEST_BLOCK = 2_048


def best_in_ranges(columns: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, ranges: np.ndarray,
                   k: int, partial: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and scores of the rows that may be among the ``k`` best of each range of scores, ends included.

    ``columns`` holds one row per dimension, ``low`` and ``high`` its extremes.
    ``partial`` starts at 0, or at minus infinity for rows that take no part. A
    range returns all rows that tie with its last place.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    rising = anchor > 0
    ends = np.zeros((2, len(order) + 1))
    for side, value in enumerate((np.where(rising, low, high), np.where(rising, high, low))):
        ends[side, :-1] = np.cumsum((anchor * value)[order][::-1])[::-1]
    least, most = ends
    at, done = None, 0
    while done < len(order):
        # Read on until the uncertainty has halved.
        stop = max(done + 1, int(np.searchsorted(least - most, (least - most)[done] / 2)))
        stop = stop if stop < len(order) - 1 else len(order)
        dims = order[done:stop]
        read = columns[dims] if at is None else columns[dims[:, None], at]
        partial = partial + anchor[dims] @ read
        done = stop
        floor, ceiling = np.inf, -np.inf
        for lowest, highest in ranges:
            needed = lowest - most[done]
            if lowest - least[done] <= highest - most[done]:
                sure = partial[(partial >= lowest - least[done]) & (partial <= highest - most[done])]
                if len(sure) > k:
                    needed = max(needed, np.partition(sure, -k)[-k] + least[done] - most[done])
            floor, ceiling = min(floor, needed), max(ceiling, highest - least[done])
        left = np.flatnonzero((partial >= floor) & (partial <= ceiling))
        if len(left) < len(partial):
            at, partial = left if at is None else at[left], partial[left]
        if not len(partial):
            break
    found = []
    for lowest, highest in ranges:
        inside = np.flatnonzero((partial >= lowest) & (partial <= highest))
        if len(inside) > k:
            inside = inside[partial[inside] >= np.partition(partial[inside], -k)[-k]]
        found.append((inside if at is None else at[inside], partial[inside]))
    return found


FOUND = pa.schema([("anchor_id", pa.int64()), ("range", pa.int32()), ("other_id", pa.int64()), ("score", pa.int64())])
FOUND_COLUMNS = "anchor_id long, range int, other_id long, score long"


def _cells(table: pa.Table) -> np.ndarray:
    return table.column("cells").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def _block_search(k: int, same_label: bool):
    """Best rows of one block for each range of each anchor, among rows of the anchor's label or of all others."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return FOUND.empty_table()
        rows = rows.sort_by([("label", "ascending"), ("id", "ascending")])
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_pylist()
        starts = [i for i in range(len(labels)) if not i or labels[i] != labels[i - 1]]
        span = {labels[a]: (a, b) for a, b in zip(starts, [*starts[1:], len(labels)], strict=True)}
        columns = np.ascontiguousarray(_cells(rows).T)
        out = {name: [] for name in FOUND.names}
        names = zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), _cells(anchors),
                    anchors.column("ranges").to_pylist(), strict=True)
        extremes = {}
        for anchor_id, label, anchor, ranges in names:
            a, b = span.get(label, (0, 0))
            start = np.zeros(len(ids))
            if same_label:
                if a == b:
                    continue
                start[np.flatnonzero(ids[a:b] == anchor_id) + a] = -np.inf
            else:
                start[a:b] = -np.inf
                a, b = 0, len(ids)
            if (a, b) not in extremes:
                extremes[a, b] = columns[:, a:b].min(1), columns[:, a:b].max(1)
            bounds = np.array([(r["low"], r["high"]) for r in ranges], dtype=np.float64)
            found = best_in_ranges(columns[:, a:b], *extremes[a, b], anchor, bounds, k, start[a:b])
            for number, (at, scores) in enumerate(found):
                best = np.lexsort((ids[a + at], -scores))[:k]
                out["anchor_id"].append(np.full(len(best), anchor_id))
                out["range"].append(np.full(len(best), number))
                out["other_id"].append(ids[a + at[best]])
                out["score"].append(scores[best])
        return pa.table({name: np.concatenate(values) if values else [] for name, values in out.items()}).cast(FOUND)
    return search


def best_partners(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, anchor_count: int,
                  row_count: int) -> DataFrame:
    """The ``k`` best rows for every range of every anchor, with their ``rank``; ties go to the smaller id."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = min(BLOCK_ROWS, max(SMALLEST_BLOCK, math.ceil(row_count / cores)))
    own, other = max(1, math.ceil(anchor_count / BLOCK_ROWS)), max(1, math.ceil(row_count / size))

    def dealt(df: DataFrame, mine: str, theirs: str, n: int, m: int) -> DataFrame:
        df = df.select(*[F.col(c).alias(c) for c in df.columns], F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(mine))
        return clustered(df.withColumn(theirs, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))), "_tile", "_block").groupBy(
            "_tile", "_block")

    found = dealt(anchors, "_tile", "_block", own, other).cogroup(dealt(rows, "_block", "_tile", other, own)).applyInArrow(
        _block_search(k, same_label), FOUND_COLUMNS)
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(score: Column, percent: int, up: bool) -> Column:
    """``percent`` of an integer score, rounded down, or up, without leaving the integers."""
    scaled = score * (-percent if up else percent)
    floor = ((scaled - F.pmod(scaled, F.lit(100))) / 100).cast("long")
    return -floor if up else floor


def mine_hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Up to ``negatives`` rows of another label for each of an anchor's ``positives`` best rows of its own label.

    ``rows`` has ``id long, label, cells array<int>`` and ``is_anchor boolean``;
    all vectors have the same length, none is null, and scores stay below 2**53.
    A negative scores from ``low`` to ``high`` per cent of the positive's score;
    the highest come first, ties by smaller id. Rows with a null label take no
    part; of rows with the same id, the smallest by label and vector does. An
    anchor without positives, or a positive without rows in its range, gives no row.
    """
    once = rows.where("label is not null").groupBy("id").agg(F.min(F.struct("label", "cells", "is_anchor")).alias("_row"))
    rows = stored(once.select("id", "_row.*"), "scored_rows")
    anchors = rows.where("is_anchor").drop("is_anchor")
    row_count, anchor_count = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    everything = F.array(F.struct(F.lit(-1e300).alias("low"), F.lit(1e300).alias("high")))
    gallery = rows.drop("is_anchor")
    best = stored(best_partners(anchors.withColumn("ranges", everything), gallery, positives, True, anchor_count,
                                row_count), "positives")
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        "rank", _percent(F.col("score"), low, True).cast("double").alias("low"),
        _percent(F.col("score"), high, False).cast("double").alias("high")))).alias("ranges"))
    found = best_partners(anchors.join(ranges, "id"), gallery, negatives, False, anchor_count, row_count)
    named = best.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("other_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
