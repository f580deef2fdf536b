"""Cosine top-k through a clustered gallery, skipping clusters that cannot hold an answer.

Each cluster is a cone: a centre direction and the widest angle of its rows to
it. By the triangle inequality for angles, a query knows for every cone how
similar its rows are at least and at most. The cones that surely hold k rows
set a bar, and the query reads only the cones that can reach it. No answer is
lost, for any query; how much is skipped depends on how tight the clusters are.

Vectors without a direction (all zeros) have cosine 0 with everything, so only
the k smallest ids among them can be answers; they take no part in the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.functions.hashing import uniform
from lunette.operators.vectors import (
    BLOCK_ROWS,
    TOPK_SCHEMA,
    _matrix,
    _unit_rows,
    block_counts,
    leading,
    matrix,
    meet,
    ranked,
    top_cosines,
    top_k_table,
)
from lunette.sources.tables import stored

NO_DIRECTION = -1
#: Most clusters of an index, so that their centres fit in every worker.
MOST_CLUSTERS = 4096
#: Rows per cluster that the centres are fitted on; all rows are indexed.
FITTED_ROWS = 64
#: Room for rounding in the angles.
SLACK = 1e-6


def fit_centres(gallery: DataFrame, clusters: int | None = None, seed: int = 42) -> np.ndarray:
    """Unit centre directions, fitted by k-means on at most about ``FITTED_ROWS`` seeded rows per cluster."""
    n = gallery.count()
    k = min(clusters or max(1, math.isqrt(n)), MOST_CLUSTERS)
    rows = gallery.where(F.exists("embedding", lambda x: x != 0)).where(
        uniform(seed, "centres", F.col("ref_id")) < FITTED_ROWS * k / max(n, 1))
    train = rows.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    if train.isEmpty():
        return np.zeros((0, 0))
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=5).fit(train)
    return _unit_rows(np.array(model.clusterCenters(), dtype=np.float64))


def build_index(gallery: DataFrame, centres: np.ndarray, on: str = "model") -> DataFrame:
    """Every gallery row with its nearest ``cluster`` and its ``angle`` to the centre, stored."""
    shared = gallery.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            units = _unit_rows(_matrix(pdf["embedding"]))
            cluster, angle = np.full(len(pdf), NO_DIRECTION), np.zeros(len(pdf))
            if len(pdf) and len(shared.value):
                cosines = units @ shared.value.T
                directed = units.any(axis=1)
                cluster = np.where(directed, cosines.argmax(axis=1), NO_DIRECTION)
                angle = np.arccos(np.clip(cosines.max(axis=1), -1, 1))
            yield pdf.assign(cluster=cluster.astype(np.int32), angle=angle)

    schema = f"ref_id long, label string, `{on}` string, embedding array<float>, cluster int, angle double"
    return stored(gallery.select("ref_id", "label", on, "embedding").mapInPandas(assign, schema), "ann_index")


def reachable(units: np.ndarray, centres: np.ndarray, radius: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query, which cones (``centres``, widest angle ``radius``, number of ``rows``) may hold one of its top k."""
    away = np.arccos(np.clip(units @ centres.T, -1, 1))
    worst = np.minimum(away + radius, np.pi)
    order = np.argsort(worst, axis=1, kind="stable")
    held = np.cumsum(rows[order], axis=1)
    enough = np.take_along_axis(order, (held >= k).argmax(axis=1)[:, None], axis=1)
    bar = np.where(held[:, -1:] >= k, np.take_along_axis(worst, enough, axis=1), np.pi)
    return away - radius <= bar + SLACK


def _probes(queries: DataFrame, indexed: DataFrame, centres: np.ndarray, k: int, on: str) -> DataFrame:
    """Each query that has a direction, with the ``clusters`` it must read."""
    cones = indexed.where(F.col("cluster") != NO_DIRECTION).groupBy(on, "cluster").agg(
        F.max("angle").alias("radius"), F.count(F.lit(1)).alias("rows")).toPandas()
    of_model = {value: (part["cluster"].to_numpy(), part["radius"].to_numpy(), part["rows"].to_numpy())
                for value, part in cones.groupby(on)}
    shared = queries.sparkSession.sparkContext.broadcast((centres, of_model))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, of_model = shared.value
        for pdf in batches:
            for value, part in pdf.groupby(on):
                units = _unit_rows(_matrix(part["embedding"]))
                part, units = part[units.any(axis=1)], units[units.any(axis=1)]
                if value in of_model and len(part):
                    cluster, radius, rows = of_model[value]
                    read = reachable(units, centres[cluster], radius, rows, k)
                    yield part.assign(clusters=[cluster[r].astype(np.int32) for r in read])

    schema = f"query_id long, `{on}` string, embedding array<float>, clusters array<int>"
    return stored(queries.select("query_id", on, "embedding").mapInPandas(probe, schema), "ann_probes")


def _shelved(indexed: DataFrame, on: str, rows_per_block: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each ``on`` value and cluster number, its first block and its number of blocks.

    Clusters share blocks until one is full; a cluster that is larger than a block fills several of its own.
    """
    sizes = indexed.groupBy(on, "cluster").agg(F.count(F.lit(1)).alias("rows")).where(F.col("cluster") != NO_DIRECTION).toPandas()
    shelves = {}
    for value, part in sizes.groupby(on):
        rows = np.zeros(part["cluster"].max() + 1, dtype=np.int64)
        rows[part["cluster"]] = part["rows"]
        pieces = np.maximum(1, -(-rows // rows_per_block))
        alone = pieces > 1
        shared = (np.cumsum(np.where(alone, 0, rows)) - 1) // rows_per_block
        own = np.cumsum(np.where(alone, pieces, 0)) - pieces + max(0, shared.max()) + 1
        shelves[value] = np.where(alone, own, np.maximum(shared, 0)), pieces
    return shelves


def _cluster_block(k: int):
    """Each query against the clusters that it reads; against the whole block when it is most of it."""
    def run(queries: pa.Table, gallery: pa.Table) -> pa.Table:
        if not queries.num_rows or not gallery.num_rows:
            return top_k_table(queries, gallery, *(np.zeros(0, dtype=t) for t in (int, int, float)))
        q, g, ids = matrix(queries["embedding"]), matrix(gallery["embedding"]), gallery["ref_id"].to_numpy()
        asked = queries["clusters"].combine_chunks()
        reader = np.repeat(np.arange(len(q)), np.diff(asked.offsets.to_numpy()))
        wanted, cluster = asked.flatten().to_numpy(), gallery["cluster"].to_numpy()
        sizes = np.bincount(cluster, minlength=wanted.max() + 1)
        if 2 * sizes[wanted].sum() > len(q) * len(g):
            return top_k_table(queries, gallery, *top_cosines(q, g, ids, k))
        parts = []
        for c in np.unique(wanted):
            rows, cols = reader[wanted == c], np.flatnonzero(cluster == c)
            if len(cols):
                row, col, score = top_cosines(q[rows], g[cols], ids[cols], k)
                parts.append((rows[row], cols[col], score))
        rows, cols, scores = (np.concatenate(part) for part in zip(*parts, strict=True))
        best = leading(rows, scores, ids[cols], k)
        return top_k_table(queries, gallery, rows[best], cols[best], scores[best])
    return run


def _sent(queries: pa.Table, first: np.ndarray, pieces: np.ndarray) -> pa.Table:
    """Each query once for every block ``_gb`` that it must read, with the ``clusters`` that it reads there."""
    asked = queries["clusters"].combine_chunks()
    cluster = asked.flatten().to_numpy()
    reader = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
    copies = pieces[cluster]
    piece = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    reader, cluster = np.repeat(reader, copies), np.repeat(cluster, copies)
    block = first[cluster] + piece
    order = np.lexsort((block, reader))
    reader, cluster, block = reader[order], cluster[order], block[order]
    starts = np.flatnonzero((np.diff(reader, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(reader)), pa.int32()), pa.array(cluster, pa.int32()))
    return queries.drop_columns("clusters").take(pa.array(reader[starts])).append_column("clusters", lists).append_column(
        "_gb", pa.array(block[starts], pa.int32()))


def search_index(probes: DataFrame, indexed: DataFrame, k: int, on: str = "model", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The best rows of the clusters that a query reads.

    Clusters lie together in blocks, and a query goes once to every block that
    holds some of its clusters, not once to each of them.
    """
    spark = probes.sparkSession
    qb, gb = block_counts(probes, indexed, block_rows)
    shelves = _shelved(indexed, on, min(block_rows, max(1, math.ceil(indexed.count() / gb))))
    shared = spark.sparkContext.broadcast(shelves)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch[on].unique():
                if value.as_py() in shared.value:
                    part = pa.Table.from_batches([batch]).filter(pc.equal(batch[on], value))
                    yield from _sent(part, *shared.value[value.as_py()]).combine_chunks().to_batches()

    asked = probes.select("query_id", on, "embedding", "clusters").mapInArrow(
        send, f"query_id long, `{on}` string, embedding array<float>, clusters array<int>, _gb int").withColumn(
        "_qb", F.pmod(F.xxhash64("query_id"), F.lit(qb)).cast("int"))
    # One row per cluster: a bounded broadcast.
    places = F.broadcast(spark.createDataFrame(
        [(value, c, int(first[c]), int(pieces[c])) for value, (first, pieces) in shelves.items() for c in range(len(first))],
        f"`{on}` string, cluster int, _first int, _pieces int"))
    rows = indexed.drop("angle").join(places, [on, "cluster"]).withColumn(
        "_gb", (F.col("_first") + F.pmod(F.xxhash64("ref_id"), F.col("_pieces"))).cast("int")).drop("_first", "_pieces").withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))
    return meet(asked, rows.select(*[F.col(c).alias(c) for c in rows.columns]), on, _cluster_block(k), TOPK_SCHEMA, qb * gb)


def _smallest_ids(rows: DataFrame, k: int, on: str) -> DataFrame:
    order = Window.partitionBy(on).orderBy("ref_id")
    return rows.select(on, "ref_id", "label").withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


def clustered_cosine_top_k(queries: DataFrame, gallery: DataFrame, k: int = 5, clusters: int | None = None, seed: int = 42,
                           on: str = "model") -> DataFrame:
    """``(query_id, rank, ref_id, label, score)``: the k most cosine-similar gallery rows of each query's ``on`` value.

    Same columns and order as ``vectors.cosine_top_k``, up to rounding between
    equal scores. Queries and gallery rows that are all zeros score 0.
    """
    centres = fit_centres(gallery, clusters, seed)
    indexed = build_index(gallery, centres, on)
    found = search_index(_probes(queries, indexed, centres, k, on), indexed, k, on)
    directed = F.exists("embedding", lambda x: x != 0)
    flat = [queries.where(which).select("query_id", on).join(_smallest_ids(rows, k, on), on).select(
        "query_id", "ref_id", "label", F.lit(0.0).alias("score"))
        for which, rows in ((directed, indexed.where(F.col("cluster") == NO_DIRECTION)), (~directed, indexed))]
    return ranked(found.unionByName(flat[0]).unionByName(flat[1]), k)
