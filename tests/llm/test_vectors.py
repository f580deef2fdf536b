"""Vector codes and hard negatives against direct computations on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lunette.llm import codebooks, negatives, queries

WIDTH = 32


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: groups of similar ones, copies, zeros, ties, and rows that are null or not finite."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(7, WIDTH)) * 0.2
    rows = []
    for i in range(700):
        label = int(rng.integers(0, 7))
        rows.append((i, label if i % 31 else None, [float(np.float32(x)) for x in centres[label] + rng.normal(size=WIDTH) * 0.1]))
    copy = rows[12][2]
    rows += [(700 + i, i % 3, copy) for i in range(60)] + [(760, 1, [0.0] * WIDTH)]
    rows += [(800, 1, None), (801, 1, [math.nan] + copy[1:]), (802, 1, [math.inf] + copy[1:]), (850, 2, [None] + copy[1:])]
    return rows


@pytest.fixture(scope="module")
def vector_tables(spark, vectors, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>").repartition(3).write.parquet(
        f"{root}/embeddings.parquet")
    return root


def usable(rows):
    kept = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return sorted(kept, key=lambda row: row[0])


def nearest(cells, books):
    parts, _, width = books.shape
    return np.stack([((cells[:, None, width * p:width * (p + 1)] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)


def test_codes_equal_plain_k_means(spark, vectors, vector_tables):
    rows = usable(vectors)
    cells, parts = np.array([row[2] for row in rows]), 16
    books = cells[:64].reshape(64, parts, -1).transpose(1, 0, 2).copy()
    width = books.shape[2]
    for _ in range(2):
        codes = nearest(cells, books)
        for p in range(parts):
            for entry in set(codes[:, p]):
                own = cells[codes[:, p] == entry, width * p:width * (p + 1)]
                books[p, entry] = own.sum(0) // len(own)
    codes = nearest(cells, books)
    errors = sum(((cells[:, width * p:width * (p + 1)] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts))
    by_label = {}
    for (_, label, _), error in zip(rows, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    got = {row["vec_id"]: row for row in queries.compress_vectors(spark, vector_tables).collect()}
    assert set(got) == {row[0] for row in rows}
    for (key, label, _), code, error in zip(rows, codes, errors, strict=True):
        assert got[key]["code"] == "".join(f"{entry:02x}" for entry in code)
        assert (got[key]["error"], got[key]["label_error"]) == (error, by_label[label])
    assert len({row["codebooks_sha256"] for row in got.values()}) == 1


def test_trees_split_and_share_entries():
    """Many more points than a leaf holds, repeated points and repeated entries."""
    rng = np.random.default_rng(2)
    cells = np.concatenate([rng.integers(-90, 90, (3000, 4)), np.full((900, 4), 7)])
    forest = codebooks.Forest.of(cells, 2)
    assert (forest.child >= 0).any()
    books = cells[:40].reshape(40, 2, 2).transpose(1, 0, 2).copy()
    books[:, 9] = books[:, 3]
    codes, sums, counts = forest.assign(books)
    assert (codes == nearest(cells, books)).all()
    assert counts.sum() == 2 * len(cells) and (sums.sum(1) == cells.reshape(-1, 2, 2).sum(0)).all()


def test_codebooks_of_few_and_no_vectors(spark):
    # The columns "row" and "codes" also are names that the operator uses itself.
    rows = spark.createDataFrame([(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (2, [3.0], "b"), (3, None, "c")],
                                 "row long, v array<double>, codes string")
    coded = codebooks.learn_codebooks(rows, "row", "v", parts=2, entries=4).encode()
    assert [(r["row"]["row"], r["row"]["codes"], r["codes"], r["error"]) for r in coded.collect()] == [(1, "a", [0, 0], 0)] * 2
    assert codebooks.learn_codebooks(rows.where("false"), "row", "v", parts=2).encode().count() == 0


def expected_negatives(rows):
    ids = np.array([row[0] for row in rows])
    labels, cells = np.array([row[1] for row in rows]), np.array([row[2] for row in rows])
    found = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = cells @ cells[at]
        order = np.lexsort((ids, -scores))
        for positive in [o for o in order if labels[o] == labels[at] and o != at][:5]:
            inside = [o for o in order if labels[o] != labels[at]
                      and 50 * scores[positive] <= 100 * scores[o] <= 95 * scores[positive]]
            found |= {(ids[at], ids[positive], rank, ids[o], scores[positive], scores[o]) for rank, o in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("block", [32_768, 100])
def test_hard_negatives_equal_full_comparison(spark, vectors, vector_tables, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "SMALLEST_BLOCK", block)
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, cells) for i, label, cells in usable(vectors) if label is not None]
    got = [tuple(row) for row in queries.mine_negatives(spark, vector_tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows)


def test_hard_negatives_of_odd_rows(spark):
    """Text labels, a repeated id, a null label, an anchor alone in its label, and no rows at all."""
    rows = spark.createDataFrame([(1, "a", [10, 0], True), (2, "a", [10, 1], False), (2, "a", [10, 1], False),
                                  (3, "b", [7, 0], False), (4, "b", [6, 9], False), (5, None, [7, 7], True), (6, "c", [9, 9], True)],
                                 "id long, label string, cells array<int>, is_anchor boolean")
    assert [tuple(r) for r in negatives.mine_hard_negatives(rows).orderBy("rank").collect()] == [
        (1, 2, 1, 6, 100, 90), (1, 2, 2, 3, 100, 70), (1, 2, 3, 4, 100, 60)]
    assert negatives.mine_hard_negatives(rows.where(F.lit(False))).count() == 0
