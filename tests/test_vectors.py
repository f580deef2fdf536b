"""Vector search: clustered search against exact search, and normalisation laws."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lunette.operators import ann, evaluation, vectors
from lunette.operators.vectors import BLOCK_ROWS, block_counts, cosine_top_k, euclidean_distances, top_cosines, vote_search
from lunette.plans import vision


def test_approx_recall_and_exact_scores(spark, tables):
    approx = vision.approx_cosine_top_k(spark, tables).collect()
    exact = vision.cosine_top_k(spark, tables).collect()
    exact_pairs = {(r.query_id, r.ref_id): r.score for r in exact}
    found = sum(1 for r in approx if (r.query_id, r.ref_id) in exact_pairs)
    assert found >= 0.999 * len(exact_pairs)  # only rows with equal scores may change places
    per_query = {}
    for r in approx:
        per_query.setdefault(r.query_id, []).append(r.ref_id)
        if (r.query_id, r.ref_id) in exact_pairs:
            assert math.isclose(r.score, exact_pairs[(r.query_id, r.ref_id)], rel_tol=1e-6, abs_tol=1e-12)
    assert all(len(v) == len(set(v)) for v in per_query.values())


def test_unit_vectors(spark, odd_tables):
    rows = vision.l2_normalize_vectors(spark, odd_tables).collect()
    for r in rows:
        length = math.sqrt(sum(x * x for x in r.unit))
        assert (r.norm == 0 and length == 0) or math.isclose(length, 1.0, rel_tol=1e-9)


def test_match_logged_embeddings_one_row_per_request(spark, odd_tables):
    out = vision.match_logged_embeddings(spark, odd_tables)
    log = spark.read.parquet(f"{odd_tables}/prediction_log.parquet")
    want = log.where((F.col("kind") == "prediction") & F.col("embedding").isNotNull()).select("seq").distinct()
    assert out.count() == want.count() == out.select("seq").distinct().count()


def test_clustered_search_equals_exact_search(spark):
    """Tight clusters of four rows cannot fill five answers; zero vectors, small and absent models are answered too."""
    directions = [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0), (1.0, 1.0, 1.0)]
    gallery_rows = []
    for d, base in enumerate(directions):
        for j in range(4):
            vec = [x + 0.01 * j * (i + 1) for i, x in enumerate(base)]
            gallery_rows.append((len(gallery_rows), f"c{d}", "m1", vec))
    gallery_rows += [(50 + i, "z", "m1", [0.0, 0.0, 0.0]) for i in range(9)]
    gallery_rows += [(100, "z", "m2", [0.0, 1.0, 0.0]), (101, "z", "m2", [0.0, 0.0, 0.0])]
    gallery = spark.createDataFrame(gallery_rows, "ref_id long, label string, model string, embedding array<float>")
    queries = spark.createDataFrame([
        (1, "m1", [1.0, 0.05, 0.0]),
        (2, "m1", [0.0, 0.0, 0.0]),      # zero vector: every cosine is 0
        (3, "m2", [0.0, 1.0, 0.1]),      # model with two gallery rows
        (4, "m3", [1.0, 0.0, 0.0]),      # model with no gallery rows
        (5, "m1", [-1.0, -0.9, -0.8]),   # zero vectors are its best matches
    ], "query_id long, model string, embedding array<float>")
    exact = {(r.query_id, r.rank): r for r in cosine_top_k(queries, gallery, k=5).collect()}
    got = ann.clustered_cosine_top_k(queries, gallery, k=5).collect()
    assert len(got) == len(exact) == 17
    for r in got:
        want = exact[r.query_id, r.rank]
        assert (r.ref_id, r.label) == (want.ref_id, want.label)
        assert math.isclose(r.score, want.score, rel_tol=1e-6, abs_tol=1e-12)


def test_clustered_search_of_an_empty_gallery(spark):
    schema = "model string, embedding array<float>"
    queries = spark.createDataFrame([(1, "m1", [1.0, 0.0])], f"query_id long, {schema}")
    assert ann.clustered_cosine_top_k(queries, spark.createDataFrame([], f"ref_id long, label string, {schema}")).count() == 0


def test_far_cones_are_skipped_and_no_answer_is_lost():
    rng = np.random.default_rng(5)
    centres = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    of = np.repeat(np.arange(12), 20)
    rows = centres[of] + rng.normal(scale=0.05, size=(240, 12))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    queries = np.concatenate([rows[::7], rng.normal(size=(50, 12))])
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    radius = np.array([np.arccos((rows[of == c] @ centres[c]).min()) for c in range(12)])
    read = ann.reachable(queries, centres, radius, np.full(12, 20), 5)
    best = np.argsort(-(queries @ rows.T), axis=1)[:, :5]
    assert np.take_along_axis(read, of[best], axis=1).all()
    assert read[:len(rows[::7])].sum(axis=1).max() == 1


def test_large_clusters_are_searched_in_blocks(spark):
    """Two clusters, cut into blocks of three rows and queries, give the same answers."""
    points = [(i, "c", "m", [float(i % 5 + 1), float(i % 7), float(i % 3)]) for i in range(40)]
    gallery = spark.createDataFrame(points, "ref_id long, label string, model string, embedding array<float>")
    queries = gallery.where("ref_id < 12").select(F.col("ref_id").alias("query_id"), "model", "embedding")
    indexed = gallery.withColumns({"cluster": F.pmod("ref_id", F.lit(2)).cast("int"), "angle": F.lit(0.0)})
    probes = queries.withColumn("clusters", F.array(F.lit(0), F.lit(1)))
    found = ann.search_index(probes, indexed, k=40, block_rows=3).collect()
    assert len(found) == len({(r.query_id, r.ref_id) for r in found}) == 12 * 40


def test_vote_search_in_blocks_equals_a_plain_vote(spark):
    """One class is cut into pieces, the others lie whole in several blocks."""
    rng = np.random.default_rng(11)
    labels = ["big"] * 60 + [f"c{i % 20}" for i in range(60)]
    vectors = rng.normal(scale=0.3, size=(120, 4)).astype(np.float32)
    rows = [(i, label, "m", v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    gallery = spark.createDataFrame(rows, "ref_id long, label string, model string, embedding array<float>")
    queries = gallery.where("ref_id % 10 = 0").select((F.col("ref_id") + 1000).alias("query_id"), "model", "embedding")
    found = {(r.query_id, r.rank): (r.ref_id, r.label, round(r.score, 9)) for r in vote_search(queries, gallery, block_rows=32).collect()}
    want = {}
    for i in range(0, 120, 10):
        s = np.exp(-1.5 * np.linalg.norm(vectors.astype(float) - vectors[i].astype(float), axis=1))
        w = np.where(s > 0.5, s ** 2, s ** 3)
        votes = {label: sum(x for x, other in zip(w, labels, strict=True) if other == label) for label in set(labels)}
        kept = []
        for label in sorted(votes, key=lambda name: (-votes[name], name))[:5]:
            kept += sorted((-w[j], j, label) for j in range(120) if labels[j] == label)[:3]
        for rank, (weight, j, label) in enumerate(sorted(kept)[:5], 1):
            want[1000 + i, rank] = (j, label, round(-weight, 9))
    assert found == want


def test_a_query_goes_once_to_each_block_of_clusters():
    """Nine small clusters share block 0 and one large cluster fills blocks 1 and 2."""
    first, pieces = np.array([0] * 9 + [1]), np.array([1] * 9 + [2])
    queries = pa.table({"query_id": [7, 8], "clusters": pa.array([list(range(10)), [4]], pa.list_(pa.int32()))})
    sent = ann._sent(queries, first, pieces).to_pylist()
    assert [(r["query_id"], r["_gb"], r["clusters"]) for r in sent] == [(7, 0, list(range(9))), (7, 1, [9]), (7, 2, [9]), (8, 0, [4])]


def test_distances_of_many_pairs_need_no_table_of_differences():
    rng = np.random.default_rng(3)
    q, g = rng.normal(size=(100, 256)), rng.normal(size=(2000, 256))
    g[5] = q[7]
    g[6] = q[7] + 1e-9
    tracemalloc.start()
    found = euclidean_distances(q, g)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * found.nbytes
    assert found[7, 5] == 0 and np.allclose(found, [np.linalg.norm(g - row, axis=1) for row in q], rtol=1e-10, atol=0)


def test_large_searches_copy_each_row_a_few_times(spark):
    queries, gallery = spark.range(45_000), spark.range(187_000)
    n_queries, n_gallery = block_counts(queries, gallery, BLOCK_ROWS)
    assert n_queries * n_gallery >= spark.sparkContext.defaultParallelism
    assert 45_000 * n_gallery + 187_000 * n_queries <= 8 * (45_000 + 187_000)


def test_copies_of_the_best_vector_rank_by_id():
    rng = np.random.default_rng(8)
    g = np.concatenate([np.tile(rng.normal(size=(1, 16)), (5000, 1)), rng.normal(size=(5000, 16))]).astype(np.float32)
    ids = rng.permutation(10_000)
    rows, cols, scores = top_cosines(g[:1], g, ids, 5)
    assert ids[cols].tolist() == np.sort(ids[:5000])[:5].tolist() and np.allclose(scores, 1) and not rows.any()


def test_queries_of_zeros_are_answered_without_scoring_the_gallery(monkeypatch):
    """Every cosine of such a query is 0, so all rows used to be candidates and were held at once."""
    scored = []
    pairwise = vectors._pairwise
    monkeypatch.setattr(vectors, "_pairwise", lambda score, q, g, rows, cols: scored.append(len(rows)) or pairwise(score, q, g, rows, cols))
    rng = np.random.default_rng(4)
    q, g = np.zeros((300, 8), dtype=np.float32), rng.normal(size=(5000, 8)).astype(np.float32)
    q[7] = g[40]
    ids = rng.permutation(5000)
    rows, cols, scores = top_cosines(q, g, ids, 2)
    found = {i: ids[cols[rows == i]].tolist() for i in range(300)}
    assert found.pop(7)[0] == ids[40] and all(best == [0, 1] for best in found.values())
    assert sum(scored) < 10 * len(q) and (scores[rows != 7] == 0).all()


def test_very_large_searches_copy_each_row_a_few_times(spark):
    n_queries, n_gallery = block_counts(spark.range(270_000), spark.range(1_120_000), BLOCK_ROWS)
    assert 270_000 * n_gallery + 1_120_000 * n_queries <= 6 * (270_000 + 1_120_000)


def test_outcomes_run_the_search_once(spark):
    """The search is counted by the rows that its Python stage passes on."""
    calls = spark.sparkContext.accumulator(0)

    def search(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    answers = [(1, 1, "a", 0.9), (1, 2, "b", 0.8), (2, 1, "a", 0.7), (2, 2, "c", 0.6)]
    top = spark.createDataFrame(answers, "query_id long, rank int, label string, score double")
    top = top.mapInArrow(search, top.schema).repartition("query_id")
    queries = spark.createDataFrame([(1, "b"), (2, "a"), (3, "a")], "query_id long, true_label string")
    got = {r.query_id: tuple(r)[1:] for r in evaluation.retrieval_outcomes(queries, top).collect()}
    assert got == {1: ("b", "a", 0.9, False, True, True), 2: ("a", "a", 0.7, True, True, True), 3: ("a", None, None, False, False, False)}
    assert calls.value == len(answers)


def test_classes_too_close_for_single_precision_are_ranked_exactly(spark):
    """Six classes of one row each, whose distances to the query differ by a millionth, compete for five places."""
    rows = [(i, f"c{i}", "m", [1.0 + 1e-6 * ((i * 5) % 6), 0.0, 0.0]) for i in range(6)]
    gallery = spark.createDataFrame(rows, "ref_id long, label string, model string, embedding array<double>")
    queries = spark.createDataFrame([(9, "m", [0.0, 0.0, 0.0])], "query_id long, model string, embedding array<double>")
    found = vote_search(queries, gallery).orderBy("rank").collect()
    assert [r.ref_id for r in found] == sorted(range(6), key=lambda i: (i * 5) % 6)[:5]


def test_a_search_holds_one_copy_of_the_gallery():
    rng = np.random.default_rng(6)
    g = rng.normal(size=(30_000, 128)).astype(np.float32)
    ids = rng.permutation(len(g))
    tracemalloc.start()
    rows, cols, scores = top_cosines(g[:50], g, ids, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cols.tolist() == rows.tolist() == list(range(50)) and np.allclose(scores, 1)
    assert peak < 1.6 * g.nbytes


def test_few_pairs_are_scored_twice(monkeypatch):
    scored = []
    pairwise = vectors._pairwise
    monkeypatch.setattr(vectors, "_pairwise", lambda score, q, g, rows, cols: scored.append(len(rows)) or pairwise(score, q, g, rows, cols))
    rng = np.random.default_rng(9)
    q, g = (rng.normal(size=(n, 32)).astype(np.float32) for n in (700, 20_007))
    rows, cols, scores = top_cosines(q, g, np.arange(len(g)), 5)
    unit_q, unit_g = (m.astype(float) / np.linalg.norm(m.astype(float), axis=1, keepdims=True) for m in (q, g))
    assert cols.reshape(-1, 5).tolist() == np.argsort(-(unit_q @ unit_g.T), axis=1)[:, :5].tolist()
    assert sum(scored) < 6 * len(q)


def test_pooled_votes_compare_each_pair_once(spark, monkeypatch):
    pairs = spark.sparkContext.accumulator(0)
    block = vectors._vote_block

    def counted(*sizes):
        run = block(*sizes)

        def count(queries, gallery):
            pairs.add(queries.num_rows * gallery.num_rows)
            return run(queries, gallery)
        return count

    monkeypatch.setattr(vectors, "_vote_block", counted)
    rows = [(i, f"c{i % 4}", "m", [float(i % 4), 0.01 * i]) for i in range(40)]
    gallery = spark.createDataFrame(rows, "ref_id long, label string, model string, embedding array<float>")
    queries = gallery.where("ref_id % 4 = 0").select(F.col("ref_id").alias("query_id"), "model", "embedding")
    hits = vote_search(queries, gallery, top_classes=3, rows_per_class=3, top_n=3)
    best = vectors.pool_votes(hits.withColumn("group_id", F.col("query_id") % 8)).where("is_best").collect()
    assert {r.group_id: r.label for r in best} == {0: "c0", 4: "c0"}
    assert pairs.value == 10 * 40
