"""Image-set and embedding jobs over ``engraving_images``, ``engraving_vectors`` and ``prediction_log``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunette.operators import evaluation, groups, images, sampling, vectors
from lunette.operators.ann import clustered_cosine_top_k
from lunette.session import new_run_dir
from lunette.sources.tables import read_table

CURRENT_MODEL = "triplet-b0-v3"
REFERENCE_FOLDER = "gravures"
AUGMENTED_FOLDER = "gravures_augmentees"
DRAWINGS_FOLDER = "dessins_utilisateurs"
#: Files that each gallery of a model is spread over.
GALLERY_FILES = 8
IMAGES_PER_FILE = 2_000


def _labelled(spark: SparkSession, tables: str) -> DataFrame:
    return images.labelled_images(read_table(spark, tables, "engraving_images", ["image_id", "path"]))


def read_labeled_images(spark: SparkSession, tables: str) -> DataFrame:
    """Files directly inside a class folder, with source, class and file name."""
    return _labelled(spark, tables)


def validate_image_blobs(spark: SparkSession, tables: str) -> DataFrame:
    """Size and signature status of every stored image."""
    return images.validate_image_blobs(read_table(spark, tables, "engraving_images", ["image_id", "content"]))


def rejected_image_blobs(spark: SparkSession, tables: str) -> DataFrame:
    """Images that fail the upload checks, with their reason."""
    return validate_image_blobs(spark, tables).where(F.col("status") != "OK")


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled images per class in each source folder, zeros included."""
    return images.class_counts(_labelled(spark, tables))


def export_class_counts(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Per-class counts of the augmented folder, written as one CSV file, largest class first."""
    ranked = images.rank_class_counts(_labelled(spark, tables), AUGMENTED_FOLDER)
    images.export_class_counts(ranked, path or new_run_dir(spark, "class_counts"))
    return ranked


def representative_images(spark: SparkSession, tables: str) -> DataFrame:
    """One display image per class of the reference folder."""
    return images.representative_images(read_table(spark, tables, "engraving_images", ["image_id", "path"]),
                                        REFERENCE_FOLDER)


def oversample_classes(spark: SparkSession, tables: str, min_count: int = 80, seed: int = 42) -> DataFrame:
    """Reference-folder classes filled up to ``min_count`` with named copies."""
    labelled = _labelled(spark, tables).where(F.col("source") == REFERENCE_FOLDER)
    return sampling.oversample(labelled, min_count, seed)


def stratified_split(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Train / val / test assignment of every labelled image, per class."""
    return sampling.stratified_split(_labelled(spark, tables), seed=seed)


def _store_by_class(spark: SparkSession, tables: str, rows: DataFrame, target: str) -> DataFrame:
    """Write the images in ``rows`` with their bytes in folders by split and label; one file per folder unless it is large."""
    folder = ["split", "label"]
    files = rows.groupBy(*folder).agg(F.ceil(F.count(F.lit(1)) / IMAGES_PER_FILE).alias("_files"))
    content = read_table(spark, tables, "engraving_images", ["image_id", "content"])
    dealt = rows.join(files, folder).withColumn("_file", F.pmod(F.xxhash64("image_id", "file_name"), F.col("_files"))).drop("_files")
    dealt.join(content, "image_id").repartition(*folder, "_file").drop("_file").write.partitionBy(*folder).parquet(target)
    return spark.read.schema("image_id long, file_name string, split string, label string").parquet(target)


def store_split_images(spark: SparkSession, tables: str, root: str | None = None, seed: int = 42) -> DataFrame:
    """Write every labelled image's bytes by split and class; report each folder's file count."""
    labelled = _labelled(spark, tables)
    rows = sampling.stratified_split(labelled, seed=seed).join(labelled.select("image_id", "file_name"), "image_id")
    stored = _store_by_class(spark, tables, rows, root or new_run_dir(spark, "split_images"))
    return stored.groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"))


def leakfree_training_set(spark: SparkSession, tables: str, root: str | None = None, min_count: int = 80, seed: int = 42) -> DataFrame:
    """Split labelled images so that an image and its copies stay together, fill small training classes, and store the set.

    Images are related through the image they were made from, also over several
    steps. A group counts for the label of its smallest image id. Training
    classes of fewer than ``min_count`` images get named extra copies. Returns
    each image's label, split and number of extra copies.
    """
    labelled = _labelled(spark, tables)
    links = read_table(spark, tables, "engraving_images", ["image_id", "origin_id"]).where("origin_id is not null").select(
        F.col("image_id").alias("a"), F.col("origin_id").alias("b"))
    found = groups.connected(labelled.select(F.col("image_id").alias("id")), links)
    related = labelled.join(found.withColumnRenamed("id", "image_id"), "image_id")
    counted_for = related.groupBy("group").agg(F.min_by("label", "image_id").alias("label"))
    splits = groups.split_groups(related.select("group").join(counted_for, "group"), seed=seed)
    rows = related.join(splits, "group").select("image_id", "label", "file_name", "split")
    train = sampling.oversample(rows.where("split = 'train'"), min_count, seed).select(
        "image_id", "label", "file_name", F.lit("train").alias("split"), "is_copy")
    others = rows.where("split != 'train'").withColumn("is_copy", F.lit(False))
    path = new_run_dir(spark, "training_rows")
    train.unionByName(others).write.parquet(path)
    chosen = spark.read.parquet(path)
    _store_by_class(spark, tables, chosen.drop("is_copy"), root or new_run_dir(spark, "training_set"))
    return chosen.groupBy("image_id", "label", "split").agg(F.count_if("is_copy").alias("copies"))


def cap_per_class(spark: SparkSession, tables: str, n: int = 10, seed: int = 42) -> DataFrame:
    """At most ``n`` random images per class in each source folder."""
    return sampling.cap_per_class(_labelled(spark, tables), n, seed)


def _vectors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "engraving_vectors")


def _train_rows(spark: SparkSession, tables: str) -> DataFrame:
    return _vectors(spark, tables).where((F.col("split") == "train") & (F.col("model") == CURRENT_MODEL))


def sample_triplets(spark: SparkSession, tables: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """One training triplet per anchor of the current model's train rows."""
    return sampling.sample_triplets(_train_rows(spark, tables).select("ref_id", "label"), seed, epoch)


def l2_normalize_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored embedding at unit length, with its original norm."""
    return vectors.l2_normalize(_vectors(spark, tables).select("ref_id", "embedding")).select("ref_id", "norm", "unit")


def _with_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector with the path of its image, null where the image is unknown."""
    v = _vectors(spark, tables).select("ref_id", "image_id", "label", "split", "model", "embedding")
    return v.join(read_table(spark, tables, "engraving_images", ["image_id", "path"]), "image_id", "left")


def _canonical(spark: SparkSession, tables: str) -> DataFrame:
    canonical = F.concat(F.lit(REFERENCE_FOLDER + "/"), F.col("label"), F.lit("/"), F.col("label"), F.lit(".png"))
    return _with_paths(spark, tables).where(F.col("path") == canonical)


def build_reference_gallery(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Vectors of each class's canonical image, stored as the service's gallery; returns its rows without the vectors."""
    target = path or new_run_dir(spark, "gallery")
    _canonical(spark, tables).select("ref_id", "label", "model", "embedding").write.parquet(target)
    return spark.read.parquet(target).select("ref_id", "label", "model")


def publish_search_galleries(spark: SparkSession, tables: str, path: str | None = None, seed: int = 42) -> DataFrame:
    """Store the galleries that searches run against, and report their vectors per class.

    The service searches one ``canonical`` image per class, the evaluation ``all``
    train vectors, and the prototype up to ten of each class and source folder
    (``capped``). A search reads the files of its own gallery and model only.
    """
    target = path or new_run_dir(spark, "galleries")
    pictured = _with_paths(spark, tables)
    sourced = pictured.where("path is not null").withColumn("source", F.substring_index("path", "/", 1))
    galleries = {"canonical": _canonical(spark, tables), "all": pictured.where("split = 'train'"),
                 "capped": sampling.draw_per_group(sourced, ["model", "source", "label"], 10, seed, "ref_id")}
    parts = [df.select(F.lit(policy).alias("policy"), "model", "ref_id", "label", "embedding") for policy, df in galleries.items()]
    rows = reduce(DataFrame.unionByName, parts)
    rows.repartition("policy", "model", F.pmod("ref_id", F.lit(GALLERY_FILES))).write.partitionBy("policy", "model").parquet(target)
    return read_gallery(spark, target).groupBy("policy", "model", "label").agg(F.count(F.lit(1)).alias("vectors"))


def read_gallery(spark: SparkSession, path: str, policy: str | None = None) -> DataFrame:
    """The stored galleries, or one of them: ``ref_id, label, embedding, policy, model``."""
    stored = spark.read.schema("ref_id long, label string, embedding array<float>, policy string, model string").parquet(path)
    return stored.where(F.col("policy") == policy) if policy else stored


def classes_without_reference(spark: SparkSession, tables: str) -> DataFrame:
    """Labels present among the vectors that have no canonical reference vector."""
    labels = _vectors(spark, tables).select("label").distinct()
    return labels.join(_canonical(spark, tables).select("label"), "label", "left_anti")


def _test_and_train(spark: SparkSession, tables: str):
    v = _vectors(spark, tables)
    queries = v.where(F.col("split") == "test").select(F.col("ref_id").alias("query_id"), "model", "embedding",
                                                       F.col("label").alias("true_label"))
    gallery = v.where(F.col("split") == "train").select("ref_id", "label", "model", "embedding")
    return queries, gallery


def cosine_top_k(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k most cosine-similar train vectors of the same model for every test vector."""
    queries, gallery = _test_and_train(spark, tables)
    return vectors.cosine_top_k(queries, gallery, k)


def match_uploaded_images(spark: SparkSession, tables: str) -> DataFrame:
    """One log row per uploaded drawing: why it was rejected, or its best match among the reference vectors.

    Uploads are checked first. An accepted one without a stored vector is
    reported as ``NOT_EMBEDDED``; without any reference the label is
    ``unknown`` with confidence 0.
    """
    uploads = read_table(spark, tables, "engraving_images", ["image_id", "path", "modified_at", "content"]).where(
        F.col("path").startswith(DRAWINGS_FOLDER + "/"))
    checks = images.validate_image_blobs(uploads).select("image_id", "status").distinct()
    stored = read_table(spark, tables, "engraving_vectors", ["ref_id", "image_id", "label", "split", "model", "embedding"]).where(
        F.col("model") == CURRENT_MODEL)
    accepted = stored.join(checks.where("status = 'OK'"), "image_id", "left_semi")
    # An image embedded twice is searched once.
    queries = accepted.groupBy(F.col("image_id").alias("query_id"), "model").agg(F.min_by("embedding", "ref_id").alias("embedding"))
    gallery = stored.where("split = 'reference'").select("ref_id", "label", "model", "embedding")
    best = vectors.cosine_top_k(queries, gallery, 1).select(F.col("query_id").alias("image_id"), "label", "score")
    found = checks.join(queries.select(F.col("query_id").alias("image_id"), F.lit(True).alias("_embedded")), "image_id", "left").join(
        best, "image_id", "left")
    error = F.when(F.col("status") != "OK", F.col("status")).when(F.col("_embedded").isNull(), F.lit("NOT_EMBEDDED"))
    logged = uploads.groupBy("image_id").agg(F.max("modified_at").alias("ts"))
    return found.join(logged, "image_id").select(
        "image_id", "ts", error.alias("error"), F.when(error.isNull(), F.coalesce("label", F.lit("unknown"))).alias("predicted_label"),
        F.when(error.isNull(), F.coalesce("score", F.lit(0.0))).alias("confidence"))


def vote_search(spark: SparkSession, tables: str) -> DataFrame:
    """Class-vote search of every test vector against the train vectors of its model."""
    queries, gallery = _test_and_train(spark, tables)
    return vectors.vote_search(queries, gallery)


def _outcomes(spark: SparkSession, tables: str) -> DataFrame:
    queries, gallery = _test_and_train(spark, tables)
    top = vectors.cosine_top_k(queries, gallery, 5)
    return evaluation.retrieval_outcomes(queries.select("query_id", "true_label"), top)


def evaluate_retrieval(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Top-1 prediction and hits at 1, 3 and 5 per test vector; accuracy and confusion written beside."""
    target = root or new_run_dir(spark, "evaluation")
    outcomes = _outcomes(spark, tables)
    outcomes.write.mode("overwrite").parquet(f"{target}/predictions")
    stored = spark.read.parquet(f"{target}/predictions")
    evaluation.top_k_accuracy(stored).write.mode("overwrite").parquet(f"{target}/accuracy")
    evaluation.confusion_matrix(stored).write.mode("overwrite").parquet(f"{target}/confusion")
    return stored


def top_k_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of test vectors whose label is among their k nearest train labels, k = 1, 3, 5."""
    return evaluation.top_k_accuracy(_outcomes(spark, tables))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Test vectors counted by true and top-1 predicted label, zero cells included."""
    return evaluation.confusion_matrix(_outcomes(spark, tables))


def match_logged_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Best reference match of each logged query embedding: label and cosine, or unknown and 0."""
    log = read_table(spark, tables, "prediction_log", ["seq", "kind", "embedding"])
    requests = (log.where((F.col("kind") == "prediction") & F.col("embedding").isNotNull())
                .groupBy("seq").agg(F.first("embedding").alias("embedding"))
                .select(F.col("seq").alias("query_id"), F.lit(CURRENT_MODEL).alias("model"), "embedding"))
    gallery = _vectors(spark, tables).where((F.col("split") == "reference") & (F.col("model") == CURRENT_MODEL))
    best = vectors.cosine_top_k(requests, gallery.select("ref_id", "label", "model", "embedding"), 1)
    return requests.select("query_id").join(best, "query_id", "left").select(
        F.col("query_id").alias("seq"), F.coalesce(F.col("label"), F.lit("unknown")).alias("predicted_label"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("confidence"))


# Reference SQL (DuckDB dialect, tables as views) for the size and signature status of each image.
VALIDATE_IMAGE_BLOBS_SQL = """
SELECT image_id, coalesce(octet_length(content), 0) AS byte_size,
       CASE WHEN coalesce(octet_length(content), 0) > 5242880 THEN 'FILE_TOO_LARGE'
            WHEN starts_with(hex(content), 'FFD8FF') OR starts_with(hex(content), '89504E47') THEN 'OK'
            ELSE 'INVALID_FILE_TYPE' END AS status
FROM engraving_images
"""

# Reference SQL for exact cosine top-5 of test vectors against train vectors of the same model.
COSINE_TOP_K_SQL = """
WITH q AS (SELECT ref_id, model, embedding::DOUBLE[] AS e FROM engraving_vectors WHERE split = 'test'),
     g AS (SELECT ref_id, label, model, embedding::DOUBLE[] AS e FROM engraving_vectors WHERE split = 'train'),
     s AS (SELECT q.ref_id AS query_id, g.ref_id, g.label,
                  CASE WHEN list_dot_product(q.e, q.e) = 0 OR list_dot_product(g.e, g.e) = 0 THEN 0.0
                       ELSE list_dot_product(q.e, g.e) / (sqrt(list_dot_product(q.e, q.e))
                            * sqrt(list_dot_product(g.e, g.e))) END AS score
           FROM q JOIN g ON q.model = g.model),
     r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, ref_id) AS rank FROM s)
SELECT query_id, rank, ref_id, label, score FROM r WHERE rank <= 5
"""

# Reference SQL for class-vote search: class sums over the whole gallery, best 5 classes, their best 3 rows,
# best 5 of those.
VOTE_SEARCH_SQL = """
WITH q AS (SELECT ref_id, model, embedding::DOUBLE[] AS e FROM engraving_vectors WHERE split = 'test'),
     g AS (SELECT ref_id, label, model, embedding::DOUBLE[] AS e FROM engraving_vectors WHERE split = 'train'),
     p AS (SELECT q.ref_id AS query_id, g.ref_id, g.label, exp(-1.5 * list_distance(q.e, g.e)) AS s
           FROM q JOIN g ON q.model = g.model),
     w AS (SELECT query_id, ref_id, label, CASE WHEN s > 0.5 THEN pow(s, 2) ELSE pow(s, 3) END AS w FROM p),
     c AS (SELECT query_id, label, sum(w) AS cs FROM w GROUP BY query_id, label),
     tc AS (SELECT query_id, label FROM (
              SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cs DESC, label) AS r FROM c) WHERE r <= 5),
     tr AS (SELECT * FROM (
              SELECT w.*, row_number() OVER (PARTITION BY w.query_id, w.label ORDER BY w.w DESC, w.ref_id) AS r
              FROM w JOIN tc ON w.query_id = tc.query_id AND w.label = tc.label) WHERE r <= 3),
     f AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY w DESC, ref_id) AS rank FROM tr)
SELECT query_id, rank, ref_id, label, w AS score FROM f WHERE rank <= 5
"""


def approx_cosine_top_k(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Top-k cosine search of test vectors through a clustered gallery, which loses no answer."""
    queries, gallery = _test_and_train(spark, tables)
    return clustered_cosine_top_k(queries.drop("true_label"), gallery, k)

# Reference SQL for labelled images per (source, class) over all sources x classes, zeros included.
CLASS_COUNTS_SQL = """
WITH parts AS (SELECT string_split(path, '/') AS p FROM engraving_images),
     labelled AS (SELECT p[1] AS source, p[2] AS label FROM parts
                  WHERE len(p) = 3 AND (lower(p[3]) LIKE '%.png' OR lower(p[3]) LIKE '%.jpg'
                                        OR lower(p[3]) LIKE '%.jpeg')),
     counts AS (SELECT source, label, count(*) AS n FROM labelled GROUP BY source, label)
SELECT s.source, c.label, coalesce(n.n, 0) AS images
FROM (SELECT DISTINCT source FROM labelled) s CROSS JOIN (SELECT DISTINCT label FROM labelled) c
LEFT JOIN counts n ON n.source = s.source AND n.label = c.label
"""

# Cosine of every test vector with every train vector of its model, ranked per query (ties to smaller ref_id).
_RANKED_TRAIN_SQL = """
q AS (SELECT ref_id, label, model, embedding::DOUBLE[] AS e FROM engraving_vectors WHERE split = 'test'),
g AS (SELECT ref_id, label, model, embedding::DOUBLE[] AS e FROM engraving_vectors WHERE split = 'train'),
s AS (SELECT q.ref_id AS query_id, q.label AS true_label, g.ref_id, g.label,
             CASE WHEN list_dot_product(q.e, q.e) = 0 OR list_dot_product(g.e, g.e) = 0 THEN 0.0
                  ELSE list_dot_product(q.e, g.e) / (sqrt(list_dot_product(q.e, q.e))
                       * sqrt(list_dot_product(g.e, g.e))) END AS score
      FROM q JOIN g ON q.model = g.model),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, ref_id) AS rank FROM s)
"""

# Reference SQL for the confusion matrix of top-1 predictions over labels x labels, zeros included.
CONFUSION_MATRIX_SQL = f"""
WITH {_RANKED_TRAIN_SQL},
top1 AS (SELECT true_label, label AS predicted_label FROM r WHERE rank = 1),
labels AS (SELECT true_label AS label FROM top1 UNION SELECT predicted_label FROM top1),
counts AS (SELECT true_label, predicted_label, count(*) AS n FROM top1 GROUP BY true_label, predicted_label)
SELECT a.label AS true_label, b.label AS predicted_label, coalesce(c.n, 0) AS n
FROM labels a CROSS JOIN labels b
LEFT JOIN counts c ON c.true_label = a.label AND c.predicted_label = b.label
"""

# Reference SQL for top-k accuracy, k = 1, 3, 5; queries with no train vector of their model are misses.
TOP_K_ACCURACY_SQL = f"""
WITH {_RANKED_TRAIN_SQL},
ks AS (SELECT unnest([1, 3, 5]) AS k),
hits AS (SELECT ks.k, count(DISTINCT r.query_id) AS hits FROM ks JOIN r ON r.rank <= ks.k AND r.label = r.true_label
         GROUP BY ks.k),
n AS (SELECT count(*) AS queries FROM q)
SELECT ks.k, n.queries, coalesce(hits.hits, 0) AS hits, coalesce(hits.hits, 0) / n.queries AS accuracy
FROM ks CROSS JOIN n LEFT JOIN hits ON hits.k = ks.k
"""

# Reference SQL for one display image per class of the reference folder: the first existing name of the fixed
# priority list, else the class folder's smallest path; the smallest image_id for a repeated path.
REPRESENTATIVE_IMAGES_SQL = """
WITH cand AS (SELECT image_id, path FROM engraving_images
              WHERE starts_with(path, 'gravures/')
                AND (lower(path) LIKE '%.png' OR lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg')),
classes AS (SELECT DISTINCT string_split(path, '/')[2] AS label FROM cand WHERE len(string_split(path, '/')) = 3),
kept AS (SELECT label FROM classes WHERE trim(label, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') <> ''
                                    AND lower(label) <> 'inconnu'),
named AS (SELECT k.label, c.path, c.image_id,
                 CASE c.path WHEN 'gravures/' || k.label || '/' || k.label || '.png' THEN 1
                             WHEN 'gravures/' || k.label || '/' || k.label || '.jpg' THEN 2
                             WHEN 'gravures/' || k.label || '/' || k.label || '.jpeg' THEN 3
                             WHEN 'gravures/' || k.label || '.png' THEN 4
                             WHEN 'gravures/' || k.label || '.jpg' THEN 5
                             WHEN 'gravures/' || k.label || '.jpeg' THEN 6 END AS prio
          FROM kept k JOIN cand c
            ON c.path IN ('gravures/' || k.label || '/' || k.label || '.png',
                          'gravures/' || k.label || '/' || k.label || '.jpg',
                          'gravures/' || k.label || '/' || k.label || '.jpeg',
                          'gravures/' || k.label || '.png', 'gravures/' || k.label || '.jpg',
                          'gravures/' || k.label || '.jpeg')
            OR (len(string_split(c.path, '/')) = 3 AND string_split(c.path, '/')[2] = k.label)),
ranked AS (SELECT label, path, image_id,
                  row_number() OVER (PARTITION BY label ORDER BY coalesce(prio, 7), path, image_id) AS r FROM named)
SELECT label, path, image_id FROM ranked WHERE r = 1
"""
