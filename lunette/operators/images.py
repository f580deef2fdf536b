"""Tables of labelled engraving images: listing, checks, class counts and display picks.

Image bytes are never needed to list or count files, so these jobs read only
the path column (and ``content`` only for the signature check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.functions.paths import is_image_name, is_labelled_image, path_parts
from lunette.functions.text import strip

MAX_UPLOAD_BYTES = 5 * 1024 * 1024
# Leading bytes accepted as an image: JPEG (FF D8 FF) and PNG (89 50 4E 47).
IMAGE_SIGNATURES = ("FFD8FF", "89504E47")


def labelled_images(images: DataFrame) -> DataFrame:
    """``(image_id, source, label, file_name, path)`` of files directly inside a class folder."""
    parts = path_parts(F.col("path"))
    return images.where(is_labelled_image(F.col("path"))).select(
        "image_id", F.element_at(parts, 1).alias("source"), F.element_at(parts, 2).alias("label"),
        F.element_at(parts, 3).alias("file_name"), "path")


def validate_image_blobs(images: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Size and signature status of each stored file: OK, FILE_TOO_LARGE or INVALID_FILE_TYPE."""
    size = F.coalesce(F.length("content"), F.lit(0)).cast("long")
    head = F.hex(F.substring(F.col("content"), 1, 4))
    signed = F.lit(False)
    for sig in IMAGE_SIGNATURES:
        signed = signed | F.coalesce(head.startswith(sig), F.lit(False))
    status = (F.when(size > max_bytes, F.lit("FILE_TOO_LARGE"))
              .when(~signed, F.lit("INVALID_FILE_TYPE")).otherwise(F.lit("OK")))
    return images.select("image_id", size.alias("byte_size"), status.alias("status"))


def class_counts(labelled: DataFrame) -> DataFrame:
    """Images per (source, label) over every source and every class, 0 where a class is absent."""
    counts = labelled.groupBy("source", "label").agg(F.count(F.lit(1)).alias("images"))
    # One row holding the few source folders; attaching it to each class is not a pairwise join.
    sources = labelled.agg(F.collect_set("source").alias("_sources"))
    classes = labelled.select("label").distinct()
    grid = classes.crossJoin(sources).select("label", F.explode("_sources").alias("source"))
    return grid.join(counts, ["source", "label"], "left").select(
        "source", "label", F.coalesce(F.col("images"), F.lit(0)).cast("long").alias("images"))


def rank_class_counts(labelled: DataFrame, source: str) -> DataFrame:
    """``(Classe, Nombre, rank)`` of one source folder, largest class first, ties by name."""
    counts = labelled.where(F.col("source") == source).groupBy(F.col("label").alias("Classe")).agg(
        F.count(F.lit(1)).alias("Nombre"))
    # One row per class: the ranking window works on the aggregated counts only.
    order = Window.orderBy(F.desc("Nombre"), F.asc("Classe"))
    return counts.select("Classe", "Nombre", F.row_number().over(order).alias("rank"))


def export_class_counts(ranked: DataFrame, path: str) -> None:
    """Write one CSV file with header ``Classe,Nombre``, largest class first."""
    (ranked.orderBy("rank").select("Classe", "Nombre").coalesce(1)
     .write.mode("overwrite").option("header", True).csv(path))


def representative_images(images: DataFrame, root: str = "gravures") -> DataFrame:
    """One display image per class of ``root``, by file-name priority.

    For class c: ``c/c.png``, ``c/c.jpg``, ``c/c.jpeg``, then ``c.png``,
    ``c.jpg``, ``c.jpeg`` at the folder root, else the class's smallest path.
    Blank and ``inconnu`` classes give none.
    """
    prefix = root + "/"
    candidates = images.where(F.col("path").startswith(prefix) & is_image_name(F.col("path"))).groupBy("path").agg(
        F.min("image_id").alias("image_id"))
    parts = path_parts(F.col("path"))
    in_class = candidates.where(F.size(parts) == 3).select(F.element_at(parts, 2).alias("label"), "path", "image_id")
    classes = in_class.select("label").distinct().where(
        (strip(F.col("label")) != "") & (F.lower(F.col("label")) != "inconnu"))
    suffixes = [".png", ".jpg", ".jpeg"]
    wanted = [(i, F.concat(F.lit(prefix), F.col("label"), F.lit("/"), F.col("label"), F.lit(s)))
              for i, s in enumerate(suffixes)]
    wanted += [(3 + i, F.concat(F.lit(prefix), F.col("label"), F.lit(s))) for i, s in enumerate(suffixes)]
    preferred = classes.select("label", F.explode(F.array(*[F.struct(F.lit(i).alias("priority"), p.alias("path"))
                                                           for i, p in wanted])).alias("w")).select(
        "label", "w.priority", "w.path")
    named = preferred.join(candidates, "path")
    fallback = in_class.join(classes, "label", "left_semi").select("label", F.lit(99).alias("priority"), "path",
                                                                     "image_id")
    options = named.select("label", "priority", "path", "image_id").unionByName(fallback)
    best = options.groupBy("label").agg(F.min(F.struct("priority", "path", "image_id")).alias("b"))
    return best.select("label", "b.path", "b.image_id")
