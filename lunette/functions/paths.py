"""Paths of labelled image files: ``source/label/file``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_SUFFIX = r"(?i)\.(png|jpg|jpeg)$"


def path_parts(path: Column) -> Column:
    return F.split(path, "/", -1)


def is_image_name(name: Column) -> Column:
    return F.coalesce(name.rlike(IMAGE_SUFFIX), F.lit(False))


def is_labelled_image(path: Column) -> Column:
    """Exactly three parts, the last an image file name in any case."""
    parts = path_parts(path)
    return (F.size(parts) == 3) & is_image_name(F.element_at(parts, 3))


def file_stem(name: Column) -> Column:
    """The file name without its last extension."""
    return F.regexp_replace(name, r"\.[^.]*$", "")
