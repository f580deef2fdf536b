"""Extraction of raw lens rows from stored supplier listing pages.

Pages are split on their listing-row markers, so each row block becomes a row
of its own; cells are then picked by their CSS class with native regular
expressions. No HTML tree is built, and every page is handled by the task
that reads it.

Layouts (the page's ``layout`` column):

- ``profile``, ``positional``: name cell ``s3 m3``, engraving cell ``s2 m2``,
  index in the first ``s1 m1``, material in the last ``s2 m2``; supplier from
  the page ``h2`` or its header.
- ``wide``, ``wide_multitext``, ``wide_optional_index``, ``profile_wide``:
  name cell ``s4 m4``, then five ``s1 m1`` cells: marker, engraving, marker,
  index, material.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lunette.functions.text import first_img_src, strip_html
from lunette.operators.ids import assign_ids

ROW_MARKER = r'<div class="row tr">'
_CELL = r'(?s)<div class="td col ([^"]*)">(.*?)</div>'
_BOLD = r"(?s)<b>(.*?)</b>"
RAW_COLUMNS = ["page_id", "block", "source_url", "glass_name", "nasal_engraving", "glass_index", "material",
               "glass_supplier_name", "layout"]


@dataclass(frozen=True)
class Layout:
    name_class: str
    engraving: tuple  # (cell class, occurrence from 1)
    index: tuple
    material: tuple
    required: tuple
    missing_index: str | None = None


PROFILE = Layout("s3 m3", ("s2 m2 td", 1), ("s1 m1", 1), ("s2 m2", 1),
                 ("glass_name", "nasal_engraving", "glass_index", "material"))
WIDE = Layout("s4 m4", ("s1 m1", 2), ("s1 m1", 4), ("s1 m1", 5), ("glass_name", "glass_index", "material"))
LAYOUTS = {
    "profile": PROFILE,
    "positional": PROFILE,
    "wide": WIDE,
    "wide_multitext": WIDE,
    "wide_optional_index": Layout("s4 m4", ("s1 m1", 2), ("s1 m1", 4), ("s1 m1", 5), ("glass_name", "material"),
                                  missing_index="pas d'indice"),
    "profile_wide": WIDE,
}


_SPEC_SCHEMA = ("layout string, name_cls string, eng_cls string, eng_at int, idx_cls string, idx_at int, "
                "mat_cls string, mat_at int, need_engraving boolean, need_index boolean, missing_index string")


def layout_specs(spark: SparkSession, layouts: dict | None = None) -> DataFrame:
    """One row per known layout: which cell holds each field, and which fields it requires."""
    rows = [(name, spec.name_class, *spec.engraving, *spec.index, *spec.material,
             "nasal_engraving" in spec.required, "glass_index" in spec.required, spec.missing_index)
            for name, spec in (layouts or LAYOUTS).items()]
    return spark.createDataFrame(rows, _SPEC_SCHEMA)


def _cell(cls: str, occurrence: Column) -> Column:
    """Contents of the ``occurrence``-th cell (from 1) whose class is the row's ``cls`` column, or null."""
    matching = F.filter(F.arrays_zip(F.col("_classes").alias("c"), F.col("_contents").alias("v")),
                        lambda z: z["c"] == F.col(cls))
    return F.try_element_at(matching, occurrence)["v"]


def _first_filled(*values: Column) -> Column:
    """The first non-empty value, or null; each value appears once in the plan."""
    return F.try_element_at(F.filter(F.array(*values), lambda v: v != ""), F.lit(1))


def _engraving(cell: Column) -> Column:
    src = first_img_src(cell)
    bold = F.array_join(F.transform(F.regexp_extract_all(cell, F.lit(_BOLD), 1), lambda b: strip_html(b)), "")
    return _first_filled(src, bold)


def _supplier(html: Column) -> Column:
    h2 = strip_html(F.regexp_extract(html, r"(?s)<h2[^>]*>(.*?)</h2>", 1))
    header = strip_html(F.regexp_extract(html, r'(?s)<div class="header">(.*?)</div>', 1))
    return _first_filled(h2, header)


def _filled(col: str) -> Column:
    return F.coalesce(F.length(F.col(col)) > 0, F.lit(False))


def extract_listing_rows(pages: DataFrame, layouts: dict | None = None) -> DataFrame:
    """One raw row per listing block with a known layout, carrying the page's supplier and URL.

    The layout rules are a small table (one row per layout, so its size does
    not grow with the data) joined to the pages; each field is then picked
    and cleaned by one expression whatever the number of layouts. Rows
    missing a field their layout requires are dropped.
    """
    specs = F.broadcast(layout_specs(pages.sparkSession, layouts))
    blocks = pages.where(F.col("html").isNotNull()).join(specs, "layout").select(
        "page_id", "url", "layout", *[c.split()[0] for c in _SPEC_SCHEMA.split(", ")[1:]],
        _supplier(F.col("html")).alias("_supplier"),
        F.posexplode(F.split(F.col("html"), ROW_MARKER, -1)).alias("block", "_html")).where(F.col("block") > 0)
    cells = blocks.withColumn("_classes", F.regexp_extract_all("_html", F.lit(_CELL), 1)).withColumn(
        "_contents", F.regexp_extract_all("_html", F.lit(_CELL), 2))
    picked = cells.select(
        "page_id", "block", F.col("url").alias("source_url"), F.col("_supplier").alias("glass_supplier_name"),
        "layout", "need_engraving", "need_index", "missing_index",
        strip_html(_cell("name_cls", F.lit(1))).alias("glass_name"),
        _engraving(_cell("eng_cls", F.col("eng_at"))).alias("nasal_engraving"),
        strip_html(_cell("idx_cls", F.col("idx_at"))).alias("_index"),
        strip_html(_cell("mat_cls", F.col("mat_at"))).alias("material"))
    # A layout that marks a missing index spells it out instead of leaving the cell empty.
    index = F.when(F.col("missing_index").isNotNull() & F.col("_index").isin("", "-"),
                   F.col("missing_index")).otherwise(F.col("_index"))
    rows = picked.withColumn("glass_index", index)
    complete = (_filled("glass_name") & _filled("material") & (~F.col("need_engraving") | _filled("nasal_engraving"))
                & (~F.col("need_index") | _filled("glass_index")))
    # The check is made on the generated row, so the optimizer cannot push it below the
    # projections and copy every text expression into the filter.
    checked = rows.select(F.inline_outer(F.array(F.struct(*RAW_COLUMNS, complete.alias("_complete")))))
    return checked.where("_complete").select(*RAW_COLUMNS)


def stage_rows(rows: DataFrame, first_id: int, run_id: int, loaded_at: Column | None = None) -> DataFrame:
    """Raw rows as staging rows: ids from ``first_id`` in (page, block) order, the run id and the load time."""
    staged = assign_ids(rows, ["page_id", "block"], start=first_id)
    return staged.select(
        "id", F.lit(run_id).cast("long").alias("run_id"), "source_url", "glass_name", "nasal_engraving",
        "glass_index", "material", "glass_supplier_name", F.lit(None).cast("string").alias("image_engraving"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("created_at"))
