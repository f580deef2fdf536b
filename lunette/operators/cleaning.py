"""Cleaning of crawled staging rows into the standardised lens table.

Everything here is a narrow projection: no shuffle and no Python worker, so
cleaning scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunette.functions.lens import (IndexRules, MaterialRules, NameRules, name_text, parse_indices,
                                    parse_name_fields, standardize_material)
from lunette.functions.text import normalize_image_url, resolve_engraving

STAGING_COLUMNS = ["id", "run_id", "source_url", "glass_name", "nasal_engraving", "glass_index", "material",
                   "glass_supplier_name", "image_engraving", "created_at"]

NAME_COLUMNS = ["nom_du_verre", "gamme", "serie", "variante", "hauteur_min", "hauteur_max",
                "traitement_protection", "traitement_photochromique"]

CLEANED_COLUMNS = ["staging_id", "index_pos", *NAME_COLUMNS, "materiau", "indice", "fournisseur", "gravure",
                   "url_source", "created_at"]

UNKNOWN_SUPPLIER = "INCONNU"


def parse_lens_names(staging: DataFrame, rules: NameRules = NameRules()) -> DataFrame:
    """One row per staging row: the fields derived from its lens name."""
    named = staging.select("id", "glass_name", name_text(F.col("glass_name")).alias("_name_text"))
    fields = parse_name_fields(F.col("glass_name"), rules, F.col("_name_text"))
    return named.select("id", *[fields[c].alias(c) for c in NAME_COLUMNS])


def parse_index_cells(staging: DataFrame, rules: IndexRules = IndexRules()) -> DataFrame:
    """One row per (staging row, index value), ``index_pos`` counting from 0 in cell order."""
    return staging.select("id", F.posexplode(parse_indices(F.col("glass_index"), rules)).alias("index_pos", "indice"))


def normalize_engraving_urls(staging: DataFrame) -> DataFrame:
    """One row per staging row: its engraving as an absolute image URL, or null."""
    return staging.select("id", normalize_image_url(F.col("nasal_engraving")).alias("engraving_url"))


def clean_staging(staging: DataFrame, name_rules: NameRules = NameRules(),
                  material_rules: MaterialRules = MaterialRules(), index_rules: IndexRules = IndexRules()) -> DataFrame:
    """The cleaned lens table: one row per staging row and index value.

    Nothing is dropped or deduplicated; each row carries ``staging_id`` and
    ``index_pos`` so later steps can trace it back to its raw row.
    """
    named = staging.withColumn("_name_text", name_text(F.col("glass_name")))
    fields = parse_name_fields(F.col("glass_name"), name_rules, F.col("_name_text"))
    exploded = named.select(
        F.col("id").alias("staging_id"),
        *[fields[c].alias(c) for c in NAME_COLUMNS],
        standardize_material(F.col("material"), material_rules).alias("materiau"),
        F.posexplode(parse_indices(F.col("glass_index"), index_rules)).alias("index_pos", "indice"),
        F.coalesce(F.col("glass_supplier_name"), F.lit(UNKNOWN_SUPPLIER)).alias("fournisseur"),
        resolve_engraving(F.col("nasal_engraving")).alias("gravure"),
        F.coalesce(F.col("source_url"), F.lit("")).alias("url_source"),
        F.col("created_at"),
    )
    return exploded.select(*CLEANED_COLUMNS)
