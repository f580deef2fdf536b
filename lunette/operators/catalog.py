"""Star schema of the catalogue: lookup dimensions, lens facts, treatment links, tags.

Dimensions are the distinct cleaned names of each kind, numbered by name.
Joins against them are left to adaptive execution: the dimension stage is
tiny at run time, so Spark turns the joins into broadcast joins on measured
sizes rather than on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunette.operators.ids import assign_ids

# Catalogue dimension kinds and the cleaned column each is drawn from.
DIMENSION_KINDS = [("fournisseur", "fournisseur"), ("materiau", "materiau"), ("gamme", "gamme"), ("serie", "serie")]
# Treatments: (name, type, cleaned flag column), in numbering order.
TREATMENTS = [("Protection", "protection", "traitement_protection"),
              ("Photochromique", "photochromique", "traitement_photochromique")]
# Published table name of each lookup kind.
KIND_TABLES = {"fournisseur": "fournisseurs", "materiau": "materiaux", "gamme": "gammes", "serie": "series",
               "traitement": "traitements"}
LENS_COLUMNS = ["id", "staging_id", "nom", "variante", "hauteur_min", "hauteur_max", "indice", "gravure",
                "url_source", "fournisseur_id", "materiau_id", "gamme_id", "serie_id"]
DIMENSION_SCHEMA = "kind string, id bigint, nom string, type string"


def build_dimensions(cleaned: DataFrame, yes: str = "OUI") -> DataFrame:
    """Lookup rows ``(kind, id, nom, type)`` from the cleaned lens table.

    Supplier, material, range and series: distinct non-null names, numbered
    from 1 in code-point order per kind. Treatments: Protection, then
    Photochromique, each only when some row carries its flag.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("nom"))
                                for kind, col in DIMENSION_KINDS])).alias("p")
    names = (cleaned.select(pairs).select("p.kind", "p.nom").where(F.col("nom").isNotNull()).distinct())
    named = names.select(
        "kind", F.row_number().over(Window.partitionBy("kind").orderBy("nom")).cast("long").alias("id"), "nom",
        F.lit(None).cast("string").alias("type"))
    flags = cleaned.agg(*[F.max(F.col(flag) == yes).alias(f"has_{i}") for i, (_, _, flag) in enumerate(TREATMENTS)])
    offered = flags.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(name).alias("nom"), F.lit(kind).alias("type"),
                 F.coalesce(F.col(f"has_{i}"), F.lit(False)).alias("present"))
        for i, (name, kind, _) in enumerate(TREATMENTS)])).alias("t")).where("t.present")
    treatments = offered.select(
        F.lit("traitement").alias("kind"),
        F.row_number().over(Window.orderBy("t.ord")).cast("long").alias("id"),  # at most two rows
        F.col("t.nom").alias("nom"), F.col("t.type").alias("type"))
    return named.unionByName(treatments)


def _kind(dims: DataFrame, kind: str, prefix: str) -> DataFrame:
    return dims.where(F.col("kind") == kind).select(F.col("id").alias(f"{prefix}_id"), F.col("nom").alias(f"_{prefix}"))


def build_lens_rows(cleaned: DataFrame, dims: DataFrame) -> DataFrame:
    """Lens facts plus the treatment flags of each lens's own cleaned row.

    One lens per cleaned row, numbered from 1 in (staging_id, index_pos)
    order; names are swapped for lookup ids by exact equality.
    """
    lenses = assign_ids(cleaned, ["staging_id", "index_pos"])
    for kind, col in DIMENSION_KINDS:
        lenses = lenses.join(_kind(dims, kind, kind), F.col(col) == F.col(f"_{kind}"), "left").drop(f"_{kind}")
    return lenses.select(*[F.col("nom_du_verre").alias("nom") if c == "nom" else F.col(c) for c in LENS_COLUMNS],
                         *[F.col(flag) for _, _, flag in TREATMENTS])


def build_lens_facts(cleaned: DataFrame, dims: DataFrame) -> DataFrame:
    """The ``verres`` fact table."""
    return build_lens_rows(cleaned, dims).select(*LENS_COLUMNS)


def build_treatment_links(lens_rows: DataFrame, dims: DataFrame, yes: str = "OUI") -> DataFrame:
    """``(verre_id, traitement_id)`` for each treatment flagged on the lens's own row.

    Each lens holds one flag per treatment type, so the pairs are distinct
    without a further shuffle.
    """
    flagged = lens_rows.select(F.col("id").alias("verre_id"), F.explode(F.array(*[
        F.when(F.col(flag) == yes, F.lit(kind)) for _, kind, flag in TREATMENTS])).alias("type")).where(
        F.col("type").isNotNull())
    treatments = dims.where(F.col("kind") == "traitement").select(F.col("id").alias("traitement_id"), "type")
    return flagged.join(treatments, "type").select("verre_id", "traitement_id")


def tags_from_engravings(lenses: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """``(verre_id, tags)`` giving each untagged lens its text engraving as its only tag.

    Lenses with any tag row are skipped; engravings that are null, empty or
    contain ``https`` in any ASCII case are not tags.
    """
    candidates = lenses.where(F.col("gravure").isNotNull() & (F.col("gravure") != "")
                              & ~F.lower(F.col("gravure")).contains("https"))
    if tags is not None:
        candidates = candidates.join(tags.select(F.col("verre_id").alias("id")), "id", "left_anti")
    return candidates.select(F.col("id").alias("verre_id"), F.array(F.col("gravure")).alias("tags"))


def lookup_tables(dims: DataFrame) -> dict[str, DataFrame]:
    """Split lookup rows by kind into the published dimension tables."""
    out = {}
    for kind, table in KIND_TABLES.items():
        cols = ["id", "nom", "type"] if kind == "traitement" else ["id", "nom"]
        out[table] = dims.where(F.col("kind") == kind).select(*cols)
    return out
