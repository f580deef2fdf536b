"""Catalogue build jobs over a folder of tables (``<tables>/<name>.parquet``).

Each function takes the session and the folder holding the input tables and
returns the job's result as a DataFrame; jobs that publish also write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunette.functions.text import WS_CLASS_BODY
from lunette.operators import catalog as cat
from lunette.operators import cleaning
from lunette.operators.extract import extract_listing_rows as extract
from lunette.operators.extract import stage_rows
from lunette.session import new_run_dir, new_run_name
from lunette.sources.catalog_store import commit_run
from lunette.sources.tables import read_table, spread_for_cpu, table_path, write_table
from lunette.sources.versions import Change, commit, open_tables


def _staging(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables, "lens_staging", columns)


def parse_lens_names(spark: SparkSession, tables: str) -> DataFrame:
    """Base name, range, series, variant, heights and treatment flags of every staging row."""
    return cleaning.parse_lens_names(_staging(spark, tables, ["id", "glass_name"]))


def parse_index_cells(spark: SparkSession, tables: str) -> DataFrame:
    """The valid refractive indices of every staging row's index cell, one row each."""
    return cleaning.parse_index_cells(_staging(spark, tables, ["id", "glass_index"]))


def normalize_engraving_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Absolute image URL of every staging engraving, or null when it holds no image."""
    return cleaning.normalize_engraving_urls(_staging(spark, tables, ["id", "nasal_engraving"]))


def _cleaned(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_staging(spread_for_cpu(_staging(spark, tables)))


def clean_staging(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned lens table, written as a whole new table and read back."""
    path = new_run_dir(spark, "enhanced")
    write_table(_cleaned(spark, tables), path)
    return spark.read.parquet(path)


def build_catalog_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Supplier, material, range, series and treatment lookup rows of the cleaned staging rows."""
    return cat.build_dimensions(_cleaned(spark, tables))


def _materialised(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result once and read it back: cuts lineage, avoids recomputation."""
    path = new_run_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path)


def build_lens_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The lens fact table, one lens per cleaned row, with lookup ids."""
    cleaned = _materialised(spark, _cleaned(spark, tables), "enhanced")
    return cat.build_lens_facts(cleaned, cat.build_dimensions(cleaned))


def build_treatment_links(spark: SparkSession, tables: str) -> DataFrame:
    """Lens-to-treatment links following each lens's own cleaned row."""
    cleaned = _materialised(spark, _cleaned(spark, tables), "enhanced")
    dims = cat.build_dimensions(cleaned)
    return cat.build_treatment_links(cat.build_lens_rows(cleaned, dims), dims)


def publish_catalog_tables(staging: DataFrame, run_dir: str) -> dict[str, str]:
    """Rebuild all eight catalogue tables from ``staging`` under ``run_dir`` and publish them.

    Intermediate results are written once and read back, so each table is
    computed from stored data and a lost executor only repeats its own stage.
    Returns the path of each published table.
    """
    spark = staging.sparkSession
    paths = {}
    cleaned_path = f"{run_dir}/_enhanced"
    write_table(cleaning.clean_staging(spread_for_cpu(staging)), cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    dims_path = f"{run_dir}/_lookup"
    write_table(cat.build_dimensions(cleaned), dims_path)
    dims = spark.read.parquet(dims_path)
    rows_path = f"{run_dir}/_lens_rows"
    write_table(cat.build_lens_rows(cleaned, dims), rows_path)
    lens_rows = spark.read.parquet(rows_path)
    outputs = dict(cat.lookup_tables(dims))
    outputs["verres"] = lens_rows.select(*cat.LENS_COLUMNS)
    outputs["verres_traitements"] = cat.build_treatment_links(lens_rows, dims)
    engraving_tags = cat.tags_from_engravings(lens_rows)
    outputs["tags"] = engraving_tags.select(F.col("verre_id").alias("id"), "verre_id", "tags")
    for name, df in outputs.items():
        paths[name] = f"{run_dir}/{name}"
        write_table(df, paths[name])
    commit_run(spark, run_dir)
    return paths


def published_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of each published table, 0 for an empty one."""
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                                                 "rows")
              for name, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_catalog(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Rebuild the catalogue from all of staging, publish it atomically, report table sizes."""
    run_dir = f"{root.rstrip('/')}/{new_run_name()}" if root else new_run_dir(spark, "catalog")
    paths = publish_catalog_tables(_staging(spark, tables), run_dir)
    return published_counts(spark, paths)


def ingest_counts_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """Rows each crawl run added to staging and the running total after it."""
    per_run = _staging(spark, tables, ["run_id"]).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_added"))
    # One row per crawl run: a single ordered window over this small result is fine.
    running = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_run.select("run_id", "rows_added", F.sum("rows_added").over(running).cast("long").alias("total_after"))


# Reference SQL (DuckDB dialect, tables as views) for rows added per crawl run and the running total.
INGEST_COUNTS_SQL = """
SELECT run_id, count(*) AS rows_added,
       sum(count(*)) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_after
FROM lens_staging GROUP BY run_id
"""


def extract_listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lens rows of every stored listing page, one per listing block."""
    return extract(spread_for_cpu(read_table(spark, tables, "listing_pages")))


def stage_listing_rows(spark: SparkSession, tables: str, root: str | None = None, run: str | None = None) -> DataFrame:
    """Append the rows extracted from one crawl run to staging, above the highest id and run id that it holds.

    The stored staging table is versioned under ``root``: it begins as the table
    in the folder ``tables``, which is not written to. Of two appends at the same
    time, one is refused, so no id is given twice. A ``run`` that was named before
    is not appended again. Returns the rows that the run added.
    """
    staging = open_tables(spark, (root or new_run_dir(spark, "staging")).rstrip("/"), {"lens_staging": table_path(tables, "lens_staging")})
    if run and (earlier := staging.report_of(run)):
        return earlier
    top = staging.read("lens_staging").agg(F.max("id").alias("id"), F.max("run_id").alias("run")).first()
    # Id assignment reads its input several times; extract once and number the stored rows.
    rows = _materialised(spark, extract_listing_rows(spark, tables), "extracted")
    staged = _materialised(spark, stage_rows(rows, (top["id"] or 0) + 1, (top["run"] or 0) + 1), "staged")
    return spark.read.parquet(commit(staging, {"lens_staging": Change(staged)}, staged, run).report)


def rebuild_catalog_from_pages(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stored pages to staging, then the whole catalogue rebuilt and published; table sizes reported."""
    run_dir = f"{root.rstrip('/')}/{new_run_name()}" if root else new_run_dir(spark, "catalog_from_pages")
    extracted_path, staged_path = f"{run_dir}/_extracted", f"{run_dir}/_staging"
    write_table(extract(spread_for_cpu(read_table(spark, tables, "listing_pages"))), extracted_path)
    stage_rows(spark.read.parquet(extracted_path), 1, 1).write.mode("overwrite").parquet(staged_path)
    paths = publish_catalog_tables(spark.read.parquet(staged_path), run_dir)
    return published_counts(spark, paths)


# Reference SQL (DuckDB dialect, tables as views) for the valid refractive indices of each staging row's cell:
# tokens between '/', '-' and white space, decimal commas read as points, one bad token voids the cell, values
# outside [1.4, 1.9] dropped, 1.5 when nothing is left.
INDEX_CELLS_SQL = f"""
WITH t AS (
  SELECT id, list_transform(regexp_extract_all(glass_index, '[^/\\-{WS_CLASS_BODY}]+'), lambda x: replace(x, ',', '.'))
         AS toks
  FROM lens_staging),
v AS (
  SELECT id, toks,
         coalesce(list_bool_and(list_transform(toks, lambda x: regexp_full_match(
             x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))), true) AS ok,
         list_filter(list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)), lambda y: y >= 1.4 AND y <= 1.9) AS vals
  FROM t),
w AS (SELECT id, CASE WHEN toks IS NULL OR NOT ok OR len(vals) = 0 THEN [1.5] ELSE vals END AS vals FROM v)
SELECT id, unnest(range(len(vals))) AS index_pos, unnest(vals) AS indice FROM w
"""
