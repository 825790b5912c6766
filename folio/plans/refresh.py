"""Whole runs: write the five document tables, refresh them incrementally,
and expose them (plus the metrics view) to SQL.

A full run parses every catalogued document once and stores the result;
the other four tables are derived from that stored table, so the costly
parse is never recomputed by its readers.  An incremental run recomputes
only paths whose latest listing changed (size, modified time or checksum) and,
from their stored text, documents whose counting answer changed. It
removes their old derived rows first (so a path whose new version has no
text leaves ``translated`` and ``enriched``), and writes the refreshed
tables to a new location without touching its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import answers as ans
from folio.operators import catalog as cat
from folio.operators import enrich, parse, text
from folio.plans import metrics

TABLES = ["catalog", "parsed", "translated", "enriched", "insights"]

CATALOG_TABLE_COLUMNS = cat.CATALOG_COLUMNS + ["stage_name", "metadata", "listed_at"]
INSIGHT_TABLE_COLUMNS = enrich.INSIGHT_COLUMNS + ["metadata"]


def derive_tables(docs: DataFrame, answer_rows: DataFrame, translator,
                  include_parsed: bool = True) -> dict[str, DataFrame]:
    """The tables from per-document parse outcomes (``parse.documents`` with text)."""
    parsed_rows = parse.parsed_view(docs)
    tables = {
        "catalog": docs.select(*CATALOG_TABLE_COLUMNS),
        "translated": text.translate_documents(parsed_rows, translator),
        "enriched": enrich.enriched_table(docs, answer_rows),
        "insights": enrich.insights_table(docs, answer_rows).select(*INSIGHT_TABLE_COLUMNS),
    }
    if include_parsed:
        tables["parsed"] = parse.parsed_table(docs)
    return tables


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    paths = {}
    for name in TABLES:
        if name not in tables:
            continue
        paths[name] = f"{out_dir}/{name}"
        tables[name].write.mode("errorifexists").parquet(paths[name])
    return paths


def read_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def metrics_view(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Processing metrics over stored tables: one aggregate per table, combined as one row."""
    return metrics.metrics_from_tables(tables["catalog"], tables["parsed"], tables["translated"],
                                       tables["enriched"], tables["insights"], as_of)


def publish(spark: SparkSession, paths: dict[str, str], as_of, prefix: str = "") -> None:
    """Expose the tables and the metrics view (computed on read) as temporary views."""
    tables = read_tables(spark, paths)
    for name, df in tables.items():
        view = parse.parsed_table_view(df) if name == "parsed" else df
        view.createOrReplaceTempView(f"{prefix}{name}")
    metrics_view(tables, as_of).createOrReplaceTempView(f"{prefix}processing_metrics")


def document_refresh(spark: SparkSession, listing: DataFrame, answer_log: DataFrame, glossary: DataFrame,
                     out_dir: str, as_of=None) -> tuple[DataFrame, dict[str, str]]:
    """Full run from the folder listing to the insight table; returns (row counts, table paths)."""
    parsed_path = f"{out_dir}/parsed"
    parse.parsed_table(parse.documents(listing, with_text=True)).write.mode("errorifexists").parquet(parsed_path)
    docs = parse.documents_from_parsed_table(spark.read.parquet(parsed_path))
    tables = derive_tables(docs, ans.latest_answers(answer_log), text.glossary_translator(glossary),
                           include_parsed=False)
    paths = {"parsed": parsed_path, **write_tables(tables, out_dir)}
    paths = {name: paths[name] for name in TABLES}
    publish(spark, paths, as_of or F.current_timestamp())
    return row_counts(spark, paths), paths


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    counts = [(name, spark.read.parquet(paths[name]).count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def changed_paths(state_catalog: DataFrame, delta_listing: DataFrame) -> DataFrame:
    """PDF paths whose latest delta listing is new or differs in size, modified time or checksum."""
    fresh = cat.latest_per_path(cat.pdf_rows(delta_listing), cat.LISTING_VALUES)
    s = state_catalog.select(F.col("file_path").alias("relative_path"), F.col("file_size_bytes").alias("s_size"),
                             F.col("upload_date").alias("s_last_modified"), F.col("file_md5").alias("s_md5"),
                             F.lit(True).alias("known"))
    j = fresh.join(s, "relative_path", "left")
    same = (F.col("size").eqNullSafe(F.col("s_size")) & F.col("last_modified").eqNullSafe(F.col("s_last_modified"))
            & F.col("md5").eqNullSafe(F.col("s_md5")) & F.col("known").isNotNull())
    return j.where(~same).select("relative_path")


def incremental_refresh(spark: SparkSession, previous: dict[str, str], delta_listing: DataFrame,
                        answer_log: DataFrame, glossary: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Recompute only new or changed paths and write refreshed tables to ``out_dir``.

    Returns one row per catalog path after the refresh with ``reprocessed``,
    and the refreshed table paths.
    """
    prev = read_tables(spark, previous)
    changed = changed_paths(prev["catalog"], delta_listing)
    changed.write.mode("errorifexists").parquet(f"{out_dir}/_changed")
    changed = spark.read.parquet(f"{out_dir}/_changed")
    delta_rows = delta_listing.join(changed, "relative_path", "left_semi")
    gone = changed.select(cat.paths.document_id(F.col("relative_path")).alias("document_id"))
    # The changed files are parsed once; all five tables start from the stored result.
    parse.parsed_table(parse.documents(delta_rows)).write.mode("errorifexists").parquet(f"{out_dir}/_changed_parsed")
    parsed = spark.read.parquet(f"{out_dir}/_changed_parsed")
    # Unchanged files with another answer than before are enriched again, from their stored text.
    same_files = prev["parsed"].join(gone, "document_id", "left_anti").select(*prev["parsed"].columns)
    late = ans.changed_answers(same_files, prev["enriched"].join(gone, "document_id", "left_anti"), answer_log)
    late.write.mode("errorifexists").parquet(f"{out_dir}/_answered")
    late = spark.read.parquet(f"{out_dir}/_answered")
    translator = text.glossary_translator(glossary)
    redo = gone.unionByName(late)
    answers = ans.latest_answers(answer_log.join(redo, "document_id", "left_semi"))
    fresh = {"parsed": parsed, **derive_tables(parse.documents_from_parsed_table(parsed), answers, translator,
                                               include_parsed=False)}
    again = derive_tables(parse.documents_from_parsed_table(same_files.join(late, "document_id", "left_semi")), answers,
                          translator, include_parsed=False)
    refreshed = {}
    for name in TABLES:
        answered = name in ("enriched", "insights")
        kept = prev[name].join(redo if answered else gone, "document_id", "left_anti").select(*prev[name].columns)
        refreshed[name] = kept.unionByName(fresh[name].select(*prev[name].columns))
        if answered:
            refreshed[name] = refreshed[name].unionByName(again[name].select(*prev[name].columns))
    paths = write_tables(refreshed, out_dir)
    after = spark.read.parquet(paths["catalog"]).select("file_path", "document_id")
    flags = after.join(changed.select(F.col("relative_path").alias("file_path"), F.lit(True).alias("_c")),
                       "file_path", "left")
    report = flags.select("file_path", "document_id", F.coalesce("_c", F.lit(False)).alias("reprocessed"))
    return report, paths


def publish_folder(spark: SparkSession, out_dir: str, as_of=None, prefix: str = "") -> dict[str, str]:
    """Expose the five tables written under ``out_dir`` (and the metrics view) to SQL."""
    paths = {name: f"{out_dir}/{name}" for name in TABLES}
    publish(spark, paths, as_of or F.current_timestamp(), prefix)
    return paths
