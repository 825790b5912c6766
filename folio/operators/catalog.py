"""The document catalog: one row per PDF path ever listed in the folder.

Each folder listing reports files as (relative_path, size, last_modified,
md5, content, listed_at).  The catalog carries, per path, the values of its
latest listing.  Picking the latest listing is a ``max_by`` aggregate, which
Spark combines map-side before the shuffle, so a path that is overwritten
all the time (one path may hold a large share of all listings) is reduced
to one row per input partition before it moves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import paths
from folio.session import fresh_dir

STAGE_NAME = "document_stage"

CATALOG_COLUMNS = [
    "file_path", "document_id", "document_type", "file_name", "file_format",
    "file_size_bytes", "original_language", "upload_date", "directory", "file_md5",
]

LISTING_VALUES = ["size", "last_modified", "md5"]


def pdf_rows(listing: DataFrame) -> DataFrame:
    return listing.where(paths.is_pdf("relative_path"))


def latest_per_path(listing: DataFrame, value_cols: list[str | Column]) -> DataFrame:
    """Per relative_path, the given columns of its row with the greatest listed_at.

    Rows sharing a path and listed_at are identical copies, so ties do not
    matter.  ``listed_at`` is always carried.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in value_cols]
    latest = (listing.groupBy("relative_path")
              .agg(F.max_by(F.struct(F.col("listed_at"), *cols), F.col("listed_at")).alias("v")))
    return latest.select("relative_path", "v.*")


def current_rows(listing: DataFrame, max_superseded: int = 2_000_000) -> DataFrame | None:
    """The latest row of each path where it lies, so that file contents need no sort and no shuffle.

    Two narrow columns tell which rows a later or equal one supersedes. Up to
    ``max_superseded`` of them (16 bytes each) are sent to all tasks and left out
    of the listing. Returns None if there are more, if the rows do not come
    straight from files, or if they lie in fewer pieces than there are cores, so
    that a shuffle pays by spreading the work; use :func:`latest_per_path` then.
    """
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        rows = listing.select("relative_path", "listed_at", *place)
        placed = listing.select("*", *place)
    except AnalysisException:
        return None
    if rows.select(F.spark_partition_id()).distinct().count() < listing.sparkSession.sparkContext.defaultParallelism:
        return None
    last = (rows.groupBy("relative_path").agg(F.max(F.struct("listed_at", "_file", "_row")).alias("_last"), F.count("*").alias("_n"))
            .where("_n > 1"))
    path = fresh_dir(listing.sparkSession, "superseded")
    (rows.join(last, "relative_path").where("NOT (_file = _last._file AND _row = _last._row)").select("_file", "_row")
     .write.parquet(path))
    superseded = listing.sparkSession.read.schema("_file long, _row long").parquet(path)
    if superseded.count() > max_superseded:
        return None
    return placed.join(F.broadcast(superseded), ["_file", "_row"], "left_anti").drop("_file", "_row")


def catalog_from_latest(latest: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Catalog rows from per-path latest listings (relative_path, size, last_modified, md5, listed_at)."""
    p = F.col("relative_path")
    directory = paths.top_folder(p)
    return latest.select(
        p.alias("file_path"),
        paths.document_id(p).alias("document_id"),
        paths.type_from_path(p).alias("document_type"),
        paths.file_name(p).alias("file_name"),
        paths.file_format(p).alias("file_format"),
        F.col("size").alias("file_size_bytes"),
        paths.language_from_path(p).alias("original_language"),
        F.col("last_modified").alias("upload_date"),
        directory.alias("directory"),
        F.col("md5").alias("file_md5"),
        F.lit(STAGE_NAME).alias("stage_name"),
        F.struct(F.lit("stage_directory").alias("source"), directory.alias("directory"),
                 F.col("md5").alias("file_md5")).alias("metadata"),
        F.col("listed_at"),
        *[F.col(c) for c in (extra or [])],
    )


def build_catalog(listing: DataFrame) -> DataFrame:
    """Full catalog table (catalog columns plus stage_name, metadata, listed_at)."""
    return catalog_from_latest(latest_per_path(pdf_rows(listing), LISTING_VALUES))


def catalog_refresh(listing: DataFrame) -> DataFrame:
    """Merge every listing into the catalog; one row per PDF path ever listed."""
    return build_catalog(listing).select(*CATALOG_COLUMNS)


def merge_catalog(target: DataFrame, listing: DataFrame) -> DataFrame:
    """Upsert a new listing into an existing catalog table (from ``build_catalog``).

    Matched paths take the values of the newer listing, new paths are
    inserted and nothing is deleted.  The newest listing per path wins, so
    merging the same listing again changes nothing.
    """
    source = build_catalog(listing)
    both = target.unionByName(source)
    keep = [c for c in both.columns if c not in ("file_path", "listed_at")]
    merged = (both.groupBy("file_path")
              .agg(F.max_by(F.struct("listed_at", *keep), F.col("listed_at")).alias("v")))
    return merged.select("file_path", "v.*").select(*target.columns)


def catalog_as_of(listing: DataFrame, as_of) -> DataFrame:
    """The catalog as it stood at ``as_of``: only listings seen by then."""
    seen = listing.where(F.col("listed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return build_catalog(seen).select(
        "file_path", "document_id", "document_type", "file_size_bytes",
        "original_language", "upload_date", "file_md5")


def catalog_changes(listing: DataFrame, cutoff) -> DataFrame:
    """Classify each PDF path listed after ``cutoff`` as new, changed or unchanged."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    pdf = pdf_rows(listing)
    state = latest_per_path(pdf.where(F.col("listed_at") <= cut), LISTING_VALUES)
    fresh = latest_per_path(pdf.where(F.col("listed_at") > cut), LISTING_VALUES)
    s = state.select("relative_path", *[F.col(c).alias("s_" + c) for c in LISTING_VALUES],
                     F.lit(True).alias("known"))
    j = fresh.join(s, "relative_path", "left")
    same = F.lit(True)
    for c in LISTING_VALUES:
        same = same & F.col(c).eqNullSafe(F.col("s_" + c))
    change = (F.when(F.col("known").isNull(), F.lit("new"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return j.select(F.col("relative_path").alias("file_path"), change.alias("change"))


def file_listing(listing: DataFrame, pattern: str | None = None) -> DataFrame:
    """Current files (latest listing per path, any extension), optionally filtered by a regex."""
    rows = listing if pattern is None else listing.where(F.col("relative_path").rlike(pattern))
    return latest_per_path(rows, LISTING_VALUES).select(
        "relative_path", "size", "last_modified", "md5")


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the catalog jobs return; tests compare against it.

PATH_TYPE_SQL = """CASE
    WHEN lower(split_part(relative_path, '/', 1)) = 'invoices' THEN 'INVOICE'
    WHEN lower(split_part(relative_path, '/', 1)) = 'royalty' THEN 'ROYALTY_STATEMENT'
    WHEN lower(split_part(relative_path, '/', 1)) = 'contracts' THEN 'CONTRACT'
    WHEN lower(split_part(relative_path, '/', 1)) = 'other' THEN 'OTHER'
    WHEN lower(split_part(relative_path, '/', 1)) = 'generated' AND contains(relative_path, 'invoice_') THEN 'INVOICE'
    WHEN lower(split_part(relative_path, '/', 1)) = 'generated' AND contains(relative_path, 'royalty_') THEN 'ROYALTY_STATEMENT'
    WHEN lower(split_part(relative_path, '/', 1)) = 'generated' AND contains(relative_path, 'contract_') THEN 'CONTRACT'
    WHEN starts_with(relative_path, 'bridge_') THEN 'CONTRACT'
    ELSE 'OTHER' END"""

PATH_LANGUAGE_SQL = ("coalesce(nullif(regexp_extract(relative_path, "
                     "'_(en|es|de|pt|ru|zh|fr|ja|ko)[_.]', 1), ''), 'en')")

CATALOG_ROWS_SQL = f"""
SELECT relative_path AS file_path,
       'DOC_' || upper(md5(relative_path)) AS document_id,
       {PATH_TYPE_SQL} AS document_type,
       regexp_extract(relative_path, '[^/]*$') AS file_name,
       upper(regexp_extract(relative_path, '[^.]*$')) AS file_format,
       size AS file_size_bytes,
       {PATH_LANGUAGE_SQL} AS original_language,
       last_modified AS upload_date,
       split_part(relative_path, '/', 1) AS directory,
       md5 AS file_md5,
       listed_at
FROM stage_files
WHERE lower(relative_path) LIKE '%.pdf'
QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY listed_at DESC) = 1
"""

CATALOG_REFRESH_SQL = f"""
SELECT file_path, document_id, document_type, file_name, file_format, file_size_bytes,
       original_language, upload_date, directory, file_md5
FROM ({CATALOG_ROWS_SQL})
"""

FILE_LISTING_SQL = """
SELECT relative_path, size, last_modified, md5
FROM stage_files
QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY listed_at DESC) = 1
"""

# ``$AS_OF`` / ``$CUTOFF`` stand for the job's timestamp parameter.
CATALOG_AS_OF_SQL = f"""
SELECT file_path, document_id, document_type, file_size_bytes, original_language, upload_date, file_md5
FROM ({CATALOG_ROWS_SQL.replace("FROM stage_files", "FROM (SELECT * FROM stage_files WHERE listed_at <= TIMESTAMP '$AS_OF')")})
"""

CATALOG_CHANGES_SQL = """
WITH s AS (SELECT * FROM stage_files WHERE lower(relative_path) LIKE '%.pdf' AND listed_at <= TIMESTAMP '$CUTOFF'
           QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY listed_at DESC) = 1),
n AS (SELECT * FROM stage_files WHERE lower(relative_path) LIKE '%.pdf' AND listed_at > TIMESTAMP '$CUTOFF'
      QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY listed_at DESC) = 1)
SELECT n.relative_path AS file_path,
       CASE WHEN s.relative_path IS NULL THEN 'new'
            WHEN n.size IS NOT DISTINCT FROM s.size AND n.last_modified IS NOT DISTINCT FROM s.last_modified
                 AND n.md5 IS NOT DISTINCT FROM s.md5 THEN 'unchanged'
            ELSE 'changed' END AS change
FROM n LEFT JOIN s USING (relative_path)
"""
