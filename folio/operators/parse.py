"""Text extraction: the whole text and page count of every catalogued document.

Documents are UTF-8 text with pages separated by form feeds.  Jobs that need
text leave superseded versions out first, so texts are decoded where they lie.
Other jobs, and listings with very many overwrites, decode every row *before*
the per-path reduction, so raw bytes never cross the shuffle.  A document that cannot be decoded fails only its own row: it gets
NULL text and a ``parse_error``.

``decode`` is the pluggable part: pass a function of the ``content`` column
that returns a struct of ``text`` and ``parse_error`` to use another parser.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators import catalog as cat

EXTRACTION_MODE = "LAYOUT"
PAGE_BREAK = "\f"

PARSED_COLUMNS = [
    "document_id", "file_path", "document_type", "original_language", "text",
    "page_count", "extraction_mode", "processed_at", "parse_error",
]


def utf8_decode(content: Column) -> Column:
    """Default parser: bytes as UTF-8 text, with the reason when that fails."""
    as_text = content.cast("string")
    valid = F.is_valid_utf8(as_text)
    error = (F.when(content.isNull(), F.lit("missing content"))
             .when(F.length(content) == 0, F.lit("empty file"))
             .when(~valid, F.lit("not utf8")))
    return F.struct(F.when(error.isNull(), as_text).alias("text"), error.alias("parse_error"))


def page_count(text: Column) -> Column:
    breaks = F.length(text) - F.length(F.replace(text, F.lit(PAGE_BREAK), F.lit("")))
    return F.when(text.isNotNull(), (breaks + 1).cast("bigint"))


def documents(listing: DataFrame, with_text: bool = True,
              decode: Callable[[Column], Column] = utf8_decode, with_pages: bool = True,
              derived: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Catalog rows joined with their parse outcome, one row per PDF path.

    With ``with_text=False`` only ``has_text``, ``parse_error`` and
    ``page_count`` are carried, so jobs that need no text shuffle no text.
    ``derived`` names values to compute from the text before that, such as a
    number printed in it. ``with_pages=False`` leaves the pages uncounted (NULL).
    """
    rows = cat.pdf_rows(listing)
    current = cat.current_rows(rows) if with_text else None
    decoded = (rows if current is None else current).withColumn("_p", decode(F.col("content")))
    found = F.col("_p.text")
    carried = {"parse_error": F.col("_p.parse_error")}
    if with_pages:
        carried["page_count"] = page_count(found)
    if with_text:
        carried["text"] = found
    carried.update({name: compute(found) for name, compute in (derived or {}).items()})
    values = [c.alias(name) for name, c in carried.items()]
    if current is None:
        latest = cat.latest_per_path(decoded, cat.LISTING_VALUES + values)
    else:
        latest = decoded.select("relative_path", "listed_at", *cat.LISTING_VALUES, *values)
    out = cat.catalog_from_latest(latest, extra=list(carried))
    if not with_pages:
        out = out.withColumn("page_count", F.lit(None).cast("bigint"))
    return out.withColumn("has_text", F.col("parse_error").isNull())


def parsed_view(docs: DataFrame) -> DataFrame:
    """The parsed table's columns from ``documents(..., with_text=True)``."""
    return docs.select(
        "document_id", "file_path", "document_type", "original_language", "text",
        "page_count", F.lit(EXTRACTION_MODE).alias("extraction_mode"),
        F.col("upload_date").alias("processed_at"), "parse_error")


def parse_documents(listing: DataFrame) -> DataFrame:
    return parsed_view(documents(listing, with_text=True))


def parsed_table(docs: DataFrame) -> DataFrame:
    """The stored parsed table: one row per catalog row, the text kept once.

    The text lives only in the nested ``parsed_content`` value
    ``{content, metadata {pageCount}}``; the catalog columns needed to derive
    the other tables travel with it, so a full run stores the text once and
    derives everything else from this table.
    """
    return docs.select(
        *[c for c in docs.columns if c != "text"],
        F.lit(EXTRACTION_MODE).alias("extraction_mode"),
        F.col("upload_date").alias("processed_at"),
        F.struct(F.col("text").alias("content"),
                 F.struct(F.col("page_count").alias("pageCount")).alias("metadata")).alias("parsed_content"))


def documents_from_parsed_table(stored: DataFrame) -> DataFrame:
    """Per-document rows (as from ``documents(..., with_text=True)``) read back from the stored table."""
    return stored.withColumn("text", F.col("parsed_content.content"))


def parsed_table_view(stored: DataFrame) -> DataFrame:
    """The parsed table as users query it: its columns plus the nested parse result."""
    return documents_from_parsed_table(stored).select(*PARSED_COLUMNS, "parsed_content")


def parse_failures(listing: DataFrame) -> DataFrame:
    """Documents without text by failure reason and path-derived type."""
    docs = documents(listing, with_text=False).where(F.col("parse_error").isNotNull())
    return (docs.groupBy("parse_error", "document_type")
            .agg(F.count(F.lit(1)).alias("documents"), F.max("upload_date").alias("latest_upload")))


# Reference SQL (DuckDB): every catalog row with its parse outcome.
DOCUMENTS_SQL = f"""
WITH latest AS (
    SELECT *,
           CASE WHEN content IS NULL THEN 'missing content'
                WHEN octet_length(content) = 0 THEN 'empty file'
                WHEN try(decode(content)) IS NULL THEN 'not utf8' END AS parse_error
    FROM stage_files
    WHERE lower(relative_path) LIKE '%.pdf'
    QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY listed_at DESC) = 1
)
SELECT relative_path AS file_path,
       'DOC_' || upper(md5(relative_path)) AS document_id,
       {cat.PATH_TYPE_SQL} AS document_type,
       {cat.PATH_LANGUAGE_SQL} AS original_language,
       size AS file_size_bytes,
       last_modified AS upload_date,
       md5 AS file_md5,
       parse_error,
       CASE WHEN parse_error IS NULL THEN try(decode(content)) END AS text,
       CASE WHEN parse_error IS NULL
            THEN length(try(decode(content))) - length(replace(try(decode(content)), chr(12), '')) + 1
       END::BIGINT AS page_count
FROM latest
"""

PARSE_DOCUMENTS_SQL = f"""
SELECT document_id, file_path, document_type, original_language, text, page_count,
       'LAYOUT' AS extraction_mode, upload_date AS processed_at, parse_error
FROM ({DOCUMENTS_SQL})
"""

PARSE_FAILURES_SQL = f"""
SELECT parse_error, document_type, count(*) AS documents, max(upload_date) AS latest_upload
FROM ({DOCUMENTS_SQL})
WHERE parse_error IS NOT NULL
GROUP BY ALL
"""
